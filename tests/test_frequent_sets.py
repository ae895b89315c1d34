"""Frequent tag sets against a count of all combinations."""

import itertools
import os
from collections import defaultdict

import pytest

from cinemetric.operators.frequent_sets import frequent_sets
from cinemetric.plans import catalogue
from cinemetric.sources.tables import read_table
from tests.test_similar_movies import movie_sets


def all_sets(rows, support):
    values = defaultdict(list)
    for tags, value in rows:
        for size in range(1, len(tags) + 1):
            for chosen in itertools.combinations(sorted(tags, key=str.encode), size):
                values["/".join(chosen), size].append(value)
    return {key: (len(v), pytest.approx(sum(v) / len(v))) for key, v in values.items() if len(v) >= support}


def test_sets_of_movies_equal_a_count_of_all_combinations(spark, sf001):
    names = {"genres": "genre", "countries": "country", "directors": "director"}
    clean = catalogue.clean_catalog(read_table(spark, sf001, "movie_catalog")).where("movie_id is not null")
    scores = dict(clean.groupBy("movie_id").avg("rating_score").collect())
    sets = movie_sets(os.path.join(sf001, "movie_catalog.parquet"))
    want = all_sets([({f"{names[kind]}:{tag}" for kind, tag in tags}, scores[i]) for i, tags in sets.items()], 20)
    got = {(r.tag_set, r.tag_count): (r.movie_count, r.avg_rating) for r in catalogue.run_frequent_tag_sets(spark, sf001).collect()}
    assert got == want and max(size for _, size in want) >= 3


def test_long_rows_and_no_rows(spark):
    rows = [([f"t{i:02}" for i in range(10)], 1.0)] * 3 + [([f"t{i:02}" for i in range(5, 40)], 2.0), ([], 5.0), (["t09"], None)]
    frame = spark.createDataFrame(rows, "tags array<string>, value double")
    got = {(r.tag_set, r.tag_count): r.row_count for r in frequent_sets(frame, 3).collect()}
    assert len(got) == 2**10 - 1 and got["t09", 1] == 5 and got["t05/t09", 2] == 4
    assert frequent_sets(frame.limit(0), 1).count() == 0
