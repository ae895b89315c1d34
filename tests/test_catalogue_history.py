"""The history of movies against a plain walk over all records, in one run and in several."""

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cinemetric.plans.catalogue import CATALOGUE_COLUMNS
from cinemetric.plans.catalogue_history import catalogue_history_job, run_catalogue_history_job
from cinemetric.session import new_run_dir
from cinemetric.sources.tables import read_table
from tests import csv_model


def _sortable(value):
    if value is None:
        return (0,)
    if isinstance(value, float) and math.isnan(value):
        return (2,)
    return 1, value.encode() if isinstance(value, str) else value


def expected_history(spark, folder):
    column = {c: i for i, c in enumerate(CATALOGUE_COLUMNS)}
    order = ["rating_count", *[c for c in CATALOGUE_COLUMNS if c != "rating_count"]]
    rows = {tuple(csv_model.norm(v) for v in r): tuple(r) for r in read_table(spark, folder, "movie_catalog").select(*CATALOGUE_COLUMNS).collect()}
    rows = sorted(rows.values(), key=lambda r: [_sortable(r[column[c]]) for c in order])
    parsed, _, _ = csv_model.parse(pd.read_parquet(os.path.join(folder, "catalog_lines.parquet")))
    rows = [(*r, None, None) for r in rows] + sorted(set(parsed), key=lambda r: (r[-2].encode(), r[-1]))
    history = {}
    for r in rows:
        if r[0] is None:
            continue
        versions = history.setdefault(r[0], [])
        values = tuple(csv_model.norm(v) for v in r[:11])
        changed = sorted(c for c, a, b in zip(CATALOGUE_COLUMNS, values, versions[-1][:11]) if a != b) if versions else []
        if changed or not versions:
            versions.append((*values, len(versions) + 1, tuple(changed), *r[11:]))
    return [(*v, v is versions[-1]) for versions in history.values() for v in versions]


def found(history):
    return [tuple(tuple(v) if isinstance(v, list) else csv_model.norm(v) for v in r) for r in history.collect()]


def same(a, b):
    order = lambda r: (r[0], r[11])
    return sorted(a, key=order) == sorted(b, key=order)


@pytest.fixture(scope="module")
def want(spark, sf001):
    return expected_history(spark, sf001)


def test_versions_equal_a_walk_over_all_records(spark, sf001, want):
    assert same(found(run_catalogue_history_job(spark, sf001)), want)
    assert max(r[11] for r in want) > 2


def test_adding_files_over_several_runs_gives_the_same_history(spark, sf001, want):
    catalog, lines = read_table(spark, sf001, "movie_catalog"), read_table(spark, sf001, "catalog_lines")
    out = new_run_dir(spark, "test-history")
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    known = lines.where(F.col("file_name") <= names[len(names) // 2])
    catalogue_history_job(spark, catalog, known, out, max_files=1)
    catalogue_history_job(spark, catalog, known, out)
    assert same(found(catalogue_history_job(spark, catalog, lines, out)), want)
    assert same(found(catalogue_history_job(spark, catalog, lines, out)), want)


def test_a_file_that_comes_too_late_is_refused(spark, sf0001):
    catalog, lines = read_table(spark, sf0001, "movie_catalog"), read_table(spark, sf0001, "catalog_lines")
    out = new_run_dir(spark, "test-history")
    first = lines.agg(F.min("file_name")).first()[0]
    catalogue_history_job(spark, catalog, lines.where(F.col("file_name") != first), out)
    with pytest.raises(ValueError, match="sorts before"):
        catalogue_history_job(spark, catalog, lines, out)
