"""Delivery merge, the positional reader and the two catalogue jobs."""

import os

import pandas as pd
from pyspark.sql import functions as F

from cinemetric.plans import catalog_files, catalogue
from cinemetric.session import new_run_dir
from cinemetric.sources import catalog_csv
from cinemetric.sources.tables import read_table
from tests import csv_model


def _rows(df):
    return sorted(tuple(csv_model.norm(v) for v in r) for r in df.collect())


def test_delivery_merge_matches_python_model(spark, sf001):
    lines_path = os.path.join(sf001, "catalog_lines.parquet")
    parsed_rows, _, _ = csv_model.parse(pd.read_parquet(lines_path))
    cat = pd.read_parquet(os.path.join(sf001, "movie_catalog.parquet"))
    cols = list(catalogue.CATALOGUE_COLUMNS)
    latest = {}
    for r in sorted(parsed_rows, key=lambda r: (r[-2].encode(), r[-1])):
        if r[0] is not None:
            latest[r[0]] = r[:11]
    want = list(latest.values()) + [r[:11] for r in parsed_rows if r[0] is None]
    for rec in cat[cols].itertuples(index=False):
        mid = None if pd.isna(rec[0]) else int(rec[0])
        if mid is None or mid not in latest:
            want.append(rec)
    got = catalog_files.run_catalog_delivery_merge(spark, sf001)
    assert got.count() == len(want)
    ids = got.filter(F.col("movie_id").isNotNull()).groupBy("movie_id").count()
    merged_ids = set(latest)
    assert ids.filter(F.col("movie_id").isin(list(merged_ids)) & (F.col("count") > 1)).count() == 0
    got_latest = {r.movie_id: r for r in got.filter(F.col("movie_id").isin(list(merged_ids))).collect()}
    for mid, row in latest.items():
        assert tuple(csv_model.norm(v) for v in got_latest[mid]) == tuple(csv_model.norm(v) for v in row)


def _texts(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_positional_reader_equals_sparks_reader_on_the_same_files(spark, sf0001, tmp_path):
    lines = read_table(spark, sf0001, "catalog_lines")
    # Lines made up for the test: doubled quotes, a backslash, an open quote, blanks, too few and too many fields.
    odd = ['1,"say ""hi"", now",5', '2,"a\\",b",6', '3,"open', "   ", "4", "5,a,b,c,d,e,f,g,h,i,j,k,l", '6,"",7']
    name = lines.agg(F.max("file_name")).first()[0]
    lines = lines.select("file_name", "line_no", "line").union(
        spark.createDataFrame([(name, 10**6 + i, x) for i, x in enumerate(odd)], "file_name string, line_no long, line string")
    )
    for file_name, rows in lines.toPandas().sort_values("line_no").groupby("file_name"):
        (tmp_path / file_name.replace("/", "_")).write_bytes("".join(x + "\n" for x in rows["line"]).encode())
    want = spark.read.csv(str(tmp_path), header=True, inferSchema=True)
    got = catalog_csv.read_lines_positionally(lines)
    assert got.columns == want.columns
    assert _texts(got) == _texts(want)


def test_analysis_job_equals_reports_over_parsed_rows(spark, sf001):
    lines = read_table(spark, sf001, "catalog_lines")
    out = new_run_dir(spark, "test-analysis")
    result = catalog_files.catalogue_analysis_job(spark, lines, out)
    parsed = catalog_csv.parse_catalog_files(lines).select(*catalogue.CATALOGUE_COLUMNS)
    assert _rows(result) == _rows(catalogue.genre_volume(parsed))
    for table in ["missing_value_profile", "cleaning_audit", "summary_statistics", "genre_ratings",
                  "top_rated_movies", "yearly_rating_trend", "top_movies_per_genre"]:
        assert _rows(spark.read.parquet(f"{out}/{table}")) == _rows(getattr(catalogue, table)(parsed)), table
    assert spark.read.parquet(f"{out}/records").filter("outcome = 'parsed'").count() == parsed.count()
    assert spark.read.parquet(f"{out}/preview").count() == 5


def test_benchmark_job_equals_lenient_volume(spark, sf001):
    lines = read_table(spark, sf001, "catalog_lines")
    out = new_run_dir(spark, "test-benchmark")
    result = catalog_files.catalogue_volume_benchmark_job(spark, lines, out)
    parsed = catalog_csv.parse_catalog_files(lines)
    assert _rows(result) == _rows(catalogue.genre_volume_lenient(parsed))
