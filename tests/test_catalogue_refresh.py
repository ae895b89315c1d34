"""Reports after each delivery against reports over the whole merged catalogue."""

import pytest
from pyspark.sql import functions as F

from cinemetric.plans import catalogue
from cinemetric.plans.catalog_files import catalog_delivery_merge
from cinemetric.plans.catalogue_refresh import catalogue_reports_refresh_job
from cinemetric.session import new_run_dir, save_table
from cinemetric.sources.catalog_csv import parse_catalog_files
from cinemetric.sources.tables import read_table


def full_reports(merged):
    rows = [("genre", r.genre, r.movie_count, r.avg_rating) for r in catalogue.genre_volume(merged).collect()]
    return {(report, label): (count, mean) for report, label, count, mean in rows + [("year", str(r.year), r.movie_count, r.avg_rating) for r in catalogue.yearly_rating_trend(merged).collect()]}


@pytest.mark.parametrize("runs", [1, 3])
def test_every_delivery_leaves_what_a_full_run_gives(spark, sf0001, runs):
    catalog, lines = read_table(spark, sf0001, "movie_catalog"), read_table(spark, sf0001, "catalog_lines")
    # Each file is cut in three at line 30 and 60, to have several deliveries of the same movies; headers are repeated.
    lines = lines.select("file_name", "line_no", "line").where("line_no <= 90")
    part = F.when(F.col("line_no") == 1, F.sequence(F.lit(0), F.lit(2))).otherwise(F.array(F.floor(F.col("line_no") / 31).cast("int")))
    lines = save_table(lines.withColumn("part", F.explode(part)).select(F.concat("file_name", F.lit("."), "part").alias("file_name"), "line_no", "line"), f"{new_run_dir(spark, 'test-lines')}/lines")
    parsed = save_table(parse_catalog_files(lines), f"{new_run_dir(spark, 'test-parsed')}/parsed")
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    out = new_run_dir(spark, "test-refresh")
    for run in range(runs):
        known = lines.where(F.col("file_name") <= names[-1 - (runs - 1 - run)])
        changes = catalogue_reports_refresh_job(spark, catalog, known, out)
    changes = [r.asDict() for r in changes.collect()]
    assert {r["file_name"] for r in changes} <= set(names)

    state = full_reports(catalog)
    for name in names:
        for r in changes:
            if r["file_name"] == name:
                state[r["report"], r["label"]] = (r["movie_count"], r["avg_rating"])
        want = full_reports(catalog_delivery_merge(catalog, parsed.where(F.col("file_name") <= name)))
        held = {key: value for key, value in state.items() if value[0]}
        assert held.keys() == want.keys()
        assert all(held[key] == (count, pytest.approx(mean, abs=1e-6)) for key, (count, mean) in want.items())
    written = spark.read.parquet(f"{out}/reports/{runs:08d}").collect()
    assert {(r.report, r.label): r.movie_count for r in written} == {key: count for key, (count, _) in want.items()}


def test_labels_without_rows_are_reported_once_as_empty(spark):
    """Made-up catalogue of one movie, whose genre a delivery changes and another gives back."""
    catalog = spark.createDataFrame([(1, 1990.0, 5.0, "A/B")] * 2 + [(None, 1990.0, 7.0, "A")], "movie_id long, year double, rating_score double, genres string")
    text = ["movie_id,year,rating_score,genres", "1,1990,6,C"], ["movie_id,year,rating_score,genres", "1,1991,8,B", "1,1991,9,B/B"]
    lines = spark.createDataFrame([(f"f{i}", n + 1, line) for i, file in enumerate(text) for n, line in enumerate(file)], "file_name string, line_no long, line string")
    got = catalogue_reports_refresh_job(spark, catalog, lines, new_run_dir(spark, "test-refresh")).collect()
    assert {tuple(r) for r in got} == {
        ("f0", "genre", "A", 1, 7.0), ("f0", "genre", "B", 0, None), ("f0", "genre", "C", 1, 6.0), ("f0", "year", "1990", 2, 6.5),
        ("f1", "genre", "B", 2, 9.0), ("f1", "genre", "C", 0, None), ("f1", "year", "1990", 1, 7.0), ("f1", "year", "1991", 1, 9.0),
    }
