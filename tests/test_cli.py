"""The command-line runner lists every report and writes one."""

import tempfile

from cinemetric.__main__ import main, reports


def test_lists_reports_by_name():
    names = reports()
    assert {"genre_volume", "kv_get_hit_ratio", "cpu_utilisation", "live_kv_counter"} <= set(names)


def test_runs_a_report(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-cli-") + "/genre_volume"
    assert main(["genre_volume", sf0001, out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_reports_on_csv_files(spark, tmp_path):
    # Made-up rows.
    (tmp_path / "movies.csv").write_text("movie_id,year,rating_score,genres\n1,1994,8.5,A/B\n2,NA,7,A\n")
    assert main(["csv", str(tmp_path / "movies.csv"), str(tmp_path / "out"), "--plain"]) == 0
    assert spark.read.parquet(str(tmp_path / "out/genre_volume")).count() == 2
