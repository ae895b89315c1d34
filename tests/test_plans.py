"""Physical plans: top-k without a full sort, per-group limits before the shuffle,
filters and column pruning at the Parquet scan, and no Python evaluation."""

import contextlib
import io

import pytest

from cinemetric.plans import catalog_files, catalogue, kv, monitoring
from cinemetric.sources.catalog_csv import parse_catalog_files


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_global_top_k_is_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in plan_text(catalogue.run_top_rated_movies(spark, sf001))


@pytest.mark.parametrize(
    "run", [catalogue.run_top_movies_per_genre, catalogue.run_top_rated_per_year, catalogue.run_top_movies_per_country]
)
def test_per_group_top_k_limits_before_shuffle(spark, sf001, run):
    assert "WindowGroupLimit" in plan_text(run(spark, sf001))


def test_vote_threshold_reaches_scan(spark, sf001):
    text = plan_text(catalogue.run_top_rated_movies(spark, sf001))
    assert "GreaterThanOrEqual(rating_count,10000)" in text


def test_genre_volume_reads_only_needed_columns(spark, sf001):
    text = plan_text(catalogue.run_genre_volume(spark, sf001))
    schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schema and all("summary" not in line and "directors" not in line for line in schema)


def test_label_and_key_filters_reach_scan(spark, sf001):
    assert "EqualTo(mode,idle)" in plan_text(monitoring.run_cpu_utilisation(spark, sf001))
    assert "EqualTo(namespace,monitoring)" in plan_text(monitoring.run_pod_memory(spark, sf001))
    assert "EqualTo(key,visit_count)" in plan_text(kv.run_kv_visit_count_series(spark, sf001))


@pytest.mark.parametrize(
    "run",
    [
        catalogue.run_genre_volume,
        catalogue.run_genre_tag_variants,
        catalog_files.run_parse_catalog_files,
        kv.run_kv_incr_errors,
        monitoring.run_counter_rate,
        monitoring.run_instant_values,
        monitoring.run_target_down_episodes,
    ],
)
def test_no_python_evaluation(spark, sf001, run):
    text = plan_text(run(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_running_count_windows_by_key_and_block(spark, sf001):
    """Rows are windowed per (key, block); only the per-block summary is ordered per key."""
    import re

    text = plan_text(kv.run_kv_running_count(spark, sf001))
    assert re.search(r"AS _local#\d+L?\], \[_group#\d+, _block#\d+L?\]", text), text
    assert re.search(r"struct\(key, key#\d+\) AS _group#\d+", text), text
    row_windows = [line for line in text.splitlines() if "windowspecdefinition" in line and "count(1)" in line]
    assert row_windows and all("_block#" in line for line in row_windows)


def test_replay_windows_by_key_and_block(spark, sf001):
    import re

    from cinemetric.sources.tables import read_table

    text = plan_text(kv.kv_incr_errors(read_table(spark, sf001, "kv_ops_log")))
    partitions = re.findall(r"\], \[([^\]]*)\], \[seq#", text)
    assert partitions and all("_block#" in p for p in partitions), partitions


def test_joining_the_block_summary_does_not_shuffle_the_rows_again(spark, sf001):
    """Without broadcasts, the join takes both sides as their windows left them."""
    import re

    from cinemetric.operators.scan import neighbours, time_blocks

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(100).selectExpr("id % 3 as k", "id as t")
        text = plan_text(neighbours(rows, ["k"], "t", [], time_blocks("t", 10)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # One for the rows; for the summary one to build it, one to order it by key and one to join it.
    assert len(re.findall(r"Arguments: hashpartitioning", text)) <= 4, text
    assert "SortMergeJoin" in text


def test_catalogue_records_are_not_broadcast_to_meet_their_header(spark):
    # Made-up CSV lines.
    lines = [(f"{f}.csv", n, "movie_id,title" if n == 1 else f"{n},title {n}") for f in "ab" for n in range(1, 200)]
    rows = parse_catalog_files(spark.createDataFrame(lines, "file_name string, line_no bigint, line string"))
    assert len(rows.collect()) == 2 * 198
    assert "Broadcast" not in plan_text(rows)
