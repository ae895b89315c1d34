"""Key-value jobs: written answers and state, resumption after a stop."""

from pyspark.sql import functions as F

from cinemetric.plans import kv_jobs
from cinemetric.plans.reference_sql import reference_sql
from cinemetric.session import new_run_dir
from cinemetric.sources.tables import read_table
from tests.compare import assert_same_rows


def test_incremental_merge_resumes_and_equals_whole_log(spark, sf001):
    log = read_table(spark, sf001, "kv_ops_log")
    folder = new_run_dir(spark, "test-merge")
    kv_jobs.kv_state_incremental_merge(spark, log, folder, max_batches=3, compact_every=2)
    mid = kv_jobs.kv_state_incremental_merge(spark, log, folder, max_batches=2, compact_every=2)
    assert mid.count() > 0
    final = kv_jobs.kv_state_incremental_merge(spark, log, folder, compact_every=2)
    assert_same_rows(final, reference_sql("kv_state_incremental_merge"), sf001)


def test_incremental_merge_counts_rows_that_fill_the_newest_hour(spark, sf001):
    log = read_table(spark, sf001, "kv_ops_log")
    folder = new_run_dir(spark, "test-merge-grown")
    for stop in ("02:20", "04:40"):
        known = log.filter(F.col("received_at") < F.lit(f"2026-03-02 {stop}:00").cast("timestamp"))
        kv_jobs.kv_state_incremental_merge(spark, known, folder, compact_every=2)
    final = kv_jobs.kv_state_incremental_merge(spark, log, folder, compact_every=2)
    assert_same_rows(final, reference_sql("kv_state_incremental_merge"), sf001)


def test_stored_map_is_joined_without_a_shuffle(spark, sf0001):
    log = read_table(spark, sf0001, "kv_ops_log")
    folder = new_run_dir(spark, "test-store-buckets")
    state = kv_jobs.kv_store_state_job(spark, log, folder)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = log.select("key").distinct().where("key < 'm'")
    with_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        touched = kv_jobs.store_state_at(spark, folder, 1, {1: buckets}, keys)
        plan = touched._jdf.queryExecution().executedPlan().toString()
        assert touched.count() == state.join(keys, "key", "left_semi").count() > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", with_threshold)
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan  # the keys' own
    assert not spark.catalog.listTables(pattern="bucketed_*")
