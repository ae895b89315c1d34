"""Live metric streams: equal to batch on closed evaluation times, across a restart."""

import itertools
import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cinemetric.plans import monitoring
from cinemetric.plans.reference_sql import reference_sql
from cinemetric.sources.tables import read_table
from cinemetric.streaming import metrics_stream
from tests.compare import assert_same_rows

DELAY_MS = 30 * 60_000


def _stage(src_file, folder, parts=4):
    """Split a feed into ``parts`` files in time order (a feed with no sample later than the delay).

    pyarrow keeps NaN samples as NaN (a round trip through pandas would turn them into nulls).
    """
    table = pq.read_table(src_file).sort_by("ts_ms")
    size = -(-table.num_rows // parts)
    return [(os.path.join(folder, f"part-{i:03d}.parquet"), table.slice(i * size, size)) for i in range(parts)]


def _run_with_restart(spark, table_file, run):
    src = tempfile.mkdtemp(prefix="run-src-")
    work = tempfile.mkdtemp(prefix="run-work-")
    staged = _stage(table_file, src)
    for path, chunk in staged[:2]:
        pq.write_table(chunk, path)
    run(spark, src, work).count()
    for path, chunk in staged[2:]:
        pq.write_table(chunk, path)
    return run(spark, src, work)


@pytest.mark.parametrize(
    "table,run,batch,keys,value,margin",
    [
        ("node_cpu_samples", metrics_stream.run_live_cpu_utilisation, monitoring.cpu_utilisation,
         ["instance", "ts_ms"], "cpu_utilisation", DELAY_MS + 60_000),
        ("container_memory_samples", metrics_stream.run_live_pod_memory, monitoring.pod_memory,
         ["pod", "ts_ms"], "memory_mib", DELAY_MS),
    ],
    ids=["live_cpu_utilisation", "live_pod_memory"],
)
def test_closed_times_equal_batch(spark, sf001, table, run, batch, keys, value, margin):
    _check_closed_times(spark, sf001, table, run, batch, keys, value, margin)


def test_live_rates_of_every_series_equal_batch(spark, sf001):
    _check_closed_times(
        spark, sf001, "node_cpu_samples", metrics_stream.run_live_counter_rates, monitoring.counter_rate,
        ["instance", "job", "cpu", "mode", "ts_ms"], "rate", DELAY_MS + 60_000,
    )


def _check_closed_times(spark, sf001, table, run, batch, keys, value, margin):
    path = os.path.join(sf001, f"{table}.parquet")
    live = _run_with_restart(spark, path, run)
    assert live.groupBy(*keys).count().filter(F.col("count") > 1).count() == 0
    want = batch(read_table(spark, sf001, table))
    latest = read_table(spark, sf001, table).agg(F.max("ts_ms")).first()[0]
    joined = live.alias("l").join(want.alias("w"), keys, "left")
    assert joined.filter(
        F.col(f"w.{value}").isNull() | (F.abs(F.col(f"l.{value}") - F.col(f"w.{value}")) > 1e-6)
    ).count() == 0
    closed = want.filter(F.col("ts_ms") <= F.lit(latest - margin))
    assert closed.join(live, keys, "left_anti").count() == 0


def test_sample_within_delay_is_kept(spark):
    """A sample held back one batch, but less than the delay behind the newest, still counts."""
    src = tempfile.mkdtemp(prefix="run-src-")
    work = tempfile.mkdtemp(prefix="run-work-")
    schema = metrics_stream.CPU_SCHEMA
    t0 = 1_700_000_000_000 - (1_700_000_000_000 % 15_000)
    # A made-up idle counter scraped every 15 s for 100 minutes.
    rng = random.Random(5)
    totals = list(itertools.accumulate(round(rng.uniform(5, 15), 2) for _ in range(400)))
    rows = [("n1", "j", "0", "idle", t0 + i * 15_000 + 500, totals[i]) for i in range(400)]
    late = rows[150]  # 12.5 minutes behind the newest sample of the first file
    first = [r for i, r in enumerate(rows[:200]) if i != 150]
    # One file per delivery: the file source takes files in modification-time order.
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(os.path.join(src, "a"))
    metrics_stream.run_live_cpu_utilisation(spark, os.path.join(src, "*"), work).count()
    spark.createDataFrame([late] + rows[200:], schema).coalesce(1).write.parquet(os.path.join(src, "b"))
    live = metrics_stream.run_live_cpu_utilisation(spark, os.path.join(src, "*"), work)
    batch = monitoring.cpu_utilisation(spark.createDataFrame(rows, schema))
    got = {r.ts_ms: r.cpu_utilisation for r in live.collect()}
    want = {r.ts_ms: r.cpu_utilisation for r in batch.collect()}
    assert got and all(abs(got[t] - want[t]) < 1e-9 for t in got)
    assert all(t + 15_000 * k in got for t in [t0 + 151 * 15_000] for k in range(4))


def test_target_status_keeps_newest_sample(spark, sf001):
    path = os.path.join(sf001, "target_up_samples.parquet")
    live = _run_with_restart(spark, path, metrics_stream.run_live_target_status)
    assert_same_rows(live.select("job", "instance", "ts_ms", "up"), reference_sql("live_target_status"), sf001)
