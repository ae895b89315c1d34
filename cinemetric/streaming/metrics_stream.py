"""Live monitoring panels over the metric feeds read as streams.

CPU use and pod memory are emitted per evaluation time ``T`` once the event-time
watermark passes it (append mode): each sample is assigned to the evaluation times
whose range (CPU, one minute) or lookback (memory, five minutes) holds it, the state
keeps the few samples of each (series, T), and ``delay`` is how late a sample may
arrive and still count. Every series of a given ``T`` closes in the same micro-batch,
so the cross-series mean or sum is taken inside that batch.

Target status keeps the newest sample of every target (update mode, no expiry).

The file source takes new files in modification-time order, ``files_per_batch`` at a
time; "late" is measured in that order, so deliveries should land in time order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.operators.metrics import (
    BYTES_PER_MIB,
    LOOKBACK_MS,
    RANGE_MS,
    STEP_MS,
    select_series,
    with_empty_labels,
)
from cinemetric.session import new_run_dir
from cinemetric.sources.tables import table_pattern
from cinemetric.streaming.runner import (
    WHOLE_TABLE,
    batch_folder_writer,
    changed_rows_writer,
    current_rows,
    read_batches,
    read_stream,
    run_until_caught_up,
)

CPU_SCHEMA = "instance string, job string, cpu string, mode string, ts_ms bigint, value double"
MEMORY_SCHEMA = "namespace string, pod string, container string, image string, ts_ms bigint, value double"
UP_SCHEMA = "job string, instance string, ts_ms bigint, value double"
CPU_SERIES = ["instance", "job", "cpu", "mode"]
MEMORY_SERIES = ["namespace", "pod", "container", "image"]
DELAY = "30 minutes"

# Per-second increase over a time-sorted array of (ts_ms, value) with two or more
# points; a drop counts as a counter reset, adding the later value alone.
_RATE = """
aggregate(sequence(2, size(pts)), CAST(0 AS DOUBLE),
  (acc, i) -> acc + IF(element_at(pts, i).value < element_at(pts, i - 1).value,
                       element_at(pts, i).value,
                       element_at(pts, i).value - element_at(pts, i - 1).value))
/ ((element_at(pts, -1).ts_ms - element_at(pts, 1).ts_ms) / 1000.0)
"""


def _timed(samples: DataFrame, delay: str) -> DataFrame:
    """Samples with a watermark on their own time, so that a sample up to ``delay`` late still counts."""
    return samples.withColumn("at", F.timestamp_millis(F.col("ts_ms") - 1)).withWatermark("at", delay)


def _ranges(range_ms: int) -> F.Column:
    """The evaluation times T, as ends of windows, whose range (T - range, T] holds a sample."""
    return F.window("at", f"{range_ms} milliseconds", f"{STEP_MS} milliseconds").alias("range")



def live_counter_rates(
    samples: DataFrame, labels: list[str] = CPU_SERIES, delay: str = DELAY
) -> DataFrame:
    """One-minute per-second rate of every counter series per T, emitted when T closes.

    Each sample is assigned to the four evaluation times whose range holds it; the
    state keeps, per (series, T), the set of its samples (exact repeats collapse),
    and the rate is taken over them in time order, resets included, once T closes.
    """
    s = samples.filter(~F.isnan("value"))
    g = _timed(s, delay).groupBy(*labels, _ranges(RANGE_MS)).agg(
        F.array_sort(F.collect_set(F.struct("ts_ms", "value"))).alias("pts")
    )
    return g.filter(F.size("pts") >= 2).select(
        *labels, F.unix_millis("range.end").alias("ts_ms"), F.expr(_RATE).alias("rate")
    )


def live_idle_rates(cpu: DataFrame, delay: str = DELAY) -> DataFrame:
    """One-minute rates of the idle CPU series per T, emitted when T closes."""
    return live_counter_rates(select_series(cpu, eq={"mode": "idle"}), CPU_SERIES, delay)


def utilisation_of_batch(rates: DataFrame) -> DataFrame:
    return rates.groupBy("instance", "ts_ms").agg(
        (F.lit(100.0) * (F.lit(1.0) - F.avg("rate"))).alias("cpu_utilisation")
    )


def live_memory_values(memory: DataFrame, namespace: str = "monitoring", delay: str = DELAY) -> DataFrame:
    """Latest sample per selected memory series and T, emitted when T closes."""
    s = select_series(memory, eq={"namespace": namespace}, ne={"container": "", "image": ""})
    s = with_empty_labels(s, MEMORY_SERIES)
    last = F.max(F.struct("ts_ms", "value")).alias("last")
    values = _timed(s, delay).groupBy(*MEMORY_SERIES, _ranges(LOOKBACK_MS)).agg(last)
    return values.select(*MEMORY_SERIES, F.unix_millis("range.end").alias("T"), "last")


def pod_memory_of_batch(values: DataFrame) -> DataFrame:
    live = values.filter(~F.isnan(F.col("last.value")))
    return live.groupBy("pod", F.col("T").alias("ts_ms")).agg(
        (F.sum("last.value") / F.lit(float(BYTES_PER_MIB))).alias("memory_mib")
    )


def live_target_status(up: DataFrame) -> DataFrame:
    """Newest sample of every target; an older sample arriving later does not replace it."""
    newest = F.max(F.struct("ts_ms", "value")).alias("n")
    return up.groupBy("job", "instance").agg(newest).select(
        "job", "instance", F.col("n.ts_ms").alias("ts_ms"), F.col("n.value").alias("up")
    )


def run_live_cpu_utilisation(
    spark: SparkSession, source_dir: str, work_dir: str, files: str = "*.parquet",
    delay: str = DELAY, files_per_batch: int | None = 1,
) -> DataFrame:
    stream = live_idle_rates(read_stream(spark, CPU_SCHEMA, source_dir, files, files_per_batch), delay)
    out = f"{work_dir}/out"
    run_until_caught_up(stream, batch_folder_writer(out, utilisation_of_batch), f"{work_dir}/checkpoint", "append")
    return read_batches(spark, out, "instance string, ts_ms bigint, cpu_utilisation double").drop("batch_id")


def run_live_counter_rates(
    spark: SparkSession, source_dir: str, work_dir: str, files: str = "*.parquet",
    delay: str = DELAY, files_per_batch: int | None = 1,
) -> DataFrame:
    """Run (or resume) the live rate of every CPU counter series; return every emitted rate."""
    stream = live_counter_rates(read_stream(spark, CPU_SCHEMA, source_dir, files, files_per_batch), CPU_SERIES, delay)
    out = f"{work_dir}/out"
    run_until_caught_up(stream, batch_folder_writer(out), f"{work_dir}/checkpoint", "append")
    schema = "instance string, job string, cpu string, mode string, ts_ms bigint, rate double"
    return read_batches(spark, out, schema).drop("batch_id")


def run_live_pod_memory(
    spark: SparkSession, source_dir: str, work_dir: str, files: str = "*.parquet",
    delay: str = DELAY, files_per_batch: int | None = 1,
) -> DataFrame:
    stream = live_memory_values(read_stream(spark, MEMORY_SCHEMA, source_dir, files, files_per_batch), delay=delay)
    out = f"{work_dir}/out"
    run_until_caught_up(stream, batch_folder_writer(out, pod_memory_of_batch), f"{work_dir}/checkpoint", "append")
    return read_batches(spark, out, "pod string, ts_ms bigint, memory_mib double").drop("batch_id")


def run_live_target_status(
    spark: SparkSession, source_dir: str, work_dir: str, files: str = "*.parquet", files_per_batch: int | None = 1
) -> DataFrame:
    stream = live_target_status(read_stream(spark, UP_SCHEMA, source_dir, files, files_per_batch))
    out, schema, keys = f"{work_dir}/out", "job string, instance string, ts_ms bigint, up double", ["job", "instance"]
    run_until_caught_up(stream, changed_rows_writer(out, schema, keys), f"{work_dir}/checkpoint", "update")
    return current_rows(spark, out, schema, keys)


# ---------------------------------------------------------------- table runners


def table_live_cpu_utilisation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the CPU sample table through live CPU use; return every emitted row."""
    return run_live_cpu_utilisation(spark, table_pattern(base_dir, "node_cpu_samples"), new_run_dir(spark, "live-cpu"), **WHOLE_TABLE)


def table_live_pod_memory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the memory sample table through live pod memory; return every emitted row."""
    return run_live_pod_memory(spark, table_pattern(base_dir, "container_memory_samples"), new_run_dir(spark, "live-memory"), **WHOLE_TABLE)


def table_live_target_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the scrape status table through live target status; return the final status."""
    return run_live_target_status(spark, table_pattern(base_dir, "target_up_samples"), new_run_dir(spark, "live-up"), **WHOLE_TABLE)
