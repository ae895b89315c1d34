"""Live key-value reports over the operation log read as a stream.

Every operation ever applied is remembered in bitmaps of its ``seq``, written beside the
reports. A copy is therefore dropped and a late operation counted however long after the others
it is stored; nothing expires. Each micro-batch joins only its own ranges of ``seq`` and the
keys it touches, writes the changed rows, and is idempotent when it is retried.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.functions.time import hour_start, minute_start
from cinemetric.operators import keyed_state as kv
from cinemetric.operators.seq_sets import SET_SCHEMA, seq_set, union_sets, unseen
from cinemetric.plans.kv_jobs import KEY_STATE_SCHEMA, merge_key_states
from cinemetric.session import new_run_dir, save_table
from cinemetric.sources.tables import table_pattern
from cinemetric.streaming.runner import (
    BATCH_ID,
    FOLD_EVERY,
    WHOLE_TABLE,
    changed_rows_writer,
    current_rows,
    latest_per_key,
    read_stream,
    rows_since_fold,
    run_until_caught_up,
)

LOG_SCHEMA = "seq bigint, ts timestamp, received_at timestamp, replica string, op string, key string, value string"
COUNTER_SCHEMA = "key string, incr_count bigint"
RATE_SCHEMA = "minute timestamp, op string, op_count bigint"


def read_log_stream(
    spark: SparkSession, source_dir: str, files: str = "*.parquet", files_per_batch: int | None = 1
) -> DataFrame:
    """Log files in ``source_dir`` whose names match ``files``, as a stream, oldest first."""
    return read_stream(spark, LOG_SCHEMA, source_dir, files, files_per_batch)


def new_operations(batch: DataFrame, batch_id: int, out_dir: str, fold_every: int = FOLD_EVERY) -> DataFrame:
    """The operations of a micro-batch that no earlier one applied, with argument defaults; remembers them below ``out_dir``."""
    spark = batch.sparkSession
    seen = latest_per_key(rows_since_fold(spark, f"{out_dir}/seen", SET_SCHEMA, batch_id, fold_every), ["bucket"])
    new = save_table(unseen(kv.operations(batch), seen), f"{out_dir}/operations/{BATCH_ID}={batch_id}")
    arrived = seq_set(new)
    grown = union_sets(seen.join(arrived.select("bucket"), "bucket", "left_semi").unionByName(arrived))
    changed_rows_writer(f"{out_dir}/seen", SET_SCHEMA, ["bucket"], fold_every)(grown, batch_id)
    return new


def upserting_writer(
    out_dir: str,
    schema: str,
    keys: list[str],
    summarise: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    fold_every: int = FOLD_EVERY,
):
    """A ``foreachBatch`` function that folds each micro-batch's new operations into a table with ``keys``.

    ``summarise`` turns operations into rows of the table and ``merge`` adds up rows that share a key.
    """
    put = changed_rows_writer(f"{out_dir}/rows", schema, keys, fold_every)

    def write(batch: DataFrame, batch_id: int) -> None:
        change = summarise(new_operations(batch, batch_id, out_dir, fold_every))
        earlier = rows_since_fold(batch.sparkSession, f"{out_dir}/rows", schema, batch_id, fold_every)
        touched = latest_per_key(earlier.join(change.select(*keys), keys, "left_semi"), keys)
        put(merge(touched.unionByName(change)), batch_id)

    return write


def request_counts(ops: DataFrame) -> DataFrame:
    """Operations per minute of ts and kind."""
    minute = minute_start(F.col("ts")).alias("minute")
    return ops.groupBy(minute, "op").agg(F.count(F.lit(1)).alias("op_count"))


def live_latest(log: DataFrame) -> DataFrame:
    """Value and seq of each key's highest-seq SET; an older SET arriving later loses, and copies change nothing."""
    return kv.latest_values(kv.with_defaults(log))


def _run_upserts(spark, source_dir, work_dir, files, files_per_batch, schema, keys, summarise, merge) -> DataFrame:
    stream = read_log_stream(spark, source_dir, files, files_per_batch)
    run_until_caught_up(stream, upserting_writer(f"{work_dir}/out", schema, keys, summarise, merge), f"{work_dir}/checkpoint", "append")
    return current_rows(spark, f"{work_dir}/out/rows", schema, keys)


def run_live_counter(
    spark: SparkSession, source_dir: str, work_dir: str, files: str = "*.parquet", files_per_batch: int | None = 1
) -> DataFrame:
    """Run (or resume) the live count of INCRs per key to the end of ``source``; return the final totals."""
    merge = lambda rows: rows.groupBy("key").agg(F.sum("incr_count").alias("incr_count"))
    return _run_upserts(spark, source_dir, work_dir, files, files_per_batch, COUNTER_SCHEMA, ["key"], kv.counter_totals, merge)


def run_live_latest(
    spark: SparkSession, source_dir: str, work_dir: str, files: str = "*.parquet", files_per_batch: int | None = 1
) -> DataFrame:
    """Run (or resume) the live last value per key; return the final values."""
    stream, schema = live_latest(read_log_stream(spark, source_dir, files, files_per_batch)), "key string, value string, seq bigint"
    run_until_caught_up(stream, changed_rows_writer(f"{work_dir}/out", schema, ["key"]), f"{work_dir}/checkpoint", "update")
    return current_rows(spark, f"{work_dir}/out", schema, ["key"])


def run_live_state(
    spark: SparkSession, source_dir: str, work_dir: str, files: str = "*.parquet", files_per_batch: int | None = 1
) -> DataFrame:
    """Run (or resume) the live INCR count and highest-seq SET per key; return the final state."""
    merge = lambda rows: merge_key_states([rows])
    return _run_upserts(spark, source_dir, work_dir, files, files_per_batch, KEY_STATE_SCHEMA, ["key"], kv.key_state, merge)


def run_live_request_rate(
    spark: SparkSession, source_dir: str, work_dir: str, files: str = "*.parquet", files_per_batch: int | None = 1
) -> DataFrame:
    """Run (or resume) the live operations per minute and kind; a minute stays open for good."""
    merge = lambda rows: rows.groupBy("minute", "op").agg(F.sum("op_count").alias("op_count"))
    return _run_upserts(spark, source_dir, work_dir, files, files_per_batch, RATE_SCHEMA, ["minute", "op"], request_counts, merge)


HOURS_SCHEMA = "hour timestamp, get_count bigint, hit_count bigint"
OPEN_SCHEMA = "key string, op string, hour timestamp, seq bigint"


def hit_ratio_writer(out_dir: str, fold_every: int = FOLD_EVERY):
    """A ``foreachBatch`` function that counts GETs, and those that found a value, per UTC hour.

    A GET finds a value when its key has a write with a lower seq. ``open`` keeps each
    key's first write and the GETs without one: a write that arrives late turns those after
    it into hits. ``hours`` receives the hours whose counts changed.
    """
    put_hours = changed_rows_writer(f"{out_dir}/hours", HOURS_SCHEMA, ["hour"], fold_every)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, is_get = batch.sparkSession, F.col("op") == kv.GET
        new = new_operations(batch, batch_id, out_dir, fold_every).select("key", "op", hour_start(F.col("ts")).alias("hour"), "seq")
        earlier = rows_since_fold(spark, f"{out_dir}/open", OPEN_SCHEMA, batch_id, fold_every).drop(BATCH_ID)
        whole = batch_id % fold_every == 0
        if not whole:  # only keys of this micro-batch can change
            earlier = earlier.join(new.select("key").distinct(), "key", "left_semi")
        rows = new.withColumn("new", F.lit(True)).unionByName(earlier.withColumn("new", F.lit(False)))
        first = rows.filter(~is_get).groupBy("key").agg(
            F.min("seq").alias("first"), F.min(F.when(~F.col("new"), F.col("seq"))).alias("known")
        )
        hit = F.coalesce(F.col("first") < F.col("seq"), F.lit(False))
        counted = ~F.col("new") & F.coalesce(F.col("known") < F.col("seq"), F.lit(False))
        gets = rows.filter(is_get).join(first, "key", "left").filter(~counted).withColumn("hit", hit)
        gets = save_table(gets, f"{out_dir}/gets/{BATCH_ID}={batch_id}")

        misses = gets.filter(~F.col("hit") & (F.col("new") | F.lit(whole)))
        writes = first.filter(F.lit(whole) | F.col("known").isNull() | (F.col("first") < F.col("known")))
        writes = writes.select("key", F.lit(kv.SET).alias("op"), F.lit(None).cast("timestamp").alias("hour"), F.col("first").alias("seq"))
        misses.select("key", "op", "hour", "seq").unionByName(writes).write.mode("overwrite").parquet(f"{out_dir}/open/{BATCH_ID}={batch_id}")

        change = gets.groupBy("hour").agg(F.count_if("new").alias("more_gets"), F.count_if("hit").alias("more_hits"))
        change = change.filter((F.col("more_gets") > 0) | (F.col("more_hits") > 0))
        hours = latest_per_key(rows_since_fold(spark, f"{out_dir}/hours", HOURS_SCHEMA, batch_id, fold_every), ["hour"])
        put_hours(
            change.join(hours, "hour", "left").select(
                "hour",
                (F.coalesce("get_count", F.lit(0)) + F.col("more_gets")).alias("get_count"),
                (F.coalesce("hit_count", F.lit(0)) + F.col("more_hits")).alias("hit_count"),
            ),
            batch_id,
        )

    return write


def run_live_hit_ratio(
    spark: SparkSession, source_dir: str, work_dir: str, files: str = "*.parquet", files_per_batch: int | None = 1, fold_every: int = FOLD_EVERY
) -> DataFrame:
    """Run (or resume) the hourly share of GETs that found a value; return it for every hour with a GET."""
    stream = read_log_stream(spark, source_dir, files, files_per_batch)
    run_until_caught_up(stream, hit_ratio_writer(f"{work_dir}/out", fold_every), f"{work_dir}/checkpoint", "append")
    hours = current_rows(spark, f"{work_dir}/out/hours", HOURS_SCHEMA, ["hour"], fold_every)
    return hours.withColumn("hit_ratio", F.col("hit_count") / F.col("get_count"))


# ---------------------------------------------------------------- table runners

LOG = "kv_ops_log"


def table_live_kv_counter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the log table in ``base_dir`` through the live counter; return the final totals."""
    return run_live_counter(spark, table_pattern(base_dir, LOG), new_run_dir(spark, "live-kv-counter"), **WHOLE_TABLE)


def table_live_kv_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the log table through the live last-value report; return the final values."""
    return run_live_latest(spark, table_pattern(base_dir, LOG), new_run_dir(spark, "live-kv-latest"), **WHOLE_TABLE)


def table_kv_state_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the log table through the key-state job; return the final state per key."""
    return run_live_state(spark, table_pattern(base_dir, LOG), new_run_dir(spark, "kv-state-stream"), **WHOLE_TABLE)


def table_live_kv_request_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the log table through the per-minute request rate; return the final counts."""
    return run_live_request_rate(spark, table_pattern(base_dir, LOG), new_run_dir(spark, "live-kv-rate"), **WHOLE_TABLE)


def table_live_kv_hit_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the log table through the hourly GET hit ratio; return the final hours."""
    return run_live_hit_ratio(spark, table_pattern(base_dir, LOG), new_run_dir(spark, "live-kv-hits"), **WHOLE_TABLE)
