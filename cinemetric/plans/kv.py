"""Reports and jobs over the key-value service's operation log (``kv_ops_log``).

Columns: seq (unique operation order), ts (when the service handled it), received_at
(when the row reached the log), replica, op (INCR, SET, GET), key, value. Redelivered
copies repeat a seq exactly; reports count each seq once and apply the service's
argument defaults (see :mod:`cinemetric.operators.keyed_state`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetric.functions.time import hour_start, minute_start
from cinemetric.operators import keyed_state as kv
from cinemetric.operators.ranking import top
from cinemetric.operators.scan import neighbours, running_count, seq_blocks
from cinemetric.session import new_run_dir, save_table
from cinemetric.sources.tables import read_table

LOG = "kv_ops_log"
LATE_SECONDS = 60


def kv_dedup_log(log: DataFrame) -> DataFrame:
    """One row per distinct seq, values unchanged."""
    return kv.dedup_log(log)


def kv_with_defaults(log: DataFrame) -> DataFrame:
    """Every row with the service's argument defaults applied."""
    return kv.with_defaults(log)


def kv_counter_totals(log: DataFrame) -> DataFrame:
    return kv.counter_totals(kv.operations(log, kinds=(kv.INCR,)))


def kv_running_count(log: DataFrame, rows_per_block: int = kv.DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """The running count each INCR returned, 1, 2, ... per key in seq order.

    Counted per (key, block of seq) with earlier blocks' totals carried in, so the
    visit counter, however hot, is numbered by many tasks.
    """
    incrs = kv.operations(log, kinds=(kv.INCR,)).select("seq", "key")
    counted = running_count(incrs, ["key"], "seq", "running_count", seq_blocks(log, "seq", rows_per_block))
    return counted.select("seq", "key", "running_count")


def kv_latest_values(log: DataFrame) -> DataFrame:
    return kv.latest_values(kv.operations(log, kinds=(kv.SET,)))


def kv_lookup(log: DataFrame) -> DataFrame:
    """Each GET answered with its key's final SET value (null when never set)."""
    ops = kv.operations(log, kinds=(kv.GET, kv.SET))
    return kv.lookup(ops, kv.latest_values(ops))


def replayed(
    log: DataFrame, rows_per_block: int = kv.DEFAULT_ROWS_PER_BLOCK, key: str | None = None
) -> DataFrame:
    """The replay of the log (or of one key), with blocks sized by a plain scan of the log."""
    raw = kv.for_key(log, key) if key is not None else log
    ops = kv.operations(raw).select("seq", "ts", "key", "op", "value")
    return kv.replay(ops, None, rows_per_block, sized_by=raw)


def kv_service_replay(log: DataFrame, rows_per_block: int = kv.DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """The answer each operation got: seq, op, key after defaults, answer."""
    return replayed(log, rows_per_block).select("seq", "op", "key", "answer")


def kv_store_state(log: DataFrame, rows_per_block: int = kv.DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """The map at the end of the log: key, value, last_seq."""
    return kv.final_state(replayed(log, rows_per_block))


def kv_incr_errors(log: DataFrame) -> DataFrame:
    """INCRs that failed because the key held text that is not a 64-bit integer."""
    return (
        replayed(log)
        .filter((F.col("op") == kv.INCR) & F.col("answer").isNull())
        .select("seq", "key", F.col("held").alias("stored_value"))
    )


def kv_get_hit_ratio(log: DataFrame) -> DataFrame:
    """Per UTC hour: GETs, GETs that found a value, and their ratio."""
    gets = replayed(log).filter(F.col("op") == kv.GET)
    return (
        gets.groupBy(hour_start(F.col("ts")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("get_count"),
            F.count_if(F.col("answer").isNotNull()).alias("hit_count"),
        )
        .withColumn("hit_ratio", F.col("hit_count") / F.col("get_count"))
        .orderBy("hour")
    )


def kv_visit_count_series(log: DataFrame, counter: str = kv.VISIT_COUNTER) -> DataFrame:
    """Per UTC minute with an operation on the counter: its INCRs and its value at the minute's end.

    Only the counter's own rows are read (the key test reaches the scan) and replayed;
    the blocked replay keeps even this one hot key spread over many tasks.
    """
    rows = replayed(log, key=counter)
    return (
        rows.groupBy(minute_start(F.col("ts")).alias("minute"))
        .agg(
            F.count_if(F.col("op") == kv.INCR).alias("incr_count"),
            F.max_by(F.col("held"), F.col("seq")).alias("value_at_end"),
        )
        .orderBy("minute")
    )


def kv_key_history(log: DataFrame, rows_per_block: int = kv.DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Every value each key held: value, from_seq (the operation that stored it) and
    until_seq (the next operation that changed it, null while it is still held).

    Only SETs and successful INCRs change a key; the next one per key comes from the
    blocked neighbour scan, so a hot counter's long history is split over many tasks.
    """
    stores = replayed(log, rows_per_block).filter(F.col("stored")).select("key", "seq", F.col("held").alias("value"))
    nxt = neighbours(stores, ["key"], "seq", [], seq_blocks(log, "seq", rows_per_block), prev=False, nxt=True)
    return nxt.select("key", "value", F.col("seq").alias("from_seq"), F.col("next_seq").alias("until_seq"))


def kv_top_keys(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keys with most operations, ties by key in binary order."""
    counts = kv.operations(log).groupBy("key").agg(F.count(F.lit(1)).alias("op_count"))
    return top(counts, [F.col("op_count").desc(), F.col("key").asc()], k, "rank").select(
        "rank", "key", "op_count"
    )


def kv_request_rate(log: DataFrame) -> DataFrame:
    """Operations per UTC minute of ts and kind."""
    return (
        kv.dedup_log(log)
        .groupBy(minute_start(F.col("ts")).alias("minute"), "op")
        .agg(F.count(F.lit(1)).alias("op_count"))
        .orderBy("minute", "op")
    )


def kv_replica_load(log: DataFrame) -> DataFrame:
    """Operations per replica by kind, and the replica's share of all operations."""
    per = kv.dedup_log(log).groupBy("replica").agg(
        F.count_if(F.col("op") == kv.INCR).alias("incr_count"),
        F.count_if(F.col("op") == kv.SET).alias("set_count"),
        F.count_if(F.col("op") == kv.GET).alias("get_count"),
        F.count(F.lit(1)).alias("total_count"),
    )
    everyone = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)  # one row per replica
    return per.withColumn("share", F.col("total_count") / F.sum("total_count").over(everyone)).orderBy("replica")


def kv_arrival_lag_report(log: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per UTC hour of ts: operations, those more than ``late_seconds`` late, and the largest lag."""
    lag_us = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("ts"))
    return (
        kv.dedup_log(log)
        .groupBy(hour_start(F.col("ts")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("op_count"),
            F.count_if(lag_us > F.lit(late_seconds * 1_000_000)).alias("late_count"),
            (F.max(lag_us) / F.lit(1e6)).alias("max_lag_seconds"),
        )
        .orderBy("hour")
    )


def kv_slow_replicas(log: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per replica and UTC hour of ts: operations, those whose row reached the log more
    than ``late_seconds`` after the service handled it, and that late share."""
    lag_us = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("ts"))
    return (
        kv.dedup_log(log)
        .groupBy("replica", hour_start(F.col("ts")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("op_count"),
            F.count_if(lag_us > F.lit(late_seconds * 1_000_000)).alias("late_count"),
        )
        .withColumn("late_share", F.col("late_count") / F.col("op_count"))
        .orderBy("replica", "hour")
    )


def kv_distinct_keys_approx(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct keys per UTC hour and kind (HyperLogLog++, relative error ``rsd``)."""
    return (
        kv.operations(log)
        .groupBy(hour_start(F.col("ts")).alias("hour"), "op")
        .agg(F.approx_count_distinct("key", rsd).alias("approx_keys"))
        .orderBy("hour", "op")
    )


# ---------------------------------------------------------------- table runners


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, LOG)


def kv_store_growth(log: DataFrame, limit_bytes: int = 512 << 20, rows_per_block: int = kv.DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Per UTC minute with an operation: keys stored for the first time, and the keys and bytes then held.

    ``bytes`` are those of all keys and their texts, ``memory_share`` is their part of
    ``limit_bytes``. Each stored text is compared with the one it replaces, so a minute only
    adds up differences, and the store's size is a running total over the minutes.
    """
    ops = kv.operations(log).select("seq", "key", "op", "value", minute_start(F.col("ts")).alias("minute"))
    replayed = save_table(kv.replay(ops, sized_by=log).select("seq", "key", "minute", "held", "stored"), f"{new_run_dir(log.sparkSession, 'kv-growth')}/replayed")
    stored = neighbours(replayed.filter("stored"), ["key"], "seq", ["held"], seq_blocks(log, "seq", rows_per_block))
    is_new = F.col("prev_held").isNull()
    grown = F.octet_length("held") - F.coalesce(F.octet_length("prev_held"), F.lit(0)) + F.when(is_new, F.octet_length("key")).otherwise(0)
    changes = stored.groupBy("minute").agg(F.count_if(is_new).alias("new_keys"), F.sum(grown).alias("grown"))
    minutes = replayed.select("minute").distinct().join(changes, "minute", "left").fillna(0)
    upto = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row a minute
    held = F.sum("grown").over(upto)
    return minutes.select("minute", "new_keys", F.sum("new_keys").over(upto).alias("keys"), held.alias("bytes"), (held / F.lit(limit_bytes)).alias("memory_share"))


def run_kv_store_growth_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return kv_store_growth(read_table(spark, base_dir, LOG))


def run_kv_dedup_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return kv_dedup_log(_log(spark, base_dir))


def run_kv_with_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    return kv_with_defaults(_log(spark, base_dir))


def run_kv_counter_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return kv_counter_totals(_log(spark, base_dir))


def run_kv_running_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return kv_running_count(_log(spark, base_dir))


def run_kv_latest_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return kv_latest_values(_log(spark, base_dir))


def run_kv_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return kv_lookup(_log(spark, base_dir))


def run_kv_incr_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find the failed INCRs and write them for review."""
    return save_table(kv_incr_errors(_log(spark, base_dir)), f"{new_run_dir(spark, 'kv-incr-errors')}/errors")


def run_kv_get_hit_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    return kv_get_hit_ratio(_log(spark, base_dir))


def run_kv_visit_count_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return kv_visit_count_series(_log(spark, base_dir))


def run_kv_key_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return kv_key_history(_log(spark, base_dir))


def run_kv_top_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return kv_top_keys(_log(spark, base_dir))


def run_kv_request_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return kv_request_rate(_log(spark, base_dir))


def run_kv_replica_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return kv_replica_load(_log(spark, base_dir))


def run_kv_arrival_lag_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return kv_arrival_lag_report(_log(spark, base_dir))


def run_kv_slow_replicas(spark: SparkSession, base_dir: str) -> DataFrame:
    return kv_slow_replicas(_log(spark, base_dir))


def run_kv_distinct_keys_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return kv_distinct_keys_approx(_log(spark, base_dir))
