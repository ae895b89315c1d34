"""Live answers of the key-value service, corrected when earlier operations arrive late.

Two tables are kept. ``state`` has what each key holds now, which answers operations that
arrive in order. ``answers`` has every operation's answer and the text its key held ``before`` it.
When an operation arrives that others overtook, the answers after it are worked out again: the
first of them knows what the key held at that place, so nothing older is read. Only rows that
changed are written, and each operation's last row is its current answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.operators import keyed_state as kv
from cinemetric.operators.scan import neighbours, seq_blocks
from cinemetric.session import new_run_dir, save_table
from cinemetric.sources.tables import table_pattern
from cinemetric.streaming.kv_stream import LOG, new_operations, read_log_stream
from cinemetric.streaming.runner import (
    BATCH_ID,
    FOLD_EVERY,
    WHOLE_TABLE,
    changed_rows_writer,
    latest_per_key,
    read_batches,
    rows_since_fold,
    run_until_caught_up,
)

ANSWER_SCHEMA = "seq bigint, op string, key string, value string, answer string, before string"
STATE_SCHEMA = "key string, value string, last_seq bigint"


def overtaken(spark: SparkSession, out_dir: str, batch_id: int, late: DataFrame) -> DataFrame:
    """Current answers of the operations that follow the ``late(key, first)`` ones on their keys.

    The lowest ``first`` is a filter on ``seq`` that reaches the scan, so files of earlier operations are skipped.
    """
    lowest = late.agg(F.min("first")).first()[0]
    if lowest is None:
        return spark.createDataFrame([], ANSWER_SCHEMA)
    written = spark.read.schema(f"{ANSWER_SCHEMA}, {BATCH_ID} bigint").parquet(f"{out_dir}/answers")
    later = written.where((F.col("seq") > lowest) & (F.col(BATCH_ID) < batch_id)).join(late, "key").where("seq > first").drop("first")
    return latest_per_key(later, ["seq"])


def replay_writer(out_dir: str, fold_every: int = FOLD_EVERY):
    """A ``foreachBatch`` function that answers each micro-batch's operations and corrects those after late ones."""
    put_state = changed_rows_writer(f"{out_dir}/state", STATE_SCHEMA, ["key"], fold_every)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, f"{BATCH_ID}={batch_id}"
        new = new_operations(batch, batch_id, out_dir, fold_every).select("seq", "op", "key", "value")
        first = new.groupBy("key").agg(F.min("seq").alias("first"))
        held = rows_since_fold(spark, f"{out_dir}/state", STATE_SCHEMA, batch_id, fold_every).join(first, "key", "left_semi")
        keys = save_table(first.join(latest_per_key(held, ["key"]), "key", "left"), f"{out_dir}/keys/{folder}")
        later = save_table(overtaken(spark, out_dir, batch_id, keys.where("first < last_seq").select("key", "first")), f"{out_dir}/overtaken/{folder}")

        # What a key held before its first operation here enters the replay as a SET.
        at_late = later.groupBy("key").agg(F.min_by(F.struct("before"), "seq").alias("then"))
        start = F.when(F.col("then").isNotNull(), F.col("then.before")).otherwise(F.col("value"))
        seeds = keys.join(at_late, "key", "left").select(F.lit(kv.SEED_SEQ).alias("seq"), F.lit(kv.SET).alias("op"), "key", start.alias("value"))
        known = later.withColumn("was", F.struct("answer", "before")).drop("answer", "before")
        rows = known.unionByName(new.unionByName(seeds.where("value is not null")), allowMissingColumns=True)
        rows = save_table(rows, f"{out_dir}/rows/{folder}")
        replayed = save_table(kv.replay(rows, sized_by=rows.where(F.col("seq") != kv.SEED_SEQ)), f"{out_dir}/replayed/{folder}")
        block = seq_blocks(replayed.where(F.col("seq") != kv.SEED_SEQ), "seq", kv.DEFAULT_ROWS_PER_BLOCK)
        answers = neighbours(replayed, ["key"], "seq", ["held"], block).where(F.col("seq") != kv.SEED_SEQ)
        answers = answers.withColumn("now", F.struct("answer", F.col("prev_held").alias("before")))
        changed = answers.where(~F.col("now").eqNullSafe(F.col("was"))).select("seq", "op", "key", "value", "now.*")
        changed.write.mode("overwrite").parquet(f"{out_dir}/answers/{folder}")
        last = F.max_by(F.struct(F.col("held").alias("value"), F.col("seq").alias("last_seq")), "seq").alias("last")
        put_state(replayed.where(F.col("seq") != kv.SEED_SEQ).groupBy("key").agg(last).select("key", "last.*"), batch_id)

    return write


def run_live_replay(
    spark: SparkSession, source_dir: str, work_dir: str, files: str = "*.parquet", files_per_batch: int | None = 1, fold_every: int = FOLD_EVERY
) -> DataFrame:
    """Run (or resume) the live answers to the end of the log; return every operation's current answer."""
    stream = read_log_stream(spark, source_dir, files, files_per_batch)
    run_until_caught_up(stream, replay_writer(f"{work_dir}/out", fold_every), f"{work_dir}/checkpoint", "append")
    written = read_batches(spark, f"{work_dir}/out/answers", ANSWER_SCHEMA)
    return latest_per_key(written, ["seq"]).select("seq", "op", "key", "answer")


def table_live_kv_replay_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the log table through the live replay; return every operation's answer."""
    return run_live_replay(spark, table_pattern(base_dir, LOG), new_run_dir(spark, "live-kv-replay"), **WHOLE_TABLE)
