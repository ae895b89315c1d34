"""Key-value jobs that write tables and keep durable progress.

* :func:`kv_service_replay_job` writes every operation's answer and the final map.
* :func:`kv_store_state_job` folds the log into the map chunk by chunk of seq,
  writing each chunk's changed keys and compacting periodically; a restarted run
  continues after the last committed chunk from the written map, never reapplying
  an operation, and takes in whatever the log gained since.
* :func:`kv_state_incremental_merge` folds hourly arrival batches (by received_at)
  into a key-state table, one upsert (a delta) per batch, compacted periodically,
  with the same commit discipline.

A chunk or batch is committed by writing a marker after its table is complete, so a
run stopped at any point resumes from a consistent state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.functions.time import hour_start
from cinemetric.operators import keyed_state as kv
from cinemetric.operators.seq_sets import SET_SCHEMA, added, seq_set, union_sets
from cinemetric.plans.commits import commit as commit_step
from cinemetric.plans.commits import committed
from cinemetric.session import new_run_dir, save_table
from cinemetric.sources.bucketed import read_bucketed, save_bucketed
from cinemetric.sources.tables import read_table

LOG = "kv_ops_log"
DEFAULT_CHUNK_ROWS = 1 << 24
STATE_SCHEMA = "key string, value string, last_seq bigint"
# ``base`` is the step whose compacted state was written together with the step, if any, in ``buckets`` of the key.
MARKER_SCHEMA = "step bigint, base bigint, hi bigint, hour bigint, buckets int"
KEY_STATE_SCHEMA = "key string, incr_count bigint, latest_value string, latest_seq bigint"


def kv_service_replay_job(spark: SparkSession, log: DataFrame, out_dir: str) -> DataFrame:
    """Write ``answers`` (seq, op, key, answer) and ``state`` (key, value, last_seq); return answers."""
    ops = kv.operations(log).select("seq", "key", "op", "value")
    answers = save_table(kv.replay(ops, sized_by=log).select("seq", "op", "key", "answer"), f"{out_dir}/answers")
    # A SET, and an INCR that succeeds, answers with the text it stored.
    stored = F.col("op").isin(kv.SET, kv.INCR) & F.col("answer").isNotNull()
    held = answers.select("seq", "key", F.col("answer").alias("held"), stored.alias("stored"))
    kv.final_state(held).write.mode("overwrite").parquet(f"{out_dir}/state")
    return answers


def merge_store_states(states: dict[int, DataFrame]) -> DataFrame:
    """Fold the maps written by several steps: each key keeps its row of the latest step."""
    union = None
    for step, state in states.items():
        rows = state.select("key", "value", "last_seq", F.lit(step).alias("step"))
        union = rows if union is None else union.unionByName(rows)
    return (
        union.groupBy("key")
        .agg(F.max_by(F.struct("value", "last_seq"), F.col("step")).alias("_s"))
        .select("key", F.col("_s.value").alias("value"), F.col("_s.last_seq").alias("last_seq"))
    )


def store_state_at(spark: SparkSession, state_dir: str, step: int, bases: dict[int, int | None], keys: DataFrame | None = None) -> DataFrame:
    """The map after ``step``: the last base at or before it and the deltas after that base.

    ``bases`` gives each base's number of buckets. With ``keys``, only their rows: each part is
    restricted before the parts are merged, so a bucketed base is joined where it lies.
    """
    base = max((b for b in bases if b <= step), default=0)
    parts = {i: spark.read.parquet(f"{state_dir}/delta/{i:08d}") for i in range(base + 1, step + 1)}
    if base:
        path = f"{state_dir}/base/{base:08d}"
        parts[base] = read_bucketed(spark, path, STATE_SCHEMA, "key", bases[base]) if bases[base] else spark.read.parquet(path)
    if not parts:
        return spark.createDataFrame([], STATE_SCHEMA)
    if keys is not None:
        parts = {i: part.join(keys, "key", "left_semi") for i, part in parts.items()}
    return parts[base] if list(parts) == [base] else merge_store_states(parts)


def _applied(spark: SparkSession, state_dir: str, step: int) -> DataFrame:
    """The set of all seqs that the steps up to ``step`` applied."""
    written = [f"{state_dir}/applied/{i:08d}" for i in range(1, step + 1)]
    return union_sets(spark.read.schema(SET_SCHEMA).parquet(*written) if written else spark.createDataFrame([], SET_SCHEMA))


def kv_store_state_job(
    spark: SparkSession,
    log: DataFrame,
    state_dir: str,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    max_chunks: int | None = None,
    compact_every: int = 16,
) -> DataFrame:
    """Fold the log into the key-value map in seq chunks, resuming after the last commit.

    Each chunk is replayed from the map's values for the keys it touches (a semi-join,
    so the rest of the map is not rewritten) and writes only the keys it changed, as a
    delta. The map is the last compacted base merged with the deltas after it; every
    ``compact_every`` steps, and after the last chunk, the deltas are folded into a new base.
    A base is stored in as many buckets of the key as the session has shuffle partitions, so
    the chunks after it send their keys to it and never shuffle the map.

    The log may grow between runs. Rows above the highest seq applied are new chunks.
    Rows below it arrived late and can change what later operations on their key did, so
    those keys alone are replayed from their first operation. The seqs applied so far are
    kept beside the map as bitmaps, which tell late rows from old ones without a join of the
    whole log. ``max_chunks`` stops after that many chunks in this run.
    """
    ops = kv.operations(log).select("seq", "key", "op", "value")
    seq = F.col("seq")
    commits = committed(spark, state_dir, MARKER_SCHEMA)
    step = max((c["step"] for c in commits), default=0)
    applied_to = max((c["hi"] for c in commits), default=None)
    bases = {c["base"]: c["buckets"] for c in commits if c["base"]}
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def commit(replayed: DataFrame, hi: int, compact: bool) -> None:
        kv.final_state(replayed).write.mode("overwrite").parquet(f"{state_dir}/delta/{step:08d}")
        if compact:
            save_bucketed(store_state_at(spark, state_dir, step, bases), f"{state_dir}/base/{step:08d}", "key", buckets)
            bases[step] = buckets
        commit_step(spark, state_dir, {"step": step, "base": step if compact else None, "hi": hi, "buckets": buckets if compact else None})

    fresh = log
    if step:
        fresh = log.filter(seq > applied_to)
        late = added(log.filter(seq <= applied_to), _applied(spark, state_dir, step)).select("seq", "key")
        late = save_table(late, f"{state_dir}/late/{step + 1:08d}")
        if not late.isEmpty():
            step += 1
            seq_set(late).write.mode("overwrite").parquet(f"{state_dir}/applied/{step:08d}")
            keys = kv.with_defaults(late.withColumns({"op": F.lit(kv.GET), "value": F.lit(None)})).select("key").distinct()
            history = ops.filter(seq <= applied_to).join(keys, "key", "left_semi")
            commit(kv.replay(history, sized_by=log), applied_to, step % compact_every == 0)

    span = fresh.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.count("seq").alias("n")).first()
    chunks = -(-span.n // chunk_rows)
    for chunk in range(chunks if max_chunks is None else min(chunks, max_chunks)):
        width = (span.hi - span.lo) // chunks + 1
        lo = span.lo + chunk * width
        hi = min(lo + width - 1, span.hi)
        rows = ops.filter(seq.between(lo, hi))
        seeds = None
        if step:
            seeds = store_state_at(spark, state_dir, step, bases, rows.select("key").distinct())
        step += 1
        arrived = log.filter(seq.between(lo, hi))
        seq_set(arrived).write.mode("overwrite").parquet(f"{state_dir}/applied/{step:08d}")
        commit(kv.replay(rows, seeds, sized_by=arrived), hi, step % compact_every == 0 or chunk == chunks - 1)
    return store_state_at(spark, state_dir, step, bases)


def merge_key_states(states: list[DataFrame]) -> DataFrame:
    """Fold key-state tables: INCR counts add, the SET with the highest seq wins.

    One aggregation over their union, combined map-side before the shuffle.
    """
    union = states[0]
    for more in states[1:]:
        union = union.unionByName(more)
    latest = F.max(
        F.when(F.col("latest_seq").isNotNull(), F.struct(F.col("latest_seq"), F.col("latest_value")))
    )
    return (
        union.groupBy("key")
        .agg(F.sum("incr_count").alias("incr_count"), latest.alias("_s"))
        .select("key", "incr_count", F.col("_s.latest_value").alias("latest_value"), F.col("_s.latest_seq").alias("latest_seq"))
    )


def _key_state_at(spark: SparkSession, state_dir: str, step: int, bases: list[int]) -> DataFrame:
    """The state after ``step``: the last base at or before it plus the deltas after that base."""
    base = max((b for b in bases if b <= step), default=0)
    parts = [spark.read.parquet(f"{state_dir}/base/{base:08d}")] if base else []
    parts += [spark.read.parquet(f"{state_dir}/delta/{i:08d}") for i in range(base + 1, step + 1)]
    if not parts:
        return spark.createDataFrame([], KEY_STATE_SCHEMA)
    return parts[0] if len(parts) == 1 and base else merge_key_states(parts)


def kv_state_incremental_merge(
    spark: SparkSession,
    log: DataFrame,
    state_dir: str,
    max_batches: int | None = None,
    compact_every: int = 24,
) -> DataFrame:
    """Fold hourly arrival batches (UTC hours of received_at) into a key-state table.

    Each batch is upserted as a delta: its own per-key INCR count and highest-seq SET,
    written once and committed. The table is the merge of the last compacted base and
    the deltas after it, so a batch costs only its own rows; every ``compact_every``
    batches the deltas are folded into a new base. A late SET with a lower seq than one
    already applied cannot win the merge.

    A run resumes after the last committed hour. Rows of earlier hours that reached the log
    since then, however late, form a batch of their own: the seqs applied so far are kept as
    bitmaps, so such rows are found and no copy counts twice. The list of hours is fetched
    once (one small row per hour). ``max_batches`` limits the new hours of one run.
    """
    received = F.col("received_at")
    commits = committed(spark, state_dir, MARKER_SCHEMA)
    step = max((c["step"] for c in commits), default=0)
    bases = [c["base"] for c in commits if c["base"]]
    newest = max((c["hour"] for c in commits), default=None)

    def upsert(rows: DataFrame, hour: int) -> None:
        nonlocal step
        step += 1
        kv.key_state(kv.operations(rows)).write.mode("overwrite").parquet(f"{state_dir}/delta/{step:08d}")
        seq_set(rows).write.mode("overwrite").parquet(f"{state_dir}/applied/{step:08d}")
        base = step if step % compact_every == 0 else None
        if base:
            _key_state_at(spark, state_dir, step, bases).write.mode("overwrite").parquet(f"{state_dir}/base/{base:08d}")
            bases.append(base)
        commit_step(spark, state_dir, {"step": step, "hour": hour, "base": base})

    arrivals = log.filter(received.isNotNull())
    if newest is not None:
        # Ranges on the raw column reach the Parquet scan, so a batch reads only the row
        # groups of its hour (the log is stored roughly by arrival).
        ends = F.timestamp_seconds(F.lit(newest + 3600))
        late = save_table(added(arrivals.filter(received < ends), _applied(spark, state_dir, step)), f"{state_dir}/late/{step + 1:08d}")
        if not late.isEmpty():
            upsert(late, newest)
        arrivals = arrivals.filter(received >= ends)
    hours = arrivals.select(F.unix_seconds(hour_start(received)).alias("hour")).distinct()
    for hour in sorted(r.hour for r in hours.collect())[:max_batches]:
        start, end = F.timestamp_seconds(F.lit(hour)), F.timestamp_seconds(F.lit(hour + 3600))
        upsert(log.filter((received >= start) & (received < end)), hour)
    return _key_state_at(spark, state_dir, step, bases)


# ---------------------------------------------------------------- table runners


def run_kv_service_replay_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return kv_service_replay_job(spark, read_table(spark, base_dir, LOG), new_run_dir(spark, "kv-replay"))


def run_kv_store_state_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return kv_store_state_job(spark, read_table(spark, base_dir, LOG), new_run_dir(spark, "kv-store-state"))


def run_kv_state_incremental_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    return kv_state_incremental_merge(spark, read_table(spark, base_dir, LOG), new_run_dir(spark, "kv-merge"))
