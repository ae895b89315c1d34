"""The key-value service as operations on its log.

The service keeps one map from key to text and answers three commands: ``INCR k``
(add one to an integer counter, starting from 0), ``SET k v`` and ``GET k``. Its log
holds one row per operation with a unique, totally ordered ``seq``. These operators
compute, for a whole log at once, what the service answered and what it stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions.numbers import canonical_long_text
from cinemetric.operators.scan import BLOCK, seq_blocks

INCR, SET, GET = "INCR", "SET", "GET"
# Argument defaults of the service: the key when none is given, and the SET value.
DEFAULT_KEY = "testkey"
DEFAULT_VALUE = "hello"
# The site visit counter.
VISIT_COUNTER = "visit_count"
LONG_MAX = 9223372036854775807
# Sequence number given to rows that seed a replay with an earlier state.
SEED_SEQ = -9223372036854775808
DEFAULT_ROWS_PER_BLOCK = 1 << 20


def dedup_log(log: DataFrame) -> DataFrame:
    """One row per distinct ``seq``: redelivered copies are exact copies, so any one is kept.

    The aggregate behind ``dropDuplicates`` combines copies map-side before the shuffle.
    """
    return log.dropDuplicates(["seq"])


def with_defaults(log: DataFrame) -> DataFrame:
    """A null key becomes ``testkey``; a null value on a SET becomes ``hello``."""
    return log.withColumn("key", F.coalesce(F.col("key"), F.lit(DEFAULT_KEY))).withColumn(
        "value",
        F.when(F.col("op") == SET, F.coalesce(F.col("value"), F.lit(DEFAULT_VALUE))).otherwise(
            F.col("value")
        ),
    )


def for_key(log: DataFrame, key: str) -> DataFrame:
    """Rows of the raw log that address ``key`` once defaults apply.

    Written on the raw column, so the test reaches the Parquet scan; keys never
    interact, so a one-key replay equals the full replay restricted to that key.
    """
    c = F.col("key")
    return log.filter((c == F.lit(key)) | c.isNull() if key == DEFAULT_KEY else c == F.lit(key))


def operations(log: DataFrame, key: str | None = None, kinds: tuple[str, ...] | None = None) -> DataFrame:
    """The log as the service saw it: copies removed, defaults applied.

    ``key`` and ``kinds`` restrict it to one key or some operation kinds. Both tests run
    before deduplication (copies agree in every column), so they reach the scan.
    """
    if key is not None:
        log = for_key(log, key)
    if kinds is not None:
        log = log.filter(F.col("op").isin(*kinds))
    return with_defaults(dedup_log(log))


def counter_totals(ops: DataFrame) -> DataFrame:
    """INCR operations per key."""
    return ops.filter(F.col("op") == INCR).groupBy("key").agg(F.count(F.lit(1)).alias("incr_count"))


def latest_values(ops: DataFrame) -> DataFrame:
    """Value and seq of each key's highest-seq SET: last write wins, whatever the arrival order."""
    last = F.max(F.struct(F.col("seq"), F.col("value"))).alias("last")
    return (
        ops.filter(F.col("op") == SET)
        .groupBy("key")
        .agg(last)
        .select("key", F.col("last.value").alias("value"), F.col("last.seq").alias("seq"))
    )


def lookup(ops: DataFrame, state: DataFrame) -> DataFrame:
    """Answer every GET with the key's value in ``state`` (null when absent)."""
    gets = ops.filter(F.col("op") == GET).select("seq", "key")
    return gets.join(state.select("key", "value"), "key", "left").select("seq", "key", "value")


def key_state(ops: DataFrame) -> DataFrame:
    """Per key with an INCR or SET: INCR count, and value and seq of the highest-seq SET.

    One partial-then-final aggregation; SETs do not reset the INCR count.
    """
    last_set = F.max(F.when(F.col("op") == SET, F.struct(F.col("seq"), F.col("value"))))
    return (
        ops.filter(F.col("op").isin(INCR, SET))
        .groupBy("key")
        .agg(F.count_if(F.col("op") == INCR).alias("incr_count"), last_set.alias("_s"))
        .select(
            "key",
            "incr_count",
            F.col("_s.value").alias("latest_value"),
            F.col("_s.seq").alias("latest_seq"),
        )
    )


def _stored(base: Column, k: Column) -> tuple[Column, Column]:
    """Value held after ``k`` INCRs on top of ``base``, and the answer of the k-th INCR."""
    b = canonical_long_text(base).cast("decimal(20,0)")
    room = F.lit(LONG_MAX).cast("decimal(20,0)") - b
    k_dec = k.cast("decimal(20,0)")
    held = (
        F.when(base.isNull(), F.when(k > 0, k.cast("string")))
        .when(b.isNotNull(), (b + F.least(k_dec, room)).cast("bigint").cast("string"))
        .otherwise(base)
    )
    incr_answer = (
        F.when(base.isNull(), k.cast("string"))
        .when(b.isNotNull() & (k_dec <= room), (b + k_dec).cast("bigint").cast("string"))
    )
    return held, incr_answer


def replay(
    ops: DataFrame,
    initial: DataFrame | None = None,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Every operation's answer and the value its key holds afterwards.

    ``ops`` has seq, key, op, value (copies removed, defaults applied); other columns
    are carried through. ``initial`` (key, value, last_seq) is the map before the first
    operation; missing keys start unset. ``sized_by`` (any frame with the same seq
    range, such as the raw log) sizes the blocks; a plain scan is cheaper than sizing
    from ``ops``, whose copies are removed by a shuffle.

    Within a key, each SET opens a segment: the stored value is the SET's text plus the
    INCRs since, where an unset key counts from 0, canonical 64-bit text counts on
    until overflow, and other text makes INCRs fail. So a row needs only the text of
    the last SET at or before it and the INCRs since that SET. Both come from windows
    over ``(key, block of seq)`` plus the state carried in from earlier blocks, which a
    per-block summary supplies; a hot key therefore never lands in a single task.

    Adds: answer, held (text stored after the operation, null if unset), stored (true
    when the operation changed the stored text: a SET or a successful INCR).
    """
    payload = [c for c in ops.columns if c not in ("seq", "key", "op", "value")]
    rows = ops
    if initial is not None:
        # The earlier map enters as a SET per key placed before every operation.
        seeds = initial.select(
            F.lit(SEED_SEQ).alias("seq"),
            "key",
            F.lit(SET).alias("op"),
            "value",
            *[F.lit(None).cast(ops.schema[c].dataType).alias(c) for c in payload],
        )
        rows = rows.unionByName(seeds)
    blk = seq_blocks(sized_by if sized_by is not None else ops, "seq", rows_per_block)
    rows = rows.withColumn(BLOCK, blk)
    is_set = F.col("op") == SET
    is_incr = F.col("op") == INCR

    upto = Window.partitionBy("key", BLOCK).orderBy("seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rows = (
        rows.withColumn("_l_sets", F.sum(is_set.cast("long")).over(upto))
        .withColumn("_l_incr", F.sum(is_incr.cast("long")).over(upto))
        .withColumn("_l_setval", F.last(F.when(is_set, F.col("value")), ignorenulls=True).over(upto))
    )
    rows = rows.withColumn(
        "_l_incr_since",
        F.col("_l_incr")
        - F.coalesce(F.last(F.when(is_set, F.col("_l_incr")), ignorenulls=True).over(upto), F.lit(0)),
    )

    # Per (key, block): the state at its last row.
    ends = rows.groupBy("key", BLOCK).agg(
        F.max_by(
            F.struct("_l_sets", "_l_incr", "_l_setval", "_l_incr_since"), F.col("seq")
        ).alias("_e")
    )
    blocks = Window.partitionBy("key").orderBy(BLOCK)
    before = blocks.rowsBetween(Window.unboundedPreceding, -1)
    thru = blocks.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = ends.select(
        "key",
        BLOCK,
        F.col("_e._l_sets").alias("_sets"),
        F.col("_e._l_incr").alias("_incr"),
        F.col("_e._l_setval").alias("_setval"),
        F.col("_e._l_incr_since").alias("_since"),
    )
    ends = ends.withColumn("_cum_incr", F.sum("_incr").over(thru)).withColumn(
        "_incr_at_set", F.when(F.col("_sets") > 0, F.col("_cum_incr") - F.col("_since"))
    )
    carry = ends.select(
        "key",
        BLOCK,
        F.last("_setval", ignorenulls=True).over(before).alias("_c_setval"),
        (
            F.col("_cum_incr")
            - F.col("_incr")
            - F.coalesce(F.last("_incr_at_set", ignorenulls=True).over(before), F.lit(0))
        ).alias("_c_since"),
    )

    r, c = rows.alias("r"), carry.alias("c")
    joined = r.join(c, (F.col("r.key") == F.col("c.key")) & (F.col(f"r.{BLOCK}") == F.col(f"c.{BLOCK}")), "left")
    local_set = F.col("r._l_sets") > 0
    base = F.when(local_set, F.col("r._l_setval")).otherwise(F.col("c._c_setval"))
    k = F.when(local_set, F.col("r._l_incr_since")).otherwise(
        F.coalesce(F.col("c._c_since"), F.lit(0)) + F.col("r._l_incr")
    )
    held, incr_answer = _stored(base, k)
    op, value = F.col("r.op"), F.col("r.value")
    answer = F.when(op == SET, value).when(op == INCR, incr_answer).otherwise(held)
    stored = (op == SET) | ((op == INCR) & incr_answer.isNotNull())
    out = joined.select(
        F.col("r.seq").alias("seq"),
        F.col("r.key").alias("key"),
        op.alias("op"),
        value.alias("value"),
        *[F.col(f"r.{p}").alias(p) for p in payload],
        answer.alias("answer"),
        held.alias("held"),
        stored.alias("stored"),
    )
    return out.filter(F.col("seq") != F.lit(SEED_SEQ)) if initial is not None else out


def final_state(replayed: DataFrame, initial: DataFrame | None = None) -> DataFrame:
    """The map at the end of a replay: key, value, last_seq of the operation that stored it.

    Keys that were only read, or whose INCRs all failed, are absent. With ``initial``,
    keys the replay never stored keep their earlier row.
    """
    changed = (
        replayed.filter(F.col("stored"))
        .groupBy("key")
        .agg(F.max_by(F.struct(F.col("held").alias("value"), F.col("seq").alias("last_seq")), F.col("seq")).alias("_s"))
        .select("key", "_s.value", "_s.last_seq")
    )
    if initial is None:
        return changed
    kept = initial.select("key", "value", "last_seq").join(changed.select("key"), "key", "left_anti")
    return changed.unionByName(kept)
