"""Exact sets of sequence numbers as bitmaps, to tell rows already applied from new ones.

A set has one row for each range of 64 numbers that it has any of, with a bit for each number. So
it takes 16 bytes a number at most, however far apart the numbers are, and a quarter of a byte if
they are dense. A job can remember every operation it ever applied, and drop copies however late they come.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SET_SCHEMA = "bucket bigint, bits bigint"


def bucket_of(seq: str) -> Column:
    """The range of 64 numbers that holds ``seq``."""
    return F.shiftright(F.col(seq), 6)


def position_of(seq: str) -> Column:
    """The place of ``seq`` in its range, 0 to 63."""
    return F.col(seq).bitwiseAND(F.lit(63)).cast("int")


def seq_set(rows: DataFrame, seq: str = "seq") -> DataFrame:
    """``(bucket, bits)`` of the numbers in ``rows``; bitmaps are built before the shuffle."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), position_of(seq))
    return rows.where(F.col(seq).isNotNull()).groupBy(bucket_of(seq).alias("bucket")).agg(F.bit_or(bit).alias("bits"))


def union_sets(sets: DataFrame) -> DataFrame:
    """One row for each bucket of ``sets``, which may hold several."""
    return sets.groupBy("bucket").agg(F.bit_or("bits").alias("bits"))


def contains(bits: Column, seq: str) -> Column:
    """Whether ``seq`` is in the bitmap of its own bucket; false where there is none."""
    return F.coalesce(F.getbit(bits, position_of(seq)) == 1, F.lit(False))


def unseen(rows: DataFrame, seen: DataFrame, seq: str = "seq") -> DataFrame:
    """Rows whose number is not in ``seen``. It suits few rows and a large set."""
    keyed = rows.withColumn("bucket", bucket_of(seq))
    known = seen.join(keyed.select("bucket").distinct(), "bucket", "left_semi")
    return keyed.join(known, "bucket", "left").where(~contains(F.col("bits"), seq)).select(*rows.columns)


def added(rows: DataFrame, seen: DataFrame, seq: str = "seq") -> DataFrame:
    """Rows whose number is not in ``seen``, for a long table of which little is new.

    Its numbers are first compared as bitmaps, so only rows of buckets that gained something are joined.
    """
    both = seq_set(rows, seq).withColumn("known", F.lit(False)).unionByName(seen.withColumn("known", F.lit(True)))
    known = F.bit_or(F.when(F.col("known"), F.col("bits")).otherwise(0))
    grown = both.groupBy("bucket").agg(F.bit_or("bits").alias("all"), known.alias("bits")).where("all <> bits").drop("all")
    keyed = rows.withColumn("bucket", bucket_of(seq))
    return keyed.join(grown, "bucket").where(~contains(F.col("bits"), seq)).select(*rows.columns)
