"""Mix documents of several sources so that each source gives the mix a wanted number of words.

A source's documents form blocks, which are put in a random order; the mix takes blocks from
the front of that order until it has the source's target, and starts over when they run out.
Which shard gets which blocks is decided by a tree: each node splits its blocks among two halves of
the shards by a multivariate hypergeometric draw, as if they had been shuffled together. So the
quotas add up exactly, every shard is a fair sample of the whole mix, and each shard finds its
own share alone. Documents are then only shuffled within their shard.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetric.llm.numbering import numbered
from cinemetric.session import new_run_dir, save_table
from cinemetric.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
# Parts of a source's random order whose words are added up first, so that no task orders all its blocks.
STRETCHES = 1024


def targets(sizes: Sequence[int], weights: Sequence[float], share: float, most_repeats: int) -> list[float]:
    """Words wanted of each source: ``share`` of all words by weight, but no source more than ``most_repeats`` times.

    What a source can't give is shared among the others by weight.
    """
    wanted = [0.0] * len(sizes)
    rest, left = share * sum(sizes), {i for i, size in enumerate(sizes) if size}
    while left:
        unit = rest / sum(weights[i] for i in left)
        above = {i for i in left if weights[i] * unit > most_repeats * sizes[i]}
        for i in above or left:
            wanted[i] = float(most_repeats * sizes[i]) if above else weights[i] * unit
        if not above:
            break
        rest -= sum(wanted[i] for i in above)
        left -= above
    return wanted


def share_of_shard(blocks: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The first block and the number of blocks that ``shard`` gets of each source.

    ``blocks`` counts the sources' blocks. Every node draws from its own seed, so shards that
    pass through it agree on how it splits.
    """
    low, high, first = 0, shards, np.zeros_like(blocks)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left = rng.multivariate_hypergeometric(blocks, int(blocks.sum()) * (middle - low) // (high - low), method="marginals")
        if shard < middle:
            high, blocks = middle, left
        else:
            low, first, blocks = middle, first + left, blocks - left
    return first, blocks


def dealt_blocks(spark: SparkSession, blocks: list[int], shards: int, seed: int) -> DataFrame:
    """``(source, ordinal, shard)`` for every block of every source."""
    counts = np.array(blocks, np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (s for batch in batches for s in batch.column("id").to_pylist()):
            first, own = share_of_shard(counts, shards, shard, seed)
            source = np.repeat(np.arange(len(own)), own)
            ordinal = np.arange(len(source)) + np.repeat(first - np.cumsum(own) + own, own)
            columns = [source.astype(np.int32), ordinal, np.full(len(source), shard)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["source", "ordinal", "shard"])

    return spark.range(shards).mapInArrow(run, "source int, ordinal bigint, shard bigint")


def mix_sources(
    docs: DataFrame,
    carry: Sequence[str] = (),
    share: float = 1.5,
    weights: Sequence[float] = WEIGHTS,
    most_repeats: int = 2,
    docs_per_block: int = 64,
    words_per_shard: int = 1 << 20,
    seed: int = 0,
) -> DataFrame:
    """Every document with ``size`` (its words), its ``source_size`` and ``target``, and ``copies``, its places in the mix.

    A copy has a ``shard``, an ``place`` that orders the shard at random, and ``words``: how many of
    the document's words the mix takes. That is all of them, except in the one block of a source
    at which its target is reached: there one document gives only its first words.
    :func:`mixed_texts` turns the copies into texts, if ``text`` is among the columns to ``carry``.

    Sources are ordered by code point, null last, and take ``weights`` in turn; the driver holds
    one number for each. The mix has ``share`` times all words, and no document comes more than
    ``most_repeats`` times. The same documents give the same mix. Blocks may number up to 10**9.
    A null or empty text has no words and no copies; repeated rows are documents of their own;
    further columns are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "source-mix")
    sized = docs.select(
        "doc_id",
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("~")).alias("name"),  # a text that orders null last
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("text").alias("code"),
        F.struct(*[F.col(c) for c in carry]).alias("carried") if carry else F.lit(None).alias("carried"),
    )
    sized = save_table(sized, f"{folder}/sized")
    sources = sized.groupBy("name").agg(F.sum("size").alias("size")).orderBy("name").collect()
    sizes = [row["size"] for row in sources]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share, most_repeats)
    known = spark.createDataFrame(
        [(row["name"], i, row["size"], target, round(target)) for i, (row, target) in enumerate(zip(sources, wanted))],
        "name string, source int, source_size bigint, target double, quota bigint",
    )
    rows = numbered(sized, "name", [F.col("doc_id"), F.col("code"), F.col("size")], f"{folder}/ordered").join(known, "name")
    rows = save_table(rows.withColumn("block", F.floor(F.col("number") / docs_per_block)), f"{folder}/numbered")

    blocks = rows.groupBy("source", "quota", "block").agg(F.sum("size").alias("words")).where("words > 0")
    blocks = blocks.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1))))
    blocks = blocks.withColumn("order", F.xxhash64(F.lit(seed), "turn", "source", "block"))
    blocks = save_table(blocks.withColumn("stretch", F.col("turn") * STRETCHES + F.pmod(F.shiftright("order", 32), F.lit(STRETCHES))), f"{folder}/blocks")
    summed = [F.sum("words").alias("words_before"), F.count(F.lit(1)).alias("blocks_before")]
    earlier = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("source", "stretch").orderBy("order", "block").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0))
    stretches = blocks.groupBy("source", "stretch").agg(*summed)
    stretches = stretches.select("source", "stretch", total("words_before", earlier).alias("words_before"), total("blocks_before", earlier).alias("blocks_before"))
    drawn = (
        blocks.withColumn("before", total("words", within)).withColumn("at", total(F.lit(1), within)).join(stretches, ["source", "stretch"])
        .withColumn("give", F.least(F.col("words"), F.col("quota") - F.col("before") - F.col("words_before")))
        .where("give > 0")
        .select("source", "block", "turn", "give", (F.col("at") + F.col("blocks_before")).alias("ordinal"))
    )
    drawn = save_table(drawn, f"{folder}/drawn")
    counts = {row["source"]: row["count"] for row in drawn.groupBy("source").count().collect()}
    shards = max(1, -(-sum(map(round, wanted)) // words_per_shard))
    placed = drawn.join(dealt_blocks(spark, [counts.get(i, 0) for i in range(len(sizes))], shards, seed), ["source", "ordinal"])
    placed = placed.groupBy("source", "block").agg(F.collect_list(F.struct("turn", "shard", "give")).alias("uses"))

    start = F.sum("size").over(Window.partitionBy("source", "block").orderBy("number")) - F.col("size")
    copies = F.transform(
        F.coalesce("uses", F.array()),
        lambda use: F.struct(
            use["shard"].alias("shard"),
            F.xxhash64(F.lit(seed), use["turn"], "source", "number").alias("place"),
            F.least(F.col("size"), use["give"] - F.col("start")).alias("words"),
        ),
    )
    result = rows.withColumn("start", start).join(placed, ["source", "block"], "left").withColumn("copies", F.filter(copies, lambda c: c["words"] > 0))
    return result.select("doc_id", "size", "source_size", "target", "copies", *[F.col(f"carried.{c}").alias(c) for c in carry])


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """``(shard, doc_id, text)`` of every copy, shuffled within its shard; a shard lies in one task.

    The words of a text that is cut are joined by single spaces.
    """
    rows = mixed.select("doc_id", "text", "size", F.explode("copies").alias("copy"))
    cut = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), 0), F.lit(1), F.col("copy.words").cast("int")), " ")
    rows = rows.select("copy.shard", "copy.place", "doc_id", F.when(F.col("copy.words") < F.col("size"), cut).otherwise(F.col("text")).alias("text"))
    return rows.repartition("shard").sortWithinPartitions("shard", "place").drop("place")


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into the mix of all sources."""
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, copy: total + copy["words"])
    return mix_sources(read_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", taken.alias("taken"))
