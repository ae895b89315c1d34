"""Group documents whose word n-grams are similar by Jaccard, with adaptive multi-match prefixes.

If two sets overlap enough, then the parts of them that come first in a fixed order, their prefixes, share
some n-gram; and if both prefixes are m n-grams longer, they share m more. All documents start
with a short prefix. Only where that leaves a candidate is the prefix made longer, up to the whole set,
and must then share correspondingly more. What remains is verified on the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetric.llm.batches import by_text_size, lists, run_bounds, texts, whole_runs
from cinemetric.llm.components import connected_components
from cinemetric.session import new_run_dir, save_table
from cinemetric.sources.tables import read_table

MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0xA24BAED4963EE407, 0x9FB21C651E98DF25], np.uint64)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 400_000:
            self.clear()
        found = self[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return found


def mix(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(32))) * MIXERS[5]
    return value ^ (value >> np.uint64(29))


def shingle_sets(values: list[str], words: int, hashes: WordHashes) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct runs of ``words`` words; a shorter text is one run, an empty one none.

    Words are what ASCII white space separates, with A to Z in lower case.
    """
    split = [value.encode().lower().split() for value in values]
    out = []
    for parts in split:
        if not parts:
            out.append(np.zeros(0, np.int64))
            continue
        codes = np.fromiter(map(hashes.__getitem__, parts), np.uint64, len(parts))
        size = min(words, len(parts))
        runs = np.full(len(parts) - size + 1, size, np.uint64)
        for k in range(size):
            runs += mix(codes[k : len(codes) - size + 1 + k] * MIXERS[k % 5] + np.uint64(k))
        out.append(np.unique(mix(runs).view(np.int64)))
    return out


def overlaps(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Intersection size of every two sets, by products of 0/1 matrices of ``columns`` n-grams at a time."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, gram, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = counts[gram] > 1
    owner, gram = owner[several], (np.cumsum(counts > 1) - 1)[gram[several]]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(gram[-1]) + 1 if len(gram) else 0, columns):
        part = slice(*np.searchsorted(gram, [low, low + columns]))
        has = np.zeros((len(sets), columns), np.float32)
        has[owner[part], gram[part] - low] = 1
        both += has @ has.T
    sizes = np.array([len(s) for s in sets])
    both[np.arange(len(sets)), np.arange(len(sets))] = sizes
    return both


def shares_of_work(clusters: DataFrame, block: int, most: int) -> DataFrame:
    """``(name, component, part, share)``: the sets of each cluster that are compared with each other in one share.

    A cluster is split into parts of about ``block`` n-grams or ``most`` sets, whichever is less; each pair of parts is a share.
    """
    parts = F.greatest(F.ceil(F.sum("size") / block), F.ceil(F.count("*") / most)).cast("int")
    divided = clusters.groupBy("cluster").agg(F.min("component").alias("least"), F.max("component").alias("most"), parts.alias("parts"))
    return (
        clusters.join(divided.where("least <> most"), "cluster")
        .withColumn("part", F.pmod(F.xxhash64("name"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("name", "component", "part", F.xxhash64("cluster", F.least("part", "other"), F.greatest("part", "other")).alias("share"))
    )


def compare_in_blocks(held: DataFrame, clusters: DataFrame, words: int, percent: int, block: int = 150_000, most: int = 2000) -> DataFrame:
    """Links ``(a, b)`` that join the components within each cluster.

    Both the n-grams and the sets in a share of work are bounded, since every two of its sets take a place in a matrix.
    """
    shares = shares_of_work(clusters, block, most)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for table in whole_runs(batches, "share", 256):
            name, component, part = (table[c].to_numpy() for c in ("name", "component", "part"))
            bounds = run_bounds(table["share"].to_numpy())
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                own, group, side = name[lo:hi], component[lo:hi], part[lo:hi]
                sets = shingle_sets(texts(table["text"].slice(lo, hi - lo).combine_chunks()), words, hashes)
                both, sizes = overlaps(sets), np.array([len(s) for s in sets])
                linked = 100 * both >= percent * (sizes[:, None] + sizes - both)
                linked &= group[:, None] != group
                if len(np.unique(side)) > 1:
                    linked &= side[:, None] != side
                a, b = np.nonzero(np.triu(linked))
                if len(a):  # documents of one component are linked already: one link for each two components will do
                    _, first = np.unique(np.column_stack([group[a], group[b]]), axis=0, return_index=True)
                    yield pa.RecordBatch.from_arrays([pa.array(own[a[first]]), pa.array(own[b[first]])], ["a", "b"])

    return shares.join(held, "name").select("share", "name", "component", "part", "text").repartition("share").sortWithinPartitions("share").mapInArrow(run, "a bigint, b bigint")


def group_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text)``.

    Two documents are linked when their intersection is at least ``percent`` hundredths of
    their union. ``component_id`` is the smallest id that links reach, the document itself included. Null and
    empty texts have no n-grams and link with nothing. Equal sets are one node, so copies are
    never paired; rows that repeat an id or lack one are nodes too. Further columns are ignored.

    Near copies are first compared with one hub, the candidate with the fewest n-grams of its own. Only
    pairs that this leaves in different groups, and that can still be similar, are compared further.
    Sets, and rows, are told apart by a 64-bit hash.
    """
    spark, work = docs.sparkSession, new_run_dir(docs.sparkSession, "similar")
    texts_only = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")

    def least_overlap(size: Column) -> Column:
        return F.ceil(size * percent / 100)

    def extra(size: Column) -> Column:
        return F.floor(size / 20) + 1

    def short_prefix(size: int) -> int:
        return size - -(-size * percent // 100) + size // 20 + 1

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, passed = WordHashes(), set()
        for batch in by_text_size(batches, "text"):
            sets = shingle_sets(texts(batch.column("text")), words, hashes)
            names = [int((np.bitwise_xor.reduce(s) ^ mix(np.array([s.view(np.uint64).sum()], np.uint64)).view(np.int64)[0])) if len(s) else 0 for s in sets]
            prefixes = []
            for name, own in zip(names, sets):  # a task gives the prefix of equal sets once
                prefixes.append(own[: short_prefix(len(own))] if len(own) and name not in passed else own[:0])
                passed.add(name)
            if len(passed) > 1_000_000:
                passed.clear()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array([len(s) for s in sets], pa.int64()), pa.array(names, pa.int64()), lists(np.concatenate(prefixes), np.cumsum([len(p) for p in prefixes]), pa.int64())],
                ["doc_id", "row", "size", "name", "prefix"],
            )

    profiles = save_table(texts_only.mapInArrow(profile, "doc_id bigint, row bigint, size bigint, name bigint, prefix array<bigint>"), f"{work}/profiles")

    def shared(postings: DataFrame) -> DataFrame:
        """Per set, how many of its n-grams another set has too."""
        same = Window.partitionBy("gram")
        marked = postings.select(
            "name", (F.min("name").over(same) != F.max("name").over(same)).alias("repeats"), F.lag("name").over(same.orderBy("name")).alias("previous")
        )
        return marked.where("repeats and (previous is null or previous <> name)").groupBy("name").agg(F.count("*").alias("shared"))

    sets = profiles.where("size > 0").groupBy("name").agg(F.min("size").alias("size"), F.min("doc_id").alias("doc_id"), F.min("row").alias("row"))
    first_round = shared(profiles.select("name", F.explode("prefix").alias("gram")))
    candidates = sets.join(first_round, "name").where(F.col("shared") >= extra(least_overlap(F.col("size")))).select("name", "size", "row")
    # The text of one row, with an id or without, stands for each candidate; copies of the row count once.
    held = save_table(texts_only.join(candidates, "row").dropDuplicates(["name"]).select("name", "size", "text"), f"{work}/candidates")

    def grams(whole: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashes = WordHashes()
            for batch in by_text_size(batches, "text"):
                own = shingle_sets(texts(batch.column("text")), words, hashes)
                own = own if whole else [s[: short_prefix(len(s))] for s in own]
                row = pa.array(np.repeat(np.arange(len(own)), [len(s) for s in own]))
                rest = [c for c in batch.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(own)), *(batch.column(c).take(row) for c in rest)], ["gram", *rest])

        return run

    second_round = shared(held.select("name", "text").mapInArrow(grams(True), "gram bigint, name bigint"))
    close = save_table(held.join(second_round, "name").where(F.col("shared") >= least_overlap(F.col("size"))), f"{work}/close")
    postings = save_table(
        close.mapInArrow(grams(False), "gram bigint, name bigint, size bigint, shared bigint"), f"{work}/postings"
    )

    def verify(pairs: DataFrame) -> DataFrame:
        """The pairs ``(a, b)`` whose texts are similar enough."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashes = WordHashes()
            for batch in by_text_size(batches, "text", 1 << 19):
                left, right = (shingle_sets(texts(batch.column(c)), words, hashes) for c in ("text", "other"))
                both = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right)]
                linked = [100 * n >= percent * (len(x) + len(y) - n) for n, x, y in zip(both, left, right)]
                yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

        one, two = close.select(F.col("name").alias("a"), "text"), close.select(F.col("name").alias("b"), F.col("text").alias("other"))
        return pairs.join(one, "a").join(two, "b").select("a", "b", "text", "other").mapInArrow(run, "a bigint, b bigint")

    fewest_own = Window.partitionBy("gram").orderBy((F.col("size") - F.col("shared")) / F.col("size"), "name")
    votes = postings.select("name", F.first("name").over(fewest_own).alias("hub")).where("name <> hub").groupBy("name", "hub").count()
    hubs = votes.groupBy("name").agg(F.max(F.struct("count", "hub"))["hub"].alias("hub"))
    links = save_table(verify(hubs.select(F.col("name").alias("a"), F.col("hub").alias("b"))), f"{work}/hub-links")
    groups = connected_components(links)

    # Documents that share a hub but not a group are compared in blocks; the others where they share n-grams.
    clusters = close.select("name", "size").join(hubs, "name", "left").join(groups.withColumnRenamed("node", "name"), "name", "left").select(
        "name", "size", F.coalesce("hub", "name").alias("cluster"), F.coalesce("component", "name").alias("component")
    )
    clusters = save_table(clusters, f"{work}/clusters")
    block_links = save_table(compare_in_blocks(close.select("name", "text"), clusters, words, percent), f"{work}/block-links")

    placed = postings.join(clusters.drop("size"), "name")
    same = Window.partitionBy("gram")
    mixed = save_table(
        placed.withColumn("mixed", F.min("cluster").over(same) != F.max("cluster").over(same)).where("mixed").drop("mixed"), f"{work}/mixed"
    )
    other = mixed.select("gram", *(F.col(c).alias(f"other_{c}") for c in ("name", "size", "shared", "cluster", "component")))
    common = F.least("shared", "other_shared")
    rest = (
        mixed.join(other, "gram")
        .where("cluster <> other_cluster and component <> other_component and name < other_name")
        .where(100 * common >= percent * (F.col("size") + F.col("other_size") - common))
        .groupBy(F.col("name").alias("a"), F.col("other_name").alias("b"))
        .agg(F.count("*").alias("matches"), F.min(F.least("size", "other_size")).alias("smaller"))
        .where(F.col("matches") >= extra(F.col("smaller")))
    )
    more = save_table(verify(rest.select("a", "b")).union(block_links), f"{work}/more-links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))
    # Name every group by its smallest document instead of its smallest set.
    named = sets.join(groups.withColumnRenamed("node", "name"), "name", "left").withColumn("component", F.coalesce("component", "name"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    answer = named.join(smallest, "component").select("name", "component_id")
    return profiles.join(answer, "name", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def run_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their four-word runs."""
    return group_similar(read_table(spark, tables_dir, "documents"), words=4, percent=85)
