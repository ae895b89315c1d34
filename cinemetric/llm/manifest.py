"""Merkle manifest of a dataset: proves that a row is unchanged by a few hashes, without the other rows.

Every row is a leaf. Its source's leaves form a tree, and the sources' roots form another one,
whose root stands for the whole dataset. A tree is cut into aligned segments, each small enough
for a task. A segment's builder appends its nodes to a log as they are completed, children
first. The place of any node in such a log follows from the sizes of the subtrees before it, so
a proof picks the siblings it needs straight from the log. The segments' roots are the leaves
of the next tier of segments, until one root remains.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetric.llm.numbering import numbered
from cinemetric.session import new_run_dir, save_table

WIDTH = 3
# Levels of a segment: 3 ** 7 = 2187 leaves and about half as many nodes above them.
LEVELS = 7
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
SEGMENT = "tree string, number bigint, total bigint, leaves int, height int, log array<string>"
STEPS = "array<struct<left: string, right: string>>"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(columns: Sequence[Column]) -> Column:
    """Hash of a row: each value after its length in bytes, so no two rows read alike; null is ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def append_nodes(leaves: Sequence[str], height: int) -> list[str]:
    """The nodes of one segment in the order in which they are completed; the last is its root."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(height)]
    for number, node in enumerate(leaves, 1):
        log.append(node)
        for run in waiting:
            run.append(node)
            if len(run) < WIDTH and number < len(leaves):
                break
            node = digest(*run)
            run.clear()
            log.append(node)
    return log


def place(level: int, index: int, leaves: int) -> int:
    """Where node ``index`` of ``level`` lies in the log of a segment with that many leaves.

    Before it come the leaves up to its own last one, the subtrees that they complete, and the
    levels between that leaf and the node.
    """
    last = min((index + 1) * WIDTH**level, leaves) - 1
    position, done = last + level, last // WIDTH
    while done:
        position += done
        done //= WIDTH
    return position


def height_of(leaves: int) -> int:
    """Levels above ``leaves`` until one node remains."""
    height = 0
    while WIDTH**height < leaves:
        height += 1
    return height


def siblings(log: Sequence[str], leaves: int, height: int) -> list[list[tuple[str, str]]]:
    """For each level and node below the root: what stands before it and after it in its run of the log."""
    levels, count = [], leaves
    for level in range(height):
        nodes = [log[place(level, i, leaves)] for i in range(count)]
        runs = [nodes[i : i + WIDTH] for i in range(0, count, WIDTH)]
        levels.append([("".join(run[:k]), "".join(run[k + 1 :])) for run in runs for k in range(len(run))])
        count = len(runs)
    return levels


def tiers_of(leaves: DataFrame, folder: str, levels: int) -> list[DataFrame]:
    """The segments of all trees, one table a tier from the leaves up, with their logs.

    ``leaves`` holds ``(tree, number, total, digest)``: a leaf's place in its tree and the tree's
    leaves. In a table of segments ``number`` and ``total`` count a tree's segments in the same way.
    """
    size = WIDTH**levels

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("number")
        tree, segment, total = (rows[name][0].as_py() for name in ("tree", "segment", "total"))
        height = levels if total > size else height_of(total)
        log = append_nodes(rows["digest"].to_pylist(), height)
        values = [tree, segment, -(-total // size), rows.num_rows, height, log]
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.string())]
        return pa.table([pa.array([v], k) for v, k in zip(values, kinds)], ["tree", "number", "total", "leaves", "height", "log"])

    tiers: list[DataFrame] = []
    while not leaves.isEmpty():
        segments = leaves.withColumn("segment", F.floor(F.col("number") / size)).groupBy("tree", "segment")
        tiers.append(save_table(segments.applyInArrow(build, SEGMENT), f"{folder}/tier-{len(tiers)}"))
        leaves = roots(tiers[-1]).where("total > 1")
    return tiers


def roots(segments: DataFrame) -> DataFrame:
    return segments.select("tree", "number", "total", F.element_at("log", -1).alias("digest"))


def steps_of_leaves(segments: DataFrame) -> DataFrame:
    """``(tree, number, top, steps)`` for every leaf of ``segments``, which have ``top`` and ``steps`` themselves."""

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in (row for batch in batches for k in range(batch.num_rows) for row in batch.slice(k, 1).to_pylist()):
            sides = siblings(segment["log"], segment["leaves"], segment["height"])
            leaves, first = segment["leaves"], segment["number"] * size_of(segment)
            steps = [[{"left": a, "right": b} for a, b in path_of(sides, i)] + segment["steps"] for i in range(leaves)]
            kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
            columns = [pa.array([segment["tree"]] * leaves), pa.array(range(first, first + leaves), pa.int64()), pa.array([segment["top"]] * leaves)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(steps, kind)], ["tree", "number", "top", "steps"])

    def size_of(segment: dict) -> int:  # only a tree's last segment has fewer leaves, and a lone one starts at 0
        return WIDTH ** segment["height"]

    return segments.select("tree", "number", "leaves", "height", "log", "top", "steps").mapInArrow(climb, f"tree string, number bigint, top string, steps {STEPS}")


def path_of(sides: list[list[tuple[str, str]]], leaf: int) -> list[tuple[str, str]]:
    return [level[leaf // WIDTH**h] for h, level in enumerate(sides)]


def with_steps(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest tier's segments with ``top``, their tree's root, and ``steps``, the siblings above their own root.

    ``tops`` holds ``(tree, top, steps)``: each tree's root and what lies above it.
    """
    known = None
    for tier in reversed(tiers):
        placed = tier.where("total = 1").join(tops, "tree")
        if known is not None:
            placed = placed.unionByName(tier.join(known, ["tree", "number"]))
        known = steps_of_leaves(placed)
    return placed


def verified_rows(
    docs: DataFrame,
    received: Mapping[str, str] | None = None,
    columns: Sequence[str] = COLUMNS,
    source: str = "source",
    order: str = "doc_id",
    levels: int = LEVELS,
) -> DataFrame:
    """Build the manifest of ``docs`` and check a received copy of every row against it.

    A row's hash covers ``columns``. ``received`` names the columns that hold what the receiver
    got in place of some of them, such as ``{"text": "received_text"}``; without it, the rows
    are checked as they are. Returns for each row ``order``, ``leaf``, ``subroot`` (its source's
    root), ``root``, ``proof_sha256`` (hash of all siblings from the leaf to the root),
    ``folded_root`` (what the received row and these siblings give) and ``verified``.

    Leaves are ordered by ``order``, null first, and those that share a value by their hash;
    sources by their bytes, null first. Null differs from an empty text, repeated rows are leaves of
    their own, further columns are ignored, and an empty table gives an empty result.
    """
    folder = new_run_dir(docs.sparkSession, "manifest")
    kind = docs.schema[order].dataType.simpleString()
    hashed = docs.select(
        F.col(order).alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("tree"),  # a text that orders null first
        row_digest([F.col(c) for c in columns]).alias("digest"),
        row_digest([F.col((received or {}).get(c, c)) for c in columns]).alias("received"),
    )
    hashed = save_table(hashed, f"{folder}/hashed")
    leaves = save_table(numbered(hashed, "tree", [F.col("row"), F.col("digest")], f"{folder}/ordered"), f"{folder}/leaves")
    tiers = tiers_of(leaves, f"{folder}/sources", levels)
    checked = f"{order} {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    if not tiers:
        return docs.sparkSession.createDataFrame([], checked)

    subroots = reduce(DataFrame.union, [roots(tier).where("total = 1") for tier in tiers])
    subroots = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    subroots = save_table(numbered(subroots, "tree", [F.col("name")], f"{folder}/ordered-subroots"), f"{folder}/subroots")
    above = tiers_of(subroots, f"{folder}/all", levels)
    root = roots(above[-1]).first()["digest"]
    whole = above[-1].select("tree", F.lit(root).alias("top"), F.array().cast(STEPS).alias("steps"))
    paths = steps_of_leaves(with_steps(above, whole)).select("number", "steps")
    tops = save_table(subroots.join(paths, "number").select(F.col("name").alias("tree"), F.col("digest").alias("top"), "steps"), f"{folder}/tops")

    def prove(rows: pa.Table, segment: pa.Table) -> pa.Table:
        rows = rows.sort_by("number")
        log, height, top, steps = (segment[name][0].as_py() for name in ("log", "height", "top", "steps"))
        sides = siblings(log, rows.num_rows, height)
        upper = [(s["left"], s["right"]) for s in steps]
        proofs, folded = [], []
        for leaf, node in enumerate(rows["received"].to_pylist()):
            path = path_of(sides, leaf) + upper
            proofs.append(digest(*[side for step in path for side in step]))
            for left, right in path:
                node = digest(left, node, right)
            folded.append(node)
        same = [pa.array([value] * rows.num_rows) for value in (top, root)]
        columns = [rows["row"], rows["digest"], *same, pa.array(proofs), pa.array(folded), pa.array([node == root for node in folded])]
        return pa.table(columns, [order, "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    segments = with_steps(tiers, tops).withColumnRenamed("number", "segment").groupBy("tree", "segment")
    rows = leaves.withColumn("segment", F.floor(F.col("number") / WIDTH**levels)).groupBy("tree", "segment")
    return rows.cogroup(segments).applyInArrow(prove, checked)
