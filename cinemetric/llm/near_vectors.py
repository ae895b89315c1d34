"""Find embedding vectors that are nearly equal, by Euclidean locality-sensitive hashing.

A unit vector's projections on random directions, shifted and cut into steps of equal
width, name its bucket; vectors at a small distance often share one. Several independent
tables make a miss unlikely, and every pair that meets is checked by its exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.batches import run_bounds, whole_runs
from cinemetric.llm.components import connected_components
from cinemetric.session import new_run_dir, save_table
from cinemetric.sources.tables import read_table

USABLE = """label is not null and embedding is not null and exists(embedding, x -> x <> 0)
    and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"""


def unit_rows(column: pa.Array) -> np.ndarray:
    """The column's lists, all of one length, as rows of length one in double precision."""
    rows = column.values.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def hash_codes(rows: np.ndarray, tables: int, steps: int, width: float) -> np.ndarray:
    """One bucket code per row and table."""
    rng = np.random.default_rng([rows.shape[1], tables, steps])
    directions = rng.standard_normal((rows.shape[1], tables * steps))
    cells = np.floor((rows @ directions + rng.uniform(0, width, tables * steps)) / width).astype(np.int64)
    factors = rng.integers(1 << 20, 1 << 62, tables * steps) | 1
    return (cells * factors).reshape(-1, tables, steps).sum(axis=2)


def smallest_reachable(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``count`` with links a-b: the smallest node that each can reach."""
    least = np.arange(count)
    while True:
        old = least.copy()
        np.minimum.at(least, a, least[b])
        np.minimum.at(least, b, least[a])
        least = least[least]
        if np.array_equal(least, old):
            return least


def near_vector_groups(
    vectors: DataFrame, least_cosine: float = 0.98, tables: int = 14, steps: int = 6, width: float = 1.0, block: int = 1024
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding, label)``.

    Rows are linked when their labels are equal and their cosine is at least ``least_cosine``;
    links below it never count. At a cosine of 0.98 a pair is missed with a probability of
    about 0.002. Rows whose label is null, or whose vector is null, zero or not finite, link with nothing.
    Equal vectors are compared once, as one vector with a weight. A crowded bucket is split
    into blocks of about ``block`` vectors, and each pair of blocks is a task's share of its own,
    so no task holds a whole bucket and none is cut short. Further columns are ignored.
    """
    work = new_run_dir(vectors.sparkSession, "near-vectors")
    rows = vectors.select("vec_id", "label", "embedding", F.xxhash64("label", F.size("embedding"), "embedding").alias("vector_key"))
    usable = rows.where(USABLE)
    distinct = usable.groupBy("vector_key").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("weight"), F.min(F.struct("label", "embedding")).alias("v")
    )

    def with_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("embedding").value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size)) if len(np.unique(sizes)) > 1 else batch
                codes = hash_codes(unit_rows(part.column("embedding").combine_chunks() if isinstance(part.column("embedding"), pa.ChunkedArray) else part.column("embedding")), tables, steps, width)
                column = pa.FixedSizeListArray.from_arrays(pa.array(codes.reshape(-1)), tables).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, "codes"])

    flat = distinct.select("vector_key", "vec_id", "weight", "v.label", "v.embedding")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in flat.schema)
    coded = save_table(flat.mapInArrow(with_codes, f"{fields}, codes array<bigint>"), f"{work}/coded")

    spread = coded.select("vec_id", "weight", "label", "embedding", "codes", F.posexplode("codes").alias("turn", "code")).withColumn(
        "bucket", F.xxhash64("turn", "label", F.size("embedding"), "code")
    )
    crowded = spread.groupBy("bucket").count().where(F.col("count") > 1).select("bucket", F.ceil(F.col("count") / block).cast("int").alias("parts"))
    shares = (
        spread.join(crowded, "bucket")
        .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("share"),
            "vec_id", "weight", "embedding", "codes", "turn", "part", (F.col("part") != F.col("other")).alias("crossing"),
        )
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "share", 4096):
            batch = table.combine_chunks()
            ids, weight, turn, part = (batch[c].to_numpy() for c in ("vec_id", "weight", "turn", "part"))
            crossing = batch["crossing"].to_numpy()
            codes = batch["codes"].combine_chunks().values.to_numpy().reshape(len(ids), -1)
            vectors_column = batch["embedding"].combine_chunks()
            bounds = run_bounds(batch["share"].to_numpy())
            found: list[tuple] = []
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                if hi - lo < 2:
                    continue
                unit = unit_rows(pa.ListArray.from_arrays(
                    pa.array(vectors_column.offsets[lo : hi + 1].to_numpy() - vectors_column.offsets[lo].as_py(), pa.int32()),
                    vectors_column.values.slice(vectors_column.offsets[lo].as_py(), vectors_column.offsets[hi].as_py() - vectors_column.offsets[lo].as_py()),
                ))
                a, b = np.nonzero(np.triu(unit @ unit.T >= least_cosine, 1))
                if crossing[lo]:
                    across = part[lo:hi][a] != part[lo:hi][b]
                    a, b = a[across], b[across]
                own = codes[lo:hi, : turn[lo]]
                first = ~(own[a] == own[b]).any(axis=1)  # a pair counts in the first table where it meets
                a, b = a[first], b[first]
                if len(a):
                    w = weight[lo:hi]
                    links = np.bincount(a, w[b], hi - lo) + np.bincount(b, w[a], hi - lo)
                    near = smallest_reachable(hi - lo, a, b)
                    has = np.flatnonzero(links)
                    found.append((ids[lo:hi][has], links[has].astype(np.int64), ids[lo:hi][near[has]]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["vec_id", "links", "near"])

    found = save_table(
        shares.repartition("share").sortWithinPartitions("share").mapInArrow(compare, "vec_id bigint, links bigint, near bigint"), f"{work}/links"
    )
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("near").alias("b"))).withColumnRenamed("node", "vec_id")
    named = (
        coded.select("vector_key", "vec_id", "weight")
        .join(links, "vec_id", "left")
        .join(groups, "vec_id", "left")
        .select("vector_key", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    )
    keyed = rows.select("vec_id", F.when(F.expr(USABLE), F.col("vector_key")).alias("vector_key"))
    return keyed.join(named, "vector_key", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def run_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_vector_groups(read_table(spark, tables_dir, "embeddings"))
