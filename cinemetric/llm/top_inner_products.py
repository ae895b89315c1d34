"""Exact search for the largest inner products, as a join of Voronoi cells.

A bounded number of pivots divides queries and data into cells. Each cell's queries are
first answered from the data of their own cell. The worst of these answers and the queries' distance
from the pivot, taken for rings around it, then bound what any vector must reach to matter in the
cell. Neighbouring cells with few queries form a group; a vector is copied to the groups where
it may matter, once each, and the search is repeated there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetric.session import new_run_dir, save_table
from cinemetric.sources.tables import read_table

FINITE = "v is not null and not exists(v, x -> x is null or isnan(x) or abs(x) = double('infinity'))"

RINGS = 8  # parts of a cell's queries, by distance from the pivot


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """The column's lists as rows, filled up with zeros to ``width``."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values, sizes = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64), lists.value_lengths().to_numpy()
    rows = np.zeros((len(lists), width))
    rows[np.arange(width) < sizes[:, None]] = values
    return rows


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` highest finite scores of each row; ties go to the smaller id."""
    if scores.shape[1] > count:
        least = np.partition(scores, -count, axis=1)[:, -count]
    else:
        least = np.full(len(scores), -np.inf)
    row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < count], column[rank < count]


def neighbouring_groups(centres: np.ndarray, queries: dict[int, int], most: int) -> list[list[int]]:
    """Cells in groups of at most ``most`` queries, or one cell; each group grows by the cell nearest to its first."""
    groups, left = [], sorted(queries)
    while left:
        first = left[0]
        left.sort(key=lambda c: (c != first, float(((centres[c] - centres[first]) ** 2).sum())))
        size = np.cumsum([queries[c] for c in left])
        taken = max(1, int(np.searchsorted(size, most, side="right")))
        groups.append(left[:taken])
        left = sorted(left[taken:])
    return groups


def cells_reached(rows: np.ndarray, centres: np.ndarray, radius: np.ndarray, longest: np.ndarray, least: np.ndarray) -> np.ndarray:
    """For each row and ring of queries: whether their inner product may reach ``least``.

    A ring's queries are within ``radius`` of its centre and no longer than ``longest``. The product is
    at most the centre's plus the radius times the row's length, and also follows from the lengths of both and
    the least distance between them.
    """
    product = rows @ centres.T
    norm = np.linalg.norm(rows, axis=1)[:, None]
    square = (centres**2).sum(axis=1)
    apart = np.maximum(np.sqrt(np.maximum(norm**2 - 2 * product + square, 0)) - radius, 0)
    most = np.minimum(product + norm * radius, (longest**2 + norm**2 - apart**2) / 2)
    return most * (1 + 1e-9) + 1 >= least


def top_inner_products(
    vectors: DataFrame, is_query: Column, count: int = 5, pivots: int = 64, data_block: int = 32768, query_block: int = 1024
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``count`` largest inner products of each query of ``vectors(vec_id, v)``.

    ``v`` holds whole numbers; the sums are exact below 2**53. A query's own id is no
    candidate; ties go to the smaller id; a query with fewer candidates returns all. Null
    vectors and those with null or non-finite components take no part, shorter vectors count as filled
    up with zeros, and repeated rows compete as rows of their own. Further columns are ignored.
    """
    work = new_run_dir(vectors.sparkSession, "top-products")
    usable = vectors.where(FINITE).select("vec_id", "v", F.coalesce(is_query, F.lit(False)).alias("asks"))
    chosen = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("v").toArrow()
    width = usable.agg(F.max(F.size("v"))).first()[0] or 1
    centres = matrix(chosen["v"], width) if chosen.num_rows else np.zeros((1, width))

    def to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("v"), width)
            norm = np.linalg.norm(rows, axis=1)
            apart = norm[:, None] ** 2 - 2 * rows @ centres.T + (centres**2).sum(axis=1)
            cell = apart.argmin(axis=1)
            distance = np.linalg.norm(rows - centres[cell], axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell.astype(np.int32)), pa.array(distance), pa.array(norm)], [*batch.schema.names, "cell", "distance", "norm"]
            )

    kind = usable.schema["v"].dataType.simpleString()
    placed = save_table(usable.mapInArrow(to_cells, f"vec_id bigint, v {kind}, asks boolean, cell int, distance double, norm double"), f"{work}/cells")
    summary = {  # one row per cell, so at most one per pivot
        r.cell: r
        for r in placed.groupBy("cell").agg(F.count("*").alias("size"), F.count_if("asks").alias("queries"), F.max(F.when(F.col("asks"), F.col("distance"))).alias("radius")).collect()
    }
    asked = {c: r.queries for c, r in summary.items() if r.queries}
    if not asked:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")

    def solve(queries: pa.Table, data: pa.Table) -> pa.Table:
        own, ids = queries["vec_id"].to_numpy(), data["vec_id"].to_numpy()
        found = [(np.zeros(0, np.int64),) * 3]
        asking = matrix(queries["v"], width)
        for lo in range(0, len(ids) if len(own) else 0, 8192):
            part = ids[lo : lo + 8192]
            scores = asking @ matrix(data["v"].slice(lo, 8192), width).T
            scores[own[:, None] == part] = -np.inf
            row, column = best(scores, part, count)
            found.append((own[row], part[column], scores[row, column].astype(np.int64)))
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])

    def mapped(values: dict[int, int]) -> Column:
        return F.create_map(*[F.lit(int(x)) for pair in values.items() for x in pair])

    def search(queries: DataFrame, data: DataFrame, sizes: dict[int, int], rows: int) -> DataFrame:
        """Answer the queries of each ``place`` from its data, in blocks; ``sizes`` counts a place's queries, ``rows`` bounds its data."""
        blocks, parts = mapped({place: -(-n // query_block) for place, n in sizes.items()})[F.col("place")], -(-rows // data_block)
        queries = queries.withColumn("query_part", F.pmod(F.xxhash64("vec_id"), blocks).cast("int")).withColumn(
            "data_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
        )
        data = data.withColumn("data_part", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(parts)).cast("int")).withColumn(
            "query_part", F.explode(F.sequence(F.lit(0), blocks - 1))
        )
        keys = ["place", "query_part", "data_part"]
        return queries.select(*keys, "vec_id", "v").groupBy(*keys).cogroup(data.select(*keys, "vec_id", "v").groupBy(*keys)).applyInArrow(
            solve, "query_id bigint, vec_id bigint, score bigint"
        )

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    local = placed.withColumn("place", F.col("cell"))
    near = search(local.where("asks"), local.where(F.col("cell").isin(list(asked))), asked, max(summary[c].size for c in asked))
    reached = near.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") == count).select("query_id", "score")
    edge = F.create_map(*[F.lit(x) for c in asked for x in (c, summary[c].radius + 1e-9)])[F.col("cell")]
    rings = (  # at most RINGS rows for each pivot
        placed.where("asks").join(reached, F.col("vec_id") == F.col("query_id"), "left")
        .groupBy("cell", F.floor(F.col("distance") / edge * RINGS).alias("ring"))
        .agg(F.max("distance").alias("radius"), F.max("norm").alias("longest"), F.min(F.coalesce("score", F.lit(-(1 << 62)))).alias("least"))
        .collect()
    )
    groups = neighbouring_groups(centres, asked, query_block)
    group_of = {cell: number for number, cells in enumerate(groups) for cell in cells}
    ring_group = np.array([group_of[r.cell] for r in rings])
    ring_centres = centres[[r.cell for r in rings]]
    radius, longest, least = (np.array([float(r[c]) for r in rings]) for c in ("radius", "longest", "least"))

    def to_where_it_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 2048):
                part = batch.slice(lo, 2048)
                reaches = cells_reached(matrix(part.column("v"), width), ring_centres, radius, longest, least)
                for group in range(len(groups)):
                    rows = pa.array(np.flatnonzero(reaches[:, ring_group == group].any(axis=1)))
                    if len(rows):
                        yield pa.RecordBatch.from_arrays([*(part.column(c).take(rows) for c in ("vec_id", "v")), pa.array(np.full(len(rows), group, np.int32))], ["vec_id", "v", "place"])

    copied = placed.select("vec_id", "v").mapInArrow(to_where_it_counts, f"vec_id bigint, v {kind}, place int")
    sizes = {number: sum(asked[c] for c in cells) for number, cells in enumerate(groups)}
    answers = search(placed.where("asks").withColumn("place", mapped(group_of)[F.col("cell")]), copied, sizes, sum(r.size for r in summary.values()))
    return answers.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def run_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best partners, by inner product in steps of 1/256, of every fiftieth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings")
    finite = F.expr(FINITE.replace("v is", "embedding is").replace("(v,", "(embedding,"))
    steps = F.when(finite, F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)))
    return top_inner_products(vectors.select("vec_id", steps.alias("v")), F.col("vec_id") % 50 == 0)
