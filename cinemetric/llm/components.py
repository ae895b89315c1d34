"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.session import new_run_dir, save_table


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    In each round every node joins the neighbour with the smallest random priority, if
    that is below its own, and the graph shrinks to the nodes that were joined. The
    priorities are drawn anew each round, so long chains take about log n rounds. Each
    round is written to the shared folder: a lost executor costs no earlier round, and
    no node's neighbours are ever gathered in one place. Null ends are ignored.
    """
    spark = links.sparkSession
    base = new_run_dir(spark, "components")
    links = links.select("a", "b").where("a <> b")
    edges = save_table(links.union(links.select("b", "a")).distinct(), f"{base}/edges-0")
    placed = save_table(edges.select(F.col("a").alias("node"), F.col("a").alias("at")).distinct(), f"{base}/at-0")
    turn = 0
    while not edges.isEmpty():
        turn += 1
        order = lambda name: F.struct(F.xxhash64(F.lit(turn), F.col(name)).alias("priority"), F.col(name).alias("id"))
        moves = save_table(
            edges.groupBy("a")
            .agg(F.min(order("b")).alias("best"))
            .select("a", F.least("best", order("a"))["id"].alias("to")),
            f"{base}/moves-{turn}",
        )
        far = moves.select(F.col("a").alias("b"), F.col("to").alias("b_to"))
        edges = save_table(
            edges.join(moves, "a").join(far, "b").where("to <> b_to").select(F.col("to").alias("a"), F.col("b_to").alias("b")).distinct(),
            f"{base}/edges-{turn}",
        )
        placed = save_table(
            placed.join(moves.withColumnRenamed("a", "at"), "at", "left").select("node", F.coalesce("to", "at").alias("at")),
            f"{base}/at-{turn}",
        )
    names = placed.groupBy("at").agg(F.min("node").alias("component"))
    return placed.join(names, "at").select("node", "component")
