"""All combinations of tags that many rows carry together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.session import new_run_dir, save_table


def frequent_sets(rows: DataFrame, min_support: int) -> DataFrame:
    """``(tag_set, tag_count, row_count, mean)`` of every set of tags that ``min_support`` rows carry, of any size.

    ``rows`` has ``tags``, an array without repeats, and ``value``, whose mean is taken. Tags in a
    set are in binary order and joined with ``/``, which no tag may hold. A set can only be
    frequent if it is so without its last tag, so each round extends the frequent sets by one later tag
    of the rows that carry them, and the rounds end when none is left. Rows with equal tags are
    merged first.
    """
    folder = new_run_dir(rows.sparkSession, "frequent-sets")
    single = rows.select(F.explode("tags").alias("tag")).groupBy("tag").count().where(F.col("count") >= min_support).select("tag")
    tagged = rows.withColumn("row", F.monotonically_increasing_id())
    tagged = save_table(tagged.select("row", "value", F.explode("tags").alias("tag")), f"{folder}/tags").join(single, "tag", "left_semi")
    merged = tagged.groupBy("row", "value").agg(F.array_sort(F.collect_list("tag")).alias("tags"))
    merged = merged.groupBy("tags").agg(F.count(F.lit(1)).alias("rows"), F.sum("value").alias("total"))
    later = F.posexplode(F.col("tags")).alias("at", "tag")
    held = save_table(merged.select("tags", "rows", "total", later).select("tags", "rows", "total", "at", F.col("tag").alias("tag_set")), f"{folder}/rows-1")
    found: list[DataFrame] = []
    while True:
        size = len(found) + 1
        counted = held.groupBy("tag_set").agg(F.sum("rows").alias("row_count"), (F.sum("total") / F.sum("rows")).alias("mean")).where(F.col("row_count") >= min_support)
        counted = save_table(counted.select("tag_set", F.lit(size).alias("tag_count"), "row_count", "mean"), f"{folder}/sets-{size}")
        found.append(counted)
        if counted.isEmpty():
            return reduce(DataFrame.unionByName, found)
        following = F.filter(F.transform("tags", lambda tag, at: F.struct(at.alias("at"), tag.alias("tag"))), lambda t: t["at"] > F.col("at"))
        longer = held.join(counted, "tag_set", "left_semi").withColumn("next", F.explode(following))
        longer = longer.select("tags", "rows", "total", F.col("next.at").alias("at"), F.concat("tag_set", F.lit("/"), "next.tag").alias("tag_set"))
        held = save_table(longer, f"{folder}/rows-{size + 1}")
