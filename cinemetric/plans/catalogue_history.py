"""Every version of each movie, across the catalogue and the CSV deliveries after it.

The history is a table of versions that only grows: a run reads the files that arrived since
the last one, compares their records with the current versions of the movies they hold, and
appends what changed. Earlier versions are never rewritten; which one is current follows from
the numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.operators.scan import neighbours, running_count
from cinemetric.plans.catalog_files import LINES, parse_job
from cinemetric.plans.catalogue import CATALOGUE, CATALOGUE_COLUMNS
from cinemetric.plans.commits import FILES_SCHEMA, commit, committed, next_files
from cinemetric.session import new_run_dir, save_table
from cinemetric.sources.tables import read_table

VALUES = [c for c in CATALOGUE_COLUMNS if c != "movie_id"]


def record_order() -> Column:
    """Catalogue rows first, by vote count and then the other columns; delivered ones by file and line."""
    by_values = F.struct("rating_count", *[c for c in CATALOGUE_COLUMNS if c != "rating_count"])
    return F.struct(F.coalesce("file_name", F.lit("")), F.coalesce("line_no", F.lit(0)), F.when(F.col("file_name").isNull(), by_values))


def new_versions(records: DataFrame, current: DataFrame, work_dir: str) -> DataFrame:
    """The ``records`` that change a movie, numbered after its version in ``current``.

    Both hold the catalogue's columns; records also have ``file_name`` and ``line_no``, null for
    catalogue rows. A record is compared with the one before it, whether or not that one changed
    anything. Each file's records of a movie are ordered on their own, and only their first and
    last rows meet those of other files, so an id that very many records carry is spread out.
    """
    known = current.select(*CATALOGUE_COLUMNS, F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"), F.lit(True).alias("known"))
    rows = records.select(*CATALOGUE_COLUMNS, "file_name", "line_no", F.lit(False).alias("known")).unionByName(known)
    rows = rows.where("movie_id is not null").withColumn("at", record_order())
    file_block = F.coalesce("file_name", F.lit(""))
    compared = neighbours(rows, ["movie_id"], "at", VALUES, file_block)
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"prev_{c}")), F.lit(c)) for c in sorted(VALUES)]
    first = F.col("prev_at").isNull()
    changed = F.when(first, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    changes = compared.withColumn("changed", changed).where(~F.col("known") & (first | (F.size("changed") > 0)))
    changes = save_table(changes.select(*CATALOGUE_COLUMNS, "changed", "file_name", "line_no", "at"), f"{work_dir}/changes")
    numbered = running_count(changes, ["movie_id"], "at", "number", file_block)
    earlier = current.select("movie_id", F.col("version").alias("earlier"))
    version = (F.col("number") + F.coalesce("earlier", F.lit(0))).cast("int").alias("version")
    return numbered.join(earlier, "movie_id", "left").select(*CATALOGUE_COLUMNS, version, "changed", "file_name", "line_no")


def read_history(spark: SparkSession, out_dir: str, steps: int) -> DataFrame:
    """All versions that the first ``steps`` steps wrote."""
    return spark.read.parquet(*[f"{out_dir}/versions/{i:08d}" for i in range(1, steps + 1)])


def with_current(versions: DataFrame) -> DataFrame:
    """``versions`` with ``is_current``, true for each movie's last one."""
    last = versions.groupBy("movie_id").agg(F.max("version").alias("last"))
    return versions.join(last, "movie_id").withColumn("is_current", F.col("version") == F.col("last")).drop("last")


def catalogue_history_job(spark: SparkSession, catalog: DataFrame, lines: DataFrame, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Extend the history at ``out_dir`` by the files in ``lines`` it doesn't have yet; return it whole.

    The first run starts from ``catalog``. Every run takes the next files in the order of their
    names, at most ``max_files`` of them, reads only their lines, and writes their records and
    the malformed ones below ``deliveries``. Adding files over several runs gives the same
    history as all at once. A file that sorts before one already applied would change versions
    that were handed out, so it is refused with an error.
    """
    steps = committed(spark, out_dir, FILES_SCHEMA)
    step = len(steps) + 1
    arrived, last_file = next_files(spark, out_dir, lines, steps, max_files)
    if steps and last_file == steps[-1]["last_file"]:
        return with_current(read_history(spark, out_dir, len(steps)))

    records, _ = parse_job(spark, arrived, f"{out_dir}/deliveries/{step:08d}")
    records = records.select(*CATALOGUE_COLUMNS, "file_name", "line_no")
    if steps:
        touched = read_history(spark, out_dir, len(steps)).join(records.select("movie_id").distinct(), "movie_id", "left_semi")
        current = touched.groupBy("movie_id").agg(F.max_by(F.struct("version", *VALUES), "version").alias("row")).select("movie_id", "row.*")
    else:
        first = catalog.select(*CATALOGUE_COLUMNS).distinct()
        records = records.unionByName(first, allowMissingColumns=True)
        current = first.limit(0).withColumn("version", F.lit(0))
    work = new_run_dir(spark, "catalogue-history")
    current = save_table(current, f"{work}/current")
    new_versions(records, current, work).write.mode("overwrite").parquet(f"{out_dir}/versions/{step:08d}")
    commit(spark, out_dir, {"step": step, "last_file": last_file})
    return with_current(read_history(spark, out_dir, step))


def run_catalogue_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history of every movie over the catalogue and all deliveries."""
    return catalogue_history_job(spark, read_table(spark, base_dir, CATALOGUE), read_table(spark, base_dir, LINES), new_run_dir(spark, "catalogue-history"))
