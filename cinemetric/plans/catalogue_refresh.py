"""Genre and year reports kept current while CSV deliveries update the catalogue.

Both reports are sums, so a delivery changes them by what it puts in less what it replaces. A
run reads the new files and the rows of the movies they hold, never the rest of the catalogue,
and adds the changes of each file to the totals of the run before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetric.operators.cleaning import clean_catalogue, within
from cinemetric.operators.tags import explode_tags
from cinemetric.plans.catalog_files import LINES, parse_job
from cinemetric.plans.catalogue import CATALOGUE
from cinemetric.plans.commits import FILES_SCHEMA, commit, committed, next_files
from cinemetric.session import new_run_dir, save_table
from cinemetric.sources.tables import read_table

MOVIE = ["movie_id", "year", "rating_score", "genres"]
LABEL = ["report", "label"]
TOTALS_SCHEMA = "report string, label string, movie_count bigint, rating_sum double"
CHANGES_SCHEMA = "file_name string, report string, label string, movie_count bigint, avg_rating double"


def label_sums(rows: DataFrame, by: list[str], sign: Column, years: tuple[int, int] = (1980, 2025)) -> DataFrame:
    """Clean rows and their scores by ``by`` and label of both reports; ``sign`` is -1 for rows taken out."""
    clean = clean_catalogue(rows).withColumn("sign", sign)
    genres = explode_tags(clean, "genres", "label").select(*by, F.lit("genre").alias("report"), "label", "sign", "rating_score")
    in_years = within(clean, "year", *years).select(*by, F.lit("year").alias("report"), F.col("year").cast("string").alias("label"), "sign", "rating_score")
    return genres.unionByName(in_years).groupBy(*by, *LABEL).agg(
        F.sum("sign").cast("bigint").alias("movie_count"), F.sum(F.col("sign") * F.col("rating_score")).alias("rating_sum")
    )


def replacements(put: DataFrame, before: DataFrame) -> DataFrame:
    """Rows that each file puts in (``sign`` 1) and takes out (-1).

    ``put`` has one record of a movie for each file, and all records without an id; ``before``
    has the rows that the movies had until now.
    """
    following = F.lead("file_name").over(Window.partitionBy("movie_id").orderBy("file_name"))
    keyed = put.where("movie_id is not null")
    replaced = keyed.withColumn("file_name", following).where("file_name is not null")
    first = keyed.groupBy("movie_id").agg(F.min("file_name").alias("file_name"))
    taken = replaced.unionByName(before.join(first, "movie_id").select(*MOVIE, "file_name"))
    return put.withColumn("way", F.lit(1)).unionByName(taken.withColumn("way", F.lit(-1)))


def _steps(spark: SparkSession, folder: str, steps: int, schema: str) -> DataFrame:
    """Tables that the steps so far wrote, with the ``step`` of each row."""
    return spark.read.schema(f"{schema}, step int").option("basePath", folder).parquet(*[f"{folder}/step={i}" for i in range(1, steps + 1)])


def _newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in (*keys, "step")]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "step").alias("row")).select(*keys, "row.*")


def catalogue_reports_refresh_job(spark: SparkSession, catalog: DataFrame, lines: DataFrame, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Apply the files in ``lines`` that came since the last run; return how each file so far moved the reports.

    One row for each file, report (``genre`` or ``year``) and label that a row put in or taken
    out by the file carries: the label's count and mean score after that file, 0 and null if it
    has left the report. The first run starts from ``catalog``. Files apply in the order of
    their names, at most ``max_files`` in one run; the last record of a movie in a file replaces
    all its rows. The reports themselves are written to ``reports`` after every run.
    """
    steps = committed(spark, out_dir, FILES_SCHEMA)
    step = len(steps) + 1
    arrived, last_file = next_files(spark, out_dir, lines, steps, max_files)
    if steps and last_file == steps[-1]["last_file"]:
        return _steps(spark, f"{out_dir}/changes", len(steps), CHANGES_SCHEMA).drop("step")

    movie_schema = ", ".join(f"{c} {catalog.schema[c].dataType.simpleString()}" for c in MOVIE)
    records, _ = parse_job(spark, arrived, f"{out_dir}/deliveries/{step:08d}")
    last = records.where("movie_id is not null").groupBy("movie_id", "file_name").agg(F.max_by(F.struct(*MOVIE[1:]), "line_no").alias("row"))
    put = last.select("movie_id", "row.*", "file_name").unionByName(records.where("movie_id is null").select(*MOVIE, "file_name"))
    put = save_table(put, f"{out_dir}/put/step={step}")
    ids = put.select("movie_id").distinct()
    rows = catalog.select(*MOVIE).join(ids, "movie_id", "left_semi")
    if steps:
        delivered = _steps(spark, f"{out_dir}/put", len(steps), f"{movie_schema}, file_name string").join(ids, "movie_id", "left_semi")
        delivered = delivered.groupBy("movie_id").agg(F.max_by(F.struct(*MOVIE[1:]), "file_name").alias("row")).select("movie_id", "row.*")
        rows = rows.join(delivered, "movie_id", "left_anti").unionByName(delivered)
        totals = _newest(_steps(spark, f"{out_dir}/totals", len(steps), TOTALS_SCHEMA), LABEL)
    else:
        totals = label_sums(catalog.select(*MOVIE), [], F.lit(1))
    totals = save_table(totals, f"{new_run_dir(spark, 'reports-refresh')}/totals")

    moved = label_sums(replacements(put, rows), ["file_name"], F.col("way"))
    upto = Window.partitionBy(*LABEL).orderBy("file_name")
    known = totals.withColumnsRenamed({"movie_count": "count_before", "rating_sum": "sum_before"})
    after = lambda change, before: (F.coalesce(before, F.lit(0)) + F.sum(change).over(upto)).alias(change)
    moved = moved.join(known, LABEL, "left").select("file_name", *LABEL, after("movie_count", F.col("count_before")), after("rating_sum", F.col("sum_before")))
    moved = save_table(moved, f"{out_dir}/moved/step={step}")
    average = F.when(F.col("movie_count") > 0, F.col("rating_sum") / F.col("movie_count")).alias("avg_rating")
    moved.select("file_name", *LABEL, "movie_count", average).write.mode("overwrite").parquet(f"{out_dir}/changes/step={step}")

    latest = moved.groupBy(*LABEL).agg(F.max_by(F.struct("movie_count", "rating_sum"), "file_name").alias("row")).select(*LABEL, "row.*")
    current = totals.join(latest, LABEL, "left_anti").unionByName(latest).where("movie_count > 0")
    (latest if steps else current.unionByName(latest.where("movie_count = 0"))).write.mode("overwrite").parquet(f"{out_dir}/totals/step={step}")
    current.select(*LABEL, "movie_count", average).write.mode("overwrite").partitionBy("report").parquet(f"{out_dir}/reports/{step:08d}")
    commit(spark, out_dir, {"step": step, "last_file": last_file})
    return _steps(spark, f"{out_dir}/changes", step, CHANGES_SCHEMA).drop("step")


def run_catalogue_reports_refresh_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each delivery moved the genre and year reports."""
    catalog, lines = read_table(spark, base_dir, CATALOGUE), read_table(spark, base_dir, LINES)
    return catalogue_reports_refresh_job(spark, catalog, lines, new_run_dir(spark, "catalogue-reports"))
