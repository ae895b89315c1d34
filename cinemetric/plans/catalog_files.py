"""Catalogue deliveries as CSV files (``catalog_lines``): parsing, quarantine, merge, jobs.

The analysis job is the catalogue report end to end: parse the files, profile,
clean, and write every report, timing the genre aggregation and the whole run. The
parsed rows are written once and read back, so the reports do not re-parse the files
and a lost executor recomputes from that table, not from the raw lines.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.plans import catalogue
from cinemetric.session import new_run_dir, save_table
from cinemetric.sources import catalog_csv
from cinemetric.sources.csv_files import read_csv, read_csv_quoted
from cinemetric.sources.tables import read_table

LINES = "catalog_lines"
CATALOGUE_COLUMNS = catalogue.CATALOGUE_COLUMNS


def catalog_delivery_merge(catalog: DataFrame, parsed: DataFrame) -> DataFrame:
    """Upsert parsed deliveries into the catalogue by movie id; later files win.

    For every id in the deliveries, its record with the greatest (file_name, line_no)
    replaces all catalogue rows with that id. Delivered rows without an id are added;
    catalogue rows whose id is null or not delivered pass unchanged.
    """
    cols = list(CATALOGUE_COLUMNS)
    keyed = parsed.filter(F.col("movie_id").isNotNull())
    latest = keyed.groupBy("movie_id").agg(
        F.max_by(F.struct(*cols), F.struct("file_name", "line_no")).alias("r")
    ).select("r.*")
    kept = catalog.select(*cols).join(latest.select("movie_id"), "movie_id", "left_anti")
    unkeyed = parsed.filter(F.col("movie_id").isNull()).select(*cols)
    return latest.select(*cols).unionByName(unkeyed).unionByName(kept)


def schema_report(df: DataFrame) -> DataFrame:
    """Column names and Spark types, in order."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column string, type string")


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def parse_job(spark: SparkSession, lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse once and write ``records`` partitioned by outcome.

    ``records/outcome=parsed`` is the parsed-rows table and
    ``records/outcome=quarantine`` the quarantine table, both from a single pass.
    Returns ``(rows, malformed)`` read from them.
    """
    records = catalog_csv.parsed_records(lines).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("parsed")).otherwise(F.lit("quarantine"))
    )
    records.write.mode("overwrite").partitionBy("outcome").parquet(f"{out_dir}/records")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in records.schema.fields)
    written = spark.read.schema(schema).parquet(f"{out_dir}/records")
    return catalog_csv.split_outcomes(written)


def write_catalogue_reports(
    spark: SparkSession, raw: DataFrame, out_dir: str, parallel_reports: int = 4
) -> dict[str, float]:
    """Write the profile and every catalogue report of ``raw`` under ``out_dir``.

    Tables: schema, preview, missing_value_profile, cleaning_audit, summary_statistics,
    genre_ratings, top_rated_movies, yearly_rating_trend, top_movies_per_genre,
    genre_volume. The reports are independent, so up to ``parallel_reports`` run as
    concurrent Spark jobs, keeping the cluster busy while each small report waits on
    its own stages. Returns the seconds each report took.
    """
    reports = {
        "genre_volume": catalogue.genre_volume(raw),  # first, as another report waits for it
        "schema": schema_report(raw),
        "preview": catalogue.catalog_preview(raw),
        "missing_value_profile": catalogue.missing_value_profile(raw),
        "cleaning_audit": catalogue.cleaning_audit(raw),
        "summary_statistics": catalogue.summary_statistics(raw),
        "top_rated_movies": catalogue.top_rated_movies(raw),
        "yearly_rating_trend": catalogue.yearly_rating_trend(raw),
        "top_movies_per_genre": catalogue.top_movies_per_genre(raw),
    }

    def write(name: str) -> float:
        began = time.perf_counter()
        _write(reports[name], f"{out_dir}/{name}")
        seconds = time.perf_counter() - began
        if name == "genre_volume":  # the best-rated genres are a part of it
            _write(catalogue.best_genres(spark.read.parquet(f"{out_dir}/{name}")), f"{out_dir}/genre_ratings")
        return seconds

    with ThreadPoolExecutor(max_workers=parallel_reports) as pool:
        return dict(zip(reports, pool.map(write, reports)))


def _finish(spark: SparkSession, out_dir: str, seconds: dict[str, float], start: float) -> DataFrame:
    timings = [("genre_volume", seconds["genre_volume"]), ("whole_job", time.perf_counter() - start)]
    _write(spark.createDataFrame(timings, "step string, seconds double"), f"{out_dir}/timings")
    return spark.read.parquet(f"{out_dir}/genre_volume").orderBy(F.col("movie_count").desc(), "genre")


def catalogue_analysis_job(
    spark: SparkSession, lines: DataFrame, out_dir: str, parallel_reports: int = 4
) -> DataFrame:
    """Parse the delivered CSV lines, profile, clean and report; write every result.

    Tables written: records (parsed rows and quarantine, partitioned by outcome), the
    reports of :func:`write_catalogue_reports` (computed from the written parsed rows)
    and timings (seconds of the genre aggregation and of the whole job). Returns the
    genre volume table.
    """
    start = time.perf_counter()
    parsed, _ = parse_job(spark, lines, out_dir)
    seconds = write_catalogue_reports(spark, parsed.select(*CATALOGUE_COLUMNS), out_dir, parallel_reports)
    return _finish(spark, out_dir, seconds, start)


def as_catalogue(raw: DataFrame) -> DataFrame:
    """The catalogue columns with their types; text that is no number, and absent columns, become null."""

    def typed(name: str, kind: str) -> Column:
        if name not in raw.columns:
            return F.lit(None).cast(kind)
        value = F.col(f"`{name}`")
        if kind == "bigint":  # whole numbers may be written 7.0
            return F.coalesce(value.try_cast(kind), value.try_cast("double").try_cast(kind))
        return value.try_cast(kind)

    return raw.select(*[typed(name, kind).alias(name) for name, kind in catalog_csv.CATALOGUE_SCHEMA])


def catalogue_report_from_csv(
    spark: SparkSession, path: str, out_dir: str, quoted: bool = True, parallel_reports: int = 4
) -> DataFrame:
    """Every catalogue report from CSV files at ``path`` in one call.

    ``quoted`` picks the reader (see :mod:`cinemetric.sources.csv_files`). The rows are
    written once as Parquet and the reports read that table. Returns the genre volume.
    """
    start = time.perf_counter()
    raw = read_csv_quoted(spark, path) if quoted else read_csv(spark, path)
    rows = save_table(as_catalogue(raw), f"{out_dir}/rows")
    seconds = write_catalogue_reports(spark, rows, out_dir, parallel_reports)
    return _finish(spark, out_dir, seconds, start)


def catalogue_volume_benchmark_job(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse the files and compute the lenient genre volume; write it and the elapsed time."""
    start = time.perf_counter()
    rows = catalog_csv.parse_catalog_files(lines)
    _write(catalogue.genre_volume_lenient(rows), f"{out_dir}/genre_volume_lenient")
    elapsed = time.perf_counter() - start
    _write(spark.createDataFrame([("read_to_result", elapsed)], "step string, seconds double"), f"{out_dir}/timings")
    return spark.read.parquet(f"{out_dir}/genre_volume_lenient").orderBy(F.col("movie_count").desc(), "genre")


# ---------------------------------------------------------------- table runners


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, LINES)


def run_parse_catalog_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse the deliveries, write parsed rows and quarantine; return the parsed rows."""
    return parse_job(spark, _lines(spark, base_dir), new_run_dir(spark, "catalog-parse"))[0]


def run_catalog_malformed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse the deliveries, write parsed rows and quarantine; return the quarantine."""
    return parse_job(spark, _lines(spark, base_dir), new_run_dir(spark, "catalog-parse"))[1]


def run_catalog_header_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each delivery file's header columns with the type their values suggest."""
    return catalog_csv.catalog_header_schema(_lines(spark, base_dir))


def run_parse_catalog_csv_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The deliveries as a plain line-per-record CSV reader with inferred types sees them."""
    return catalog_csv.read_lines_positionally(_lines(spark, base_dir))


def run_catalog_delivery_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse the deliveries, then write the merged catalogue."""
    out = new_run_dir(spark, "catalog-merge")
    parsed, _ = parse_job(spark, _lines(spark, base_dir), out)
    merged = catalog_delivery_merge(read_table(spark, base_dir, catalogue.CATALOGUE), parsed)
    return save_table(merged, f"{out}/merged")


def run_catalogue_analysis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalogue_analysis_job(spark, _lines(spark, base_dir), new_run_dir(spark, "catalogue-analysis"))


def run_catalogue_volume_benchmark_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalogue_volume_benchmark_job(
        spark, _lines(spark, base_dir), new_run_dir(spark, "catalogue-volume-benchmark")
    )
