"""Run one report over a folder of Parquet tables and write the result as Parquet.

    python -m cinemetric REPORT TABLES_DIR OUT_DIR [--show N]
    python -m cinemetric csv CSV_PATH OUT_DIR [--plain] [--show N]

REPORT is a report name such as genre_volume, kv_get_hit_ratio or cpu_utilisation
(see the README); ``python -m cinemetric --list`` prints them all. ``csv`` reads catalogue
CSV files instead and writes every catalogue report to a folder of its own below OUT_DIR;
``--plain`` takes each physical line as a record, which splits large files. The session comes
from the environment (spark-submit settings); ``spark.checkpoint.dir`` must name a
folder every executor can reach when the report writes intermediate tables.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from cinemetric.plans.catalog_files import catalogue_report_from_csv
from cinemetric.session import save_table

# Modules holding reports, and the prefix of their (spark, tables_dir) functions.
MODULES = (
    ("cinemetric.plans.catalogue", "run_"),
    ("cinemetric.plans.catalog_files", "run_"),
    ("cinemetric.plans.prediction", "run_"),
    ("cinemetric.plans.kv", "run_"),
    ("cinemetric.plans.kv_jobs", "run_"),
    ("cinemetric.plans.monitoring", "run_"),
    ("cinemetric.streaming.kv_stream", "table_"),
    ("cinemetric.streaming.metrics_stream", "table_"),
)


def reports() -> dict:
    """Report name to its ``(spark, tables_dir)`` function, found by naming convention."""
    found = {}
    for module_name, prefix in MODULES:
        module = importlib.import_module(module_name)
        for attr in dir(module):
            if attr.startswith(prefix) and callable(getattr(module, attr)):
                found[attr[len(prefix):]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cinemetric", description=__doc__.split("\n\n")[0])
    parser.add_argument("report", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--show", type=int, default=0, help="also print the first N rows")
    parser.add_argument("--plain", action="store_true", help="with csv: one record per line")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    args = parser.parse_args(argv)
    available = reports()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.report and args.tables_dir and args.out_dir):
        parser.error("REPORT, TABLES_DIR and OUT_DIR are required")
    if args.report != "csv" and args.report not in available:
        parser.error(f"unknown report {args.report!r}; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"cinemetric-{args.report}").getOrCreate()
    if args.report == "csv":
        result = catalogue_report_from_csv(spark, args.tables_dir, args.out_dir, quoted=not args.plain)
    else:
        result = save_table(available[args.report](spark, args.tables_dir), args.out_dir)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
