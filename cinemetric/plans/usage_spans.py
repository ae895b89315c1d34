"""Answers how much the service was used in any span of hours, from one stored summary an hour.

A summary holds a sketch of the keys used and one of the nodes' CPU use. Sketches of several
hours merge into that of the whole span, so a dashboard never goes back to the raw rows, and
late rows only change the summary of their own hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetric.functions.time import HOUR_MS, floor_ms, hour_start
from cinemetric.operators.keyed_state import with_defaults
from cinemetric.plans.monitoring import CPU, LOG, cpu_utilisation
from cinemetric.session import new_run_dir, save_table
from cinemetric.sources.tables import read_table

# 2 ** 12 registers: a standard error of 1.6 percent of the number of keys.
KEY_SKETCH_BITS = 12
# Size of the quantile sketches: ranks are off by less than half a percent.
QUANTILE_SKETCH_SIZE = 1000


def hourly_summaries(log: DataFrame, cpu: DataFrame) -> DataFrame:
    """``(hour, key_sketch, cpu_values, cpu_sketch)`` for each UTC hour that has an operation or a CPU value.

    Repeated rows change nothing: a sketch of distinct keys ignores copies, and CPU use is computed from distinct samples.
    """
    keys = with_defaults(log).groupBy(hour_start(F.col("ts")).alias("hour")).agg(F.hll_sketch_agg("key", KEY_SKETCH_BITS).alias("key_sketch"))
    hour = F.timestamp_millis(floor_ms(F.col("ts_ms"), HOUR_MS)).alias("hour")
    use = cpu_utilisation(cpu).groupBy(hour).agg(
        F.count("cpu_utilisation").alias("cpu_values"), F.kll_sketch_agg_double("cpu_utilisation", QUANTILE_SKETCH_SIZE).alias("cpu_sketch")
    )
    return keys.join(use, "hour", "full")


def usage_spans(summaries: DataFrame) -> DataFrame:
    """Keys used and CPU use for every pair of hours, both included, from :func:`hourly_summaries` alone.

    The spans that start at one hour are answered by one running merge over the hours after it.
    """
    every = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    starts = summaries.select("hour", F.collect_list("hour").over(every).alias("earlier")).select("hour", F.explode("earlier").alias("from_hour"))
    span = Window.partitionBy("from_hour").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    merged = starts.join(summaries, "hour").select(
        "from_hour",
        F.col("hour").alias("to_hour"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("key_sketch").over(span)), F.lit(0)).alias("approx_keys"),
        F.coalesce(F.sum("cpu_values").over(span), F.lit(0)).alias("cpu_values"),
        F.kll_merge_agg_double("cpu_sketch").over(span).alias("cpu"),
    )
    quantile = lambda q: F.when(F.col("cpu_values") > 0, F.kll_sketch_get_quantile_double("cpu", F.lit(q)))
    return merged.select("from_hour", "to_hour", "approx_keys", "cpu_values", quantile(0.5).alias("cpu_p50"), quantile(0.95).alias("cpu_p95"))


def usage_span_report_job(spark: SparkSession, log: DataFrame, cpu: DataFrame, out_dir: str) -> DataFrame:
    """Write the hourly summaries to ``out_dir`` and answer every span from them."""
    return usage_spans(save_table(hourly_summaries(log, cpu), f"{out_dir}/summaries"))


def run_usage_span_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage_span_report_job(spark, read_table(spark, base_dir, LOG), read_table(spark, base_dir, CPU), new_run_dir(spark, "usage-spans"))
