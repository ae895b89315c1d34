"""Monitoring panels over the three metric feeds.

* ``node_cpu_samples``: cumulative CPU seconds per (instance, job, cpu, mode).
* ``container_memory_samples``: working-set bytes per (namespace, pod, container, image).
* ``target_up_samples``: scrape status 1/0 per (job, instance).

CPU use is ``100 * (1 - avg by (instance) (rate(cpu{mode="idle"}[1m])))``; pod memory
is ``sum by (pod) (memory{namespace="monitoring", container!="", image!=""}) / 2^20``;
target status is ``up``. All are evaluated every 15 seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.functions.time import HOUR_MS, floor_ms, minute_start
from cinemetric.operators.as_of import join_as_of
from cinemetric.operators.keyed_state import dedup_log
from cinemetric.operators.level_shifts import level_shifts
from cinemetric.operators.metrics import (
    BYTES_PER_MIB,
    ROWS_PER_BLOCK,
    STEP_MS,
    counter_rate as _rate,
    instant_values as _instant,
    select_series,
    with_empty_labels,
)
from cinemetric.operators.scan import neighbours, running_count, seq_blocks, time_blocks
from cinemetric.session import new_run_dir, save_table
from cinemetric.sources.tables import read_table

CPU = "node_cpu_samples"
MEMORY = "container_memory_samples"
UP = "target_up_samples"
LOG = "kv_ops_log"
CPU_SERIES = ["instance", "job", "cpu", "mode"]
MEMORY_SERIES = ["namespace", "pod", "container", "image"]
UP_SERIES = ["job", "instance"]
GAP_MS = 30_000


# ---------------------------------------------------------------- CPU


def counter_rate(cpu: DataFrame) -> DataFrame:
    """One-minute per-second rate of every CPU counter series, every 15 seconds."""
    return _rate(cpu, CPU_SERIES)


def _idle_rates(cpu: DataFrame) -> DataFrame:
    return _rate(select_series(cpu, eq={"mode": "idle"}), CPU_SERIES)


def cpu_utilisation(cpu: DataFrame) -> DataFrame:
    """Per instance and T: 100 * (1 - mean idle rate over its cpus)."""
    return (
        _idle_rates(cpu)
        .groupBy("instance", "ts_ms")
        .agg((F.lit(100.0) * (F.lit(1.0) - F.avg("rate"))).alias("cpu_utilisation"))
    )


def cluster_cpu_utilisation(cpu: DataFrame) -> DataFrame:
    """Per T: 100 * (1 - mean idle rate over every idle series of every node)."""
    return (
        _idle_rates(cpu)
        .groupBy("ts_ms")
        .agg((F.lit(100.0) * (F.lit(1.0) - F.avg("rate"))).alias("cpu_utilisation"))
        .orderBy("ts_ms")
    )


def cpu_utilisation_hourly(cpu: DataFrame) -> DataFrame:
    """Per instance and UTC hour: evaluations, mean and maximum CPU use."""
    return (
        cpu_utilisation(cpu)
        .groupBy("instance", floor_ms(F.col("ts_ms"), HOUR_MS).alias("hour_ms"))
        .agg(
            F.count(F.lit(1)).alias("evals"),
            F.avg("cpu_utilisation").alias("avg_utilisation"),
            F.max("cpu_utilisation").alias("max_utilisation"),
        )
        .orderBy("instance", "hour_ms")
    )


def cpu_sample_quality(cpu: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Per series: rows, repeated rows, distinct timestamps, NaN timestamps, gaps, largest gap."""
    per_row = cpu.groupBy(*CPU_SERIES, "ts_ms", "value").agg(F.count(F.lit(1)).alias("n"))
    per_ts = per_row.groupBy(*CPU_SERIES, "ts_ms").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max(F.isnan("value")).alias("is_nan"),
    )
    per_ts = neighbours(per_ts, CPU_SERIES, "ts_ms", [], seq_blocks(cpu, "ts_ms", ROWS_PER_BLOCK))
    gap = F.col("ts_ms") - F.col("prev_ts_ms")
    return per_ts.groupBy(*CPU_SERIES).agg(
        F.sum("rows").alias("rows"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("repeated_rows"),
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("is_nan")).alias("nan_samples"),
        F.count_if(gap > F.lit(gap_ms)).alias("gaps"),
        F.coalesce(F.max(gap), F.lit(0)).alias("max_gap_ms"),
    )


def repeated_cpu_rows(cpu: DataFrame) -> DataFrame:
    """The surplus copies of exactly repeated sample rows, for quarantine."""
    counted = cpu.groupBy(*cpu.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.filter(F.col("copies") > 1).withColumn("surplus", F.col("copies") - 1)


def counter_resets(cpu: DataFrame) -> DataFrame:
    """Per series: samples lower than their predecessor (reboots), and the first such time."""
    s = cpu.dropDuplicates([*CPU_SERIES, "ts_ms"]).filter(~F.isnan("value"))
    s = neighbours(s, CPU_SERIES, "ts_ms", ["value"], seq_blocks(cpu, "ts_ms", ROWS_PER_BLOCK))
    reset = F.col("value") < F.col("prev_value")
    return s.groupBy(*CPU_SERIES).agg(
        F.count_if(reset).alias("resets"),
        F.min(F.when(reset, F.col("ts_ms"))).alias("first_reset_ts_ms"),
    )


def cpu_anomaly_flags(cpu: DataFrame, threshold: float = 3.5) -> DataFrame:
    """CPU values far from their node's usual level, by a robust z-score.

    Each node's usual level is the median of its 15-second CPU use over the span, and
    its spread the median absolute deviation (scaled by 1.4826 to match a standard
    deviation under normality). A value is flagged when it lies more than
    ``threshold`` spreads from the median. Where more than half of the values equal the
    median, the mean absolute deviation (scaled by 1.2533) is the spread. Medians are approximate (percentile_approx)
    and computed per node by partial aggregation, so no node's values are gathered. CPU use
    is written to the shared folder once, since each of these steps reads it.
    """
    util = save_table(cpu_utilisation(cpu), f"{new_run_dir(cpu.sparkSession, 'cpu-anomaly')}/utilisation")
    med = util.groupBy("instance").agg(F.percentile_approx("cpu_utilisation", 0.5, 10000).alias("median"))
    dev = util.join(med, "instance").withColumn("absdev", F.abs(F.col("cpu_utilisation") - F.col("median")))
    mad = dev.groupBy("instance").agg(F.percentile_approx("absdev", 0.5, 10000).alias("mad"), F.avg("absdev").alias("mean_dev"))
    scored = dev.join(mad, "instance").withColumn(
        "robust_z",
        (F.col("cpu_utilisation") - F.col("median"))
        / F.when(F.col("mad") > 0, F.lit(1.4826) * F.col("mad")).otherwise(F.greatest(F.lit(1.2533) * F.col("mean_dev"), F.lit(1e-6))),
    )
    return scored.filter(F.abs(F.col("robust_z")) > F.lit(threshold)).select(
        "instance", "ts_ms", "cpu_utilisation", F.col("median").alias("usual_utilisation"), "robust_z"
    )


# ---------------------------------------------------------------- memory


def instant_values(memory: DataFrame) -> DataFrame:
    """Latest value of every memory series at each T, five-minute lookback; null labels as ''."""
    return _instant(with_empty_labels(memory, MEMORY_SERIES), MEMORY_SERIES)


def _named_containers(memory: DataFrame, namespace: str | None) -> DataFrame:
    eq = {"namespace": namespace} if namespace is not None else {}
    picked = select_series(memory, eq=eq, ne={"container": "", "image": ""})
    return _instant(with_empty_labels(picked, MEMORY_SERIES), MEMORY_SERIES)


def pod_memory(memory: DataFrame, namespace: str = "monitoring") -> DataFrame:
    """Per pod and T: MiB summed over its containers that have a name and an image."""
    return (
        _named_containers(memory, namespace)
        .groupBy("pod", "ts_ms")
        .agg((F.sum("value") / F.lit(float(BYTES_PER_MIB))).alias("memory_mib"))
    )


def namespace_memory(memory: DataFrame) -> DataFrame:
    """Per namespace and T: MiB summed over containers with a name and an image."""
    return (
        _named_containers(memory, None)
        .groupBy("namespace", "ts_ms")
        .agg((F.sum("value") / F.lit(float(BYTES_PER_MIB))).alias("memory_mib"))
    )


def pod_memory_peak(memory: DataFrame) -> DataFrame:
    """Per pod: the largest memory_mib and the earliest T it occurs at."""
    peak = F.max(F.struct(F.col("memory_mib"), (-F.col("ts_ms")).alias("neg_ts")))
    return (
        pod_memory(memory)
        .groupBy("pod")
        .agg(peak.alias("p"))
        .select("pod", F.col("p.memory_mib").alias("peak_mib"), (-F.col("p.neg_ts")).alias("peak_ts_ms"))
    )


def pod_memory_hourly(memory: DataFrame) -> DataFrame:
    """Per pod and UTC hour: evaluations, mean and maximum MiB."""
    return (
        pod_memory(memory)
        .groupBy("pod", floor_ms(F.col("ts_ms"), HOUR_MS).alias("hour_ms"))
        .agg(
            F.count(F.lit(1)).alias("evals"),
            F.avg("memory_mib").alias("avg_mib"),
            F.max("memory_mib").alias("max_mib"),
        )
        .orderBy("pod", "hour_ms")
    )


def pod_memory_quantiles_approx(memory: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per pod: exact evaluation count and approximate 50th, 95th and 99th percentiles of MiB."""
    q = F.percentile_approx("memory_mib", [0.5, 0.95, 0.99], accuracy)
    return (
        pod_memory(memory)
        .groupBy("pod")
        .agg(F.count(F.lit(1)).alias("evals"), q.alias("q"))
        .select("pod", "evals", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))
    )


def memory_trend_forecast(memory: DataFrame, horizon_ms: int = HOUR_MS) -> DataFrame:
    """Per pod: least-squares slope of MiB per hour, and the line's value ``horizon_ms`` after its last T.

    ``regr_slope`` and ``regr_intercept`` accumulate centred moments, which stay exact
    enough with epoch-scale x; x is in hours.
    """
    x = F.col("ts_ms") / F.lit(float(HOUR_MS))
    fit = (
        pod_memory(memory)
        .groupBy("pod")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.regr_slope(F.col("memory_mib"), x).alias("slope"),
            F.regr_intercept(F.col("memory_mib"), x).alias("intercept"),
            F.max("ts_ms").alias("last_ts"),
        )
        .filter(F.col("n") >= 2)
    )
    at = (F.col("last_ts") + F.lit(horizon_ms)) / F.lit(float(HOUR_MS))
    return fit.select(
        "pod",
        F.col("slope").alias("slope_mib_per_hour"),
        (F.col("intercept") + F.col("slope") * at).alias("forecast_mib"),
    )


# ---------------------------------------------------------------- targets


def target_status(up: DataFrame) -> DataFrame:
    """Per target and T: the value of its latest scrape within five minutes (1 up, 0 down)."""
    return _instant(up, UP_SERIES).withColumnRenamed("value", "up").select("job", "instance", "ts_ms", "up")


def target_uptime_ratio(up: DataFrame) -> DataFrame:
    """Per target: evaluations with a value, those up, and the ratio."""
    return (
        target_status(up)
        .groupBy("job", "instance")
        .agg(F.count(F.lit(1)).alias("eval_count"), F.count_if(F.col("up") == 1.0).alias("up_count"))
        .withColumn("uptime_ratio", F.col("up_count") / F.col("eval_count"))
    )


def condition_runs(times: DataFrame, series: list[str], sized_by: DataFrame, step_ms: int = STEP_MS) -> DataFrame:
    """Maximal runs of consecutive evaluation times among the rows of ``times(*series, ts_ms)``.

    Evaluation times are numbered in steps, and a series' rows in order (a blocked
    running count). The difference of the two stays the same within a run and grows from
    one run to the next. ``sized_by`` is a table whose times size the blocks.
    """
    rows = times.select(*series, "ts_ms")
    rows = running_count(rows, series, "ts_ms", "n", seq_blocks(sized_by, "ts_ms", ROWS_PER_BLOCK))
    run = F.floor(F.col("ts_ms") / F.lit(step_ms)) - F.col("n")
    return (
        rows.groupBy(*series, run.alias("run"))
        .agg(
            F.min("ts_ms").alias("start_ts_ms"),
            F.max("ts_ms").alias("end_ts_ms"),
            F.count(F.lit(1)).alias("evals"),
        )
        .drop("run")
    )


def target_down_episodes(up: DataFrame, step_ms: int = STEP_MS) -> DataFrame:
    """Maximal runs of consecutive evaluation times at which a target was down."""
    return condition_runs(target_status(up).filter(F.col("up") == 0.0), UP_SERIES, up, step_ms)


def monitoring_alerts(cpu: DataFrame, up: DataFrame, busy: float = 60.0, hold_ms: int = 300_000) -> DataFrame:
    """Alerts for nodes above ``busy`` percent CPU use and for targets down, without a break for ``hold_ms``.

    An evaluation time without a value ends a run. One row per run that lasted long
    enough, with the time it began, the time the alert fired and its last time.
    """
    high = cpu_utilisation(cpu).filter(F.col("cpu_utilisation") > F.lit(busy))
    runs = condition_runs(high, ["instance"], cpu).withColumns({"alert": F.lit("cpu_high"), "job": F.lit("")})
    runs = runs.unionByName(target_down_episodes(up).withColumn("alert", F.lit("target_down")))
    fired = F.col("start_ts_ms") + F.lit(hold_ms)
    return runs.filter(F.col("end_ts_ms") >= fired).select(
        "alert", "job", "instance", "start_ts_ms", fired.alias("fired_ts_ms"), "end_ts_ms"
    )


def target_flap_report(up: DataFrame, min_changes: int = 2, step_ms: int = STEP_MS) -> DataFrame:
    """Targets whose status flips at least ``min_changes`` times within a UTC hour.

    A change is an evaluation time whose status differs from the target's status one
    step earlier; a time without a value breaks the comparison. Returns job, instance,
    hour_ms, changes, down_evals and evals for the flapping target-hours.
    """
    status = target_status(up)
    status = neighbours(status, UP_SERIES, "ts_ms", ["up"], seq_blocks(up, "ts_ms", ROWS_PER_BLOCK))
    changed = (F.col("prev_ts_ms") == F.col("ts_ms") - F.lit(step_ms)) & (F.col("prev_up") != F.col("up"))
    return (
        status.groupBy("job", "instance", floor_ms(F.col("ts_ms"), HOUR_MS).alias("hour_ms"))
        .agg(
            F.count_if(changed).alias("changes"),
            F.count_if(F.col("up") == 0.0).alias("down_evals"),
            F.count(F.lit(1)).alias("evals"),
        )
        .filter(F.col("changes") >= min_changes)
    )


# ---------------------------------------------------------------- autoscaling


def autoscaling_review(log: DataFrame, cpu: DataFrame, target: float = 60.0, lowest: int = 1, highest: int = 4) -> DataFrame:
    """Per UTC minute: operations, replicas that served them, mean CPU use, and the replicas the scaling rule asks for.

    The rule wants so many replicas that each would run at ``target`` percent, within
    ``lowest`` and ``highest``. Node CPU stands in for the service's own. A minute appears
    if it has an operation or a CPU value.
    """
    served = (
        dedup_log(log)
        .groupBy(minute_start(F.col("ts")).alias("minute"), "replica")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("minute")
        .agg(F.sum("n").alias("op_count"), F.count("replica").alias("replicas"))
    )
    use = (
        cluster_cpu_utilisation(cpu)
        .groupBy(F.timestamp_millis(floor_ms(F.col("ts_ms"), 60_000)).alias("minute"))
        .agg(F.avg("cpu_utilisation").alias("cpu_utilisation"))
    )
    both = served.join(use, "minute", "full").fillna(0, ["op_count", "replicas"])
    wanted = F.ceil(F.col("replicas") * F.col("cpu_utilisation") / F.lit(target))
    bounded = F.least(F.greatest(wanted, F.lit(lowest)), F.lit(highest)).cast("int")
    return both.withColumn("wanted_replicas", F.when(F.col("cpu_utilisation").isNotNull(), bounded)).orderBy("minute")


def operation_cpu(log: DataFrame, cpu: DataFrame, max_age_ms: int = 300_000) -> DataFrame:
    """Every operation with the cluster's CPU use when it was served: the latest value that is not later.

    A value ``max_age_ms`` old or older is out of date; an operation without a newer one keeps
    its row with nulls. Late rows get the CPU use of their ``ts``.
    """
    use = cluster_cpu_utilisation(cpu).select("ts_ms", (F.col("ts_ms") * 1000).alias("since"), "cpu_utilisation")
    ops = dedup_log(log).select("seq", "ts", F.unix_micros("ts").alias("at"))
    joined = join_as_of(ops, use, ("at", "since"), max_age_ms * 1000, step=4 * STEP_MS * 1000)
    return joined.select("seq", "ts", F.col("ts_ms").alias("cpu_ts_ms"), "cpu_utilisation")


def cpu_level_shifts(cpu: DataFrame, slack: float = 5.0, limit: float = 200.0, block_ms: int = 24 * HOUR_MS) -> DataFrame:
    """Spans in which a node's CPU use stayed away from its mean, by a cumulative sum in each direction.

    Distances beyond ``slack`` percent add up; a shift is found once they exceed ``limit``.
    """
    use = save_table(cpu_utilisation(cpu), f"{new_run_dir(cpu.sparkSession, 'cpu-shifts')}/utilisation")
    found = level_shifts(use, ["instance"], "ts_ms", "cpu_utilisation", time_blocks("ts_ms", block_ms), slack, limit)
    return found.withColumnsRenamed({"start": "start_ts_ms", "detected": "detected_ts_ms", "end": "end_ts_ms"})


# ---------------------------------------------------------------- dashboard


def dashboard_panels(cpu: DataFrame, memory: DataFrame, up: DataFrame) -> dict[str, DataFrame]:
    """The three panels in the long form (panel, series, ts_ms, value)."""
    return {
        "cpu": cpu_utilisation(cpu).select(
            F.lit("cpu").alias("panel"), F.col("instance").alias("series"), "ts_ms",
            F.col("cpu_utilisation").alias("value"),
        ),
        "memory": pod_memory(memory).select(
            F.lit("memory").alias("panel"), F.col("pod").alias("series"), "ts_ms",
            F.col("memory_mib").alias("value"),
        ),
        "up": target_status(up).select(
            F.lit("up").alias("panel"), F.concat_ws("/", "job", "instance").alias("series"), "ts_ms",
            F.col("up").alias("value"),
        ),
    }


def monitoring_dashboard(cpu: DataFrame, memory: DataFrame, up: DataFrame) -> DataFrame:
    """The union of the three panels."""
    panels = dashboard_panels(cpu, memory, up)
    return panels["cpu"].unionByName(panels["memory"]).unionByName(panels["up"])


# ---------------------------------------------------------------- table runners


def run_counter_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return counter_rate(read_table(spark, base_dir, CPU))


def run_cpu_utilisation(spark: SparkSession, base_dir: str) -> DataFrame:
    return cpu_utilisation(read_table(spark, base_dir, CPU))


def run_cluster_cpu_utilisation(spark: SparkSession, base_dir: str) -> DataFrame:
    return cluster_cpu_utilisation(read_table(spark, base_dir, CPU))


def run_cpu_utilisation_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return cpu_utilisation_hourly(read_table(spark, base_dir, CPU))


def cpu_sample_quality_job(spark: SparkSession, cpu: DataFrame, out_dir: str) -> DataFrame:
    """Quarantine the surplus copies of repeated rows, then write the per-series report."""
    save_table(repeated_cpu_rows(cpu), f"{out_dir}/repeated_rows")
    return save_table(cpu_sample_quality(cpu), f"{out_dir}/quality")


def run_cpu_sample_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return cpu_sample_quality_job(spark, read_table(spark, base_dir, CPU), new_run_dir(spark, "cpu-quality"))


def run_counter_resets(spark: SparkSession, base_dir: str) -> DataFrame:
    return counter_resets(read_table(spark, base_dir, CPU))


def run_cpu_anomaly_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return cpu_anomaly_flags(read_table(spark, base_dir, CPU))


def run_instant_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return instant_values(read_table(spark, base_dir, MEMORY))


def run_pod_memory(spark: SparkSession, base_dir: str) -> DataFrame:
    return pod_memory(read_table(spark, base_dir, MEMORY))


def run_namespace_memory(spark: SparkSession, base_dir: str) -> DataFrame:
    return namespace_memory(read_table(spark, base_dir, MEMORY))


def run_pod_memory_peak(spark: SparkSession, base_dir: str) -> DataFrame:
    return pod_memory_peak(read_table(spark, base_dir, MEMORY))


def run_pod_memory_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return pod_memory_hourly(read_table(spark, base_dir, MEMORY))


def run_pod_memory_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return pod_memory_quantiles_approx(read_table(spark, base_dir, MEMORY))


def run_memory_trend_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return memory_trend_forecast(read_table(spark, base_dir, MEMORY))


def run_target_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return target_status(read_table(spark, base_dir, UP))


def run_target_uptime_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    return target_uptime_ratio(read_table(spark, base_dir, UP))


def run_target_down_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return target_down_episodes(read_table(spark, base_dir, UP))


def monitoring_dashboard_job(
    spark: SparkSession, cpu: DataFrame, memory: DataFrame, up: DataFrame, out_dir: str
) -> DataFrame:
    """Write one table per panel under ``out_dir/panel=<name>`` and return their union."""
    for name, panel in dashboard_panels(cpu, memory, up).items():
        panel.drop("panel").write.mode("overwrite").parquet(f"{out_dir}/panel={name}")
    return spark.read.schema("series string, ts_ms bigint, value double, panel string").parquet(out_dir).select(
        "panel", "series", "ts_ms", "value"
    )


def run_target_flap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return target_flap_report(read_table(spark, base_dir, UP))


def run_monitoring_dashboard_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring_dashboard_job(
        spark,
        read_table(spark, base_dir, CPU),
        read_table(spark, base_dir, MEMORY),
        read_table(spark, base_dir, UP),
        new_run_dir(spark, "monitoring-dashboard"),
    )


def run_monitoring_alert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the alert table and return it."""
    alerts = monitoring_alerts(read_table(spark, base_dir, CPU), read_table(spark, base_dir, UP))
    return save_table(alerts, f"{new_run_dir(spark, 'monitoring-alerts')}/alerts")


def run_autoscaling_review_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the minute-by-minute review and return it."""
    review = autoscaling_review(read_table(spark, base_dir, LOG), read_table(spark, base_dir, CPU))
    return save_table(review, f"{new_run_dir(spark, 'autoscaling-review')}/minutes")


def run_kv_operation_cpu(spark: SparkSession, base_dir: str) -> DataFrame:
    return operation_cpu(read_table(spark, base_dir, LOG), read_table(spark, base_dir, CPU))


def run_cpu_level_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cpu_level_shifts(read_table(spark, base_dir, CPU))
