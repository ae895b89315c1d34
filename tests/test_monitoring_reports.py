"""Monitoring reports against their reference SQL on the sf0.01 tables."""

import pytest

from cinemetric.plans import monitoring
from cinemetric.plans.reference_sql import reference_sql
from cinemetric.sources.tables import read_table
from tests.compare import assert_same_rows

REPORTS = [
    "counter_rate",
    "cpu_utilisation",
    "cluster_cpu_utilisation",
    "cpu_utilisation_hourly",
    "cpu_sample_quality",
    "counter_resets",
    "instant_values",
    "pod_memory",
    "namespace_memory",
    "pod_memory_peak",
    "pod_memory_hourly",
    "memory_trend_forecast",
    "target_status",
    "target_uptime_ratio",
    "target_down_episodes",
    "target_flap_report",
    "monitoring_alert_job",
    "autoscaling_review_job",
    "kv_operation_cpu",
    "cpu_level_shifts",
]


def test_dashboard_matches_reference_sql(spark, sf001):
    df = monitoring.monitoring_dashboard(
        read_table(spark, sf001, monitoring.CPU),
        read_table(spark, sf001, monitoring.MEMORY),
        read_table(spark, sf001, monitoring.UP),
    )
    assert_same_rows(df, reference_sql("monitoring_dashboard_job"), sf001)


def test_dashboard_job_writes_panels(spark, sf001):
    df = monitoring.run_monitoring_dashboard_job(spark, sf001)
    assert_same_rows(df, reference_sql("monitoring_dashboard_job"), sf001)


@pytest.mark.parametrize("rows_per_block", [7, 500])
def test_small_blocks_give_the_same_rates_and_values(spark, sf001, rows_per_block):
    from cinemetric.operators.metrics import counter_rate, instant_values, with_empty_labels

    cpu = read_table(spark, sf001, monitoring.CPU)
    rates = counter_rate(cpu, monitoring.CPU_SERIES, rows_per_block=rows_per_block)
    assert_same_rows(rates, reference_sql("counter_rate"), sf001)
    memory = with_empty_labels(read_table(spark, sf001, monitoring.MEMORY), monitoring.MEMORY_SERIES)
    values = instant_values(memory, monitoring.MEMORY_SERIES, rows_per_block=rows_per_block)
    assert_same_rows(values, reference_sql("instant_values"), sf001)
