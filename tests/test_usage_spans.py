"""Spans answered from hourly sketches against exact answers from the rows."""

import math
from itertools import combinations_with_replacement

from pyspark.sql import functions as F

from cinemetric.functions.time import hour_start
from cinemetric.operators.keyed_state import with_defaults
from cinemetric.plans.monitoring import cpu_utilisation
from cinemetric.plans.usage_spans import run_usage_span_report_job, usage_span_report_job
from cinemetric.session import new_run_dir
from cinemetric.sources.tables import read_table


def test_every_span_is_within_its_tolerance(spark, sf001):
    log, cpu = read_table(spark, sf001, "kv_ops_log"), read_table(spark, sf001, "node_cpu_samples")
    keys, values = {}, {}
    for hour, key in with_defaults(log).select(F.unix_seconds(hour_start(F.col("ts"))), "key").distinct().collect():
        keys.setdefault(hour, set()).add(key)
    for t, value in cpu_utilisation(cpu).select("ts_ms", "cpu_utilisation").collect():
        values.setdefault(t // 3_600_000 * 3600, []).append(value)
    hours = sorted({*keys, *values})
    got = run_usage_span_report_job(spark, sf001).select(F.unix_seconds("from_hour"), F.unix_seconds("to_hour"), "approx_keys", "cpu_values", "cpu_p50", "cpu_p95").collect()
    assert sorted((r[0], r[1]) for r in got) == list(combinations_with_replacement(hours, 2))
    for start, end, approx_keys, count, *quantiles in got:
        within = [h for h in hours if start <= h <= end]
        exact = len(set().union(*(keys.get(h, set()) for h in within)))
        assert abs(approx_keys - exact) <= max(2, 0.1 * exact)
        ordered = sorted(v for h in within for v in values.get(h, []))
        assert count == len(ordered)
        for q, value in zip((0.5, 0.95), quantiles):
            place, margin = math.ceil(q * count), max(1, math.floor(count / 100))
            assert ordered[max(place - margin, 1) - 1] <= value <= ordered[min(place + margin, count) - 1]


def test_hours_with_only_one_kind_of_row(spark, sf0001):
    log, cpu = read_table(spark, sf0001, "kv_ops_log"), read_table(spark, sf0001, "node_cpu_samples")
    early = log.where("ts < timestamp '2026-03-02 01:00:00'")
    rows = usage_span_report_job(spark, early, cpu.where("ts_ms >= 1772416800000"), new_run_dir(spark, "test-spans")).orderBy("from_hour", "to_hour").collect()
    assert (rows[0].cpu_values, rows[0].cpu_p50) == (0, None) and rows[0].approx_keys > 0
    assert rows[-1].approx_keys == 0 and rows[-1].cpu_values > 0
