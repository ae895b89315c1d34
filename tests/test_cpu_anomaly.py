"""CPU anomaly flags on made-up counters: a steady node with one burst of load."""

import random

from cinemetric.plans import monitoring

SCHEMA = "instance string, job string, cpu string, mode string, ts_ms bigint, value double"
T0 = 1_772_409_600_000


def _idle_counter(instance, busy_slots, rng):
    """Idle seconds per 15 s scrape: about 12 normally, 1 during ``busy_slots``."""
    rows, total = [], 1000.0
    for i in range(400):
        total += (1.0 if i in busy_slots else 12.0) + rng.uniform(-0.3, 0.3)
        rows.append((instance, "node", "0", "idle", T0 + i * 15_000 + 500, round(total, 2)))
    return rows


def test_burst_is_flagged_and_steady_node_is_not(spark):
    rng = random.Random(7)
    busy = set(range(200, 206))
    rows = _idle_counter("burst", busy, rng) + _idle_counter("steady", set(), rng)
    flags = monitoring.cpu_anomaly_flags(spark.createDataFrame(rows, SCHEMA)).collect()
    assert flags, "the burst should be flagged"
    assert {r.instance for r in flags} == {"burst"}
    burst_start, burst_end = T0 + 200 * 15_000, T0 + 206 * 15_000 + 60_000
    assert all(burst_start <= r.ts_ms <= burst_end for r in flags)
    assert all(r.robust_z > 0 for r in flags)


def test_burst_on_an_idle_node_is_flagged(spark):
    """A node without any load but for one burst has a median deviation of zero."""
    rows, total = [], 0.0
    for i in range(400):
        total += 1.0 if 200 <= i < 206 else 15.0
        rows.append(("still", "node", "0", "idle", T0 + i * 15_000, total))
    flags = monitoring.cpu_anomaly_flags(spark.createDataFrame(rows, SCHEMA)).collect()
    assert flags and all(T0 + 200 * 15_000 <= r.ts_ms <= T0 + 210 * 15_000 for r in flags)
