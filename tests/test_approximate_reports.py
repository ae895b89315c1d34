"""Approximate reports within their stated error, checked against exact DuckDB answers."""

import math

import pytest

from cinemetric.plans import catalogue, kv
from tests.compare import duckdb_rows


def _exact(sql, base_dir):
    return duckdb_rows(sql, base_dir)[1]


def _rank_ok(value, sorted_values, q, n):
    """``value`` is one of the values whose rank is within 1% of n (at least 1) of ceil(q n)."""
    target = math.ceil(q * n)
    slack = max(1, int(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(r - target) <= slack for r in ranks)


def _close_enough(approx, exact):
    return abs(approx - exact) <= max(0.1 * exact, 2)


def test_distinct_keys_per_hour_within_tolerance(spark, sf001):
    sql = """
    WITH ops AS (SELECT DISTINCT ON (seq) ts, op, coalesce(key, 'testkey') AS key FROM kv_ops_log)
    SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour, op, count(DISTINCT key) FROM ops GROUP BY 1, 2
    """
    exact = {(h.replace(tzinfo=None), op): n for h, op, n in _exact(sql, sf001)}
    got = {(r.hour, r.op): r.approx_keys for r in kv.run_kv_distinct_keys_approx(spark, sf001).collect()}
    assert len(got) == len(exact)
    for k, n in exact.items():
        match = [v for (h, op), v in got.items() if op == k[1] and abs((h - k[0]).total_seconds()) < 1]
        assert match and _close_enough(match[0], n), (k, match, n)


@pytest.mark.parametrize("n", [5, 3])
def test_preview_rows_are_cut_input_rows(spark, sf001, n):
    raw = spark.read.parquet(f"{sf001}/movie_catalog.parquet")
    got = catalogue.catalog_preview(raw, n=n, width=60).collect()
    assert len(got) == min(n, raw.count())
    cut = catalogue.catalog_preview(raw, n=raw.count() + 1, width=60).collect()
    def key(r):
        return tuple("nan" if isinstance(v, float) and v != v else v for v in r)
    pool = {key(r) for r in cut}
    assert all(key(r) in pool for r in got)
    assert all(len(v) <= 60 for r in got for v in r if isinstance(v, str))
