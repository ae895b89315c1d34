"""Replay of the key-value log: hand-checked cases, blocked scans, seeded state."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from cinemetric.operators import keyed_state as kv
from cinemetric.plans import kv as kv_plans
from cinemetric.plans.reference_sql import reference_sql
from cinemetric.sources.tables import read_table
from tests.compare import assert_same_rows

LOG_SCHEMA = "seq bigint, ts timestamp, received_at timestamp, replica string, op string, key string, value string"
T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _log(spark, ops):
    rows = [
        (seq, T0 + dt.timedelta(seconds=seq), T0 + dt.timedelta(seconds=seq), "r1", op, key, value)
        for seq, op, key, value in ops
    ]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def sequential(ops):
    """Plain-Python replay of the service, the model the Spark replay must equal."""
    store, out = {}, []
    for seq, op, key, value in sorted({o[0]: o for o in ops}.values()):
        key = "testkey" if key is None else key
        if op == "SET":
            store[key] = "hello" if value is None else value
            out.append((seq, store[key]))
        elif op == "GET":
            out.append((seq, store.get(key)))
        else:
            cur = store.get(key, "0")
            ok = re.fullmatch(r"0|-?[1-9][0-9]*", cur) is not None
            if ok and -(2**63) <= int(cur) + 1 <= 2**63 - 1:
                store[key] = str(int(cur) + 1)
                out.append((seq, store[key]))
            else:
                out.append((seq, None))
    return out, store


# Operations made up for the test, one per corner of the service's rules.
EDGE_OPS = [
    (1, "INCR", "c", None),
    (2, "SET", "c", "10"),
    (3, "INCR", "c", None),
    (4, "GET", "c", None),
    (5, "SET", None, None),  # defaults: SET testkey hello
    (6, "GET", None, None),
    (7, "INCR", "testkey", None),  # text: fails
    (8, "SET", "big", "9223372036854775806"),
    (9, "INCR", "big", None),
    (10, "INCR", "big", None),  # overflow: fails
    (11, "GET", "big", None),
    (12, "SET", "neg", "-2"),
    (13, "INCR", "neg", None),
    (14, "INCR", "neg", None),
    (15, "INCR", "neg", None),
    (16, "SET", "pad", "007"),  # not canonical: INCR fails
    (17, "INCR", "pad", None),
    (18, "SET", "empty", ""),
    (19, "GET", "empty", None),
    (20, "INCR", "empty", None),
    (21, "GET", "never", None),
    (22, "INCR", "Visit_Count", None),
    (22, "INCR", "Visit_Count", None),  # redelivered copy
    (23, "SET", "c", "x"),
    (24, "SET", "c", "5"),
    (25, "INCR", "c", None),
]


@pytest.mark.parametrize("rows_per_block", [1, 3, 1000])
def test_replay_edge_cases_equal_sequential_model(spark, rows_per_block):
    log = _log(spark, EDGE_OPS)
    got = sorted(
        (r.seq, r.answer) for r in kv_plans.kv_service_replay(log, rows_per_block).collect()
    )
    want, store = sequential(EDGE_OPS)
    assert got == sorted(want)
    state = {r.key: r.value for r in kv_plans.kv_store_state(log, rows_per_block).collect()}
    assert state == store


def test_hand_checked_counter_case(spark):
    ops = [(1, "INCR", "c", None), (2, "SET", "c", "10"), (3, "INCR", "c", None), (4, "GET", "c", None)]
    got = [r.answer for r in kv_plans.kv_service_replay(_log(spark, ops)).orderBy("seq").collect()]
    assert got == ["1", "10", "11", "11"]


def test_blocked_running_count_matches_reference_sql(spark, sf001):
    log = read_table(spark, sf001, "kv_ops_log")
    assert_same_rows(kv_plans.kv_running_count(log, 50), reference_sql("kv_running_count"), sf001)


def test_seeded_replay_continues_from_state(spark):
    first, second = EDGE_OPS[:12], EDGE_OPS[12:]
    ops1 = kv.operations(_log(spark, first))
    state = kv.final_state(kv.replay(ops1, rows_per_block=2))
    ops2 = kv.operations(_log(spark, second))
    rep2 = kv.replay(ops2, state, rows_per_block=2)
    got = sorted((r.seq, r.answer) for r in rep2.select("seq", "answer").collect())
    want, store = sequential(EDGE_OPS)
    assert got == sorted(w for w in want if w[0] >= 13)
    final = {r.key: r.value for r in kv.final_state(rep2, state).collect()}
    assert final == store


def test_dedup_keeps_one_row_per_seq(spark, sf001):
    log = read_table(spark, sf001, "kv_ops_log")
    out = kv_plans.kv_dedup_log(log)
    assert out.count() == log.select("seq").distinct().count()


def test_running_count_law(spark, sf001):
    log = read_table(spark, sf001, "kv_ops_log")
    rc = kv_plans.kv_running_count(log, 64).groupBy("key").agg(
        F.max("running_count").alias("m"), F.count(F.lit(1)).alias("n")
    )
    totals = kv_plans.kv_counter_totals(log)
    joined = rc.join(totals, "key", "full")
    assert joined.filter(
        (F.col("m") != F.col("incr_count")) | (F.col("n") != F.col("incr_count"))
        | F.col("m").isNull() | F.col("incr_count").isNull()
    ).count() == 0


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_logs_equal_sequential_model(spark, seed):
    import random

    rng = random.Random(seed)
    # Random operations made up for the test.
    keys = ["a", "b", "visit_count", None, "A", " a"]
    values = ["0", "-1", "41", "9223372036854775805", "-9223372036854775808", "007", "x", "", None, "1.5"]
    ops = []
    for seq in range(1, 400):
        op = rng.choice(["INCR", "INCR", "INCR", "SET", "GET"])
        ops.append((seq * 7, op, rng.choice(keys), rng.choice(values) if op == "SET" else None))
    ops += rng.sample(ops, 20)  # redelivered copies
    log = _log(spark, ops)
    got = sorted((r.seq, r.answer) for r in kv_plans.kv_service_replay(log, rng.choice([5, 17, 64])).collect())
    want, store = sequential(ops)
    assert got == sorted(want)
    assert {r.key: r.value for r in kv_plans.kv_store_state(log, 9).collect()} == store
