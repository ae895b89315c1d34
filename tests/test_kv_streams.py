"""Live key-value streams equal the batch reports, across micro-batches and a restart."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from cinemetric.streaming import kv_stream


def _stage(src_file: str, folder: str, parts: int, first: int) -> list:
    """Split a table into ``parts`` files in stored order; write the first ``first`` now."""
    table = pq.read_table(src_file)
    size = -(-table.num_rows // parts)
    paths = [(os.path.join(folder, f"part-{i:03d}.parquet"), table.slice(i * size, size)) for i in range(parts)]
    for path, chunk in paths[:first]:
        pq.write_table(chunk, path)
    return paths


RUNS = [
    ("live_kv_counter", kv_stream.run_live_counter),
    ("live_kv_latest", kv_stream.run_live_latest),
    ("kv_state_stream_job", kv_stream.run_live_state),
    ("live_kv_request_rate", kv_stream.run_live_request_rate),
    ("live_kv_hit_ratio", kv_stream.run_live_hit_ratio),
]


def test_set_survives_restart(spark):
    import datetime as dt

    src = tempfile.mkdtemp(prefix="run-src-")
    work = tempfile.mkdtemp(prefix="run-work-")
    t = dt.datetime(2026, 3, 2)
    spark.createDataFrame([(1, t, t, "r", "SET", None, None)], kv_stream.LOG_SCHEMA).coalesce(1).write.parquet(
        os.path.join(src, "a")
    )
    kv_stream.run_live_state(spark, os.path.join(src, "*"), work).count()
    spark.createDataFrame([(2, t, t, "r", "GET", None, None)], kv_stream.LOG_SCHEMA).coalesce(1).write.parquet(
        os.path.join(src, "b")
    )
    state = {r.key: r for r in kv_stream.run_live_state(spark, os.path.join(src, "*"), work).collect()}
    assert state["testkey"].latest_value == "hello"
    assert state["testkey"].incr_count == 0


def test_operations_received_ten_hours_late_count_and_copies_do_not(spark):
    """Made-up log: an INCR and a SET reach the log ten hours after they were handled; two rows are delivered twice, one of them after three days."""
    import datetime as dt

    day = dt.datetime(2026, 3, 2)
    hour = lambda h: day + dt.timedelta(hours=h)
    log = [
        (3, hour(12), hour(12), "r1", "INCR", "k", None),
        (1, hour(2), hour(12.1), "r1", "INCR", "k", None),
        (2, hour(2), hour(12.1), "r1", "SET", "s", "5"),
        (1, hour(2), hour(12.1), "r1", "INCR", "k", None),
        (9, hour(90), hour(90), "r1", "INCR", "k", None),
        (3, hour(12), hour(12), "r1", "INCR", "k", None),
    ]
    src, work = tempfile.mkdtemp(prefix="late-src-"), tempfile.mkdtemp(prefix="late-work-")
    for i, row in enumerate(log):
        pq.write_table(spark.createDataFrame([row], kv_stream.LOG_SCHEMA).toArrow(), os.path.join(src, f"part-{i}.parquet"))
        state = {r.key: (r.incr_count, r.latest_value) for r in kv_stream.run_live_state(spark, src, work).collect()}
    assert state["k"][0] == 3
    assert state["s"][1] == "5"


def test_late_write_turns_earlier_misses_into_hits_across_folds(spark):
    """Made-up log: a GET misses until the write before it arrives, some micro-batches later."""
    import datetime as dt

    t = dt.datetime(2026, 3, 2)
    log = [(5, "GET", "k"), (2, "GET", "k"), (7, "SET", "k"), (8, "GET", "k"), (3, "INCR", "k"), (9, "GET", "other")]
    src, work = tempfile.mkdtemp(prefix="hits-src-"), tempfile.mkdtemp(prefix="hits-work-")
    seen = []
    for i, (seq, op, key) in enumerate(log):
        row = spark.createDataFrame([(seq, t, t, "r", op, key, None)], kv_stream.LOG_SCHEMA)
        pq.write_table(row.toArrow(), os.path.join(src, f"part-{i}.parquet"))
        hours = kv_stream.run_live_hit_ratio(spark, src, work, fold_every=2).collect()
        seen.append([(r.get_count, r.hit_count) for r in hours])
    assert seen == [[(1, 0)], [(2, 0)], [(2, 0)], [(3, 1)], [(3, 2)], [(4, 2)]]
