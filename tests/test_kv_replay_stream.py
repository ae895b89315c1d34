"""Live answers: corrected after late operations, equal to the replay of the whole log."""

import os
import tempfile

import pyarrow.parquet as pq
from cinemetric.streaming import kv_stream
from cinemetric.streaming.kv_replay_stream import run_live_replay


def test_late_operations_change_answers_up_to_the_next_set(spark):
    """Made-up log: an INCR and a SET arrive after the operations that follow them."""
    import datetime as dt

    t = dt.datetime(2026, 3, 2)
    batches = [
        [(5, "INCR", None), (7, "GET", None), (9, "SET", "x"), (10, "GET", None)],
        [(3, "INCR", None)],
        [(4, "SET", "41"), (11, "INCR", None)],
        [(2, "GET", None), (9, "SET", "x")],
    ]
    want = [
        {5: "1", 7: "1", 9: "x", 10: "x"},
        {3: "1", 5: "2", 7: "2", 9: "x", 10: "x"},
        {3: "1", 4: "41", 5: "42", 7: "42", 9: "x", 10: "x", 11: None},
        {2: None, 3: "1", 4: "41", 5: "42", 7: "42", 9: "x", 10: "x", 11: None},
    ]
    src, work = tempfile.mkdtemp(prefix="late-src-"), tempfile.mkdtemp(prefix="late-work-")
    for i, (batch, answers) in enumerate(zip(batches, want)):
        rows = spark.createDataFrame([(seq, t, t, "r", op, "k", value) for seq, op, value in batch], kv_stream.LOG_SCHEMA)
        pq.write_table(rows.toArrow(), os.path.join(src, f"part-{i}.parquet"))
        assert {r.seq: r.answer for r in run_live_replay(spark, src, work).collect()} == answers
    changed = spark.read.parquet(f"{work}/out/answers").where("batch_id = 1").collect()
    assert sorted(r.seq for r in changed) == [3, 5, 7, 9]  # 9 keeps its answer, but its key held another text before it
