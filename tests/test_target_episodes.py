"""Down episodes and flapping on a small made-up scrape history."""

from cinemetric.plans import monitoring

SCHEMA = "job string, instance string, ts_ms bigint, value double"
T0 = 1_772_409_600_000  # an hour boundary


def _samples(spark, statuses, instance="t1", offset=3_000):
    """One scrape per 15 s slot, ``None`` meaning a missed scrape."""
    rows = [
        ("job", instance, T0 + i * 15_000 + offset, v) for i, v in enumerate(statuses) if v is not None
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_episodes_split_on_up_and_on_missing_values(spark):
    # up, down, down, up, down x3, then silence long enough to leave the lookback
    statuses = [1.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0] + [None] * 25 + [0.0, 1.0]
    up = _samples(spark, statuses)
    got = sorted(
        (r.start_ts_ms - T0, r.end_ts_ms - T0, r.evals)
        for r in monitoring.target_down_episodes(up).collect()
    )
    # Each sample answers the next evaluation time at or after it (offset 3 s), and
    # the last down sample before the silence keeps answering for five minutes.
    assert got[0] == (30_000, 45_000, 2)
    assert got[1][0] == 75_000 and got[1][2] == (got[1][1] - got[1][0]) // 15_000 + 1
    assert got[1][1] == 75_000 + 15_000 * 2 + 300_000 - 15_000
    assert got[2] == (495_000, 495_000, 1)


def test_flapping_target_hours(spark):
    flappy = _samples(spark, [1.0, 0.0, 1.0, 0.0, 1.0, 1.0], "flappy")
    steady = _samples(spark, [1.0, 1.0, 0.0, 0.0, 0.0, 0.0], "steady")
    got = {(r.instance, r.changes) for r in monitoring.target_flap_report(flappy.unionByName(steady)).collect()}
    assert got == {("flappy", 4)}
