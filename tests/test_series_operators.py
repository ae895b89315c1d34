"""The as-of join and the level shift detector against plain loops, on series made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from cinemetric.operators.as_of import join_as_of
from cinemetric.operators.level_shifts import level_shifts
from cinemetric.operators.scan import time_blocks


@pytest.mark.parametrize("step", [None, 3, 1000])
def test_each_row_meets_the_latest_earlier_one(spark, step):
    rng = random.Random(1)
    left = [(i, rng.choice("ab"), rng.choice([rng.randrange(-50, 400), 100])) for i in range(600)]
    right = [(key, t, f"{key}{t}") for key in "ac" for t in sorted(rng.sample(range(-60, 300), 40))]
    l, r = spark.createDataFrame(left, "id long, key string, at long"), spark.createDataFrame(right, "key string, since long, value string")
    got = {row.id: (row.since, row.value) for row in join_as_of(l, r, ("at", "since"), 20, ["key"], step).collect()}
    want = {}
    for i, key, at in left:
        fitting = [(t, value) for k, t, value in right if k == key and at - 20 < t <= at]
        want[i] = max(fitting, default=(None, None))
    assert got == want and any(value for _, value in want.values())


def shifts(series, slack, limit):
    mean, found = sum(x for _, x in series) / len(series), []
    for direction, way in (("up", 1), ("down", -1)):
        total, run = 0.0, []
        for t, x in [*series, (None, None)]:
            total = max(0.0, total + way * (x - mean) - slack) if t is not None else 0.0
            if total > 0:
                run.append((t, total, x - mean))
            elif run:
                if max(s for _, s, _ in run) > limit:
                    end = max(range(len(run)), key=lambda k: (run[k][1], -k))
                    detected = next(t for t, s, _ in run if s > limit)
                    found.append((direction, run[0][0], detected, run[end][0], sum(d for *_, d in run[: end + 1]) / (end + 1)))
                run = []
    return found


@pytest.mark.parametrize("width", [7, 100, 10**6])
def test_planted_shifts_are_found_whatever_the_size_of_blocks(spark, width):
    rng = random.Random(2)
    level = lambda t: 8 if 200 <= t < 260 else -9 if 400 <= t < 470 else 0
    series = {name: [(t, 50 + rng.gauss(0, 3) + k * level(t)) for t in range(600) if rng.random() < 0.9] for k, name in enumerate(["calm", "moved"])}
    rows = spark.createDataFrame([(name, t, x) for name, values in series.items() for t, x in values], "node string, t long, x double")
    got = level_shifts(rows.repartition(3), ["node"], "t", "x", time_blocks("t", width), 2.0, 60.0).collect()
    want = {(name, *shift) for name, values in series.items() for shift in shifts(values, 2.0, 60.0)}
    assert {(w[0], w[1]) for w in want} == {("moved", "up"), ("moved", "down")}
    assert {tuple(g)[:5] for g in got} == {w[:5] for w in want}
    means = {w[:3]: w[5] for w in want}
    assert all(g.mean_shift == pytest.approx(means[g.node, g.direction, g.start]) for g in got)
    assert level_shifts(rows.where(F.lit(False)), ["node"], "t", "x", time_blocks("t", width), 2.0, 60.0).count() == 0
