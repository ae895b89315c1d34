"""Sets of sequence numbers against Python sets."""

import random

from cinemetric.operators.seq_sets import added, seq_set, union_sets, unseen


def test_rows_that_are_not_in_a_set(spark):
    rng = random.Random(1)
    ends = [0, 1, -1, 7, 8, 32767, 32768, 32769, 65536, 65537, -32768, -32769, 2**62, -(2**62)]
    known = {*rng.sample(range(-70_000, 140_000), 9000), *ends[::2]}
    rows = [*rng.sample(range(-70_000, 140_000), 9000), *ends, *ends, 500_000, 500_000]
    numbers = lambda values: spark.createDataFrame([(v,) for v in values], "seq long")
    halves = [seq_set(numbers([v for v in known if v % 2 == k])) for k in (0, 1)]
    seen = union_sets(halves[0].union(halves[1]))
    want = sorted(v for v in rows if v not in known)
    for find in (unseen, added):
        assert sorted(r.seq for r in find(numbers(rows), seen).collect()) == want
        assert find(numbers(known), seen).count() == 0
        assert sorted(r.seq for r in find(numbers(rows), seen.limit(0)).collect()) == sorted(rows)


def test_numbers_far_apart_take_a_few_bytes_each(spark):
    rows = spark.range(1000).selectExpr("id * 100000000 AS seq")
    found = seq_set(rows).selectExpr("count(*) AS n", "max(length(hex(bits))) AS width").first()
    assert found.n == 1000
    assert found.width <= 16
