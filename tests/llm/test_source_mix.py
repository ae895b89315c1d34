"""Mixes of sources, on texts made up for the tests."""

import re
from collections import Counter

import numpy as np
import pytest

from cinemetric.llm import source_mix

SCHEMA = "doc_id long, source string, text string, size int, copies int, number int"


def made_up():
    rng = np.random.default_rng(2)
    rows = []
    for source, count in {"b": 300, "a": 40, None: 25, "é": 1, "": 60, "z": 3}.items():
        rows += [(len(rows) + i, source, f"{source} " * int(n), 0, 0, 0) for i, n in enumerate(rng.integers(0, 40, count) ** 2 // 20)]
    return rows + [(0, "b", "same id", 0, 0, 0), (1, "b", rows[1][2], 0, 0, 0), (None, "a", " no\tid ", 0, 0, 0), (900, "a", None, 0, 0, 0), (901, "nothing", " ", 0, 0, 0)]


@pytest.mark.parametrize("block,shard", [(4, 500), (64, 1 << 20)])
def test_every_source_gives_its_target(spark, block, shard):
    rows = made_up()
    mix = lambda parts: source_mix.mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(parts), ["text"], docs_per_block=block, words_per_shard=shard)
    mixed = mix(3)
    got = mixed.collect()
    words = lambda text: len(re.findall("[^\x20\x09-\x0d]+", text or ""))
    assert Counter((r.doc_id, r.size, r.text) for r in got) == Counter((r[0], words(r[2]), r[2]) for r in rows)
    sizes, taken, targets = Counter(), Counter(), {}
    for r in got:
        taken[r.source_size, r.target] += sum(c.words for c in r.copies)
        assert len(r.copies) <= 2 and all(0 < c.words <= r.size for c in r.copies)
    assert all(abs(n - target) <= 0.5 for (_, target), n in taken.items())
    assert abs(sum(taken.values()) - 1.5 * sum(r.size for r in got)) <= 3
    assert sum(0 < c.words < r.size for r in got for c in r.copies) <= 7
    same = lambda rows: Counter((r.doc_id, r.text, tuple(r.copies)) for r in rows)
    assert same(got) == same(mix(5).collect())
    texts = source_mix.mixed_texts(mixed).collect()
    assert sum(words(r.text) for r in texts) == sum(taken.values())
    assert Counter(r.shard for r in texts) == Counter(c.shard for r in got for c in r.copies)


def test_targets_share_out_what_small_sources_cannot_give():
    assert source_mix.targets([100, 100, 100], (3, 1, 2), 1.5, 2) == [200, pytest.approx(250 / 3), pytest.approx(500 / 3)]
    assert source_mix.targets([10, 0, 1000], (3, 1, 2), 1.5, 2) == [20, 0, 1495]
    assert source_mix.targets([], (), 1.5, 2) == []


def test_shards_split_the_blocks_exactly():
    blocks = np.array([1000, 0, 37, 400])
    shares = [source_mix.share_of_shard(blocks, 13, shard, 5) for shard in range(13)]
    assert (sum(own for _, own in shares) == blocks).all()
    assert all((shares[i][0] + shares[i][1] == shares[i + 1][0]).all() for i in range(12))
    assert max(own.sum() for _, own in shares) - min(own.sum() for _, own in shares) <= 4
    first = np.array([source_mix.share_of_shard(blocks, 13, 0, seed)[1] for seed in range(2000)])
    assert np.allclose(first.mean(0), blocks * first[0].sum() / blocks.sum(), rtol=0.02)


def test_no_documents(spark):
    assert source_mix.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
