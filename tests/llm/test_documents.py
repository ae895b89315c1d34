"""Operators on documents against brute-force versions, on small texts made up for the tests."""

import random

import numpy as np

from cinemetric.llm.packing import default_tokenizer_file, evolve, pack_documents, token_pieces
from cinemetric.llm.repeated_text import remove_repeated_text, repeated_runs, stretches_by_anchor
from cinemetric.llm.similar_documents import group_similar, shares_of_work
from corpus_pipeline import cut_repeated_text

SCHEMA = "doc_id long, text string, name string, size long"


def made_up(seed: int) -> list[tuple]:
    """Random texts, near copies with a few words changed, exact copies, a shared passage and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 8))) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=40))
    texts = []
    for _ in range(12):
        own = rng.choices(words, k=rng.randrange(20, 150))
        texts.append(" ".join(own))
        for _ in range(rng.randrange(5)):
            changed = list(own)
            for _ in range(rng.randrange(4)):
                changed[rng.randrange(len(changed))] = rng.choice(words)
            texts.append(" ".join(changed))
        texts.append(" ".join(rng.choices(words, k=30)) + " " + passage)
    texts += [None, "", " \n", "one two", "One  TWO", "é" * 400, "ab " * 300]
    rng.shuffle(texts)
    return [(i, t, "clash", 1) for i, t in enumerate(texts)]


def test_similar_documents_match_all_pairs(spark):
    rows = made_up(1)
    sets = {}
    for i, text, *_ in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = group_similar(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}


def test_rows_without_an_id_and_texts_that_share_one_link_others(spark):
    """Made-up texts: 9 is similar to 7 only through a row without an id, 2 only to the second text of 1."""
    def text(name, start):
        return " ".join(f"{name}{k}" for k in range(start, start + 80))

    rows = [(7, text("a", 0)), (None, text("a", 5)), (9, text("a", 10)), (1, text("b", 0)), (1, text("c", 0)), (2, text("c", 5)), (1, text("d", 0)), (3, text("d", 5))]
    got = group_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 7), (1, 1), (1, 1), (1, 1), (2, 1), (3, 1), (7, 7), (9, 7)]


def test_many_short_texts_are_compared_in_small_shares(spark):
    clusters = spark.range(3000).selectExpr("id as name", "9L as size", "0L as cluster", "id as component")
    shares = shares_of_work(clusters, 150_000, 100).cache()
    assert shares.groupBy("share").count().agg({"count": "max"}).first()[0] < 300
    pairs = shares.select("share", "part").distinct().groupBy("share").count()
    assert pairs.count() == 30 * 31 // 2  # every two parts meet


def without_repeats(rows: list[tuple]) -> dict[int, bytes]:
    """What a scan of all stretches keeps of each text."""
    seen, want = set(), {}
    for i, text, *_ in rows:
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for s in range(len(raw) - 99):
            if raw[s : s + 100] in seen:
                gone[s : s + 100] = True
            seen.add(raw[s : s + 100])
        want[i] = bytes(b for b, g in zip(raw, gone) if not g)
    return want


def test_repeated_text_matches_a_scan_of_all_stretches(spark):
    rows = made_up(2)
    want = without_repeats(rows)
    got = {r.doc_id: bytes(r.kept) for r in remove_repeated_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == want and sum(map(len, want.values())) < sum(len((t or "").encode()) for _, t, *_ in rows)


def test_text_around_a_frequent_line_is_dealt_out(spark):
    """Made-up texts share a line of 80 bytes; some also share more text around it."""
    rng = random.Random(4)
    line = "".join(rng.choices("abcdefgh ", k=80))
    ends = ["".join(rng.choices("stuvwxyz ", k=90)) for _ in range(160)]
    rows = [(i, rng.choice(ends) + line + rng.choice(ends), "", 1) for i in range(200)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    shares = stretches_by_anchor(docs.selectExpr("doc_id", "0L as version", "text"), 100, 8).where("stop = 0").groupBy("code").count()
    assert shares.agg({"count": "max"}).first()[0] <= 8
    want = without_repeats(rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # shards stay in different tasks
    try:
        got = {r.doc_id: bytes(r.kept) for r in remove_repeated_text(docs, shard=8).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == want
    assert sum(map(len, want.values())) < sum(len(t) for _, t, *_ in rows)


def test_equal_rows_do_not_repeat_each_other(spark):
    """Made-up texts: one row three times, its text again under a later id, and two texts under one id."""
    rng = random.Random(5)
    first, second, third = ("".join(rng.choices("abcdefgh ", k=300)) for _ in range(3))
    rows = [(1, first), (1, first), (1, first), (2, first), (3, second), (3, third + first)]
    want = sorted([(1, first)] * 3 + [(2, ""), (3, second), (3, third)])
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for shard in (1, 8192):
        assert sorted((r.doc_id, bytes(r.kept).decode()) for r in remove_repeated_text(docs, shard=shard).collect()) == want


def test_cut_texts_keep_their_replacement_characters(spark):
    """Made-up texts; the repeated passage ends within a character, as the next ones share their first byte."""
    passage = "".join(random.Random(6).choices("abcdefgh ", k=120))
    rows = [(1, "x\ufffdy", 3), (2, passage + "\u00e9 one", 5), (3, "\ufffd two " + passage + "\u00e8 \ufffd", 5)]
    cut = cut_repeated_text(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars long"), "")
    assert {r.doc_id: r.text for r in cut.collect()} == {1: rows[0][1], 2: rows[1][1], 3: "\ufffd two  \ufffd"}


def test_packing_places_every_token_once(spark):
    rows = made_up(3)
    placed = pack_documents(spark.createDataFrame(rows, SCHEMA), capacity=64).collect()
    assert {r.doc_id for r in placed} == {r[0] for r in rows}
    filled: dict[int, int] = {}
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64
    assert len(filled) <= 1.05 * sum(filled.values()) / 64 + 1


def test_pieces_hold_the_tokenisers_ids(spark):
    """Random texts, with letters whose lower case is more than a letter, or that normalising takes apart or joins."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    rng = random.Random(8)
    alphabet = [*"abcXYZ.,!?'-09 \n\t", "\u0130", "\u03a3", "\u03c2", "\u00e9", "\u00c9", "\u4e2d", "\uf900", "\u0958", "\u1100", "\u1161", "\u0301", "\xa0", "\x1c", "'ll", "T\u00dcRK\u0130YE ", "word "]
    values = [None, "", "x" * 50_000, *("".join(rng.choices(alphabet, k=rng.randrange(90))) for _ in range(3000))]
    docs = spark.createDataFrame([*enumerate(values)], "doc_id long, text string")
    got = token_pieces(docs, capacity=32).orderBy("doc_id", "piece").collect()
    joined: dict[int, list[int]] = {}
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == len(joined.setdefault(r.doc_id, [])) == 32 * r.piece and r.length == len(ids)
        joined[r.doc_id] += ids
    assert joined == {i: [*tokenizer.encode(v or "", add_special_tokens=False).ids, 1] for i, v in enumerate(values)}


def test_evolution_keeps_every_item():
    rng = np.random.default_rng(0)
    sizes = rng.integers(20, 60, 300).tolist()
    solution = evolve(sizes, 100, [], [1])
    assert sorted(i for members in solution for i in members) == list(range(300))
    assert all(sum(sizes[i] for i in members) <= 100 for members in solution)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for result in (group_similar(empty), remove_repeated_text(empty), pack_documents(empty)):
        assert result.count() == 0


def test_a_shard_without_text_repeats_nothing():
    nothing = np.zeros(0, np.int64)
    assert list(repeated_runs(nothing, nothing, nothing, [], 100)) == []
