"""Ranked search against a plain count of terms, on texts made up for the tests."""

import math
import random
import re
from collections import Counter

from cinemetric.llm.item_search import search_items

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def expected(items, docs, k):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    N = sum(bool(c) for _, c in counted)
    L = sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counted:
            m = 25 + 75 * c.total() * N // L if L else 0
            score = sum(math.floor(1000 * math.log((2 * N + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_ranks_match_a_count_of_all_terms(spark):
    rng = random.Random(1)
    words = ["a", "A", "ab", "b", "Ab", "é", "É", "1", "a1", "中文", "b-a", "it's", "the", "\x7fthe", "x" * 300]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", "  ", "\n", "_", ", ", " ", "\x00"]) for _ in range(n))
    docs = [(i * 7 % 100, text(rng.randrange(1, 60))) for i in range(100)]
    docs += [(100, None), (101, ""), (102, " ,;"), (103, docs[0][1]), (103, docs[0][1]), (None, text(50)), (104, "the " * 50_000)]
    items = [(i, text(rng.randrange(1, 12))) for i in range(15)] + [(15, None), (16, ""), (17, "nowhere"), (18, "the the THE é")]
    asked = spark.createDataFrame([(*r, 0) for r in items + items[:1]], "item_id long, text string, doc_id int")
    rows = spark.createDataFrame([(*r, 0, 0) for r in docs], "doc_id long, text string, item_id int, score int").repartition(4)
    want = expected(items, docs, 5)
    assert sorted(map(tuple, search_items(asked, rows, k=5).collect())) == want
    assert sorted(map(tuple, search_items(asked, rows, k=5, most_item_bytes=100).collect())) == want
    assert search_items(asked, rows.limit(0)).count() == 0 and search_items(asked.limit(0), rows).count() == 0
