"""Similar movies against a comparison of all pairs."""

import os

import numpy as np
import pandas as pd
import pytest
from cinemetric.plans import catalogue


def best_similarities(sets: dict, k: int) -> dict:
    """The k highest similarities of each set, 0 where there are fewer partners."""
    ids, places = list(sets), {}
    table = np.zeros((len(ids), 1 + len({f for s in sets.values() for f in s})), np.float32)
    for row, i in enumerate(ids):
        table[row, [places.setdefault(f, len(places)) for f in sets[i]]] = 1
    sizes, found = table.sum(1), {}
    for row, i in enumerate(ids):
        both = table @ table[row]
        similarity = both / np.maximum(sizes + sizes[row] - both, 1)
        similarity[row] = 0
        found[i] = np.sort(similarity)[::-1][:k].tolist()
        found[i] += [0.0] * (k - len(found[i]))
    return found


def answer(rows, sets, k):
    """Similarities by rank; every returned pair is checked against its sets."""
    got = {i: [0.0] * k for i in sets}
    partners = {i: set() for i in sets}
    for i, rank, other, similarity in sorted(map(tuple, rows)):
        assert other != i and other not in partners[i]
        assert similarity == pytest.approx(len(sets[i] & sets[other]) / len(sets[i] | sets[other])) and similarity > 0
        partners[i].add(other)
        assert len(partners[i]) == rank
        got[i][rank - 1] = similarity
    return got


def movie_sets(path):
    c = pd.read_parquet(path)
    c = c[c.movie_id.notna() & c.year.notna() & c.rating_score.between(0, 10)]
    sets = {int(i): set() for i in c.movie_id}
    for kind in ("genres", "countries", "directors"):
        for i, value in zip(c.movie_id, c[kind]):
            sets[int(i)] |= {(kind, t.strip(" ")) for t in (value or "").split("/") if t.strip(" ") not in ("", "未知")}
    return sets


def test_every_rank_equals_that_of_all_pairs(spark, sf001):
    sets = movie_sets(os.path.join(sf001, "movie_catalog.parquet"))
    got = answer(catalogue.run_similar_movies(spark, sf001).collect(), sets, 5)
    want = best_similarities(sets, 5)
    assert all(got[i] == pytest.approx(want[i]) for i in sets)
