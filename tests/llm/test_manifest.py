"""The manifest against a tree built level by level, on rows made up for the tests."""

from hashlib import sha256

import pytest

from cinemetric.llm import manifest

H = lambda *parts: sha256("".join(parts).encode()).hexdigest()
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, digest int, tree string"


def climb(nodes):
    """The root, and each leaf's siblings as (before, after) by level."""
    paths = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = i - i % 3
            paths[leaf].append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 3])))
        nodes = [H(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        at = [i // 3 for i in at]
    return nodes[0], paths


def expected(rows):
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, text: H(*map(part, (*r[:4], text)))
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4])))
        trees[source] = own, *climb([leaf(r, r[4]) for r in own])
    root, tops = climb([trees[s][1] for s in sources])
    out = []
    for source, top in zip(sources, tops):
        own, subroot, paths = trees[source]
        for r, path in zip(own, paths):
            node = leaf(r, r[5])
            for left, right in path + top:
                node = H(left, node, right)
            out.append((r[0], leaf(r, r[4]), subroot, root, H(*[x for step in path + top for x in step]), node, node == root))
    return out


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_proofs_match_a_tree_built_level_by_level(spark, levels):
    rows = []
    for source, count in {None: 1, "": 4, "b": 40, "é": 10, "Z": 28, "c": 3, "a": 2, "d": 1}.items():
        for i in range(count):
            text = [f"text {i}\nof {source}", None, ""][(i % 7 == 3) + (i % 11 == 5)]
            rows.append((len(rows) * 37 % 101 * 100 + i, source, "en" if i % 3 else None, i, text, text and text.replace("\n", "") if i % 2 else text, 0, "clash"))
    rows += [(5, "b", "en", 1, "twice", "twice", 0, "")] * 2 + [(None, "b", None, None, None, None, 0, ""), (5, "b", "en", 1, "other", "x" * 200_000, 0, "")]
    got = manifest.verified_rows(spark.createDataFrame(rows, SCHEMA).repartition(5), {"text": "received"}, levels=levels).collect()
    order = lambda r: tuple(str(v) for v in r)
    assert sorted(map(tuple, got), key=order) == sorted(expected(rows), key=order)
    assert {r.verified for r in got} == {True, False}


@pytest.mark.parametrize("leaves", [1, 2, 3, 4, 9, 10, 26, 27, 28])
def test_places_in_the_log_follow_from_subtree_sizes(leaves):
    height = manifest.height_of(leaves)
    names = [str(i) for i in range(leaves)]
    log = manifest.append_nodes(names, height)
    nodes = names
    for level in range(height + 1):
        assert [log[manifest.place(level, i, leaves)] for i in range(len(nodes))] == nodes
        nodes = [H(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]


def test_one_row_and_no_rows(spark):
    row = (7, None, None, None, None, None, 0, "")
    docs = spark.createDataFrame([row], SCHEMA)
    assert [tuple(r) for r in manifest.verified_rows(docs).collect()] == expected([(*row[:5], None)])
    assert manifest.verified_rows(docs.limit(0)).count() == 0
