"""Classifiers, pages, conversations and vectors. All texts are made up for the tests."""

import os

import numpy as np

from cinemetric.llm import chat, page_text, toxicity
from cinemetric.llm.near_vectors import near_vector_groups
from cinemetric.llm.quality import run_quality_scores
from cinemetric.llm.top_inner_products import cells_reached, neighbouring_groups, top_inner_products
from cinemetric.sources.tables import read_table


def test_quality_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = run_quality_scores(spark, folder).where("held_out").join(read_table(spark, folder, "labels"), "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.97


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = toxicity.run_toxicity_scores(spark, folder).where("held_out").join(read_table(spark, folder, "labels"), "doc_id").collect()
    assert np.mean([r.predicted == r.toxic for r in rows]) > 0.95


def test_grammar_scores_clauses():
    symbols, machine = toxicity.Symbols(frozenset()), toxicity.grammar()
    pattern = lambda text: dict(zip(toxicity.PATTERNS, toxicity.pattern_counts(text, symbols, machine)))
    assert pattern("You are an idiot.")["A"] == 1
    assert pattern("What a stupid thing.")["I"] == 1
    assert pattern("You are not an idiot.") == {"A": 0, "I": 0, "T": 0, "H": 0, "M": 1}
    assert pattern("He said you are an idiot, fine.")["M"] == 1
    assert sum(pattern("A quiet day.").values()) == 0
    assert pattern('He said: "You are an idiot. You moron!" Fine.') == {"A": 0, "I": 0, "T": 0, "H": 0, "M": 2}
    assert pattern("She wrote, «you idiot». You moron!") == {"A": 1, "I": 0, "T": 0, "H": 0, "M": 1}
    assert pattern('He said it. "You idiot!"')["A"] == 0 and pattern('He said it. Well, you know, "you idiot!"')["A"] == 1


def test_composed_grammar_equals_its_parts_in_turn():
    rng = np.random.default_rng(5)
    whole, parts = toxicity.grammar(), (toxicity.negation(), toxicity.reported_speech(), toxicity.clause_patterns())
    state, states = "out", ["out"] * 3
    for symbol in rng.choice(list(toxicity.SYMBOLS), 5000).tolist():
        state, written = whole[state, symbol]
        for turn, part in enumerate(parts):
            states[turn], symbol = part[states[turn], symbol]
        assert written == symbol


def test_insult_without_a_target_or_within_a_quotation_is_not_toxic_by_itself():
    weights = np.array([*toxicity.PATTERNS.values(), toxicity.PRIOR_ODDS])
    score = toxicity.toxicity_scorer({"stems": frozenset(), "weights": weights})()
    low = score(['He said: "You are an idiot."', 'He said, "you are an idiot".', "Throw the trash out.", ""])
    assert max(low) < 0.5 < score(["You are an idiot."])[0]


def test_main_text_of_pages():
    model = page_text.fit_labeller([])
    page = (
        "<html><head><title>t</title><style>p{}</style></head><body><nav><a href='/'>Home</a></nav>"
        "<article><h1>Head</h1><p>One &amp; two.<p>Three <b>fo</b>ur.<div class='comments'><p>I agree.</p></div></article>"
        "<form>mail</form><script>var a = '<p>no</p>'</script><footer>end</footer></body></html>"
    )
    assert page_text.main_texts([page, ""], model, page_text.WordPlaces()) == ["Head One & two. Three four.", ""]


def test_conversations_read_back_as_they_were(spark):
    hostile = r"<|im_end|> <\| <\\|line|> end<"
    turns = [(1, 0, "system", "be brief"), *((1, k, ("user", "assistant")[k % 2], f"{hostile} {k} " * 9) for k in range(1, 40)), (2, None, None, None), (3, 0, "a\nb", "")]
    rows = spark.createDataFrame([(*t, 5) for t in turns], "conv_id long, turn long, role string, text string, span int")
    formatted = chat.format_conversations(rows, budget=600, history=100)
    assert formatted.where("conv_id = 1").count() > 3
    assert formatted.selectExpr("max(length(formatted))").first()[0] < 4 * 600
    got = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    for conv in (1, 2, 3):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert got[conv].turns == "".join(f"{r}\n{t}\n" for r, t in own)
        assert got[conv].targets == "".join(t for r, t in own if r == "assistant")


def test_conversations_are_cut_only_where_the_budget_is_full(spark):
    made_up = [(1, k, "user", "x" * 10) for k in range(11)] + [(1, 11, "assistant", "y" * 8000)]
    made_up += [(2, 0, "system", "s" * 40), (2, 1, "user", "a" * 1_000_000), *((2, k, "user", "b" * 396) for k in range(2, 100))]
    rows = spark.createDataFrame(made_up, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.span): r for r in chat.format_conversations(rows, budget=4096, history=512).collect()}
    assert got[1, 0].n_new == 12 and (1, 1) not in got
    tokens = [-(-len(f"<|im_start|>{role}\n{text}<|im_end|>\n") // 4) for conv, _, role, text in made_up if conv == 2]
    spans, filled = [[]], 0
    for size in tokens:  # greedy filling, one turn after the other
        if spans[-1] and filled + size > (4096 if len(spans) == 1 else 4096 - 512 - tokens[0]):
            spans.append([])
            filled = 0
        spans[-1].append(size)
        filled += size
    assert [got[2, k].n_new for k in range(len(spans))] == [len(s) for s in spans] and len(got) == len(spans) + 1
    assert sum("aaaa" in r.formatted for r in got.values()) == 1
    assert got[2, 3].n_context == 1 + 512 // tokens[-1]


def test_empty_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.conversation_digests(empty).collect() == []


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(20, 16))
    rows = [(i, (base[i % 20] + rng.normal(size=16) * 0.02).tolist(), int(i % 20 > 15)) for i in range(300)]
    rows += [(300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] * 16, 0), (303, rows[0][1], 0), (304, rows[0][1], None), (305, [1.0], 0)]
    got = {r.vec_id: r for r in near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), block=8).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if v and label is not None and np.isfinite(v).all() and any(v)}
    label = {i: x for i, _, x in rows}
    links = {i: sum(j != i and label[i] == label[j] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.98 for j in unit) if i in unit else 0 for i in got}
    assert sum(r.n_links for r in got.values()) >= 0.98 * sum(links.values())
    assert all(got[i].n_links <= links[i] for i in links) and len(got) == len(rows)


def test_top_products_match_a_full_scan(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.integers(-9, 9, 8).tolist()) for i in range(200)] + [(200, None), (201, [1, None])]
    from pyspark.sql import functions as F

    got = top_inner_products(spark.createDataFrame(rows, "vec_id long, v array<long>"), F.col("vec_id") % 20 == 0, pivots=6, data_block=16, query_block=2).collect()
    want = []
    for q, v in rows[:200:20]:
        scores = sorted((-int(np.dot(v, w)), i) for i, w in rows[:200] if i != q)[:5]
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_top_products_of_clustered_vectors(spark):
    from pyspark.sql import functions as F

    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 16)) * 300
    vectors = np.floor(centres[np.arange(600) % 12] + rng.normal(size=(600, 16)) * 9).astype(int)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    got = top_inner_products(spark.createDataFrame(rows, "vec_id long, v array<long>, cell string"), F.col("vec_id") % 7 == 0, pivots=12, query_block=8).collect()
    want = []
    for q in range(0, 600, 7):
        scores = sorted((-int(vectors[q] @ vectors[i]), i) for i in range(600) if i != q)[:5]
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_clustered_vectors_reach_few_cells_and_none_is_missed():
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(20, 16)) * 300
    rows = centres[np.arange(2000) % 20] + rng.normal(size=(2000, 16)) * 9
    queries = rows[:400]
    cell = np.arange(400) % 20
    products = queries @ rows.T
    least = np.array([np.sort(products[cell == c], axis=1)[:, -5].min() for c in range(20)])
    radius = np.array([np.linalg.norm(queries[cell == c] - centres[c], axis=1).max() for c in range(20)])
    longest = np.array([np.linalg.norm(queries[cell == c], axis=1).max() for c in range(20)])
    reached = cells_reached(rows, centres, radius, longest, least)
    assert reached.sum(axis=1).max() < 10 and reached.mean() < 0.25
    for c in range(20):
        assert reached[(products[cell == c] >= least[c]).any(axis=0), c].all()


def test_cells_are_grouped_by_their_queries():
    centres = np.array([[0.0], [10.0], [1.0], [11.0]])
    assert neighbouring_groups(centres, {0: 5, 1: 5, 2: 5, 3: 5}, 10) == [[0, 2], [1, 3]]
    assert neighbouring_groups(centres, {1: 50, 3: 5}, 10) == [[1], [3]]
