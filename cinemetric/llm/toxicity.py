"""Toxicity score of texts, by a weighted grammar of finite-state transducers.

Words are read as symbols: insult, threat, target, negation, reporting verb, quotation mark, end
of a clause. Transducers for negation and for reported speech rewrite the symbols in their
scope, and a last one names the pattern of each clause. They are composed into one machine. A text's
score weighs the patterns of its clauses, so a word counts by the clause it stands in.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.batches import texts
from cinemetric.llm.labelled import held_out, training_rows, with_scores
from cinemetric.sources.tables import read_table

INSULT, THREAT, TARGET, NEGATION, REPORT, END, DENIED, QUOTED, OPEN, CLOSE, NOTHING = "ihtnredq<>-"
SYMBOLS = (INSULT, THREAT, TARGET, NEGATION, REPORT, END, DENIED, QUOTED, OPEN, CLOSE)
WORDS = {
    INSULT: "idiot idiots moron morons stupid loser losers scum trash pathetic disgusting worthless clown fool jerk imbecile dumbass idiota estúpido imbécil débile dummkopf blödmann",
    THREAT: "kill murder strangle stab töten umbringen tuer matar",
    TARGET: "you your you're he she they him her them du dich dir ihr sie tu toi vous il elle ils usted él ella ellos",
    NEGATION: "not never no isn't aren't don't nicht kein keine nie pas jamais nunca",
    REPORT: "said says wrote claimed quoted called sagte schrieb dit écrit dijo escribió",
}
CLAUSE_ENDS = tuple(".,;:!?")
QUOTES = "\"«»„“”‹›"
EDGES = ".,;:!?\"'()[]{}<>|*#$%&«»„“”‚‘’…-"
# Pattern of a clause, and the weight it has before any label is seen.
PATTERNS = {"A": 4.0, "I": 2.5, "T": 4.0, "H": 1.0, "M": 0.5}
PRIOR_ODDS = -3.0
Machine = dict[tuple, tuple]


def negation() -> Machine:
    """From a negation to the clause's end, insults and threats are denied."""
    moves: Machine = {}
    for symbol in SYMBOLS:
        moves["out", symbol] = ("in" if symbol == NEGATION else "out", symbol)
        moves["in", symbol] = ("out" if symbol == END else "in", DENIED if symbol in (INSULT, THREAT) else symbol)
    return moves


def reported_speech() -> Machine:
    """After a reporting verb, insults and threats are quoted: to the clause's end, or to the end of a quotation.

    The quotation may begin in the verb's clause or right after it, as in ``She said: "..."``.
    """
    moves: Machine = {}
    for symbol in SYMBOLS:
        quoted = QUOTED if symbol in (INSULT, THREAT) else symbol
        moves["out", symbol] = ("in" if symbol == REPORT else "out", symbol)
        moves["in", symbol] = ({END: "said", OPEN: "quotation"}.get(symbol, "in"), quoted)
        moves["said", symbol] = ({REPORT: "in", OPEN: "quotation"}.get(symbol, "out"), symbol)
        moves["quotation", symbol] = ("out" if symbol == CLOSE else "quotation", quoted)
    return moves


def clause_patterns() -> Machine:
    """At a clause's end, write its pattern; before that, nothing."""
    moves: Machine = {}
    strength = {"": 0, "mild": 1, THREAT: 2, INSULT: 3}
    names = {("", False): NOTHING, ("", True): NOTHING, ("mild", False): "M", ("mild", True): "M", (THREAT, False): "H", (THREAT, True): "T", (INSULT, False): "I", (INSULT, True): "A"}
    for (found, aimed), name in names.items():
        state = "out" if (found, aimed) == ("", False) else (found, aimed)
        for symbol in (INSULT, THREAT, DENIED, QUOTED):
            new = symbol if symbol in strength else "mild"
            moves[state, symbol] = ((max(found, new, key=strength.get), aimed), NOTHING)
        moves[state, TARGET] = ((found, True), NOTHING)
        for symbol in (NEGATION, REPORT, OPEN, CLOSE):
            moves[state, symbol] = (state, NOTHING)
        moves[state, END] = ("out", name)
    return moves


def compose(first: Machine, second: Machine) -> Machine:
    """The machine that feeds what ``first`` writes to ``second``; both start in state "out"."""
    moves: Machine = {}
    symbols = {symbol for _, symbol in first}
    todo = [("out", "out")]
    name = lambda pair: "out" if pair == ("out", "out") else pair
    while todo:
        a, b = pair = todo.pop()
        for symbol in symbols:
            a_next, written = first[a, symbol]
            b_next, result = second[b, written]
            if (name(pair), symbol) not in moves:
                moves[name(pair), symbol] = (name((a_next, b_next)), result)
                todo.append((a_next, b_next))
    return moves


def grammar() -> Machine:
    return compose(compose(negation(), reported_speech()), clause_patterns())


class Symbols(dict):
    """What each word is read as: nothing for most, else its symbol, with quotation marks and the end of a clause."""

    def __init__(self, stems: frozenset[str]):
        self.stems = stems
        self.lengths = sorted({len(s) for s in stems})
        self.known = {word: symbol for symbol, words in WORDS.items() for word in words.split()}

    def __missing__(self, raw: str) -> str:
        if len(self) > 400_000:
            self.clear()
        word = raw.lower().strip(EDGES)
        symbol = self.known.get(word, "")
        if not symbol and any(word[:n] in self.stems for n in self.lengths):
            symbol = INSULT
        bare = raw.rstrip(QUOTES)
        ends = END * (bare.endswith(CLAUSE_ENDS) or raw.endswith(CLAUSE_ENDS))
        closes = CLOSE * any(mark in QUOTES for mark in raw[len(raw.rstrip(EDGES)) :])
        opens = OPEN * any(mark in QUOTES for mark in raw[: len(raw) - len(raw.lstrip(EDGES))])
        result = self[raw] = opens + symbol + ends + closes
        return result


def pattern_counts(value: str, symbols: Symbols, machine: Machine) -> list[int]:
    """How many clauses of a text have each pattern."""
    read = "".join(map(symbols.__getitem__, value.split())) + END
    if INSULT not in read and THREAT not in read:
        return [0] * len(PATTERNS)
    state, written = "out", []
    for symbol in read:
        state, result = machine[state, symbol]
        written.append(result)
    return [written.count(p) for p in PATTERNS]


def learn_stems(values: list[str], labels: np.ndarray, shortest: int = 4, longest: int = 10) -> frozenset[str]:
    """Beginnings of words that mark the toxic texts.

    A stem must occur in one of fifty toxic texts, in more than chance explains, and be fifty
    times as frequent in them as in the others. Near copies of a toxic text count once, by the
    smallest checksum of their long words; else each rare word of a copied text would be a mark.
    """
    known = {word for words in WORDS.values() for word in words.split()}
    bare = lambda value: {word.strip(EDGES) for word in value.lower().split()} - known
    begun = lambda word: [word[:n] for n in range(shortest, min(len(word), longest) + 1)]
    toxic = {}
    for value, label in zip(values, labels):
        if label:
            words = bare(value)
            toxic.setdefault(min((zlib.crc32(w.encode()) for w in words if len(w) >= 8), default=0), words)
    counts = Counter(stem for words in toxic.values() for stem in {s for w in words for s in begun(w)})
    chance = len(toxic) / max(len(values), 1)
    least = max(3, len(toxic) / 50, (np.log(len(counts) + 1) + 3) / -np.log(min(max(chance, 1e-3), 0.9)))
    counts = {stem: n for stem, n in counts.items() if n >= least}

    class Begun(dict):
        def __missing__(self, word: str) -> list[str]:
            found = self[word] = [s for s in begun(word.strip(EDGES)) if s in counts]
            return found

    clean, found_in, others = 0, Begun(), Counter()
    for value, label in zip(values, labels):
        if not label:
            clean += 1
            others.update({s for word in set(value.lower().split()) for s in found_in[word]})
    marks = {s for s, n in counts.items() if n / len(toxic) >= 50 * others[s] / max(clean, 1)}
    chosen = set()
    for stem in marks:
        if stem[:-1] not in marks:  # the shortest mark, made longer while that loses no text
            while longer := [s for s in marks if len(s) == len(stem) + 1 and s.startswith(stem) and counts[s] == counts[stem]]:
                stem = longer[0]
            chosen.add(stem)
    return frozenset(chosen)


def fit_weights(counts: np.ndarray, labels: np.ndarray, pull: float = 1.0) -> np.ndarray:
    """Logistic weights of the patterns and the intercept, drawn to their prior values by ``pull``."""
    prior = np.array([*PATTERNS.values(), PRIOR_ODDS])
    rows = np.column_stack([np.minimum(counts, 1), np.ones(len(counts))]) if len(counts) else np.zeros((0, len(prior)))
    weights = prior.copy()
    for _ in range(30):
        chance = 1 / (1 + np.exp(-rows @ weights))
        slope = rows.T @ (chance - labels) + pull * (weights - prior)
        bend = (rows * (chance * (1 - chance))[:, None]).T @ rows + pull * np.eye(len(prior))
        weights = weights - np.clip(np.linalg.solve(bend, slope), -2, 2)
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = 12_000) -> dict:
    """Learn further insults and the patterns' weights from at most ``most`` labelled documents."""
    rows = training_rows(docs, labels, label, most).toArrow().sort_by([("doc_id", "ascending")])
    values = texts(rows["text"].combine_chunks()) if rows.num_rows else []
    known = rows["label"].to_numpy().astype(float)
    stems = learn_stems(values, known) if known.any() else frozenset()
    symbols, machine = Symbols(stems), grammar()
    counts = np.array([pattern_counts(v, symbols, machine) for v in values])
    return {"stems": stems, "weights": fit_weights(counts, known)}


def toxicity_scorer(model: dict):
    """A pattern counts in full where it occurs, and by a tenth for each further clause."""
    weights, base = model["weights"][:-1], model["weights"][-1]

    def scorer():
        symbols, machine = Symbols(model["stems"]), grammar()

        def score(values: list[str]) -> np.ndarray:
            counts = np.array([pattern_counts(v, symbols, machine) for v in values])
            odds = np.minimum(counts, 1) @ weights + 0.1 * np.maximum(counts - 1, 0) @ np.maximum(weights, 0) + base
            return 1 / (1 + np.exp(-odds))

        return score

    return scorer


def score_toxicity(docs: DataFrame, model: dict) -> DataFrame:
    """``(doc_id, score)`` of every whole text: the probability that it is toxic.

    Null and empty texts have no clause and get the lowest score. Every row is scored for itself, so
    repeated rows repeat; further columns are ignored.
    """
    return with_scores(docs, F.struct("doc_id"), toxicity_scorer(model)).select("row.doc_id", "score")


def keep_civil(docs: DataFrame, model: dict, most: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below ``most``."""
    return with_scores(docs, F.struct("*"), toxicity_scorer(model)).where(F.col("score") < most).select("row.*")


def run_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; 1 is predicted from a score of 0.5."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_toxicity(docs, fit_toxicity(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
