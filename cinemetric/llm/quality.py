"""Quality score of texts, by a factorisation machine.

A text is described by its hashed words and by statistics of its structure, each in steps.
Besides a weight, every feature has a short vector; the product of two features' vectors
is the weight of their pair. The sum over all pairs takes linear time, as half
of the square of the sum less the sum of the squares.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.batches import texts
from cinemetric.llm.labelled import held_out, training_rows, with_scores
from cinemetric.sources.tables import read_table

WORD_FEATURES = 1 << 15
STEPS = 16
# Kinds of bytes whose share of a text is measured.
BYTE_KINDS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"abcdefghijklmnopqrstuvwxyz",
    b"0123456789",
    b".,;:'\"-()",
    b"!?",
    b"#$%&*+=<>@[]\\^_`{|}~/",
    b" \t",
    b"\n\r",
    bytes(range(128, 256)),
)
STATISTICS = len(BYTE_KINDS) + 5
FEATURES = WORD_FEATURES + STATISTICS * STEPS


class WordCodes(dict):
    """Hashed feature of each word seen so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 400_000:
            self.clear()
        code = self[word] = zlib.crc32(word) % WORD_FEATURES
        return code


def features(values: list[str], codes: WordCodes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature ids and values of all texts, one after another, and where each text's begin.

    Words weigh by the root of their share of the text. Every text, also an empty one, has
    one feature of each statistic.
    """
    kinds = np.zeros((256, len(BYTE_KINDS)))
    for k, members in enumerate(BYTE_KINDS):
        kinds[list(members), k] = 1
    words, sizes, shares = [], [], np.zeros((len(values), STATISTICS))
    for i, value in enumerate(values):
        raw = value.encode()
        parts = raw.split()
        own = np.fromiter(map(codes.__getitem__, parts), np.int64, len(parts))
        words.append(own)
        sizes.append(len(own))
        count = max(len(own), 1)
        shares[i, : len(BYTE_KINDS)] = np.sqrt(np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ kinds / max(len(raw), 1))
        lines = value.split("\n")
        shares[i, len(BYTE_KINDS) :] = (
            np.count_nonzero(own[1:] == own[:-1]) / count,
            len(set(parts)) / count,
            np.log1p(len(own)) / 12,
            len(raw) / count / 24,
            1 - len(set(lines)) / len(lines),
        )
    text = np.repeat(np.arange(len(values)), sizes)
    keys, counts = np.unique(text * WORD_FEATURES + np.concatenate([*words, np.zeros(0, np.int64)]), return_counts=True)
    word_text = keys // WORD_FEATURES
    weight = np.sqrt(counts / np.maximum(np.array(sizes), 1)[word_text])
    steps = np.minimum((shares * STEPS).astype(np.int64), STEPS - 1) + WORD_FEATURES + np.arange(STATISTICS) * STEPS
    owner = np.concatenate([word_text, np.repeat(np.arange(len(values)), STATISTICS)])
    order = np.argsort(owner, kind="stable")
    ids = np.concatenate([keys % WORD_FEATURES, steps.reshape(-1)])[order]
    amounts = np.concatenate([weight, np.full(steps.size, 0.5)])[order].astype(np.float32)
    return ids, amounts, np.searchsorted(owner[order], np.arange(len(values)))


def pair_sums(model: dict, ids: np.ndarray, amounts: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-odds of each text, the scaled vectors of its features and their sums."""
    scaled = model["vectors"][ids] * amounts[:, None]
    sums = np.add.reduceat(scaled, starts, axis=0)
    squares = np.add.reduceat((scaled**2).sum(axis=1), starts)
    linear = np.add.reduceat(model["weights"][ids] * amounts, starts)
    return model["bias"] + linear + ((sums**2).sum(axis=1) - squares) / 2, scaled, sums


def fit(values: list[str], labels: np.ndarray, rank: int = 8, rounds: int = 12, batch: int = 256, rate: float = 0.02) -> dict:
    """Fit by logistic loss and Adam steps; without both labels the score is the labels' mean throughout."""
    share = float(np.clip((labels.sum() + 1) / (len(labels) + 2), 1e-3, 1 - 1e-3))
    rng = np.random.default_rng(5)
    model = {
        "bias": np.float32(np.log(share / (1 - share))),
        "weights": np.zeros(FEATURES, np.float32),
        "vectors": np.zeros((FEATURES, rank), np.float32),
    }
    if len(np.unique(labels)) < 2:
        return model
    model["vectors"] = rng.normal(0, 0.05, (FEATURES, rank)).astype(np.float32)
    codes = WordCodes()
    parts = [features(values[lo : lo + 500], codes) for lo in range(0, len(values), 500)]
    before = np.cumsum([0, *(len(part[0]) for part in parts)])
    ids, amounts = (np.concatenate([part[k] for part in parts]) for k in (0, 1))
    starts = np.concatenate([part[2] + shift for part, shift in zip(parts, before)])
    ends = np.append(starts[1:], len(ids))
    table = np.concatenate([model["weights"][:, None], model["vectors"]], axis=1)
    mean, spread, turn = np.zeros_like(table), np.zeros_like(table), 0
    for _ in range(max(rounds, min(100, 400 * batch // len(values)))):
        order = rng.permutation(len(values))
        for lo in range(0, len(order), batch):
            chosen = order[lo : lo + batch]
            sizes = ends[chosen] - starts[chosen]
            first = np.cumsum(sizes) - sizes
            take = np.repeat(starts[chosen] - first, sizes) + np.arange(sizes.sum())
            own, amount = ids[take], amounts[take]
            model["weights"], model["vectors"] = table[:, 0], table[:, 1:]
            odds, scaled, sums = pair_sums(model, own, amount, first)
            error = (1 / (1 + np.exp(-odds)) - labels[chosen]) / len(chosen)
            pull = np.repeat(error, sizes) * amount
            used, where = np.unique(own, return_inverse=True)
            slopes = np.column_stack([pull, pull[:, None] * (np.repeat(sums, sizes, axis=0) - scaled)])
            slope = np.column_stack([np.bincount(where, s, len(used)) for s in slopes.T]) + 1e-6 * table[used]
            turn += 1
            mean[used] = 0.9 * mean[used] + 0.1 * slope
            spread[used] = 0.99 * spread[used] + 0.01 * slope**2
            table[used] -= rate * mean[used] / (1 - 0.9**turn) / (np.sqrt(spread[used] / (1 - 0.99**turn)) + 1e-6)
            model["bias"] -= np.float32(rate * error.sum())
    model["weights"], model["vectors"] = table[:, 0].copy(), table[:, 1:].copy()
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = 12_000) -> dict:
    """Fit on at most ``most`` labelled documents; the model has a fixed size of about 1 MB."""
    rows = training_rows(docs, labels, label, most).toArrow().sort_by([("doc_id", "ascending")])
    return fit(texts(rows["text"].combine_chunks()) if rows.num_rows else [], rows["label"].to_numpy().astype(float))


def quality_scorer(model: dict):
    def scorer():
        codes = WordCodes()
        return lambda values: 1 / (1 + np.exp(-pair_sums(model, *features(values, codes))[0].astype(np.float64)))

    return scorer


def score_quality(docs: DataFrame, model: dict) -> DataFrame:
    """``(doc_id, score)`` of every whole text: the probability of label 1.

    Null and empty texts get the score of a text without words. Every row is scored for itself,
    so repeated rows repeat; further columns are ignored.
    """
    return with_scores(docs, F.struct("doc_id"), quality_scorer(model)).select("row.doc_id", "score")


def keep_good(docs: DataFrame, model: dict, least: float = 0.3) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score ``least`` or more."""
    return with_scores(docs, F.struct("*"), quality_scorer(model)).where(F.col("score") >= least).select("row.*")


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; 1 is predicted from a score of 0.3."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_quality(docs, fit_quality(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
