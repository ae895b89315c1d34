"""Ranked search of whole documents for every item of a benchmark, by one automaton of all item terms.

No index of the documents is built. An Aho-Corasick automaton holds every term of the items
between two guards, so it finds whole terms only, and reports all of them in a single pass over
a text. The documents are scanned twice: once for the statistics that weigh the terms, once to
score. A task keeps the best documents of each item, which is all that is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetric.llm.batches import by_text_size, texts
from cinemetric.session import new_run_dir, save_table
from cinemetric.sources.tables import read_table

# A term is a run of ASCII letters and digits and of all characters beyond ASCII; every other byte is a guard.
GUARD = ord(" ")
PLAIN = bytes(b if b >= 0x80 or chr(b).isalnum() else GUARD for b in range(256)).lower()
# Terms and documents a score matrix may hold at once.
MOST_CELLS = 1 << 21


def plain(text: str) -> bytes:
    """The text with A-Z in lower case and one guard for each byte between terms."""
    return text.encode().translate(PLAIN)


class ItemTerms:
    """Terms of some items: the automaton that finds them, and the items each one belongs to."""

    def __init__(self, item_texts: Sequence[str]):
        numbers: dict[str, int] = {}
        pairs = [(numbers.setdefault(term, len(numbers)), item) for item, text in enumerate(item_texts) for term in plain(text).decode().split(" ") if term]
        self.items = len(item_texts)
        self.terms = [*numbers]
        held = np.array(sorted(pairs), np.int64).reshape(-1, 2)  # a term that an item repeats counts again
        self.owners = held[:, 1]
        self.ends = np.searchsorted(held[:, 0], np.arange(len(numbers)), side="right")
        self.sizes = np.diff(self.ends, prepend=0)

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for number, term in enumerate(self.terms):
            found.add_word(f" {term} ", number)
        found.make_automaton()
        return found


def count_terms(automaton, batch: pa.RecordBatch, terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each text with repeats; then text, item term and occurrences, for each that occurs."""
    values = texts(batch.column("text"))
    joined = plain("\n" + "\n".join(values) + "\n")
    inside = np.frombuffer(joined, np.uint8) != GUARD
    begun = np.concatenate([[0], np.cumsum(inside[1:] & ~inside[:-1])])
    bytes_before = np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False) + 1)])
    lengths = np.diff(begun[bytes_before])
    hits = np.fromiter(automaton.iter(joined.decode()), [("end", np.int64), ("term", np.int64)]) if terms else np.zeros(0, [("end", np.int64), ("term", np.int64)])
    ends = np.cumsum([len(v) + 1 for v in values])
    cells, counts = np.unique(np.searchsorted(ends, hits["end"]) * max(terms, 1) + hits["term"], return_counts=True)
    return lengths, cells // max(terms, 1), cells % max(terms, 1), counts


def statistics(docs: DataFrame, wanted: ItemTerms) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and how many documents hold each item term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, terms = wanted.automaton(), len(wanted.terms)
        totals = np.zeros(terms + 2, np.int64)
        for batch in by_text_size(batches, "text"):
            lengths, _, term, _ = count_terms(automaton, batch, terms)
            totals[:terms] += np.bincount(term, minlength=terms)[:terms]
            totals[terms:] += [np.count_nonzero(lengths), lengths.sum()]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(terms + 2)), pa.array(totals)], ["number", "count"])

    counted = docs.select("text").mapInArrow(run, "number bigint, count bigint").groupBy("number").agg(F.sum("count").alias("count")).collect()
    totals = np.zeros(len(wanted.terms) + 2, np.int64)
    for row in counted:
        totals[row["number"]] = row["count"]
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def best_of(item: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each item, ties to the smaller document."""
    order = np.lexsort([doc, -score, item])
    item = item[order]
    rank = np.arange(len(item)) - np.searchsorted(item, item)
    order = order[rank < k]
    return item[rank < k], doc[order], score[order]


def scored(docs: DataFrame, wanted: ItemTerms, k: int) -> DataFrame:
    """``(item, doc_id, score)``: what each task has found to be the best documents for every item."""
    n_docs, n_terms, holding = statistics(docs, wanted)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1))) for held in holding.tolist()], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, terms = wanted.automaton(), len(wanted.terms)
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        for whole in by_text_size(batches, "text"):
            step = max(1, MOST_CELLS // max(wanted.items, 1))
            for batch in (whole.slice(at, step) for at in range(0, whole.num_rows, step)):
                lengths, text, term, times = count_terms(automaton, batch, terms)
                spread = np.array([25 + 75 * n * n_docs // max(n_terms, 1) for n in lengths.tolist()], np.int64)
                value = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * spread[text]))
                sizes = wanted.sizes[term]
                each = np.repeat(np.arange(len(term)), sizes)
                owner = wanted.owners[np.arange(len(each)) + np.repeat(wanted.ends[term] - np.cumsum(sizes), sizes)]
                table = np.zeros((batch.num_rows, wanted.items), np.int64)
                np.add.at(table, (text[each], owner), value[each])
                least = np.ones(wanted.items, np.int64)
                full = np.bincount(best[0], minlength=wanted.items) == k
                np.minimum.at(lowest := np.full(wanted.items, np.iinfo(np.int64).max), best[0], best[2])
                least[full] = lowest[full]
                row, item = np.nonzero(table >= least)
                ids = batch.column("doc_id").to_numpy(zero_copy_only=False)[row]
                best = best_of(*(np.concatenate(pair) for pair in zip(best, (item, ids, table[row, item]))), k)
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in best], ["item", "doc_id", "score"])

    named = docs.where("doc_id is not null").select("doc_id", "text")
    return named.mapInArrow(run, "item bigint, doc_id bigint, score bigint")


def search_items(items: DataFrame, docs: DataFrame, k: int = 10, most_item_bytes: int = 1 << 20) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` documents that fit each item best, of those that share a term with it.

    ``items`` has ``item_id`` and ``text``, ``docs`` has ``doc_id`` and ``text``; further columns
    are ignored. Items are dealt into groups of about ``most_item_bytes`` of text, and each
    group's automaton goes to every task, so what is sent stays small however many items there
    are; the documents are scanned twice for each group.

    Scores are whole numbers: a term counts more the fewer documents hold it, and less in long
    documents. Equal scores are ranked by ``doc_id``. An item without a term, or whose terms
    no document holds, has no rows. Repeated items are answered once; different texts under one id
    are each answered. Repeated documents are ranked separately. Documents without an id count in
    the statistics, but cannot be named and are not ranked.
    """
    folder = new_run_dir(docs.sparkSession, "item-search")
    asked = items.select("item_id", "text").where("text is not null").distinct()
    groups = -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // most_item_bytes)
    results = docs.sparkSession.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, text string, item bigint, doc_id bigint, score bigint")
    for group in range(groups):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        if not rows:
            continue
        found = scored(docs, ItemTerms([r["text"] for r in rows]), k)
        names = docs.sparkSession.createDataFrame([(*r, i) for i, r in enumerate(rows)], "item_id " + results.schema["item_id"].dataType.simpleString() + ", text string, item bigint")
        results = results.unionByName(save_table(found.join(names, "item").select(results.columns), f"{folder}/group-{group}"))
    first = Window.partitionBy("item_id", "text").orderBy(F.col("score").desc(), "doc_id")
    return results.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def run_item_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return search_items(read_table(spark, tables_dir, "benchmark"), read_table(spark, tables_dir, "documents"))
