"""Pack tokenised documents into sequences of fixed length, by a grouping genetic algorithm.

A solution is a set of bins. Crossover puts whole well-filled bins of one parent into the
other, drops the bins that hold one of their documents a second time, and places
the documents this displaces by best fit. Documents are divided among archipelagos, each
small enough for a task; each has islands that evolve apart, and pass on their best
solution between epochs. Poorly filled bins of all archipelagos are packed again together.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from struct import pack as packed_numbers

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.batches import by_text_size, texts
from cinemetric.session import new_run_dir, save_table
from cinemetric.sources.tables import read_table

END_ID = 1
MARKS = ".,|!?#$%&*;:"
ODD_SPACES = re.compile("[\x1c-\x1f]")  # white space for str.split, but not for the tokeniser


# The vocabulary writes bytes as characters: printable ones of Latin-1 as themselves, the others from U+0100 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = {b: 0x100 + k for k, b in enumerate(b for b in range(256) if b not in PRINTABLE)}


class Words(dict):
    """Packed little-endian ids of the words seen so far."""

    def __init__(self, content: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.merge = self.tokenizer.model.tokenize
        self.letters: dict[str, bytes] = {}

    def packed(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        """The tokeniser ignores case, and marks after a run of letters are tokens of their own, so both share its ids.

        A few letters are left to the tokeniser: a capital sigma has two lower cases, and others are taken apart into letters and accents.
        """
        if len(self) > 900_000:
            self.clear()
        core = word.rstrip(MARKS)
        lower = core.lower() if core.isascii() else unicodedata.normalize("NFC", core.lower())
        if lower.isalpha() and "\u03a3" not in core:
            found = self.letters.get(lower) or self.of_letters(lower)
            if len(core) < len(word):
                found += self[word[len(core) :]]
        else:
            found = self.packed(word)
        self[word] = found
        return found

    def of_letters(self, letters: str) -> bytes:
        """Ids of a run of letters in lower case, which the tokeniser would merge as it is."""
        if len(self.letters) > 600_000:
            self.letters.clear()
        spelled = letters if letters.isascii() else letters.encode().decode("latin-1").translate(BYTE_LETTERS)
        tokens = self.merge(spelled)
        found = self.letters[letters] = packed_numbers(f"<{len(tokens)}I", *[token.id for token in tokens])
        return found

    def ids(self, text: str) -> bytes:
        """Ids of a whole text. The tokeniser drops white space and joins nothing across it, so words are looked up."""
        return self.packed(text) if ODD_SPACES.search(text) else b"".join(map(self.__getitem__, text.split()))


@lru_cache(1)
def known_words(content: str) -> Words:
    """One cache for all tasks that a Python worker runs."""
    return Words(content)


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_pieces(docs: DataFrame, capacity: int = 4096, tokenizer_file: str | None = None) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: each document's ids and an end id, cut only above ``capacity``.

    A null or empty text is the end id alone. Every row is a document of its own, and further columns are ignored.
    """
    with open(tokenizer_file or default_tokenizer_file(), encoding="utf-8") as file:
        content = file.read()  # about 2 MB, sent with the task

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end, width = known_words(content), np.array([END_ID], "<u4").tobytes(), 4 * capacity
        for batch in by_text_size(batches, "text"):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch.column("text"))):
                ids = words.ids(text) + end
                rows += [(doc_id, k, k * capacity, len(ids[lo : lo + width]) // 4, ids[lo : lo + width]) for k, lo in enumerate(range(0, len(ids), width))]
            doc_ids, pieces, starts, lengths, ids = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


class Bins:
    """Bins under construction; finds the fullest one that an item still fits."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.members: list[list[int]] = []
        self.by_room: dict[int, list[int]] = {}
        self.rooms = 0  # bit r is set while some bin has room r

    def offer(self, bin_id: int, room: int) -> None:
        self.by_room.setdefault(room, []).append(bin_id)
        self.rooms |= 1 << room

    def add_bin(self, members: list[int], filled: int) -> None:
        self.members.append(members)
        self.offer(len(self.members) - 1, self.capacity - filled)

    def place(self, item: int, size: int) -> None:
        fitting = self.rooms >> size
        if not fitting:
            self.add_bin([item], size)
            return
        room = size + (fitting & -fitting).bit_length() - 1
        waiting = self.by_room[room]
        bin_id = waiting.pop()
        if not waiting:
            self.rooms &= ~(1 << room)
        self.members[bin_id].append(item)
        self.offer(bin_id, room - size)


def best_fit(items: list[int], sizes: list[int], capacity: int, bins: Bins | None = None) -> list[list[int]]:
    bins = bins or Bins(capacity)
    for item in items:
        bins.place(item, sizes[item])
    return bins.members


def fitness(solution: list[list[int]], sizes: list[int], capacity: int) -> tuple[int, float]:
    """Fewer bins are better, then unevenly filled ones, which leave room where it is of use."""
    return -len(solution), sum((sum(sizes[i] for i in members) / capacity) ** 2 for members in solution)


def cross(first: list[list[int]], second: list[list[int]], sizes: list[int], capacity: int, rng: np.random.Generator) -> list[list[int]]:
    """Inject well-filled bins of ``second`` into ``first``; every item stays exactly once."""
    filled = [sum(sizes[i] for i in members) for members in second]
    order = sorted(range(len(second)), key=lambda b: -filled[b])
    order = order[: max(1, int(len(order) * rng.uniform(0.1, 0.6)))]
    injected = [second[b] for b in order]
    taken = {i for members in injected for i in members}
    child, displaced = Bins(capacity), []
    for b, members in zip(order, injected):
        child.add_bin(list(members), filled[b])
    for members in first:
        if taken.isdisjoint(members):
            child.add_bin(list(members), sum(sizes[i] for i in members))
        else:
            displaced += [i for i in members if i not in taken]
    return best_fit(sorted(displaced, key=lambda i: -sizes[i]), sizes, capacity, child)


def evolve(sizes: list[int], capacity: int, start: list[list[list[int]]], seed: list[int], population: int = 4, generations: int = 12) -> list[list[int]]:
    """Best solution after some generations; ends early once no solution can have fewer bins."""
    rng = np.random.default_rng(seed)
    fewest = -(-sum(sizes) // capacity)
    score = lambda solution: fitness(solution, sizes, capacity)
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    people = [*start, best_fit(order, sizes, capacity)]
    if min(map(len, people)) > fewest:
        noisy = np.array(sizes) * rng.uniform(0.8, 1.2, (population, len(sizes)))
        people += [best_fit(np.argsort(-row, kind="stable").tolist(), sizes, capacity) for row in noisy]
        for _ in range(generations):
            people = sorted(people, key=score, reverse=True)[:population]
            if len(people[0]) <= fewest:
                break
            a, b = rng.permutation(len(people))[:2]
            people.append(cross(people[a], people[b], sizes, capacity, rng))
    return max(people, key=score)


def pack(items: DataFrame, capacity: int = 4096, per_task: int = 4096, islands: int = 2, epochs: int = 2, well_filled: float = 0.99) -> DataFrame:
    """``(item, sequence_id, offset)`` for every row of ``items(item, length)``, in few sequences.

    ``item`` is unique and ``length`` lies between 1 and ``capacity``. A sequence's items lie one
    after another from offset 0. No task holds more than about ``per_task`` items, and a few
    numbers for each; an empty table gives an empty result.
    """
    work = new_run_dir(items.sparkSession, "packing")
    done, level = None, 0
    while True:
        count = items.count()
        parts = max(1, -(-count // per_task))
        state = items.select("item", "length", F.pmod(F.xxhash64("item", F.lit(level)), F.lit(parts)).cast("int").alias("part")).withColumn("came", F.lit(None).cast("array<int>"))
        state = state.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))))
        for epoch in range(epochs):

            def live(table: pa.Table) -> pa.Table:
                table = table.sort_by("item")
                sizes = table["length"].to_pylist()
                start = []
                if epoch:
                    elites = np.array(table["came"].to_pylist())
                    for column in elites.T:
                        groups: dict[int, list[int]] = {}
                        for i, b in enumerate(column.tolist()):
                            groups.setdefault(b, []).append(i)
                        start.append([*groups.values()])
                part, island = table["part"][0].as_py(), table["island"][0].as_py()
                solution = evolve(sizes, capacity, start, [level, epoch, part, island])
                number, offset, filled = (np.zeros(len(sizes), np.int64) for _ in range(3))
                for b, members in enumerate(solution):
                    at = 0
                    for i in members:
                        number[i], offset[i] = b, at
                        at += sizes[i]
                    filled[members] = at
                names = {"bin": number.astype(np.int32), "offset": offset, "filled": filled}
                rank = fitness(solution, sizes, capacity)
                rows = table.select(["item", "length", "part", "island"])
                for name, column in names.items():
                    rows = rows.append_column(name, pa.array(column))
                return rows.append_column("bins", pa.array([-rank[0]] * len(sizes), pa.int64())).append_column("evenness", pa.array([-rank[1]] * len(sizes), pa.float64()))

            lived = state.select("item", "length", "part", "island", "came").groupBy("part", "island").applyInArrow(
                live, "item bigint, length bigint, part int, island int, bin int, offset bigint, filled bigint, bins bigint, evenness double"
            )
            lived = save_table(lived, f"{work}/level-{level}-epoch-{epoch}")
            if epoch + 1 < epochs:  # each island goes on with its own best solution and its neighbour's
                solutions = lived.groupBy("part", "item", "length").agg(F.array_sort(F.collect_list(F.struct("island", "bin"))).alias("all"))
                state = solutions.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(islands - 1)))).withColumn(
                    "came", F.array(F.col("all")[F.col("island")]["bin"], F.col("all")[(F.col("island") + 1) % islands]["bin"])
                )
        best = lived.groupBy("part").agg(F.min(F.struct("bins", "evenness", "island"))["island"].alias("island"))
        solved = lived.join(best, ["part", "island"]).withColumn("sequence_id", F.lit(level) * F.lit(1 << 56) + F.col("part").cast("long") * F.lit(1 << 24) + F.col("bin"))
        last = parts == 1
        kept = solved if last else solved.where(F.col("filled") >= int(capacity * well_filled))
        kept = kept.select("item", "sequence_id", "offset")
        done = kept if done is None else done.union(kept)
        if last:
            return done
        left = solved.where(F.col("filled") < int(capacity * well_filled)).select("item", "length")
        items = save_table(left, f"{work}/left-{level}")
        if items.count() > count // 2:  # bins stay poorly filled because of the items' lengths: packing again gains nothing
            return done.union(solved.where(F.col("filled") < int(capacity * well_filled)).select("item", "sequence_id", "offset"))
        level += 1


def pack_documents(docs: DataFrame, capacity: int = 4096, tokenizer_file: str | None = None) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`` of every piece of every document.

    ``ids_crc32`` is the checksum of the piece's ids as little-endian 32-bit numbers.
    """
    pieces = token_pieces(docs, capacity, tokenizer_file)
    placed = save_table(
        pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), F.monotonically_increasing_id().alias("item")),
        f"{new_run_dir(docs.sparkSession, 'pieces')}/pieces",
    )
    return placed.join(pack(placed.select("item", "length"), capacity), "item").drop("item")


def run_packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document stands in the packed sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
