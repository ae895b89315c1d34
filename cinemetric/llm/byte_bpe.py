"""Byte-level BPE: encode texts to token ids and decode ids to bytes.

The pre-tokeniser finds word boundaries without a regular expression. Every character
becomes one of a few symbols from its class and its right neighbour; each symbol is a
function from automaton state to automaton state. Such functions compose associatively,
so the states of a whole batch come from a blocked scan in numpy. The slices between
boundaries are merged pair by pair, once for each distinct slice.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.batches import by_text_size, lists, texts
from cinemetric.sources.tables import read_table

# Automaton states: what the open piece may take next.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACES, AFTER_BLANK, ONE_LEFT, TWO_LEFT = range(8)
# Input symbols. A space is "last" when a visible character follows it.
LETTER, NUMBER, OTHER, SHORT_SUFFIX, LONG_SUFFIX, SPACE, LAST_BLANK, LAST_SPACE, BREAK, NOTHING = range(10)
SHORT_SUFFIXES = "stmd"
LONG_SUFFIXES = ("re", "ve", "ll")
WHITE_SPACE = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
# Memory for pieces seen before, in bytes, and about what Python needs for one of them besides its characters.
MOST_CACHED = 96 << 20
PER_PIECE = 200


def step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a piece starts at this character."""
    if symbol == LETTER:
        if state in (ONE_LEFT, TWO_LEFT):
            return (FRESH if state == ONE_LEFT else ONE_LEFT), False
        return IN_LETTERS, state not in (IN_LETTERS, AFTER_BLANK)
    if symbol == NUMBER:
        return IN_NUMBERS, state not in (IN_NUMBERS, AFTER_BLANK)
    if symbol in (OTHER, SHORT_SUFFIX, LONG_SUFFIX):
        if state in (IN_OTHERS, AFTER_BLANK):
            return IN_OTHERS, False
        return {OTHER: IN_OTHERS, SHORT_SUFFIX: ONE_LEFT, LONG_SUFFIX: TWO_LEFT}[symbol], True
    if symbol == SPACE:
        return IN_SPACES, state != IN_SPACES
    return (AFTER_BLANK if symbol == LAST_BLANK else FRESH), True


@lru_cache(1)
def automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each function reachable from the identity: what a further symbol makes of it, and its states; piece starts."""
    moves = [tuple(step(s, x)[0] for s in range(8)) for x in range(9)]
    functions = [tuple(range(8))]
    known = {functions[0]: 0}
    after = []
    for function in functions:  # grows while it is read, until nothing new is reached
        row = []
        for move in moves:
            both = tuple(move[s] for s in function)
            if both not in known:
                known[both] = len(functions)
                functions.append(both)
            row.append(known[both])
        after.append([*row, known[function]])
    starts = np.array([[step(s, x)[1] for x in range(9)] for s in range(8)])
    return np.array(after, np.uint16), np.array(functions, np.uint8), starts


@lru_cache(1)
def codepoint_classes() -> np.ndarray:
    kinds = np.full(0x110000, OTHER, np.uint8)
    major = np.frombuffer("".join(unicodedata.category(chr(c))[0] for c in range(0x110000)).encode(), np.uint8)
    kinds[major == ord("L")] = LETTER
    kinds[major == ord("N")] = NUMBER
    kinds[list(WHITE_SPACE)] = SPACE
    return kinds


def states_before(symbols: np.ndarray, width: int = 256) -> np.ndarray:
    """The automaton's state before each symbol, by a scan over blocks of ``width`` symbols at once."""
    after, functions, _ = automaton()
    blocks = -(-len(symbols) // width)
    padded = np.full(blocks * width, NOTHING, np.uint8)
    padded[: len(symbols)] = symbols
    columns = np.ascontiguousarray(padded.reshape(blocks, width).T)
    upto = np.empty((width + 1, blocks), np.uint16)
    upto[0] = 0  # the identity
    for i in range(width):
        upto[i + 1] = after[upto[i], columns[i]]
    state, entry = FRESH, np.empty(blocks, np.uint8)
    for b, whole in enumerate(upto[width].tolist()):
        entry[b] = state
        state = functions[whole, state]
    return functions[upto[:width], entry].T.reshape(-1)[: len(symbols)]


def piece_starts(code: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Whether a piece starts at each code point; ``breaks`` are the positions of text separators."""
    symbols = codepoint_classes()[code]
    symbols[breaks] = BREAK
    following = np.append(symbols[1:], BREAK)
    last = (symbols == SPACE) & (following != SPACE) & (following != BREAK)
    symbols[last] = np.where(code[last] == 0x20, LAST_BLANK, LAST_SPACE)
    quotes = np.flatnonzero(code == ord("'"))
    quotes = quotes[symbols[quotes] == OTHER]
    padded = np.append(code, [0, 0])
    one, two = padded[quotes + 1], padded[quotes + 2]
    symbols[quotes[np.isin(one, [ord(c) for c in SHORT_SUFFIXES])]] = SHORT_SUFFIX
    for a, b in LONG_SUFFIXES:
        symbols[quotes[(one == ord(a)) & (two == ord(b))]] = LONG_SUFFIX
    return automaton()[2][states_before(symbols), symbols]


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: join the adjacent pair of lowest rank, the leftmost first, until no pair has a rank."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    end = list(range(1, size + 1))  # the part that starts at i ends at end[i]; 0 once it is merged away
    before = list(range(-1, size))
    queue = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(size - 1) if piece[i : i + 2] in ranks]
    heapq.heapify(queue)
    while queue:
        _, i, stop = heapq.heappop(queue)
        middle = end[i]
        if not middle or middle >= size or end[middle] != stop:
            continue
        end[i], end[middle] = stop, 0
        if stop < size:
            before[stop] = i
            if (pair := ranks.get(piece[i : end[stop]])) is not None:
                heapq.heappush(queue, (pair, i, end[stop]))
        if i:
            left = before[i]
            if (pair := ranks.get(piece[left:stop])) is not None:
                heapq.heappush(queue, (pair, left, stop))
    ids, i = [], 0
    while i < size:
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return ids


class Pieces(dict):
    """Packed ids of each piece seen so far."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.held = 0

    def __missing__(self, piece: str) -> bytes:
        packed = np.array(merge_pairs(piece.encode(), self.ranks), "<i4").tobytes()
        if len(piece) < 200:
            self.held += PER_PIECE + len(piece) + len(packed)
            if self.held > MOST_CACHED:
                self.clear()
                self.held = 0
            self[piece] = packed
        return packed


@lru_cache(1)
def known_pieces(content: bytes) -> Pieces:
    """One cache for all tasks that a Python worker runs."""
    return Pieces(read_ranks(content))


def read_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


def encode_texts(values: list[str], cache: Pieces) -> list[bytes]:
    """Packed little-endian 32-bit ids of each text."""
    joined = "\n".join(values) + "\n"
    code = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    breaks = np.cumsum([len(v) + 1 for v in values]) - 1
    starts = np.flatnonzero(piece_starts(code, breaks))
    pieces = [joined[a:b] for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(joined)])]
    ends = np.searchsorted(starts, breaks).tolist()
    out, first = [], 0
    for end in ends:  # the separator is a piece of its own and is skipped
        out.append(b"".join(map(cache.__getitem__, pieces[first:end])))
        first = end + 1
    return out


def default_ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def rank_file_content(path: str | None) -> bytes:
    """The vocabulary, read once on the driver (about 1 MB) and sent with the task."""
    with open(path or default_ranks_file(), "rb") as file:
        return file.read()


def encoded_batches(batches: Iterator[pa.RecordBatch], content: bytes) -> Iterator[pa.RecordBatch]:
    """``id``, ``ids`` and ``offsets`` of batches that have ``id`` and ``text``."""
    cache = known_pieces(content)
    lengths = np.zeros(max(cache.ranks.values()) + 1, np.int32)
    for token, rank in cache.ranks.items():
        lengths[rank] = len(token)
    for batch in by_text_size(batches, "text"):
        packed = encode_texts(texts(batch.column("text")), cache)
        ids = np.frombuffer(b"".join(packed), "<i4")
        ends = np.cumsum([len(p) // 4 for p in packed])
        sizes = lengths[ids]
        offsets = np.cumsum(sizes) - sizes
        firsts = np.concatenate([[0], ends[:-1]])
        counts = ends - firsts
        begun = np.append(offsets, 0)[np.minimum(firsts, len(offsets))]
        offsets = offsets - np.repeat(begun, counts)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), lists(ids, ends, pa.int32()), lists(offsets.astype(np.int32), ends, pa.int32())],
            ["id", "ids", "offsets"],
        )


def decoded_batches(batches: Iterator[pa.RecordBatch], content: bytes) -> Iterator[pa.RecordBatch]:
    """``id``, ``ids`` and ``bytes`` of batches that have ``id``, ``ids`` and ``offsets``."""
    ranks = known_pieces(content).ranks
    order = sorted(ranks, key=ranks.get)
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[[ranks[t] for t in order]] = [len(t) for t in order]
    store = np.frombuffer(b"".join(order), np.uint8)
    place = np.cumsum(sizes) - sizes
    for batch in batches:
        decoded = []
        for ids, offsets in zip(batch.column("ids"), batch.column("offsets")):
            ids, offsets = ids.values.to_numpy(), offsets.values.to_numpy()
            spread = np.repeat(place[ids] - offsets, sizes[ids])
            decoded.append(store[spread + np.arange(len(spread))].tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("ids"), pa.array(decoded, pa.binary())], ["id", "ids", "bytes"])


def encode(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", ranks_file: str | None = None) -> DataFrame:
    """``(id, ids, offsets)``: the token ids of each whole text, and the byte at which each token starts.

    A null or empty text has no tokens. Each row is answered for itself, so repeated rows
    repeat and other columns, whatever their names, are left out. Special tokens are never
    produced: their strings are ordinary text.
    """
    content = rank_file_content(ranks_file)
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    encoded = rows.mapInArrow(lambda batches: encoded_batches(batches, content), f"id {kind}, ids array<int>, offsets array<int>")
    return encoded.withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, id_column: str = "doc_id", ranks_file: str | None = None) -> DataFrame:
    """``(id, ids, bytes)``: the bytes that each row's ``ids`` stand for, placed by their ``offsets``."""
    content = rank_file_content(ranks_file)
    kind = encoded.schema[id_column].dataType.simpleString()
    rows = encoded.select(F.col(id_column).alias("id"), "ids", "offsets")
    decoded = rows.mapInArrow(lambda batches: decoded_batches(batches, content), f"id {kind}, ids array<int>, bytes binary")
    return decoded.withColumnRenamed("id", id_column)


def round_trip(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", ranks_file: str | None = None) -> DataFrame:
    """``(id, ids, bytes)``: :func:`encode` and then :func:`decode` in one Python worker, which needs the vocabulary once."""
    content = rank_file_content(ranks_file)
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    both = rows.mapInArrow(lambda batches: decoded_batches(encoded_batches(batches, content), content), f"id {kind}, ids array<int>, bytes binary")
    return both.withColumnRenamed("id", id_column)


def run_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    decoded = round_trip(read_table(spark, tables_dir, "documents"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
