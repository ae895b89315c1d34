"""Remove long passages that occur earlier in the corpus, by suffix arrays.

Any stretch of ``span`` bytes has one anchor: its short substring with the smallest hash.
Equal stretches have equal anchors, so only text around anchors that occur twice can
repeat, and all of it that may match is brought to one place by the anchor's hash. There,
shards of such text get a suffix array by repeated doubling of sorted groups, and common
prefixes by Kasai's rule. The text around a frequent anchor is dealt out to many shards; what
each of them holds once is then sorted and compared across shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetric.llm.batches import by_text_size, lists, run_bounds, whole_runs
from cinemetric.sources.tables import read_table

GRAM = 32  # bytes of an anchor
SPAN = 100
SHARD = 8192  # most stretches around one anchor that share a suffix array
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53)


def anchors(raw: np.ndarray, ends: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hashes, and the first and last stretch that each stands for.

    ``raw`` holds texts one after another, ending at ``ends``; a stretch is given by its start and lies in one text.
    """
    nothing = np.zeros(0, np.int64)
    if len(raw) < span:
        return nothing, nothing, nothing
    value = raw.astype(np.uint64) + np.uint64(1)
    for level, factor in enumerate(FACTORS[:5]):
        step = 1 << level
        value = value[:-step] * np.uint64(factor) + value[step:]
    value ^= value >> np.uint64(31)
    value *= np.uint64(FACTORS[5])
    value ^= value >> np.uint64(29)
    place = np.arange(len(value), dtype=np.int32)
    covered, width = 1, span - GRAM + 1
    while covered < width:  # leftmost smallest hash among the next ``covered`` ones
        step = min(covered, width - covered)
        later = value[step:] < value[:-step]
        value = np.where(later, value[step:], value[:-step])
        place = np.where(later, place[step:], place[:-step])
        covered += step
    inside = np.ones(len(value), bool)
    for end in ends[:-1].tolist():
        inside[max(0, end - span + 1) : end] = False
    start = np.flatnonzero(inside)
    bounds = run_bounds(place[start])
    if len(bounds) < 2:
        return nothing, nothing, nothing
    first = start[bounds[:-1]]
    return value[first].view(np.int64), first, start[bounds[1:] - 1]


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """The next eight bytes at each position as a number, with zeros after the end."""
    value = np.concatenate([text, np.zeros(7, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        value = (value[:-step] << np.uint64(8 * step)) | value[step:]
    return value


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Positions sorted by the text that follows them.

    After a sort by eight bytes, only groups of equal suffixes are sorted further, by the rank of
    what follows the part known to be equal; that part doubles each time.
    """
    size = len(text)
    key = eight_bytes(text)
    order = np.argsort(key, kind="stable")
    new = np.concatenate([[True], key[order[1:]] != key[order[:-1]]])
    rank = np.zeros(size + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(size), 0)) + 1
    known = 8
    while len(slots := np.flatnonzero(~new | ~np.append(new[1:], True))):
        members = order[slots]
        both = rank[members] * (size + 1) + rank[np.minimum(members + known, size)]
        turn = np.argsort(both, kind="stable")
        members, both = members[turn], both[turn]
        order[slots] = members
        new[slots] = np.concatenate([[True], both[1:] != both[:-1]])
        rank[members] = np.maximum.accumulate(np.where(new[slots], slots, 0)) + 1
        known *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, starts: np.ndarray, sizes: np.ndarray, most: int) -> np.ndarray:
    """Bytes, up to ``most``, that each position's suffix shares with its predecessor in ``order``.

    By Kasai's rule a position shares at most one byte less than the position before it. All
    stretches, given by ``starts`` and ``sizes``, are walked at the same time.
    """
    padded = np.concatenate([text, np.zeros(most + 8, np.uint8)])
    key = eight_bytes(padded)
    before = np.full(len(text), -1, np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(len(text), np.int16)
    longest_first = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[longest_first], sizes[longest_first]
    length = np.zeros(len(starts), np.int64)
    for column in range(int(sizes[0]) if len(sizes) else 0):
        count = int(np.searchsorted(-sizes, -column, side="left"))
        here = starts[:count] + column
        there = before[here]
        length = np.where(there < 0, most + 1, np.maximum(length[:count] - 1, 0))
        for keys, step in ((key, 8), (padded, 1)):
            lanes = np.flatnonzero(length < most)
            while len(lanes):
                at = length[lanes]
                lanes = lanes[keys[here[lanes] + at] == keys[there[lanes] + at]]
                length[lanes] += step
                lanes = lanes[length[lanes] < most]
        length[there < 0] = 0
        shared[here] = np.minimum(length, most)
    return shared


def repeated_in_shard(stretches: list[bytes], ages: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which starts in the joined ``stretches`` repeat an older one.

    ``ages`` orders the stretches' first bytes in the corpus. Returns the joined text, the flags,
    and, sorted by their text, the positions of the starts that are the oldest of their kind, with their ages.
    """
    sizes = np.array([len(s) for s in stretches])
    starts = np.cumsum(sizes + 1) - sizes - 1
    text = np.frombuffer(b"\xff".join(stretches) + b"\xff", np.uint8)
    order = suffix_array(text)
    shared = common_prefixes(text, order, starts, sizes, span)
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)
    offset = np.arange(len(text)) - starts[owner]
    usable = (offset <= (sizes - span)[owner])[order]
    group = np.cumsum(shared[order] < span)[usable]
    sorted_starts = order[usable]
    age = ages[owner[sorted_starts]] + offset[sorted_starts]
    flags = np.zeros(len(text), bool)
    bounds = run_bounds(group)[:-1]
    if len(bounds):
        oldest = np.minimum.reduceat(age, bounds)
        repeats = age > np.repeat(oldest, np.diff(np.append(bounds, len(age))))
        flags[sorted_starts[repeats]] = True
        sorted_starts, age = sorted_starts[~repeats], age[~repeats]
    return text, flags, sorted_starts, age


def repeated_runs(
    hashes: np.ndarray, docs: np.ndarray, firsts: np.ndarray, stretches: list[bytes], span: int, spread: np.ndarray | None = None, once: list | None = None
) -> Iterator[tuple[int, int, int]]:
    """``(row, start, stop)`` of bytes that repeat older ones; rows are sorted by hash and then by age.

    Rows of the same document and first byte are one place, which does not repeat itself.
    ``spread`` marks rows whose anchor has more text elsewhere. Their starts that repeat nothing here are
    added to ``once``, as a joined text with arrays of positions in it, rows, and offsets in the row.
    """
    seen: dict[tuple[int, bytes], tuple[int, int]] = {}
    kept = []
    for row, (key, place) in enumerate(zip(zip(hashes.tolist(), stretches), zip(docs.tolist(), firsts.tolist()))):
        if key not in seen:
            seen[key] = place
            kept.append(row)
        elif seen[key] != place:
            yield row, 0, len(stretches[row])
    rows = np.array(kept, np.int64)
    bounds = run_bounds(hashes[rows])
    needed = np.repeat(np.diff(bounds) > 1, np.diff(bounds))  # text alone with its anchor repeats nothing
    if spread is not None:
        needed |= spread[rows]
    rows = rows[needed]
    bounds = run_bounds(hashes[rows])
    ages = (np.unique(docs, return_inverse=True)[1].astype(np.int64) << 32) + firsts
    lo = 0
    while lo < len(rows):  # about SHARD rows at a time, without splitting those of one hash
        last = int(np.searchsorted(bounds, lo + SHARD, side="right")) - 1
        hi = int(bounds[last] if bounds[last] > lo else bounds[last + 1])
        own, lo = rows[lo:hi], hi
        text, flags, oldest, _ = repeated_in_shard([stretches[r] for r in own], ages[own], span)
        sizes = np.array([len(stretches[r]) for r in own])
        starts = np.cumsum(sizes + 1) - sizes - 1
        if spread is not None and spread[own].any():
            owner = np.searchsorted(starts, oldest, side="right") - 1
            chosen = spread[own[owner]]
            oldest, owner = oldest[chosen], owner[chosen]
            once.append((text, oldest, own[owner], oldest - starts[owner]))
        marked = np.flatnonzero(flags)
        if not len(marked):
            continue
        begins = np.concatenate([[0], np.flatnonzero(np.diff(marked) > 1) + 1])
        for a, b in zip(marked[begins].tolist(), marked[np.append(begins[1:], len(marked)) - 1].tolist()):
            k = int(np.searchsorted(starts, a, side="right")) - 1
            yield int(own[k]), a - int(starts[k]), b - int(starts[k]) + span


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def whole_characters(value: bytes, start: int, stop: int) -> tuple[int, int]:
    """The run widened to the UTF-8 characters that it touches."""
    while start and value[start] & 0xC0 == 0x80:
        start -= 1
    while stop < len(value) and value[stop] & 0xC0 == 0x80:
        stop += 1
    return start, stop


def stretches_by_anchor(texts: DataFrame, span: int, shard: int) -> DataFrame:
    """Text around repeated anchors of ``texts(doc_id, version, text)``, as ``(code, spread, doc_id, version, first, stop, stretch)``.

    Rows with one ``code`` are to be compared in one place. If an anchor has more than ``shard`` stretches, they are
    dealt out to several codes and marked as ``spread``. Rows with a ``stop`` are known to repeat older text.
    ``version`` tells texts with one id apart, and is 0 if the id has one row.
    """

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, "text", 1 << 18):
            values = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            ends = np.cumsum([len(v) for v in values])
            code, first, last = anchors(np.frombuffer(b"".join(values), np.uint8), ends, span)
            doc = np.searchsorted(ends, first, side="right")
            place = ((first - np.concatenate([[0], ends])[doc]) << 8) | (last - first)
            order = np.lexsort((code, doc))  # a text may repeat one phrase all over: one row for each anchor and document
            code, doc, place = code[order], doc[order], place[order]
            bounds = run_bounds(np.column_stack([doc, code]).view([("doc", np.int64), ("code", np.int64)])[:, 0]) if len(code) else np.zeros(1, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(code[bounds[:-1]]), batch.column("doc_id").take(pa.array(doc[bounds[:-1]])), lists(place, bounds[1:], pa.int64())], ["code", "doc_id", "places"]
            )

    found = texts.mapInArrow(find_anchors, "code bigint, doc_id bigint, places array<bigint>")
    same, count = Window.partitionBy("code").orderBy("doc_id", "places"), F.sum(F.size("places"))
    counted = found.select(
        "*",
        count.over(same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"),
        (count.over(same.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.size("places")).alias("before"),
        (F.lag("doc_id").over(same).eqNullSafe(F.col("doc_id")) & F.lag("places").over(same).eqNullSafe(F.col("places"))).alias("copy"),
    )
    twice = (
        counted.where("total > 1 and not copy").withColumn("before", F.when(F.col("total") > shard, F.col("before")))
        .groupBy("doc_id").agg(F.collect_list(F.struct("code", "before", "places")).alias("anchors"))
        .join(texts.groupBy("doc_id").agg((F.count("*") > 1).alias("several")), "doc_id")
    )

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The text that each repeated anchor stands for; what this task has passed on before is marked at once."""
        passed: dict[tuple[int, bytes], tuple[int, int, int]] = {}
        read: set[tuple[int, int]] = set()  # copies of a row are passed on once
        held = 0
        for batch in by_text_size(batches, "text"):
            rows = []
            ids = zip(*(batch.column(c).to_pylist() for c in ("doc_id", "version", "several")))
            for (doc_id, version, several), value, own in zip(ids, batch.column("text").cast(pa.binary()).to_pylist(), batch.column("anchors")):
                if (doc_id, version) in read:
                    continue
                read.add((doc_id, version))
                held += 200
                version = version if several else 0
                parts, known = own.values, []
                around = zip(*(parts.field(c).to_pylist() for c in ("code", "before", "places")))
                for place, code, part in sorted({(p, c, 0 if before is None else 1 + (before + k) // shard) for c, before, places in around for k, p in enumerate(places)}):
                    first = place >> 8
                    text = (value or b"")[first : first + (place & 255) + span]
                    if len(text) < span:  # the place is one of another text with this id
                        continue
                    older = passed.get((code, text))
                    if older is not None and older < (doc_id, version, first):
                        known.append((first, first + len(text)))
                        continue
                    if held > 1 << 25:
                        passed.clear()
                        read.clear()
                        held = 0
                    if older is None:
                        passed[code, text] = (doc_id, version, first)
                        held += len(text) + 200
                    rows.append(((code + part * FACTORS[1] + (1 << 63)) % (1 << 64) - (1 << 63), part > 0, doc_id, version, first, 0, text))
                rows += [((doc_id * FACTORS[0] + first) % (1 << 62), False, doc_id, version, first, stop, None) for first, stop in merged(known)]
            if rows:
                code, spread, doc, version, first, stop, text = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(code, pa.int64()), pa.array(spread), *(pa.array(c, pa.int64()) for c in (doc, version, first, stop)), pa.array(text, pa.binary())],
                    ["code", "spread", "doc_id", "version", "first", "stop", "stretch"],
                )

    return texts.join(twice, "doc_id").mapInArrow(stretches, "code bigint, spread boolean, doc_id bigint, version bigint, first bigint, stop bigint, stretch binary")


def remove_repeated_text(docs: DataFrame, span: int = SPAN, shard: int = SHARD, characters: bool = False) -> DataFrame:
    """``(doc_id, n_bytes, spans, kept)``: each text's UTF-8 bytes without those that repeat.

    A byte is removed if it lies in ``span`` bytes that also start earlier: in a document with a smaller
    id, or before in the same one. Matches never cross documents and are judged on the whole input.
    ``spans`` lists the removed runs, ``kept`` the other bytes joined. A null text counts as empty.
    With ``characters``, a character of which a byte is removed goes as a whole, so ``kept`` is text again.
    Equal rows count as one document, and each is returned; different texts with one id are documents of their
    own, in a fixed order. Rows without an id are compared with nothing and kept whole. Further columns are ignored.
    """
    texts = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("version"), "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs that repeat, and with their text in ``bytes`` the starts that other shards may repeat."""
        names = ["doc_id", "version", "start", "stop", "bytes"]
        for table in whole_runs(batches, "code", SHARD):
            code, spread, doc, version, first, stop = (table[c].to_numpy() for c in ("code", "spread", "doc_id", "version", "first", "stop"))
            order = np.lexsort((version, doc))
            turn = np.zeros(len(doc), np.int64)
            turn[order[1:]] = np.cumsum((np.diff(doc[order]) != 0) | (np.diff(version[order]) != 0))
            done = stop > 0
            text = table["stretch"].filter(pa.array(~done)).to_pylist()
            own, once = np.flatnonzero(~done), []
            runs = [(own[row], first[own[row]] + a, first[own[row]] + b) for row, a, b in repeated_runs(code[own], turn[own], first[own], text, span, spread[own], once)]
            rows, begins, stops = (np.array(c, np.int64) for c in zip(*runs)) if runs else (np.zeros(0, np.int64),) * 3
            columns = [(doc[done], doc[rows]), (version[done], version[rows]), (first[done], begins), (stop[done], stops)]
            yield pa.RecordBatch.from_arrays([*(pa.array(np.concatenate(c)) for c in columns), pa.nulls(int(done.sum()) + len(rows), pa.binary())], names)
            for joined, places, rows, offsets in once:
                windows = np.lib.stride_tricks.sliding_window_view(joined, span)
                for lo in range(0, len(places), 1 << 16):
                    part = slice(lo, lo + (1 << 16))
                    text = pa.FixedSizeBinaryArray.from_buffers(pa.binary(span), len(places[part]), [None, pa.py_buffer(windows[places[part]].tobytes())])
                    at = own[rows[part]]
                    start = first[at] + offsets[part]
                    yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in (doc[at], version[at], start, start + span)), text.cast(pa.binary())], names)

    brought = stretches_by_anchor(texts, span, shard)
    compared = brought.repartition("code").sortWithinPartitions("code", "doc_id", "version", "first").mapInArrow(compare, "doc_id bigint, version bigint, start bigint, stop bigint, bytes binary")
    # Runs that are known to repeat are grouped by document, apart from the starts, and all stay.
    equal = Window.partitionBy("bytes", F.when(F.col("bytes").isNull(), F.col("doc_id"))).orderBy("doc_id", "version", "start")
    removed = (
        compared.withColumn("turn", F.rank().over(equal)).where("bytes is null or turn > 1")
        .groupBy("doc_id").agg(F.collect_list(F.struct("version", "start", "stop")).alias("found"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, "text"):
            rows = []
            ids = zip(batch.column("doc_id").to_pylist(), batch.column("version").to_pylist())
            for (doc_id, version), value, found in zip(ids, batch.column("text").cast(pa.binary()).to_pylist(), batch.column("found")):
                value = value or b""
                runs = zip(*(found.values.field(c).to_pylist() for c in ("version", "start", "stop"))) if found.is_valid else ()
                spans = merged([(start, stop) for of, start, stop in runs if of in (0, version)])
                if characters:
                    spans = merged([whole_characters(value, start, stop) for start, stop in spans])
                edges = [0, *(x for s in spans for x in s), len(value)]
                kept = b"".join(value[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((doc_id, len(value), [{"start": a, "stop": b} for a, b in spans], kept))
            doc_ids, sizes, spans, kept = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "spans", "kept"],
            )

    result = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, stop: bigint>>, kept binary"
    nameless = docs.where("doc_id is null").select(
        F.lit(None).cast("long").alias("doc_id"),
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        F.array().cast("array<struct<start: bigint, stop: bigint>>").alias("spans"),
        F.coalesce("text", F.lit("")).cast("binary").alias("kept"),
    )
    return texts.join(removed, "doc_id", "left").mapInArrow(cut, result).union(nameless)


def run_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    return remove_repeated_text(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
