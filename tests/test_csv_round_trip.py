"""Round trip: rows written as CSV files by Python's csv writer come back from the parser."""

import csv
import io
import math
import random

from cinemetric.sources import catalog_csv as cc

COLUMNS = [n for n, _ in cc.CATALOGUE_SCHEMA]
TEXT_ALPHABET = ["a", "Z", " ", ",", '"', "\n", "剧", "情", "/", "\t", "é", "0", "　"]


def _text(rng):
    # Random text made up for the test; missing tokens are avoided so text round-trips.
    while True:
        s = "".join(rng.choice(TEXT_ALPHABET) for _ in range(rng.randint(1, 12)))
        if s not in cc.MISSING_TOKENS:
            return s


def _row(rng):
    def maybe(v):
        return None if rng.random() < 0.1 else v

    return {
        "movie_id": maybe(rng.randint(1, 10**12)),
        "title": maybe(_text(rng)),
        "original_title": maybe(_text(rng)),
        "year": maybe(float(rng.randint(1900, 2030)) + rng.choice([0.0, 0.5])),
        "rating_score": maybe(rng.choice([float("nan"), round(rng.uniform(0, 10), 1)])),
        "rating_count": maybe(rng.randint(0, 10**6)),
        "collect_count": maybe(rng.randint(0, 10**6)),
        "genres": maybe(_text(rng)),
        "countries": maybe(_text(rng)),
        "directors": maybe(_text(rng)),
        "summary": maybe(_text(rng)),
    }


def _file(rng, name):
    header = COLUMNS[:]
    rng.shuffle(header)
    missing = rng.choice(["", "NA", "null"])
    rows = [_row(rng) for _ in range(rng.randint(0, 15))]
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\n")
    writer.writerow(header)
    for r in rows:
        cells = []
        for c in header:
            v = r[c]
            if v is None:
                cells.append(missing)
            elif isinstance(v, float) and math.isnan(v):
                cells.append("NaN")
            else:
                cells.append(str(v))
        writer.writerow(cells)
    text = out.getvalue()[:-1]
    if rng.random() < 0.3:
        text = "﻿" + text
    crlf = rng.random() < 0.3
    lines = [(name, i + 1, line + ("\r" if crlf else "")) for i, line in enumerate(text.split("\n"))]
    return rows, lines


def test_random_files_round_trip(spark):
    rng = random.Random(20260302)
    expected, lines = [], []
    for i in range(40):
        name = f"delivery/{i:03d}.csv"
        rows, file_lines = _file(rng, name)
        expected += [(name, r) for r in rows]
        lines += file_lines
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    parsed, malformed = cc.parse_with_quarantine(df, lines_per_block=5)
    assert malformed.count() == 0

    def norm(v):
        return "nan" if isinstance(v, float) and math.isnan(v) else v

    got = [(r.file_name, tuple(norm(r[c]) for c in COLUMNS)) for r in parsed.collect()]
    want = [(name, tuple(norm(r[c]) for c in COLUMNS)) for name, r in expected]
    assert len(got) == len(want)
    got_by_file = {}
    for name, values in got:
        got_by_file.setdefault(name, []).append(values)
    want_by_file = {}
    for name, values in want:
        want_by_file.setdefault(name, []).append(values)
    def key(t):
        return tuple((v is None, str(v)) for v in t)

    for name in want_by_file:
        assert sorted(got_by_file.get(name, []), key=key) == sorted(want_by_file[name], key=key), name
