"""A plain-Python model of catalogue CSV parsing, used to check the Spark parser.

It rebuilds each file's text from its lines and parses it with Python's csv module.
"""

from __future__ import annotations

import csv
import io
import math
import re

import pandas as pd

INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
MISSING = {"", "NA", "null", "NaN"}
SCHEMA = [
    ("movie_id", "bigint"), ("title", "string"), ("original_title", "string"), ("year", "double"),
    ("rating_score", "double"), ("rating_count", "bigint"), ("collect_count", "bigint"),
    ("genres", "string"), ("countries", "string"), ("directors", "string"), ("summary", "string"),
]


def _file_records(lines: list[tuple[int, str]]):
    """Yield (first_line_no, fields or None if cut inside a quote)."""
    text_lines = []
    for no, line in sorted(lines):
        if line.endswith("\r"):
            line = line[:-1]
        if no == 1 and line.startswith("﻿"):
            line = line[1:]
        text_lines.append((no, line))
    i = 0
    while i < len(text_lines):
        start, buf = text_lines[i][0], text_lines[i][1]
        j = i
        while buf.count('"') % 2 == 1 and j + 1 < len(text_lines):
            j += 1
            buf += "\n" + text_lines[j][1]
        i = j + 1
        if buf.count('"') % 2 == 1:
            yield start, None
            continue
        if buf == "":
            continue
        yield start, next(csv.reader(io.StringIO(buf), strict=False))


def _parse_value(raw, kind):
    if raw in MISSING:
        return float("nan") if (kind == "double" and raw == "NaN") else None, False
    if kind == "string":
        return raw, False
    if kind == "bigint":
        if INT.fullmatch(raw) and -(2**63) <= int(raw) < 2**63:
            return int(raw), False
        return None, True
    if DEC.fullmatch(raw):
        return float(raw), False
    return None, True


def parse(lines_df: pd.DataFrame):
    rows, bad, headers = [], [], {}
    for name, grp in lines_df.groupby("file_name"):
        recs = list(_file_records(list(zip(grp.line_no, grp.line))))
        if not recs or recs[0][1] is None:
            continue
        header = recs[0][1]
        headers[name] = (header, [r for r in recs[1:]])
        for start, fields in recs[1:]:
            if fields is None:
                bad.append((name, start, "open_quote"))
                continue
            if len(fields) != len(header):
                bad.append((name, start, "field_count"))
                continue
            out, is_bad = {}, False
            for col, kind in SCHEMA:
                raw = fields[header.index(col)] if col in header else None
                if raw is None:
                    out[col] = None
                    continue
                v, b = _parse_value(raw, kind)
                out[col] = v
                is_bad |= b
            if is_bad:
                bad.append((name, start, "bad_number"))
            else:
                rows.append(tuple(out[c] for c, _ in SCHEMA) + (name, start))
    return rows, bad, headers


def header_types(headers):
    out = []
    for name, (header, recs) in headers.items():
        for pos, col in enumerate(header, start=1):
            vals = [r[1][pos - 1] for r in recs if r[1] is not None and len(r[1]) == len(header)]
            vals = [v for v in vals if v != ""]
            if not vals:
                kind = "string"
            elif all(INT.fullmatch(v) and -(2**31) <= int(v) < 2**31 for v in vals):
                kind = "int"
            elif all(INT.fullmatch(v) and -(2**63) <= int(v) < 2**63 for v in vals):
                kind = "bigint"
            elif all(DEC.fullmatch(v) or v == "NaN" for v in vals):
                kind = "double"
            else:
                kind = "string"
            out.append((name, pos, col, kind))
    return out


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v
