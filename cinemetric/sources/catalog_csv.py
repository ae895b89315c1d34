"""Catalogue CSV files held as their physical lines: (file_name, line_no, line).

Parsing follows RFC 4180: comma separator, ``"`` quoting, ``""`` for a quote inside a
quoted field, line breaks allowed inside quotes. A line starts a new record exactly
when the file's lines before it hold an even number of quote characters, so record
boundaries come from a running sum of quote counts per file (a blocked scan, so one
huge file is still split over many tasks). Fields are split by a fold over the
record's quote-separated segments, inside the JVM.

Columns bind by header name per file; a missing token (empty, ``NA``, ``null``,
``NaN``) is null, except that ``NaN`` in a floating column is NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions.numbers import DECIMAL_TEXT, INTEGER_TEXT

LINES_PER_BLOCK = 100_000
MISSING_TOKENS = ("", "NA", "null", "NaN")
NAN_TOKEN = "NaN"
# The eleven catalogue columns and the type each takes once parsed.
CATALOGUE_SCHEMA = (
    ("movie_id", "bigint"),
    ("title", "string"),
    ("original_title", "string"),
    ("year", "double"),
    ("rating_score", "double"),
    ("rating_count", "bigint"),
    ("collect_count", "bigint"),
    ("genres", "string"),
    ("countries", "string"),
    ("directors", "string"),
    ("summary", "string"),
)
OPEN_QUOTE, FIELD_COUNT, BAD_NUMBER = "open_quote", "field_count", "bad_number"

# Splits one record into raw fields (quotes kept). The record is cut at every quote;
# even-numbered segments lie outside quotes, so only their commas separate fields.
_SPLIT_FIELDS = """
aggregate(
  zip_with(split(__RECORD__, '"', -1), sequence(0, size(split(__RECORD__, '"', -1)) - 1),
           (s, i) -> named_struct('s', s, 'i', i)),
  named_struct('done', cast(array() as array<string>), 'cur', ''),
  (acc, x) -> CASE
    WHEN x.i % 2 = 1 THEN named_struct('done', acc.done, 'cur', concat(acc.cur, '"', x.s))
    WHEN size(split(x.s, ',', -1)) = 1 THEN
      named_struct('done', acc.done,
                   'cur', concat(acc.cur, IF(x.i = 0, '', '"'), x.s))
    ELSE named_struct(
      'done', concat(acc.done,
                     array(concat(acc.cur, IF(x.i = 0, '', '"'), element_at(split(x.s, ',', -1), 1))),
                     slice(split(x.s, ',', -1), 2, size(split(x.s, ',', -1)) - 2)),
      'cur', element_at(split(x.s, ',', -1), -1))
  END,
  acc -> concat(acc.done, array(acc.cur))
)
"""
_UNQUOTE = """
transform(__FIELDS__, f -> CASE
  WHEN length(f) >= 2 AND startswith(f, '"') AND endswith(f, '"')
  THEN replace(substring(f, 2, length(f) - 2), '""', '"')
  ELSE f END)
"""


def _fields(df: DataFrame, rec_col: str, out: str) -> DataFrame:
    raw = df.withColumn("__raw", F.expr(_SPLIT_FIELDS.replace("__RECORD__", f"`{rec_col}`")))
    return raw.withColumn(out, F.expr(_UNQUOTE.replace("__FIELDS__", "__raw"))).drop("__raw")


def clean_lines(lines: DataFrame) -> DataFrame:
    """Drop one trailing carriage return per line and a byte-order mark at the start of line 1."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^﻿", "")).otherwise(text)
    return lines.select("file_name", "line_no", text.alias("text"))


def _line_scan(lines: DataFrame, lines_per_block: int) -> DataFrame:
    """Per line: its record's first line, and whether its record is cut off by the file's end.

    One window pass over (file, block of lines) counts quotes and, since it cannot know
    yet whether the quotes before its block are even or odd, records the latest record
    start under both hypotheses. A per-block summary, ordered per file, then fixes each
    block's parity and carries the last record start in from earlier blocks.
    """
    t = clean_lines(lines).withColumn(
        "q", F.length("text") - F.length(F.regexp_replace("text", '"', ""))
    ).withColumn("block", F.floor(F.col("line_no") / F.lit(lines_per_block)))
    upto = Window.partitionBy("file_name", "block").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    t = t.withColumn("before", F.sum("q").over(upto) - F.col("q"))
    even = F.pmod(F.col("before"), F.lit(2)) == 0
    t = t.withColumn("start0", F.max(F.when(even, F.col("line_no"))).over(upto)).withColumn(
        "start1", F.max(F.when(~even, F.col("line_no"))).over(upto)
    )
    blocks = t.groupBy("file_name", "block").agg(
        F.sum("q").alias("bq"),
        F.max(F.when(even, F.col("line_no"))).alias("last0"),
        F.max(F.when(~even, F.col("line_no"))).alias("last1"),
    )
    per_file = Window.partitionBy("file_name").orderBy("block")
    prior = per_file.rowsBetween(Window.unboundedPreceding, -1)
    whole = per_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.withColumn(
        "parity", F.pmod(F.coalesce(F.sum("bq").over(prior), F.lit(0)), F.lit(2))
    ).withColumn("last", F.when(F.col("parity") == 0, F.col("last0")).otherwise(F.col("last1")))
    blocks = blocks.select(
        "file_name",
        "block",
        "parity",
        F.max("last").over(prior).alias("carried_start"),
        F.sum("bq").over(whole).alias("file_q"),
        F.max("last").over(whole).alias("file_last_start"),
    )
    # Merged, not broadcast: lines are already dealt out and sorted by these keys, and none should pass the driver.
    joined = t.join(blocks.hint("merge"), ["file_name", "block"])
    own = F.when(F.col("parity") == 0, F.col("start0")).otherwise(F.col("start1"))
    rec_start = F.coalesce(own, F.col("carried_start"))
    is_start = F.pmod(F.col("before") + F.col("parity"), F.lit(2)) == 0
    cut = (F.pmod(F.col("file_q"), F.lit(2)) == 1) & (rec_start == F.col("file_last_start"))
    return joined.select(
        "file_name", "line_no", "text", rec_start.alias("rec_start"), is_start.alias("is_start"), cut.alias("cut")
    )


def records(lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK) -> tuple[DataFrame, DataFrame]:
    """Group physical lines into records.

    Returns ``(complete, open_records)``: complete records as (file_name, line_no,
    record) with ``line_no`` the record's first line and line breaks restored, empty
    records left out; and (file_name, line_no) of each record cut off inside a quote,
    which runs to the end of its file and is never assembled.
    """
    t = _line_scan(lines, lines_per_block)
    open_records = t.filter(F.col("cut") & F.col("is_start")).select("file_name", "line_no")
    parts = t.filter(~F.col("cut")).groupBy("file_name", "rec_start").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("parts")
    )
    complete = parts.select(
        "file_name",
        F.col("rec_start").alias("line_no"),
        F.array_join(F.transform("parts", lambda p: p["text"]), "\n").alias("record"),
    ).filter(F.col("record") != "")
    return complete, open_records


def split_records(complete: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into fields and pair every data record with its file's header.

    Returns ``(headers, data)``: headers as (file_name, header array); data records as
    (file_name, line_no, fields, header). The header is each file's first record.
    """
    first = complete.groupBy("file_name").agg(
        F.min("line_no").alias("header_line"), F.min_by("record", "line_no").alias("header_record")
    )
    headers = _fields(first, "header_record", "header").drop("header_record")
    # Adaptive execution would broadcast the records where they are ready before the headers.
    data = complete.join(headers.hint("merge"), "file_name").filter(F.col("line_no") != F.col("header_line")).drop("header_line")
    return headers.drop("header_line"), _fields(data, "record", "fields").drop("record")


def _missing(v: Column) -> Column:
    return v.isin(*MISSING_TOKENS)


def _bind(data: DataFrame) -> DataFrame:
    """Typed catalogue columns plus a ``bad_number`` flag, bound by header name."""
    cols, bad = [], F.lit(False)
    for name, kind in CATALOGUE_SCHEMA:
        pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
        raw = F.when(pos > 0, F.try_element_at(F.col("fields"), pos))
        if kind == "string":
            cols.append(F.when(~_missing(raw), raw).alias(name))
            continue
        if kind == "bigint":
            parsed = F.when(raw.rlike(INTEGER_TEXT), raw.try_cast("bigint"))
            value = F.when(~_missing(raw), parsed)
        else:
            parsed = F.when(raw.rlike(DECIMAL_TEXT), raw.try_cast("double"))
            value = F.when(raw == F.lit(NAN_TOKEN), F.lit(float("nan"))).when(~_missing(raw), parsed)
        bad = bad | (raw.isNotNull() & ~_missing(raw) & parsed.isNull())
        cols.append(value.alias(name))
    return data.select("file_name", "line_no", *cols, F.coalesce(bad, F.lit(False)).alias("_bad"),
                       (F.size("fields") != F.size("header")).alias("_count_bad"))


def parsed_records(lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK) -> DataFrame:
    """Every non-header, non-empty record: typed columns, file_name, line_no, reason.

    ``reason`` is null for a well-formed record, else ``open_quote``, ``field_count``
    or ``bad_number``, in that order of precedence; a malformed record's columns are
    null. One table for both outcomes lets a job write the parse once.
    """
    complete, open_records = records(lines, lines_per_block)
    _, data = split_records(complete)
    bound = _bind(data)
    names = [n for n, _ in CATALOGUE_SCHEMA]
    reason = F.when(F.col("_count_bad"), F.lit(FIELD_COUNT)).when(F.col("_bad"), F.lit(BAD_NUMBER))
    malformed = F.col("_count_bad") | F.col("_bad")
    typed = bound.select(
        *[F.when(~malformed, F.col(n)).alias(n) for n in names], "file_name", "line_no", reason.alias("reason")
    )
    cut = open_records.select(
        *[F.lit(None).cast(t).alias(n) for n, t in CATALOGUE_SCHEMA],
        "file_name",
        "line_no",
        F.lit(OPEN_QUOTE).alias("reason"),
    )
    return typed.unionByName(cut)


def split_outcomes(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, malformed)`` from :func:`parsed_records` output."""
    names = [n for n, _ in CATALOGUE_SCHEMA]
    rows = parsed.filter(F.col("reason").isNull()).select(*names, "file_name", "line_no")
    malformed = parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
    return rows, malformed


def parse_with_quarantine(
    lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> tuple[DataFrame, DataFrame]:
    """Parse catalogue CSV lines into ``(rows, malformed)``.

    rows: the eleven typed catalogue columns plus file_name and line_no (first line).
    malformed: (file_name, line_no, reason).
    """
    return split_outcomes(parsed_records(lines, lines_per_block))


def parse_catalog_files(lines: DataFrame) -> DataFrame:
    """Typed catalogue rows of every well-formed record."""
    return parse_with_quarantine(lines)[0]


def catalog_malformed_records(lines: DataFrame) -> DataFrame:
    """Records left out by :func:`parse_catalog_files`, with the reason."""
    return parse_with_quarantine(lines)[1]


def _value_kind(v: Column) -> dict[str, Column]:
    return {
        "int": v.rlike(INTEGER_TEXT) & v.try_cast("int").isNotNull(),
        "bigint": v.rlike(INTEGER_TEXT) & v.try_cast("bigint").isNotNull(),
        "double": v.rlike(DECIMAL_TEXT) | (v == F.lit(NAN_TOKEN)),
    }


def _inferred(n: Column, all_int: Column, all_long: Column, all_double: Column) -> Column:
    return (
        F.when(n == 0, F.lit("string"))
        .when(all_int, F.lit("int"))
        .when(all_long, F.lit("bigint"))
        .when(all_double, F.lit("double"))
        .otherwise(F.lit("string"))
    )


def catalog_header_schema(lines: DataFrame) -> DataFrame:
    """Per file and header position: the column name and the type its values suggest.

    Values come from the file's records with the header's field count; empty fields
    are ignored. 'int' within 32 bits, else 'bigint', else 'double' (decimal or NaN),
    else 'string'; a column without values is 'string'.
    """
    complete, _ = records(lines)
    headers, data = split_records(complete)
    cols = headers.select("file_name", F.posexplode("header").alias("pos0", "column"))
    vals = (
        data.filter(F.size("fields") == F.size("header"))
        .select("file_name", F.posexplode("fields").alias("pos0", "v"))
        .filter(F.col("v") != "")
    )
    kinds = _value_kind(F.col("v"))
    stats = vals.groupBy("file_name", "pos0").agg(
        F.count(F.lit(1)).alias("n"),
        F.bool_and(kinds["int"]).alias("all_int"),
        F.bool_and(kinds["bigint"]).alias("all_long"),
        F.bool_and(kinds["double"]).alias("all_double"),
    )
    out = cols.join(stats, ["file_name", "pos0"], "left")
    return out.select(
        "file_name",
        (F.col("pos0") + 1).cast("int").alias("position"),
        "column",
        _inferred(F.coalesce(F.col("n"), F.lit(0)), F.col("all_int"), F.col("all_long"), F.col("all_double")).alias("type"),
    )


def read_lines_positionally(lines: DataFrame) -> DataFrame:
    """Read the files the way a plain ``spark.read.csv(header=True, inferSchema=True)`` does.

    Every physical line is one record (a quoted line break is not understood), split by
    Spark's own CSV parser with its default quoting. Each file's first line is skipped as
    its header, the first file's header names the columns and binds them by position, and
    each column takes the narrowest of int, bigint, double or string that fits all its
    values. Files that order their columns differently therefore land in the wrong
    columns: this reader shows what that naive job sees.

    Two small actions run on the cluster before the plan is returned, as schema
    inference does: one fetches the first header, one the inferred types.
    """
    t = clean_lines(lines)
    first = t.filter(F.col("line_no") == 1).orderBy("file_name").limit(1)
    first = _fields(first, "text", "fields").select("fields").collect()
    if not first:
        return lines.sparkSession.createDataFrame([], "value string")
    names = [n if n else f"_c{i}" for i, n in enumerate(first[0]["fields"])]
    schema = ", ".join(f"c{i} string" for i in range(len(names)))
    # Lines of blanks and control characters alone are no records to Spark's reader.
    data = t.filter((F.col("line_no") != 1) & F.col("text").rlike(r"[^\x00-\x20]"))
    return infer_and_cast(data.select(F.from_csv("text", schema).alias("r")).select("r.*"), names)


def infer_and_cast(values: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Give every string column the narrowest of int, bigint, double or string that fits.

    Nulls are ignored; 'NaN' counts as a double. One aggregation over all columns
    decides the types (one small row reaches the driver), then each column is cast.
    """
    cols = values.columns
    names = names or cols
    probes = []
    for i, c in enumerate(cols):
        v = F.col(c)
        k = _value_kind(v)
        present = v.isNotNull()
        probes += [
            F.count(v).alias(f"n{i}"),
            F.bool_and(~present | k["int"]).alias(f"i{i}"),
            F.bool_and(~present | k["bigint"]).alias(f"l{i}"),
            F.bool_and(~present | k["double"]).alias(f"d{i}"),
        ]
    found = values.agg(*probes).collect()[0]
    typed = []
    for i, (c, name) in enumerate(zip(cols, names)):
        if found[f"n{i}"] == 0:
            kind = "string"
        elif found[f"i{i}"]:
            kind = "int"
        elif found[f"l{i}"]:
            kind = "bigint"
        elif found[f"d{i}"]:
            kind = "double"
        else:
            kind = "string"
        typed.append(F.col(c).cast(kind).alias(name) if kind != "string" else F.col(c).alias(name))
    return values.select(*typed)
