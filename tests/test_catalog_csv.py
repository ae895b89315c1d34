"""The catalogue CSV parser against a plain-Python csv-module model, and small made-up files."""

import os

import pandas as pd
import pytest

from cinemetric.sources import catalog_csv as cc
from tests import csv_model


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def _spark_rows(df):
    return sorted((tuple(csv_model.norm(v) for v in r) for r in df.collect()), key=_key)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_parser_matches_python_model(spark, data_root, folder):
    path = os.path.join(data_root, folder, "catalog_lines.parquet")
    lines = spark.read.parquet(path)
    want_rows, want_bad, headers = csv_model.parse(pd.read_parquet(path))
    rows, bad = cc.parse_with_quarantine(lines, lines_per_block=37)
    assert _spark_rows(rows) == sorted((tuple(csv_model.norm(v) for v in r) for r in want_rows), key=_key)
    assert sorted(tuple(r) for r in bad.collect()) == sorted(want_bad)
    got_types = sorted(tuple(r) for r in cc.catalog_header_schema(lines).collect())
    assert got_types == sorted(csv_model.header_types(headers))


# Made-up CSV files covering the dialect's corners.
ODD_FILES = {
    "a.csv": [
        "﻿movie_id,title,year,rating_score,genres,summary\r",
        '1,"Quoted, comma",1994.0,8.5,A/B,"line one\r',
        'line two with ""quotes"""\r',
        "\r",
        '2,中文,1994,NaN,,NA\r',
        "3,text year,1994年,7,A,x\r",
        "4,extra,2000,7,A,x,y\r",
        '5,"",2001,null,"",""\r',
        '6,cut,2002,6,A,"never closed',
        "still open",
    ],
    "b.csv": [
        "title,movie_id",
        "only header order differs,7",
        "",
        "   ,8",
    ],
    "c.csv": ["movie_id,title"],
}


def test_made_up_files(spark):
    rows = [(name, i + 1, line) for name, ls in ODD_FILES.items() for i, line in enumerate(ls)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    parsed, bad = cc.parse_with_quarantine(lines, lines_per_block=2)
    got = {(r.file_name, r.line_no): r for r in parsed.collect()}
    assert set(got) == {("a.csv", 2), ("a.csv", 5), ("a.csv", 8), ("b.csv", 2), ("b.csv", 4)}
    assert got[("a.csv", 2)].summary == 'line one\nline two with "quotes"'
    assert got[("a.csv", 2)].title == "Quoted, comma"
    assert got[("a.csv", 2)].year == 1994.0
    assert got[("a.csv", 5)].rating_score != got[("a.csv", 5)].rating_score  # NaN
    assert got[("a.csv", 5)].genres is None and got[("a.csv", 5)].summary is None
    assert got[("a.csv", 8)].title is None and got[("a.csv", 8)].rating_score is None
    assert got[("b.csv", 2)].movie_id == 7 and got[("b.csv", 2)].year is None
    assert got[("b.csv", 4)].title == "   "
    assert sorted(tuple(r) for r in bad.collect()) == [
        ("a.csv", 6, "bad_number"),
        ("a.csv", 7, "field_count"),
        ("a.csv", 9, "open_quote"),
    ]
