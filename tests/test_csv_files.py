"""The two CSV file readers on small made-up files."""

import math
import os
import tempfile

from cinemetric.sources.csv_files import read_csv, read_csv_quoted

# Made-up catalogue rows covering the dialect's corners.
ODD = (
    "﻿movie_id,title,year,rating_score,genres\n"
    '1,"Quoted, comma",1994.0,8.5,A/B\n'
    '2,"two\nlines",2000,NaN,剧情\n'
    '3,"say ""hi""",2001,NA,\n'
    "4,plain,2002,7,A\n"
)


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-csv-")
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    return folder


def test_quoted_reader_understands_line_breaks_quotes_and_na(spark):
    df = read_csv_quoted(spark, _write(ODD))
    assert df.columns == ["movie_id", "title", "year", "rating_score", "genres"]
    assert dict(df.dtypes)["rating_score"] == "double"
    assert dict(df.dtypes)["movie_id"] == "int"
    rows = {r.movie_id: r for r in df.collect()}
    assert rows[1].title == "Quoted, comma"
    assert rows[2].title == "two\nlines" and math.isnan(rows[2].rating_score)
    assert rows[3].title == 'say "hi"' and rows[3].rating_score is None and rows[3].genres is None


def test_plain_reader_is_one_record_per_line(spark):
    df = read_csv(spark, _write("movie_id,title,year\n1,a,1994.0\n2,b,NA\n"))
    assert dict(df.dtypes)["year"] == "string"
    assert df.count() == 2


def test_header_only_file_gives_no_rows(spark):
    assert read_csv_quoted(spark, _write("movie_id,title\n")).count() == 0


def test_every_report_from_csv_files(spark):
    from cinemetric.plans import catalog_files
    from cinemetric.session import new_run_dir

    header = "movie_id,title,original_title,year,rating_score,rating_count,collect_count,genres,countries,directors,summary\n"
    # Made-up catalogue rows.
    body = "".join(
        f'{i},t{i},o{i},{1990 + i % 30}.0,{(i % 10) + 0.5},{i * 700},{i},"A/B",X,D,"s, {i}"\n' for i in range(1, 60)
    )
    out = new_run_dir(spark, "test-csv-report")
    volume = catalog_files.catalogue_report_from_csv(spark, _write(header + body), out)
    got = {r.genre: r.movie_count for r in volume.collect()}
    assert got == {"A": 59, "B": 59}
    assert spark.read.parquet(f"{out}/top_rated_movies").count() == 10


def test_report_accepts_missing_numbers_and_columns(spark):
    from cinemetric.plans import catalog_files
    from cinemetric.session import new_run_dir

    # Made-up rows: one year and one score are missing, and there is no column of countries.
    text = "movie_id,title,year,rating_score,genres\n1,a,1994.0,8.5,A/B\n2,b,NA,7,A\n3,c,2001,NA,B\n4,d,2002,7,A\n"
    for quoted in (True, False):
        out = new_run_dir(spark, "test-csv-missing")
        volume = catalog_files.catalogue_report_from_csv(spark, _write(text), out, quoted=quoted)
        assert {r.genre: r.movie_count for r in volume.collect()} == {"A": 2, "B": 1}
