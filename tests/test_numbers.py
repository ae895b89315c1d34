from pyspark.sql import functions as F

from cinemetric.functions.numbers import canonical_long_text, is_decimal_text, is_integer_text
from cinemetric.sources.catalog_csv import clean_lines


def test_a_line_break_after_a_number_is_not_part_of_it(spark):
    row = spark.createDataFrame([("5\n", "5")], "broken string, whole string").select(
        *(f(F.col(c)) for c in ("broken", "whole") for f in (canonical_long_text, is_integer_text, is_decimal_text))
    ).first()
    assert tuple(row) == (None, False, False, 5, True, True)


def test_only_one_carriage_return_is_dropped(spark):
    lines = spark.createDataFrame([("f", 2, "a\r\r"), ("f", 3, "b\r")], "file_name string, line_no long, line string")
    assert [r.text for r in clean_lines(lines).orderBy("line_no").collect()] == ["a\r", "b"]
