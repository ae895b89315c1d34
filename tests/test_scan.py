"""Blocks of an ordered scan stay near their size."""

from pyspark.sql import functions as F

from cinemetric.operators.scan import BLOCK, seq_blocks


def test_a_value_far_off_does_not_widen_the_blocks(spark):
    rows = spark.range(1_700_000_000_000, 1_700_000_100_000).toDF("t").union(spark.createDataFrame([(0,)], "t long"))
    sizes = rows.withColumn(BLOCK, seq_blocks(rows, "t", 1000)).groupBy(BLOCK).count()
    assert sizes.agg(F.max("count")).first()[0] <= 1100


def test_equal_and_missing_values_get_a_block(spark):
    rows = spark.createDataFrame([(5,), (5,), (None,)], "t long")
    assert rows.select(seq_blocks(rows, "t", 1).alias("b")).where("b is null").count() == 0
