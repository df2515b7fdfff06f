"""The size check ahead of a broadcast counts what rows hold, not only their number."""

from __future__ import annotations

from pyspark.sql import functions as F

from campaign_analytics.operators.broadcast import broadcast_if_small, table_bytes

LIMIT = 1_000_000


def test_few_rows_with_long_values_are_not_broadcast(spark):
    few = spark.range(5)
    long_values = {
        "array": F.sequence(F.lit(0), F.lit(100_000)),
        "text": F.repeat(F.lit("x"), 500_000),
        "nested": F.array_repeat(F.struct(F.repeat(F.lit("y"), 100).alias("a"), F.lit(1).alias("b")), 5_000),
        "map": F.create_map(F.lit("k"), F.repeat(F.lit("z"), 500_000)),
        "binary": F.repeat(F.lit("b"), 500_000).cast("binary"),
    }
    for name, value in long_values.items():
        assert not broadcast_if_small(few.withColumn(name, value), LIMIT)[1], name
        assert broadcast_if_small(few.withColumn(name, F.when(F.col("id") > 9, value)), LIMIT)[1], name


def test_size_of_plain_columns_and_of_no_rows(spark):
    rows = spark.range(1000).withColumn("name", F.lit("abcd"))
    assert rows.agg(table_bytes(rows)).first()[0] == 1000 * (16 + 8 + 12)
    assert broadcast_if_small(rows.where("id < 0"), 0)[1]
