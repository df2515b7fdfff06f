"""Distinct rows of large tables: more rows give more tasks, not larger ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from campaign_analytics.operators import channels, distinct, sales


def test_a_task_gets_no_more_rows_when_the_table_grows(spark, monkeypatch):
    monkeypatch.setattr(distinct, "ROWS_PER_TASK", 100)
    for rows in (4_000, 16_000):
        lines = spark.range(rows).union(spark.range(rows)).select(F.col("id").alias("line_item_id"), *[F.lit(1).alias(c) for c in sales.SOLD_LINE_COLUMNS[1:]])
        held = [r["count"] for r in sales.distinct_lines(lines).groupBy(F.spark_partition_id()).count().collect()]
        assert sum(held) == rows
        assert max(held) < 150


@pytest.mark.parametrize("rows", (4_000, 16_000))
def test_channel_listings_are_dealt_to_more_tasks_when_lines_grow(spark, monkeypatch, rows):
    monkeypatch.setattr(distinct, "ROWS_PER_TASK", 100)
    lines = spark.range(rows)
    wide = spark.range(rows).select(F.col("id").alias("campaign_id"), F.lit("a").alias("sku"), F.lit(1).alias("total_stock"))
    held = channels.with_max_stock(wide, distinct.tasks_for(lines)).groupBy(F.spark_partition_id()).count()
    assert held.agg(F.max("count")).first()[0] < 170
