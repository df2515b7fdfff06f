"""Sold lines and invoice rows that arrive in any order. The lines are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

from builders import frame, money, ts
from campaign_analytics.plans import sales_runs
from campaign_analytics.sources.tables import table_path

INVOICE_SCHEMA = "line_item_id long, units long, unit_price decimal(12,2)"
SOLD = ts("2021-03-01 10:00:00")


def arrive(spark, folder, lines=(), invoices=()):
    """Add one file of each table: line ids, and (line id, units, price) of invoice rows."""
    facts = [dict(line_item_id=i, campaign_product_id=i % 3, sales_channel_id=None, sold_ts=SOLD) for i in lines]
    priced = spark.createDataFrame([(i, u, money(p)) for i, u, p in invoices], INVOICE_SCHEMA)
    for table, rows in (("line_item_facts", frame(spark, "line_item_facts", facts)), ("invoice_line_items", priced)):
        rows.coalesce(1).write.mode("append").parquet(table_path(folder, table))


def test_halves_meet_over_restarts_and_copies_count_once(spark, scratch):
    source, out = f"{scratch}/source", f"{scratch}/out"

    def amounts():
        result = sales_runs.invoiced_sales_stream(spark, source, out, max_files_per_trigger=1)
        return sorted((r.line_item_id, r.amount) for r in result.collect())

    arrive(spark, source)
    assert amounts() == []
    arrive(spark, source, lines=[1, 2, 2], invoices=[(3, 2, "4.50"), (4, 1, "1.00")])
    assert amounts() == []
    arrive(spark, source, lines=[3], invoices=[(1, -1, "9.99"), (3, 2, "4.50")])
    matched = [(1, Decimal("-9.99")), (3, Decimal("9.00"))]
    assert amounts() == matched
    # Nothing new: the restarted run publishes nothing again.
    assert amounts() == matched
    # Late copies of published lines add no row; an unknown price leaves the amount open.
    arrive(spark, source, lines=[1, 3, 5], invoices=[(1, -1, "9.99"), (2, 3, None)])
    assert amounts() == [matched[0], (2, None), matched[1]]


def test_a_batch_adds_files_and_leaves_published_ones_alone(spark, scratch):
    source, out = f"{scratch}/source", f"{scratch}/out"
    arrive(spark, source, lines=[1, 2], invoices=[(1, 1, "1.00")])
    before = set(sales_runs.invoiced_sales_stream(spark, source, out).inputFiles())
    arrive(spark, source, invoices=[(2, 1, "2.00")])
    assert before < set(sales_runs.invoiced_sales_stream(spark, source, out).inputFiles())
