"""Jobs over sold lines: the validated fact table, its quarantine, sales rollups
and the incremental and streaming loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_analytics.operators import sales, stock
from campaign_analytics.plans import incremental, storage
from campaign_analytics.plans.inputs import output_dir, tables
from campaign_analytics.sources import stream_table
from campaign_analytics.streaming import invoiced_lines, sales_stream


def _line_inputs(spark: SparkSession, data_dir: str):
    return tables(spark, data_dir, "line_item_facts", "campaign_product_dim", "sales_channels")


def write_sold_lines(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write ``out/sold_lines`` (valid lines) and ``out/sold_line_rejects`` (quarantine).

    Lines are checked once and staged, then split, so the deduplicating shuffle
    runs once for both tables. Overwriting both makes a rerun give the same tables.
    """
    facts, dim, chans = _line_inputs(spark, data_dir)
    scratch = storage.new_run_dir(spark, "checked_lines")
    storage.write_table(sales.with_line_reject_reason(sales.lines_with_copies(facts), dim, chans, raw=facts), scratch)
    try:
        checked = spark.read.parquet(scratch)
        storage.write_table(checked.where(F.col("reason").isNull()).select(*sales.SOLD_LINE_COLUMNS),
                            f"{out}/sold_lines")
        storage.write_table(checked.where(F.col("reason").isNotNull())
                            .select(*sales.SOLD_LINE_COLUMNS, "reason", "copies"), f"{out}/sold_line_rejects")
    finally:
        storage.remove_own(spark, scratch)


def sold_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated distinct sold lines, written with their quarantine; returns the fact table."""
    out = output_dir(spark, "sold_lines", out_dir)
    write_sold_lines(spark, data_dir, out)
    return spark.read.parquet(f"{out}/sold_lines")


def sold_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sold_line_rejects(*_line_inputs(spark, data_dir))


def sales_by_campaign_product(spark: SparkSession, data_dir: str) -> DataFrame:
    (facts,) = tables(spark, data_dir, "line_item_facts")
    return sales.sales_by_campaign_product(facts)


def campaign_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, dim = tables(spark, data_dir, "line_item_facts", "campaign_product_dim")
    return sales.campaign_sales(facts, dim)


def sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, dim = tables(spark, data_dir, "line_item_facts", "campaign_product_dim")
    return sales.sell_through(facts, dim)


def campaign_sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, dim = tables(spark, data_dir, "line_item_facts", "campaign_product_dim")
    return sales.campaign_sell_through(facts, dim)


def sell_through_by_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, dim = tables(spark, data_dir, "line_item_facts", "campaign_product_dim")
    return sales.sell_through_by_discount(facts, dim)


def daily_campaign_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, dim = tables(spark, data_dir, "line_item_facts", "campaign_product_dim")
    return sales.daily_campaign_sales(facts, dim)


def sales_after_close(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, dim, campaigns = tables(spark, data_dir, "line_item_facts", "campaign_product_dim", "campaigns")
    return sales.sales_after_close(facts, dim, campaigns)


def top_campaign_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    facts, dim = tables(spark, data_dir, "line_item_facts", "campaign_product_dim")
    return sales.top_campaign_products(facts, dim, k)


def sold_lines_incremental(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Insert-only load of sold lines from arriving files; returns the fact table.

    Rerunning with the same ``out_dir`` resumes after the last committed batch.
    """
    _, dim, chans = _line_inputs(spark, data_dir)
    out = output_dir(spark, "sold_lines_incremental", out_dir)
    stream = stream_table(spark, data_dir, "line_item_facts", max_files_per_trigger)
    incremental.sold_lines_incremental(spark, stream, dim, chans, out).awaitTermination()
    return incremental.read_sold_lines(spark, out)


def sales_stream_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Running distinct-line totals per campaign product from a stream of sold lines."""
    out = output_dir(spark, "sales_stream_totals", out_dir)
    stream = stream_table(spark, data_dir, "line_item_facts", max_files_per_trigger)
    sales_stream.start_running_totals(stream, out).awaitTermination()
    return sales_stream.read_result(spark, out).select(
        "campaign_product_id", "lines", "last_sold")


def sales_stream_daily(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None, lateness: str = "30 days") -> DataFrame:
    """Distinct lines per campaign product and UTC day from a stream of sold lines."""
    out = output_dir(spark, "sales_stream_daily", out_dir)
    stream = stream_table(spark, data_dir, "line_item_facts", max_files_per_trigger)
    sales_stream.start_daily_counts(stream, out, lateness).awaitTermination()
    return sales_stream.read_daily_counts(spark, out)


def invoiced_sales_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Sold lines with their invoiced amounts, both read as streams.

    Rerunning with the same ``out_dir`` takes in what arrived since and publishes the lines that it completes.
    """
    out = output_dir(spark, "invoiced_sales_stream", out_dir)
    lines, invoices = (stream_table(spark, data_dir, name, max_files_per_trigger) for name in ("line_item_facts", "invoice_line_items"))
    invoiced_lines.start_invoiced_lines(lines, invoices, out).awaitTermination()
    return invoiced_lines.read_result(spark, out)


def campaign_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.campaign_revenue(*tables(spark, data_dir, "line_item_facts", "campaign_product_dim", "invoice_line_items"))


def _invoiced(spark: SparkSession, data_dir: str):
    return tables(spark, data_dir, "line_item_facts", "campaign_product_dim", "invoice_line_items")


def sold_out_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.sold_out_times(*_invoiced(spark, data_dir))


def demand_without_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.demand_without_stockouts(*_invoiced(spark, data_dir))


def daily_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.daily_stock_levels(*_invoiced(spark, data_dir), *tables(spark, data_dir, "campaigns"))
