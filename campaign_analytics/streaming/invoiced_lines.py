"""Sold lines matched with their invoice rows while both tables are still arriving.

The two halves of a line may come in either order and any time apart, and copies
of a half may follow much later. No half is ever given up: a batch writes the lines
that it completes and the halves that it leaves open as files of its own, and looks up
earlier ones of the same ids. No batch rewrites earlier files.

A line is published once, in the batch that completes it. A batch reads only earlier
batches and replaces only its own files, so a restarted run neither loses nor repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campaign_analytics.operators.distinct import one_per_key, tasks_for
from campaign_analytics.plans import storage

SOLD = ["campaign_product_id", "sales_channel_id", "sold_ts"]
INVOICED = ["units", "unit_price"]
#: ``sold`` and ``invoiced`` tell which halves of a line are there.
HALVES_SCHEMA = ("line_item_id long, campaign_product_id long, sales_channel_id long, sold_ts timestamp, sold boolean, "
                 "units long, unit_price decimal(12,2), invoiced boolean")


def either_half(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """The rows of both tables in one, each with the half of a line that it has. Rows without a line id match nothing."""
    return lines.select("line_item_id", *SOLD, F.lit(True).alias("sold")) \
        .unionByName(invoices.select("line_item_id", *INVOICED, F.lit(True).alias("invoiced")), allowMissingColumns=True) \
        .where(F.col("line_item_id").isNotNull())


def match_halves(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Write the lines that ``batch`` completes, and the halves it has that stay open."""
    rows = batch.withColumn("arrived", F.lit(True))
    if batch_id:
        # New ids mostly lie above the earlier ones, so few of the earlier files have ids in the batch's range.
        low, high = batch.agg(F.min("line_item_id"), F.max("line_item_id")).first()
        earlier = read_halves(batch.sparkSession, out_dir).where((F.col("batch_id") < batch_id) & F.col("line_item_id").between(low, high)).drop("batch_id")
        published = earlier.where(F.col("sold") & F.col("invoiced")).select("line_item_id")
        rows = rows.unionByName(earlier.where(F.col("sold").isNull() | F.col("invoiced").isNull()).withColumn("arrived", F.lit(False))) \
            .join(published, "line_item_id", "left_anti")
    tasks = tasks_for(batch)
    half = lambda there, columns: one_per_key(rows.where(there).select("line_item_id", *columns, there, F.col("arrived").alias(f"{there}_now")), "line_item_id", tasks=tasks)
    found = half("sold", SOLD).join(half("invoiced", INVOICED), "line_item_id", "full").where(F.coalesce("sold_now", F.lit(False)) | F.coalesce("invoiced_now", F.lit(False)))
    storage.write_table(found.drop("sold_now", "invoiced_now"), f"{out_dir}/halves/batch_id={batch_id}")


def start_invoiced_lines(lines: DataFrame, invoices: DataFrame, out_dir: str, trigger_once: bool = True) -> StreamingQuery:
    """Publish matched lines under ``out_dir`` as they become complete; a restart goes on after the last batch."""
    writer = either_half(lines, invoices).writeStream.foreachBatch(lambda batch, batch_id: match_halves(batch, batch_id, out_dir)) \
        .option("checkpointLocation", f"{out_dir}/_matching_progress")
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def read_halves(spark: SparkSession, out_dir: str) -> DataFrame:
    """What each batch wrote: complete lines and halves that it left open."""
    return spark.read.schema(f"{HALVES_SCHEMA}, batch_id long").parquet(f"{out_dir}/halves")


def read_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines published so far, each with its amount; NULL if units or price are unknown."""
    amount = (F.col("units") * F.col("unit_price")).cast("decimal(38,2)").alias("amount")
    return read_halves(spark, out_dir).where(F.col("sold") & F.col("invoiced")).select("line_item_id", *SOLD, *INVOICED, amount)
