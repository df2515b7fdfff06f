"""Streaming sales counts over sold lines.

Copies of a line can arrive in different micro-batches. The running totals are taken
after a streaming ``dropDuplicates`` on the line id and keep every id in the state
store (no row may be dropped as late); results are written per micro-batch with
``foreachBatch`` into a table with one row per key. The daily counts remember only the
lines within the lateness allowance, in a table, and each batch adds the counts of its
new lines. Replaying a batch after a restart leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_analytics.operators.distinct import one_per_key
from campaign_analytics.plans import storage

TOTALS_KEYS = ("campaign_product_id",)
DAILY_SCHEMA = "campaign_product_id long, window_start timestamp, window_end timestamp, lines long"


def running_totals(lines: DataFrame) -> DataFrame:
    """Distinct lines and latest sale time per campaign product, as a streaming aggregate."""
    return (
        lines.dropDuplicates(["line_item_id"])
        .groupBy("campaign_product_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.max("sold_ts").alias("last_sold"))
    )


def _start(updates: DataFrame, keys, out_dir: str, trigger_once: bool):
    def upsert(batch, batch_id):
        storage.merge_batch(batch, f"{out_dir}/result", batch_id, keys, lambda rows: storage.latest_per_key(rows, keys))

    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def start_running_totals(lines: DataFrame, out_dir: str, trigger_once: bool = True):
    return _start(running_totals(lines), TOTALS_KEYS, out_dir, trigger_once)


def count_new_lines(batch: DataFrame, batch_id: int, out_dir: str, lateness: str) -> None:
    """Add the lines of ``batch`` that no earlier one had to the daily counts under ``out_dir``.

    A batch writes its own counts, and the lines that may still get copies into one of
    two slots; it reads the other. So a replayed batch writes the same again.
    """
    spark, slots = batch.sparkSession, f"{out_dir}/recent_lines"
    recent = batch.select("line_item_id", "sold_ts")
    if batch_id:
        earlier = spark.read.schema(recent.schema).parquet(f"{slots}/{(batch_id - 1) % 2}")
        newest = earlier.agg(F.max("sold_ts")).scalar()
        batch = batch.where(F.coalesce(F.col("sold_ts") > newest - F.expr(f"INTERVAL {lateness}"), F.lit(True)))
        recent = batch.select("line_item_id", "sold_ts").union(earlier)
        batch = batch.join(earlier, ["line_item_id", "sold_ts"], "left_anti")
    counts = one_per_key(batch, "line_item_id", "sold_ts").groupBy("campaign_product_id", F.window("sold_ts", "1 day").alias("day")) \
        .agg(F.count(F.lit(1)).alias("lines"))
    storage.write_table(counts.select("campaign_product_id", F.col("day.start").alias("window_start"), F.col("day.end").alias("window_end"), "lines"),
                        f"{out_dir}/daily_counts/batch_id={batch_id}")
    open_from = recent.agg(F.max("sold_ts")).scalar() - F.expr(f"INTERVAL {lateness}")
    storage.write_table(recent.where(F.col("sold_ts") > open_from).distinct(), f"{slots}/{batch_id % 2}")


def start_daily_counts(lines: DataFrame, out_dir: str, lateness: str = "30 days", trigger_once: bool = True):
    """Count distinct lines per campaign product and UTC day; a line over ``lateness`` older than the newest of earlier batches is dropped."""
    writer = lines.writeStream.foreachBatch(lambda batch, batch_id: count_new_lines(batch, batch_id, out_dir, lateness)) \
        .option("checkpointLocation", f"{out_dir}/_daily_progress")
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def read_daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts of all batches so far, one row per campaign product and day."""
    counts = spark.read.schema(DAILY_SCHEMA).parquet(f"{out_dir}/daily_counts")
    return counts.groupBy("campaign_product_id", "window_start", "window_end").agg(F.sum("lines").alias("lines"))


def read_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current result table, one row per key."""
    return storage.read_merged(spark, f"{out_dir}/result")
