"""Incremental loads: sold lines appended without double counting, and listing
changes merged so that the newest modification wins.

Both consume their source as a stream of arriving files with ``foreachBatch``;
the stream's checkpoint makes a restarted job resume from the last committed
batch, and each merge is written so that replaying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaign_analytics.functions import columns as C
from campaign_analytics.operators import sales
from campaign_analytics.plans import storage
from campaign_analytics.sources.schemas import SCHEMAS

LISTING_VERSION_KEYS = ("campaign_id", "variant_id")
LISTING_VERSION_ORDER = ("modified_ts", "sale_price", "stock_total", "stock_out", "is_deleted", "created_ts")


def _ensure_table(spark: SparkSession, path: str, schema, partition_col: str) -> None:
    """Create an empty partitioned table at ``path`` if there is none."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy(partition_col).parquet(path)


def _fact_schema(extra=()):
    fields = list(SCHEMAS["line_item_facts"].fields) + list(extra)
    return T.StructType(fields + [T.StructField("sale_month", T.DateType())])


def merge_sold_lines(spark: SparkSession, batch: DataFrame, dim: DataFrame, channels: DataFrame,
                     fact_path: str, quarantine_path: str) -> None:
    """Insert the batch's new valid lines into the fact table and its new rejects into quarantine.

    Both tables are partitioned by the UTC month of sale. Copies of a line share
    their sale time, so looking up existing ids only needs the partitions of the
    batch's months. The checked batch is staged once and split into the two tables. Ids already present are never inserted again,
    which makes a replayed batch a no-op.
    """
    checked = sales.with_line_reject_reason(sales.distinct_lines(batch), dim, channels, raw=batch)
    scratch = storage.new_run_dir(spark, "sold_line_batch")
    storage.write_table(checked.withColumn("sale_month", F.trunc(C.utc_date("sold_ts"), "month")), scratch)
    try:
        lines = spark.read.parquet(scratch)
        months = [r[0] for r in lines.select("sale_month").distinct().collect()]
        for path, valid in ((fact_path, True), (quarantine_path, False)):
            extra = () if valid else (T.StructField("reason", T.StringType()),)
            existing = (
                spark.read.schema(_fact_schema(extra)).parquet(path)
                .where(F.col("sale_month").isin(months) | F.col("sale_month").isNull())
                .select("line_item_id")
            )
            part = lines.where(F.col("reason").isNull() if valid else F.col("reason").isNotNull())
            cols = sales.SOLD_LINE_COLUMNS + ([] if valid else ["reason"]) + ["sale_month"]
            new = part.join(existing, "line_item_id", "left_anti").select(*cols)
            # Contiguous ranges per task: few files per month, and a busy month still splits.
            clustered = new.repartitionByRange("sale_month", "line_item_id")
            clustered.write.mode("append").partitionBy("sale_month").parquet(path)
    finally:
        storage.remove_own(spark, scratch)


def sold_lines_incremental(spark: SparkSession, facts_stream: DataFrame, dim: DataFrame, channels: DataFrame,
                           out_dir: str, trigger_once: bool = True):
    """Run the insert-only load of sold lines from a stream of arriving files.

    Writes ``out_dir/sold_lines`` and ``out_dir/sold_line_quarantine``; progress
    lives in ``out_dir/_checkpoint``. Returns the started query.
    """
    fact_path, quarantine_path = f"{out_dir}/sold_lines", f"{out_dir}/sold_line_quarantine"
    _ensure_table(spark, fact_path, _fact_schema(), "sale_month")
    _ensure_table(spark, quarantine_path, _fact_schema((T.StructField("reason", T.StringType()),)), "sale_month")

    def merge(batch, batch_id):
        merge_sold_lines(batch.sparkSession, batch, dim, channels, fact_path, quarantine_path)

    writer = facts_stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{out_dir}/_checkpoint")
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def read_sold_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(_fact_schema()).parquet(f"{out_dir}/sold_lines").select(*sales.SOLD_LINE_COLUMNS)


def reduce_listing_versions(df: DataFrame) -> DataFrame:
    """Per (campaign_id, variant_id), the greatest row by modification time, then by the
    remaining columns, NULL lowest. A maximum is order- and batching-independent and
    idempotent, so merging a batch twice changes nothing."""
    newest = F.max(F.struct(*LISTING_VERSION_ORDER))
    return df.groupBy(*LISTING_VERSION_KEYS).agg(newest.alias("_v")).select(
        *LISTING_VERSION_KEYS, *[F.col(f"_v.{c}").alias(c) for c in LISTING_VERSION_ORDER]
    ).select(*SCHEMAS["campaign_variants"].fieldNames())


def merge_listing_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Merge one batch of listing changes into the table at ``path``, which keeps one row per listing."""
    storage.merge_batch(batch, path, batch_id, LISTING_VERSION_KEYS, reduce_listing_versions)


def latest_listing_versions_stream(spark: SparkSession, changes_stream: DataFrame, out_dir: str,
                                   trigger_once: bool = True):
    """Merge a stream of listing changes into ``out_dir/listing_versions``."""
    def merge(batch, batch_id):
        merge_listing_batch(batch, f"{out_dir}/listing_versions", batch_id)

    writer = changes_stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{out_dir}/_checkpoint")
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def read_listing_versions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current listing table, one row per listing."""
    return storage.read_merged(spark, f"{out_dir}/listing_versions")
