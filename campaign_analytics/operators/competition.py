"""Campaigns that offered the same SKUs at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def competing_campaigns(listings: DataFrame, cell_days: int = 7) -> DataFrame:
    """Pairs of campaigns whose periods overlap and that share SKUs, with the overlap and the number shared.

    Periods are cut into cells of ``cell_days``, and offers meet per SKU and cell. So a
    SKU that most campaigns list is compared only among those that ran in the same
    days, and no task holds them all. A pair counts a SKU in the cell in which its
    overlap starts. Periods that only touch, or stop before they start, do not overlap.
    """
    cell = lambda time: F.floor(F.unix_micros(time) / (cell_days * 86_400_000_000))
    offers = listings.where((F.col("start") < F.col("stop")) & F.col("sku").isNotNull()) \
        .select("campaign_id", "sku", "start", "stop").distinct() \
        .withColumn("cell", F.explode(F.sequence(cell("start"), cell("stop"))))
    other = offers.select("sku", "cell", *[F.col(c).alias(f"other_{c}") for c in ("campaign_id", "start", "stop")])
    start, stop = F.greatest("start", "other_start"), F.least("stop", "other_stop")
    return (
        offers.join(other, ["sku", "cell"])
        .where((F.col("campaign_id") < F.col("other_campaign_id")) & (start < stop) & (F.col("cell") == cell(start)))
        .groupBy("campaign_id", "other_campaign_id", start.alias("overlap_start"), stop.alias("overlap_stop"))
        .agg(F.count(F.lit(1)).alias("shared_skus"))
        .select("campaign_id", "other_campaign_id", "shared_skus", "overlap_start", "overlap_stop")
    )
