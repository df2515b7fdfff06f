"""Member revenue: seasons and channel mixes of sold lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_analytics.functions import columns as C


def with_season(df: DataFrame, col: str = "order_season") -> DataFrame:
    """``season`` named from the last character of the season code."""
    return df.withColumn("season", C.season_of(col))


def season_channel_mix(revenue: DataFrame) -> DataFrame:
    """Lines and distinct real campaigns per season and trimmed lower-cased subchannel."""
    real_campaign = F.when(F.col("campaign_id") != -1, F.col("campaign_id"))
    return (
        with_season(revenue)
        .groupBy("season", C.trimmed_lower("subchannel").alias("subchannel_lc"))
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct(real_campaign).alias("campaigns"))
    )


def approx_distinct_skus(revenue: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct SKUs per trimmed lower-cased subchannel (HyperLogLog++, bounded memory)."""
    return revenue.groupBy(C.trimmed_lower("subchannel").alias("subchannel_lc")).agg(
        F.approx_count_distinct("sku", rsd).alias("skus")
    )
