"""The revenue forecast: learned from campaigns before a date, applied to those from then on."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_analytics.operators import forecast, sales
from campaign_analytics.plans import storage
from campaign_analytics.plans.feature_runs import staged_campaign_features
from campaign_analytics.plans.inputs import output_dir, tables
from campaign_analytics.plans.listing_runs import cleaned_listings

log = logging.getLogger(__name__)


def campaign_revenue_forecast(spark: SparkSession, data_dir: str, as_of=None, split_date: str = "2021-01-01",
                              out_dir: str | None = None) -> DataFrame:
    """Revenue and its forecast for every campaign that starts on ``split_date`` (00:00 UTC) or later.

    The model learns from campaigns that started earlier, and only from what they had
    sold before ``split_date``; later sales serve to report the error. It is saved in
    ``out_dir/model`` for scoring further campaigns, with its fill values, and its error
    beside that of the earlier campaigns' median, in ``out_dir/report``.
    """
    out = output_dir(spark, "campaign_revenue_forecast", out_dir)
    split = dt.datetime.fromisoformat(split_date).replace(tzinfo=dt.timezone.utc)
    facts, dim, invoices = tables(spark, data_dir, "line_item_facts", "campaign_product_dim", "invoice_line_items")
    starts = cleaned_listings(spark, data_dir).groupBy("campaign_id").agg(F.min("start").alias("start"))
    storage.write_table(forecast.inputs(staged_campaign_features(spark, data_dir, as_of)).join(starts, "campaign_id"), f"{out}/inputs")
    rows = spark.read.parquet(f"{out}/inputs")

    revenue = lambda lines: sales.campaign_revenue(lines, dim, invoices).select("campaign_id", "revenue")
    storage.write_table(rows.where(F.col("start") < split).join(revenue(facts.where(F.col("sold_ts") < split)), "campaign_id"), f"{out}/learned_from")
    earlier = spark.read.parquet(f"{out}/learned_from")
    model, fills = forecast.fit(earlier)
    model.write().overwrite().save(f"{out}/model")

    largest, median = earlier.where(F.col("revenue") >= 0).agg(F.max("revenue").cast("double"), F.median(F.col("revenue").cast("double"))).first()
    later = forecast.predicted(model, rows.where(F.col("start") >= split), fills, largest).join(revenue(facts), "campaign_id", "left")
    storage.write_table(later.select("campaign_id", "revenue", "predicted_revenue"), f"{out}/forecast")
    result = spark.read.parquet(f"{out}/forecast")
    report = forecast.log_errors(result, median) | {"fill_values": fills, "largest_revenue": largest, "split_date": split_date}
    log.info("forecast errors: %s", report)
    storage.write_json(spark, report, f"{out}/report")
    return result
