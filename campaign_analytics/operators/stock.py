"""Stock and demand over time: when SKUs sold out, what was left each day, what they would have sold.

A listing here is a campaign and SKU of the product records, NULL being a SKU of its
own; its stock is the largest of its records. Lines meet their listing once and are
written, and running totals of a busy listing or campaign are taken hour by hour: it
spreads over as many tasks as it has hours with sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaign_analytics.functions import columns as C
from campaign_analytics.operators.broadcast import broadcast_if_small
from campaign_analytics.operators.distinct import ROWS_PER_TASK, one_per_key, tasks_for
from campaign_analytics.operators.skew import lookup_join
from campaign_analytics.plans.storage import written

EARLIER = (Window.unboundedPreceding, -1)


def listing_stock(dim: DataFrame) -> DataFrame:
    """Every campaign product with its listing (``listing_id``, ``campaign_id``, ``sku``) and the listing's ``stock``."""
    listing = Window.partitionBy("campaign_id", "sku")
    return dim.select("campaign_product_id", F.min("campaign_product_id").over(listing).alias("listing_id"),
                      "campaign_id", "sku", F.max("total_stock").over(listing).alias("stock"))


def units_over_time(facts: DataFrame, dim: DataFrame, invoices: DataFrame) -> DataFrame:
    """Units of each distinct line: ``listing_id``, ``campaign_id``, ``stock``, ``sold_ts``, ``units``; a written table, since it is read several times.

    Copies of a line or of its invoice row count once. A line without known units adds 0, a return subtracts.
    """
    tasks = tasks_for(facts, invoices)
    lines = one_per_key(facts, "line_item_id", tasks=tasks).select("line_item_id", "campaign_product_id", "sold_ts")
    units = one_per_key(invoices, "line_item_id", tasks=tasks).select("line_item_id", "units")
    moves = lines.join(units, "line_item_id", "left").select("campaign_product_id", "sold_ts", F.coalesce("units", F.lit(0)).alias("units"))
    products = listing_stock(dim).select("campaign_product_id", "listing_id", "campaign_id", "stock")
    return written(lookup_join(moves, products, "campaign_product_id", "sold_ts", "inner", hot_from=facts).drop("campaign_product_id"), "units_over_time")


def listing_totals(moves: DataFrame) -> DataFrame:
    """Rows (``n``) and ``units`` of each listing, and whether it ``may_sell_out``: without its returns it sold its stock. A written table."""
    stock, without_returns = F.max("stock"), F.sum(F.greatest("units", F.lit(0)))
    return written(moves.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("units").alias("units"), ((stock > 0) & (without_returns >= stock)).alias("may_sell_out")), "listing_totals")


def needed(moves: DataFrame, keys: DataFrame) -> DataFrame:
    """``moves`` without rows that have none of ``keys``, to spare later steps. All of them if there are too many keys to broadcast."""
    keys, fits = broadcast_if_small(keys)
    return moves.join(keys, keys.columns, "left_semi") if fits else moves


def running_totals(moves: DataFrame, key: str, sizes: DataFrame) -> DataFrame:
    """``moves`` with ``so_far``, the units of their ``key`` up to and including their ``sold_ts``.

    A key with more rows than a task should hold is put in order hour by hour; the
    hours' sums give what came before. ``sizes`` has the number of rows ``n`` by ``key``.
    ``moves`` is read several times and should be a written table.
    """
    busy = sizes.where(F.col("n") > ROWS_PER_TASK).select(key, F.lit(True).alias("busy"))
    hour = F.when(F.col("busy"), F.floor(F.unix_micros("sold_ts") / C.MICROS_PER_HOUR)).otherwise(0)
    moves = moves.join(F.broadcast(busy), key, "left").withColumn("hour", hour)
    before = moves.where("busy").groupBy(key, "hour").agg(F.sum("units").alias("hour_units")) \
        .select(key, "hour", F.sum("hour_units").over(Window.partitionBy(key).orderBy("hour").rowsBetween(*EARLIER)).alias("before"))
    inside = Window.partitionBy(key, "hour").orderBy("sold_ts")
    return moves.withColumn("in_hour", F.sum("units").over(inside)).join(before, [key, "hour"], "left") \
        .withColumn("so_far", F.coalesce("before", F.lit(0)) + F.col("in_hour")).drop("busy", "hour", "in_hour", "before")


def sold_out(moves: DataFrame, dim: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Listings that sold all their stock, with ``sold_out_at``, the first time at which they had, and the units by then.

    ``totals`` are the ``listing_totals`` of ``moves``, if already taken.
    """
    totals = listing_totals(moves) if totals is None else totals
    moves = needed(moves.where(F.col("stock") > 0), totals.where("may_sell_out").select("listing_id"))
    reached = running_totals(moves, "listing_id", totals).where(F.col("sold_ts").isNotNull() & (F.col("so_far") >= F.col("stock")))
    times = reached.groupBy("listing_id", "campaign_id", "stock").agg(
        F.min("sold_ts").alias("sold_out_at"), F.min_by("so_far", "sold_ts").alias("units_by_then"))
    return times.join(dim.select(F.col("campaign_product_id").alias("listing_id"), "sku"), "listing_id")


def sold_out_times(facts: DataFrame, dim: DataFrame, invoices: DataFrame) -> DataFrame:
    """When each listing had sold its whole stock; those that never did are absent. Later returns do not undo it."""
    return sold_out(units_over_time(facts, dim, invoices), dim).select("campaign_id", "sku", "stock", "sold_out_at")


def demand_without_stockouts(facts: DataFrame, dim: DataFrame, invoices: DataFrame) -> DataFrame:
    """Units sold per listing, and the ``demand`` had its stock not run out.

    A listing that sold out is scaled up by the pace of its campaign: the share of all
    their units that the listings which never sold out had sold by that time. Without
    such listings, or with no units of theirs, the demand is NULL.
    """
    moves = units_over_time(facts, dim, invoices)
    totals = listing_totals(moves)
    ended = written(sold_out(moves, dim, totals).select("listing_id", F.col("campaign_id").alias("in_campaign"), "sold_out_at", "units_by_then"), "sold_out")
    listings = written(
        listing_stock(dim).where(F.col("campaign_product_id") == F.col("listing_id")).select("listing_id", "campaign_id", "sku")
        .join(totals, "listing_id", "left").join(ended, "listing_id", "left").withColumn("units", F.coalesce("units", F.lit(0))), "listing_units")
    never_sold_out = F.col("sold_out_at").isNull()
    campaigns = listings.groupBy("campaign_id").agg(
        F.sum(F.when(never_sold_out, F.col("units"))).alias("all_units"), F.sum(F.when(never_sold_out, F.col("n")).otherwise(1)).alias("n"))
    # The pace is read off the campaign's running total at the times when listings ran out: they take part with no units.
    others = needed(moves, ended.select(F.col("in_campaign").alias("campaign_id")).distinct()).join(ended, "listing_id", "left_anti").select("campaign_id", "sold_ts", "units", F.lit(False).alias("asked"))
    asked = ended \
        .select("in_campaign", F.col("sold_out_at").alias("sold_ts"), F.lit(0).alias("units"), F.lit(True).alias("asked")).distinct()
    pace = running_totals(written(others.union(asked), "campaign_units"), "campaign_id", campaigns).where("asked") \
        .select("campaign_id", F.col("sold_ts").alias("sold_out_at"), "so_far")
    share = F.when((F.col("so_far") > 0) & (F.col("all_units") > 0), F.col("so_far") / F.col("all_units"))
    demand = F.when(never_sold_out, F.col("units").cast("double")) \
        .when(share.isNotNull(), F.greatest(F.col("units_by_then") / share, F.col("units").cast("double")))
    return listings.join(pace, ["campaign_id", "sold_out_at"], "left").join(campaigns.select("campaign_id", "all_units"), "campaign_id", "left") \
        .select("campaign_id", "sku", "units", demand.alias("demand"))


def daily_stock_levels(facts: DataFrame, dim: DataFrame, invoices: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Units sold and stock left per listing and UTC day of its campaign's period, quiet days included.

    Sales before the first day lower the stock too; those after the last day count nowhere.
    """
    period = campaigns.select(F.col("id").alias("campaign_id"), C.utc_date(C.effective_start()).alias("first_day"), C.utc_date(C.effective_stop()).alias("last_day")) \
        .where(F.col("first_day") <= F.col("last_day"))
    listings = listing_stock(dim).where((F.col("campaign_product_id") == F.col("listing_id")) & F.col("stock").isNotNull()) \
        .join(period, "campaign_id").select("listing_id", "campaign_id", "sku", "stock", "first_day", "last_day")
    sold = units_over_time(facts, dim, invoices).groupBy("listing_id", C.utc_date("sold_ts").alias("sold_on")).agg(F.sum("units").alias("units"))
    # Only days with sales are shuffled. Each then fills in the quiet days up to the next one, and a listing's first also those ahead of it.
    in_order = Window.partitionBy("listing_id").orderBy("sold_on")
    since = F.when(F.row_number().over(in_order) == 1, F.col("first_day")).otherwise(F.greatest("sold_on", "first_day"))
    until = F.least(F.date_sub(F.lead("sold_on").over(in_order), 1), "last_day")
    spans = listings.join(sold, "listing_id", "left") \
        .select("campaign_id", "sku", "stock", "sold_on", "units", F.sum("units").over(in_order).alias("so_far"), since.alias("since"), until.alias("until")) \
        .where(F.col("since") <= F.col("until"))
    sold_by_then = F.when(F.col("day") < F.col("sold_on"), 0).otherwise(F.coalesce("so_far", F.lit(0)))
    return spans.withColumn("day", F.explode(F.sequence("since", "until"))).select(
        "campaign_id", "sku", "day", F.when(F.col("day") == F.col("sold_on"), F.col("units")).otherwise(0).alias("units_sold"),
        (F.col("stock") - sold_by_then).alias("stock_left"))
