"""Listings: which variants each campaign offered, cleaned by the campaign rules.

The chain is join -> available units -> non-NULL SKU -> whole-row repeats removed
-> effective period -> deletion, type, name and period rules. Campaign ids are
unique, so every campaign column is a function of ``campaign_id`` and the rules
on them are pushed by Catalyst below the join into the campaign scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_analytics.functions import columns as C

# Columns of a cleaned listing, in output order.
LISTING_COLUMNS = [
    "campaign_id", "name", "type", "start", "stop", "sku", "product_id",
    "retail_price", "sale_price", "available_units", "is_deleted", "modified_ts",
]

# Columns of the raw listing extract: the cleaned columns plus the premium period.
EXTRACT_COLUMNS = [
    "campaign_id", "name", "type", "start", "start_premium", "stop", "stop_premium",
    "sku", "product_id", "retail_price", "sale_price", "available_units",
    "is_deleted", "modified_ts",
]

# Order in which the cleaning rules are checked; a rejected row carries the first it fails.
REJECT_REASONS = ("null_sku", "deleted_before_start", "campaign_type", "test_name", "no_period")


def join_listings(campaigns: DataFrame, campaign_variants: DataFrame, variants: DataFrame) -> DataFrame:
    """Inner equi-join of listings to their campaign and variant.

    Keeps every listing column (including ``variant_id`` and ``created_ts``) and
    adds the campaign's name, type and periods and the variant's SKU, product and
    retail price. Listings whose campaign or variant is unknown drop out.
    """
    camp = campaigns.select(
        F.col("id").alias("campaign_id"), "name", "type",
        "start", "start_premium", "stop", "stop_premium",
    )
    var = variants.select(F.col("id").alias("variant_id"), "sku", "product_id", "retail_price")
    return campaign_variants.join(camp, "campaign_id", "inner").join(var, "variant_id", "inner")


def with_available_units(df: DataFrame) -> DataFrame:
    return df.withColumn("available_units", C.available_units())


def require_keys(df: DataFrame, cols=("sku",)) -> DataFrame:
    """Drops rows with a NULL in any of ``cols``; empty strings stay."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row repeats removed, NULLs comparing equal."""
    return df.distinct()


def with_effective_period(df: DataFrame) -> DataFrame:
    """``start``/``stop`` widened to the earlier start and later stop of both periods."""
    return df.withColumns({"start": C.effective_start(), "stop": C.effective_stop()})


def drop_deleted_before_start(df: DataFrame) -> DataFrame:
    """Drops soft-deleted rows modified before the start; unknown keeps the row."""
    return df.where(C.known_false(C.deleted_before("start")))


def keep_campaign_types(df: DataFrame, types=C.ALLOWED_CAMPAIGN_TYPES, col: str = "type") -> DataFrame:
    return df.where(C.is_allowed_type(col, types))


def drop_test_campaigns(df: DataFrame, pattern: str = C.TEST_NAME_PATTERN, col: str = "name") -> DataFrame:
    return df.where(~C.has_test_name(col, pattern))


def drop_retired_campaigns(df: DataFrame, col: str = "name") -> DataFrame:
    """Test and placeholder names plus names with the whole word "old"."""
    return df.where(~C.has_test_name(col) & ~C.has_retired_name(col))


def require_period(df: DataFrame) -> DataFrame:
    return df.where(F.col("start").isNotNull() & F.col("stop").isNotNull())


def listing_columns(df: DataFrame) -> DataFrame:
    return df.select(*LISTING_COLUMNS)


def listing_extract(campaigns: DataFrame, campaign_variants: DataFrame, variants: DataFrame) -> DataFrame:
    """The source extract: joined listings with a SKU, whole-row repeats removed.

    Raw stock, variant id and creation time take no part in the repeat removal.
    Periods are returned as stored.
    """
    joined = with_available_units(join_listings(campaigns, campaign_variants, variants))
    return distinct_rows(require_keys(joined).select(*EXTRACT_COLUMNS))


def listing_candidates(campaigns: DataFrame, campaign_variants: DataFrame, variants: DataFrame) -> DataFrame:
    """Distinct joined listings, NULL SKUs included, with the effective period.

    This is what the cleaning rules check; it still holds the premium columns.
    """
    joined = with_available_units(join_listings(campaigns, campaign_variants, variants))
    return with_effective_period(distinct_rows(joined.select(*EXTRACT_COLUMNS)))


def reject_reason():
    """First cleaning rule a widened listing fails, NULL when it passes all of them."""
    return (
        F.when(F.col("sku").isNull(), REJECT_REASONS[0])
        .when(~C.known_false(C.deleted_before("start")), REJECT_REASONS[1])
        .when(~C.is_allowed_type("type"), REJECT_REASONS[2])
        .when(C.has_test_name("name"), REJECT_REASONS[3])
        .when(F.col("start").isNull() | F.col("stop").isNull(), REJECT_REASONS[4])
    )


def clean_listings(extract: DataFrame) -> DataFrame:
    """The cleaning rules applied to a listing extract, in their fixed order.

    The period is widened first, so the deletion and period rules see the
    effective start and stop.
    """
    df = with_effective_period(extract)
    df = drop_deleted_before_start(df)
    df = keep_campaign_types(df)
    df = drop_test_campaigns(df)
    df = require_period(df)
    return listing_columns(df)


def campaign_listings(campaigns: DataFrame, campaign_variants: DataFrame, variants: DataFrame) -> DataFrame:
    """Cleaned listings of real campaigns, one row per distinct listing.

    Repeated ``(campaign_id, sku)`` pairs may remain; the unique-key gate reports them.
    """
    return clean_listings(listing_extract(campaigns, campaign_variants, variants))


def listing_rejects(campaigns: DataFrame, campaign_variants: DataFrame, variants: DataFrame) -> DataFrame:
    """Distinct widened listings that the cleaning drops, each with its first failing rule."""
    df = listing_candidates(campaigns, campaign_variants, variants)
    return (
        df.withColumn("reason", reject_reason())
        .where(F.col("reason").isNotNull())
        .select(*LISTING_COLUMNS, "reason")
    )


def real_campaigns(campaigns: DataFrame) -> DataFrame:
    """Campaigns that are real sales: allowed type, no test or retired name, known period."""
    df = with_effective_period(campaigns)
    df = keep_campaign_types(df)
    df = drop_retired_campaigns(df)
    df = require_period(df)
    return df.select("id", "name", "type", "start", "stop")


def _dated_listings(campaigns: DataFrame, campaign_variants: DataFrame, variants: DataFrame) -> DataFrame:
    """Joined listings with a SKU and a known effective period; no other cleaning."""
    df = require_keys(join_listings(campaigns, campaign_variants, variants))
    return require_period(with_effective_period(df))


def available_before_start(
    campaigns: DataFrame, campaign_variants: DataFrame, variants: DataFrame, days: int = 30
) -> DataFrame:
    """Listings created by ``start - days`` and not deleted before that cutoff.

    ``modified_ts`` stands for the deletion time of a soft-deleted row. Times are
    compared as UTC microseconds so the cutoff is exactly ``days`` x 24 hours.
    """
    df = _dated_listings(campaigns, campaign_variants, variants)
    cutoff = F.unix_micros("start") - F.lit(days * C.MICROS_PER_DAY)
    created_in_time = F.coalesce(F.unix_micros("created_ts") <= cutoff, F.lit(False))
    deleted = (F.col("is_deleted").cast("int") == 1) & (F.unix_micros("modified_ts") < cutoff)
    return distinct_rows(
        df.where(created_in_time & C.known_false(deleted)).select(
            "campaign_id", "variant_id", "sku", "start", "stop", "created_ts", "is_deleted", "modified_ts"
        )
    )


# Longest lead time whose days fit one bit each in a signed 64-bit mask without overflow.
MASK_DAYS = 61


def _availability_spans(df: DataFrame, days: int):
    """Per listing row, the first and last lead day (0..``days``) on which it is available.

    A row is available from the first day it is not yet deleted
    (``ceil((start - modified)/day)`` for deleted rows) up to the last day it
    already exists (``floor((start - created)/day)``); ``hi`` is NULL without a
    creation time, and ``lo > hi`` means never.
    """
    day = F.lit(C.MICROS_PER_DAY)
    start_us = F.unix_micros("start")
    # least() skips NULLs, so a listing without a creation time is excluded explicitly.
    hi = F.when(
        F.col("created_ts").isNotNull(),
        F.least(F.lit(days).cast("long"), F.floor((start_us - F.unix_micros("created_ts")) / day)),
    )
    deleted = F.coalesce(F.col("is_deleted").cast("int") == 1, F.lit(False)) & F.col("modified_ts").isNotNull()
    lo = F.when(
        deleted, F.greatest(F.lit(0).cast("long"), F.ceil((start_us - F.unix_micros("modified_ts")) / day))
    ).otherwise(F.lit(0).cast("long"))
    return lo, hi


def assortment_timeline(
    campaigns: DataFrame, campaign_variants: DataFrame, variants: DataFrame, days: int = 30
) -> DataFrame:
    """Distinct SKUs available per campaign for every lead day 0..``days`` before its start.

    Up to ``MASK_DAYS`` lead days, each listing row becomes a bit mask of its
    available days; masks are OR-ed per (campaign, SKU), so a SKU counts once per
    day, and each day's bit is summed per campaign. That is two partial
    aggregations in one pass over the listings, with no exploded rows and no
    second pass for campaigns with no SKU on some days. Longer horizons explode
    each listing's available days instead.
    """
    df = _dated_listings(campaigns, campaign_variants, variants)
    lo, hi = _availability_spans(df, days)
    if days > MASK_DAYS:
        return _exploded_timeline(df, lo, hi, days)
    one = F.lit(1).cast("long")
    valid = hi.isNotNull() & (lo <= hi)
    def bit(n):
        return F.call_function("shiftleft", one, n.cast("int"))

    mask = F.when(valid, bit(hi + 1) - bit(lo)).otherwise(0)
    per_sku = df.groupBy("campaign_id", "sku").agg(F.bit_or(mask.cast("long")).alias("_mask"))
    per_campaign = per_sku.groupBy("campaign_id").agg(*[
        F.sum(F.shiftright("_mask", d).bitwiseAND(1)).alias(f"_d{d}") for d in range(days + 1)
    ])
    days_col = F.array(*[
        F.struct(F.lit(d).alias("days_before_start"), F.col(f"_d{d}").cast("long").alias("available_skus"))
        for d in range(days + 1)
    ])
    return per_campaign.select("campaign_id", F.inline(days_col))


def _exploded_timeline(df: DataFrame, lo, hi, days: int) -> DataFrame:
    """The timeline by exploding each distinct span's available days; any horizon."""
    spans = df.select("campaign_id", "sku", lo.alias("lo"), hi.alias("hi")).distinct()
    counts = (
        spans.where(F.col("hi").isNotNull() & (F.col("lo") <= F.col("hi")))
        .select(
            "campaign_id", "sku",
            F.explode(F.sequence(F.col("lo").cast("int"), F.col("hi").cast("int"))).alias("days_before_start"),
        )
        .groupBy("campaign_id", "days_before_start")
        .agg(F.count_distinct("sku").alias("available_skus"))
    )
    grid = spans.select("campaign_id").distinct().select(
        "campaign_id", F.explode(F.sequence(F.lit(0), F.lit(days))).alias("days_before_start")
    )
    return grid.join(counts, ["campaign_id", "days_before_start"], "left").select(
        "campaign_id",
        "days_before_start",
        F.coalesce(F.col("available_skus"), F.lit(0).cast("long")).alias("available_skus"),
    )
