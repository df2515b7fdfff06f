"""Data-quality checks: repeated keys, NULL profiles, summaries, anomalies and gates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaign_analytics.errors import DataQualityError
from campaign_analytics.functions import columns as C
from campaign_analytics.operators import reports
from campaign_analytics.operators.listings import (
    EXTRACT_COLUMNS,
    join_listings,
    require_keys,
    with_available_units,
)

LISTING_KEYS = ("campaign_id", "sku")


def duplicate_keys(df: DataFrame, keys=LISTING_KEYS) -> DataFrame:
    """Keys occurring more than once, with ``count``. Partial aggregation keeps hot keys cheap."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def with_duplicate_count(df: DataFrame, keys=LISTING_KEYS, name: str = "count") -> DataFrame:
    """Number of rows sharing each row's key, as column ``name``."""
    return df.withColumn(name, F.count(F.lit(1)).over(Window.partitionBy(*keys)))


def duplicate_rows(df: DataFrame, keys=LISTING_KEYS) -> DataFrame:
    """Every row whose key repeats: keys, ``count``, then the other columns.

    A window count needs one shuffle by key instead of an aggregate plus a join.
    """
    rest = [c for c in df.columns if c not in keys]
    return (
        with_duplicate_count(df, keys)
        .where(F.col("count") > 1)
        .select(*keys, "count", *rest)
    )


def duplicate_report(df: DataFrame, keys=LISTING_KEYS) -> DataFrame:
    """``duplicate_rows`` sorted by the keys."""
    return duplicate_rows(df, keys).orderBy(*keys)


def unique_key_violations(df: DataFrame, keys=LISTING_KEYS) -> DataFrame:
    """One row: the number of distinct keys occurring in more than one row."""
    return duplicate_keys(df, keys).agg(F.count(F.lit(1)).alias("violations"))


def deleted_before_start_violations(df: DataFrame) -> DataFrame:
    """One row: rows soft-deleted strictly before the effective start; unknowns do not count."""
    start = C.effective_start() if "start_premium" in df.columns else F.col("start")
    cond = C.deleted_before(start)
    return df.agg(F.count_if(F.coalesce(cond, F.lit(False))).alias("violations"))


def listing_gate_violations(extract: DataFrame, keys=LISTING_KEYS) -> DataFrame:
    """Both listing gates in one aggregation: repeated keys and rows deleted before the start.

    Rows are counted per key once; the repeated-key count and the deleted-row
    count then come from that small per-key table.
    """
    start = C.effective_start() if "start_premium" in extract.columns else F.col("start")
    deleted = F.coalesce(C.deleted_before(start), F.lit(False))
    per_key = extract.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.count_if(deleted).alias("_d"))
    return per_key.agg(
        F.count_if(F.col("_n") > 1).cast("long").alias("unique_listing_gate"),
        F.coalesce(F.sum("_d"), F.lit(0)).cast("long").alias("deleted_before_start_gate"),
    )


def assert_unique(df: DataFrame, keys=LISTING_KEYS, sample_size: int = 5) -> None:
    """Raise ``DataQualityError`` with a few offending keys if any key repeats."""
    dups = duplicate_keys(df, keys)
    if not dups.isEmpty():
        sample = [r.asDict() for r in dups.limit(sample_size).collect()]
        count = unique_key_violations(df, keys).first()["violations"]
        raise DataQualityError(f"{count} repeated keys on {list(keys)}, e.g. {sample}", count, sample)


def assert_none_deleted_before_start(df: DataFrame, sample_size: int = 5) -> None:
    """Raise ``DataQualityError`` if a row was deleted before its campaign began."""
    start = C.effective_start() if "start_premium" in df.columns else F.col("start")
    bad = df.where(F.coalesce(C.deleted_before(start), F.lit(False)))
    if not bad.isEmpty():
        sample = [r.asDict() for r in bad.limit(sample_size).collect()]
        count = deleted_before_start_violations(df).first()["violations"]
        raise DataQualityError(f"{count} rows deleted before their start, e.g. {sample}", count, sample)


def null_profile(df: DataFrame) -> DataFrame:
    """One row of NULL counts under the input's column names, in one pass. NaN is not NULL."""
    return df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).cast("long").alias(c) for c in df.columns])


def table_null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Long form of ``null_profile`` for one table: name, column, rows and NULLs."""
    cols = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).cast("long").alias(f"__n{i}") for i, c in enumerate(cols)],
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_count"))
                      for i, c in enumerate(cols)])
    return wide.select(
        F.lit(table_name).alias("table_name"), F.col("__rows").alias("row_count"),
        F.inline(pairs),
    ).select("table_name", "column_name", "row_count", "null_count")


def source_null_profile(tables: dict) -> DataFrame:
    """NULL counts for every column of every table; one scan per table."""
    out = None
    for name, df in tables.items():
        prof = table_null_profile(df, name)
        out = prof if out is None else out.unionByName(prof)
    return out


SUMMARY_STATISTICS = ("count", "mean", "stddev", "min", "25%", "50%", "75%", "max")


QUARTILES = {"25%": 0.25, "50%": 0.5, "75%": 0.75}


def numeric_summary(df: DataFrame, cols) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per column, as doubles.

    Quartile q is the smallest value with at least a fraction q of the values at or
    below it. Moments and extremes come from one aggregation pass; quartiles come
    from ``exact_quantiles``, which never gathers a column's values in one task. Both
    are brought to long form (statistic, column, value) and pivoted over the eight
    statistics, so no join between the two is needed.
    """
    moments = {"count": F.count, "mean": F.avg, "stddev": F.stddev_samp, "min": F.min, "max": F.max}
    wide = df.agg(*[
        (fn(F.col(c)) if stat in ("count", "min", "max") else fn(F.col(c).cast("double"))).cast("double")
        .alias(f"{stat}_{i}")
        for stat, fn in moments.items() for i, c in enumerate(cols)
    ])
    cells = F.array(*[
        F.struct(F.lit(stat).alias("statistic"), F.lit(i).alias("column_index"),
                 (F.col(f"{stat}_{i}") if stat in moments else F.lit(None).cast("double")).alias("value"))
        for stat in SUMMARY_STATISTICS for i in range(len(cols))
    ])
    names = F.create_map(*[x for label, q in QUARTILES.items() for x in (F.lit(q), F.lit(label))])
    quartiles = reports.exact_quantiles(df, cols, QUARTILES.values()).select(
        names[F.col("q")].alias("statistic"), "column_index", "value",
    )
    order = F.array(*[F.lit(stat) for stat in SUMMARY_STATISTICS])
    return (
        wide.select(F.inline(cells)).unionByName(quartiles)
        .groupBy("statistic")
        .agg(*[F.max(F.when(F.col("column_index") == i, F.col("value"))).alias(c) for i, c in enumerate(cols)])
        .orderBy(F.array_position(order, F.col("statistic")))
    )


def listing_duplicate_count(campaigns: DataFrame, campaign_variants: DataFrame, variants: DataFrame) -> DataFrame:
    """Distinct extract rows with ``row_dup_count``: raw joined rows sharing (campaign_id, sku)."""
    joined = with_available_units(require_keys(join_listings(campaigns, campaign_variants, variants)))
    counted = with_duplicate_count(joined.select(*EXTRACT_COLUMNS), LISTING_KEYS, "row_dup_count")
    return counted.distinct()


def orphan_listings(campaign_variants: DataFrame, campaigns: DataFrame, variants: DataFrame) -> DataFrame:
    """Listing rows whose campaign or variant does not exist, with which lookup failed.

    Lookups are left joins against the distinct ids, so a listing row is never
    multiplied.
    """
    cids = campaigns.select(F.col("id").alias("campaign_id")).distinct().withColumn("_c", F.lit(True))
    vids = variants.select(F.col("id").alias("variant_id")).distinct().withColumn("_v", F.lit(True))
    cols = campaign_variants.columns
    return (
        campaign_variants.join(cids, "campaign_id", "left")
        .join(vids, "variant_id", "left")
        .select(*cols, F.col("_c").isNull().alias("missing_campaign"), F.col("_v").isNull().alias("missing_variant"))
        .where(F.col("missing_campaign") | F.col("missing_variant"))
    )


def price_anomalies(joined: DataFrame) -> DataFrame:
    """Joined listings with a missing, zero or above-list price; first issue only."""
    issue = (
        F.when(F.col("retail_price").isNull(), "no_retail_price")
        .when(F.col("retail_price") == 0, "zero_retail_price")
        .when(F.col("sale_price").isNull(), "no_sale_price")
        .when(F.col("sale_price") > F.col("retail_price"), "above_retail")
    )
    return (
        joined.select("campaign_id", "variant_id", "sku", "retail_price", "sale_price", issue.alias("issue"))
        .where(F.col("issue").isNotNull())
    )


def stock_anomalies(campaign_variants: DataFrame) -> DataFrame:
    """Listing rows with missing, negative or oversold stock; first issue only."""
    total, out = F.col("stock_total"), F.col("stock_out")
    issue = (
        F.when(total.isNull() | out.isNull(), "no_stock")
        .when((total < 0) | (out < 0), "negative_stock")
        .when(out > total, "oversold")
    )
    return (
        campaign_variants.select(
            "campaign_id", "variant_id", "stock_total", "stock_out",
            C.available_units().alias("available_units"), issue.alias("issue"),
        ).where(F.col("issue").isNotNull())
    )


PERIOD_ISSUES = ("no_regular_period", "no_period", "stop_before_start", "premium_after_start", "premium_after_stop")


def period_anomalies(campaigns: DataFrame) -> DataFrame:
    """Campaigns with untrustworthy dates, with their issues in a fixed order."""
    start, stop = F.col("start"), F.col("stop")
    sp, tp = F.col("start_premium"), F.col("stop_premium")
    checks = [
        start.isNull() | stop.isNull(),
        (start.isNull() & sp.isNull()) | (stop.isNull() & tp.isNull()),
        C.effective_stop() < C.effective_start(),
        sp > start,
        tp > stop,
    ]
    flags = F.array(*[F.when(F.coalesce(chk, F.lit(False)), F.lit(name)) for chk, name in zip(checks, PERIOD_ISSUES)])
    return (
        campaigns.select("id", "name", "type", F.filter(flags, lambda x: x.isNotNull()).alias("issues"))
        .where(F.size("issues") > 0)
    )


def sku_spelling_conflicts(variants: DataFrame) -> DataFrame:
    """SKU normal forms (trimmed, upper-cased) held by two or more variants, with the spellings."""
    normal = F.upper(F.regexp_replace(F.col("sku"), r"^\s+|\s+$", ""))
    return (
        variants.where(F.col("sku").isNotNull())
        .groupBy(normal.alias("sku_normal"))
        .agg(F.count(F.lit(1)).alias("variant_count"), F.array_sort(F.collect_set("sku")).alias("spellings"))
        .where(F.col("variant_count") >= 2)
    )
