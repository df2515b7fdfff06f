"""Product features: one snapshot date, time zone and feature version per run."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Feature columns always kept, ahead of the embedding columns.
FIXED_FEATURE_COLUMNS = ("sku", "product_category_value", "product_subcategory1_value")

# Embedding dimensions are stored one column each; their names match this exactly.
EMBEDDING_PATTERN = r"^product_doc2vec_index_.*_value$"

DEFAULT_TIMEZONE = "utc"
DEFAULT_VERSION = "20200801"


def embedding_columns(df: DataFrame, pattern: str = EMBEDDING_PATTERN) -> list[str]:
    """Embedding columns of ``df`` in source order, matched case-sensitively."""
    rx = re.compile(pattern)
    return [c for c in df.columns if rx.match(c)]


def quoted(name: str) -> Column:
    return F.col(f"`{name}`")


def select_feature_version(df: DataFrame, timezone: str = DEFAULT_TIMEZONE, version: str = DEFAULT_VERSION) -> DataFrame:
    """Rows of one time zone and one feature version, compared exactly."""
    return df.where((F.col("timezone") == F.lit(timezone)) & (F.col("version") == F.lit(version)))


def select_feature_columns(df: DataFrame, fixed=FIXED_FEATURE_COLUMNS, pattern: str = EMBEDDING_PATTERN) -> DataFrame:
    """SKU, category and subcategory, then every embedding column; zero matches is valid."""
    return df.select(*[quoted(c) for c in list(fixed) + embedding_columns(df, pattern)])


def product_features(snapshot: DataFrame, timezone: str = DEFAULT_TIMEZONE, version: str = DEFAULT_VERSION) -> DataFrame:
    """Deduplicated features of a one-date snapshot.

    Projecting before ``distinct`` lets the Parquet scan read only the feature
    columns and makes the repeat removal one shuffle. NULLs and NaNs compare
    equal. A SKU with differing rows keeps all of them.
    """
    return select_feature_columns(select_feature_version(snapshot, timezone, version)).distinct()


def feature_key_conflicts(features: DataFrame) -> DataFrame:
    """SKUs holding more than one distinct feature row, with their row count."""
    return (
        features.groupBy("sku").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    )


def snapshot_drift(snapshots: DataFrame, old_date, new_date, timezone: str = DEFAULT_TIMEZONE,
                   version: str = DEFAULT_VERSION) -> DataFrame:
    """Per SKU with exactly one feature row on both dates: category change and embedding distance.

    Both dates are read in one filtered scan. The distance uses the embedding
    columns of the table (present on both dates by construction) and is NULL when
    any component is NULL or NaN on either side.
    """
    both = select_feature_version(snapshots, timezone, version).where(
        F.col("snapshot_date").isin(F.lit(old_date), F.lit(new_date))
    )
    emb = embedding_columns(both)
    feats = both.select("snapshot_date", *[quoted(c) for c in FIXED_FEATURE_COLUMNS + tuple(emb)]).distinct()
    single = (
        feats.groupBy("snapshot_date", "sku")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.first(F.struct(*[quoted(c) for c in ["product_category_value"] + emb])).alias("f"),
        )
        .where(F.col("n") == 1)
    )
    old = single.where(F.col("snapshot_date") == F.lit(old_date)).select("sku", F.col("f").alias("o"))
    new = single.where(F.col("snapshot_date") == F.lit(new_date)).select("sku", F.col("f").alias("n"))
    pairs = old.join(new, "sku", "inner")
    bad = F.lit(False)
    squares = F.lit(0.0)
    for c in emb:
        a, b = F.col("o").getField(c), F.col("n").getField(c)
        bad = bad | a.isNull() | b.isNull() | F.isnan(a) | F.isnan(b)
        squares = squares + (a - b) * (a - b)
    return pairs.select(
        "sku",
        (~F.col("o.product_category_value").eqNullSafe(F.col("n.product_category_value"))).alias("category_changed"),
        F.when(~bad, F.sqrt(squares)).alias("distance"),
    )
