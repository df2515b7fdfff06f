"""Model preparation: imputation, category encoding and scaling.

Statistics are computed in one aggregation pass and returned as a plain dict,
so a job can save exactly the fill values and scaling statistics it applied and
reapply them to new data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaign_analytics.operators.products import quoted
from campaign_analytics.operators.reports import exact_quantiles
from campaign_analytics.plans.storage import new_run_dir, write_table

#: The ranks of these two quantiles are the two middle ones, or twice the middle one, of up to 10**12 values.
MIDDLE = (0.5, 0.5 + 1e-12)


def numeric_columns(df: DataFrame, exclude=("campaign_id",)) -> list[str]:
    numeric = ("int", "bigint", "smallint", "tinyint", "double", "float")
    return [n for n, t in df.dtypes if n not in exclude and (t in numeric or t.startswith("decimal"))]


def fill_values(df: DataFrame, cols, strategy: str = "mean") -> dict:
    """Mean or exact interpolated median of the non-NULL values of each column.

    The median is found by ranks, so no task holds a column. A column with one value
    is filled with just that value, which a computed mean can miss in its last digit.
    """
    if strategy not in ("mean", "median"):
        raise ValueError(f"unknown strategy {strategy!r}")
    cols = list(cols)
    if strategy == "median":
        numbered = df.select(*[quoted(c).alias(f"c{i}") for i, c in enumerate(cols)])
        middle = exact_quantiles(numbered, numbered.columns, MIDDLE).groupBy("column_index").agg(F.avg("value"))
        found = dict(middle.collect()) if cols else {}
        return {c: found.get(i) for i, c in enumerate(cols)}
    values = {c: quoted(c).cast("double") for c in cols}
    row = df.agg(*[F.when(F.min(x) == F.max(x), F.min(x)).otherwise(F.avg(x)).alias(c) for c, x in values.items()]).first()
    return {c: row[c] for c in cols}


def apply_fill(df: DataFrame, values: dict) -> DataFrame:
    """NULLs replaced by the given values; filled columns become doubles. NaN is a value."""
    return df.withColumns({
        c: F.coalesce(quoted(c).cast("double"), F.lit(v).cast("double")) for c, v in values.items()
    })


def impute(df: DataFrame, cols=None, strategy: str = "mean") -> DataFrame:
    cols = numeric_columns(df) if cols is None else list(cols)
    return apply_fill(df, fill_values(df, cols, strategy))


def scaling_stats(df: DataFrame, cols) -> dict:
    """Count, mean, sample deviation, min and max of each column, in one pass."""
    aggs = []
    for i, c in enumerate(cols):
        x = quoted(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    return {
        c: {"count": row[f"n{i}"], "mean": row[f"m{i}"], "stddev": row[f"s{i}"],
            "min": row[f"lo{i}"], "max": row[f"hi{i}"]}
        for i, c in enumerate(cols)
    }


def apply_scaling(df: DataFrame, stats: dict, method: str = "zscore") -> DataFrame:
    """Z-score (sample deviation) or min-max; a constant column, or a z-score over fewer
    than two values, gives 0 for every non-NULL value. NULL stays NULL."""
    if method not in ("zscore", "minmax"):
        raise ValueError(f"unknown method {method!r}")
    out = {}
    for c, s in stats.items():
        x = quoted(c).cast("double")
        if method == "zscore":
            degenerate = s["count"] < 2 or s["stddev"] is None or s["stddev"] == 0
            scaled = F.lit(0.0) if degenerate else (x - F.lit(s["mean"])) / F.lit(s["stddev"])
        else:
            degenerate = s["count"] == 0 or s["max"] == s["min"]
            scaled = F.lit(0.0) if degenerate else (x - F.lit(s["min"])) / F.lit(s["max"] - s["min"])
        out[c] = F.when(x.isNotNull(), scaled)
    return df.withColumns(out)


def normalize(df: DataFrame, cols=None, method: str = "zscore") -> DataFrame:
    cols = numeric_columns(df) if cols is None else list(cols)
    return apply_scaling(df, scaling_stats(df, cols), method)


def encode_categories(df: DataFrame, column: str = "product_category_value") -> DataFrame:
    """Zero-based index per distinct non-NULL value: frequency descending, then value ascending.

    The distinct values are written in order, dealt into parts. A value's index is its
    place in its part and the number of values in the parts before it, so no task holds
    them all.
    """
    counts = (
        df.where(quoted(column).isNotNull())
        .groupBy(quoted(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    order = [F.desc("frequency"), F.asc("value")]
    path = new_run_dir(df.sparkSession, "ordered_categories")
    write_table(counts.repartitionByRange(*order).sortWithinPartitions(*order)
                .withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}), path)
    placed = df.sparkSession.read.parquet(path)
    parts = placed.groupBy("part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per part, however many values there are.
    offsets = F.broadcast(parts.select("part", (before - F.col("first")).alias("offset")))
    return placed.join(offsets, "part").select("value", "frequency", (F.col("place") + F.col("offset")).cast("int").alias("index"))


def apply_encoding(df: DataFrame, codes: DataFrame, column: str, out: str) -> DataFrame:
    """Adds ``out``, the index of ``column``'s value; NULL and unseen values get NULL."""
    lookup = codes.select(F.col("value").alias(column), F.col("index").alias(out))
    return df.join(lookup, column, "left")
