"""Revenue of later campaigns, predicted from what is known before they sell anything.

A ridge regression of the logarithm of revenue on campaign features. Features that
count or price something enter as logarithms too, so effects are proportional.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaign_analytics.operators import preparation as prep

#: Features that do not depend on sales. Available units are left out: they are what sales left over.
COUNTS = ("product_count", "duration", "median_msrp", "avg_msrp")
SHARES = ("product_variance", "share_seen_before", "avg_discount", "median_discount")

#: A forecast is at most this many times the largest revenue learned from.
HIGHEST = 10.0


def known(value: Column) -> Column:
    """NULL for NaN and infinite values."""
    return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)


def inputs(features: DataFrame) -> DataFrame:
    """``campaign_id`` and the model's inputs, NULL where a feature is unknown."""
    value = {c: known(F.col(c).cast("double")) for c in COUNTS + SHARES}
    return features.select("campaign_id", *[F.log1p(F.greatest(value[c], F.lit(0.0))).alias(c) for c in COUNTS], *[value[c].alias(c) for c in SHARES])


def assembled(rows: DataFrame, fills: dict) -> DataFrame:
    """``rows`` with their inputs as one vector; unknown ones take the mean of the training campaigns."""
    filled = prep.apply_fill(rows, {c: v or 0.0 for c, v in fills.items()})
    return VectorAssembler(inputCols=[*COUNTS, *SHARES], outputCol="inputs").transform(filled)


def fit(earlier: DataFrame) -> tuple[LinearRegressionModel, dict]:
    """The model and the fill values, from campaigns with their ``inputs`` and ``revenue``.

    Raises ``ValueError`` if no campaign has a revenue of 0 or more to learn from.
    """
    rows = earlier.where(F.col("revenue") >= 0).withColumn("target", F.log1p(F.col("revenue").cast("double")))
    if rows.isEmpty():
        raise ValueError("no earlier campaign with revenue to learn from")
    fills = prep.fill_values(rows, [*COUNTS, *SHARES])
    return LinearRegression(featuresCol="inputs", labelCol="target", regParam=0.1).fit(assembled(rows, fills)), fills


def predicted(model: LinearRegressionModel, rows: DataFrame, fills: dict, largest: float) -> DataFrame:
    """``rows`` with ``predicted_revenue``, from 0 to ``HIGHEST`` times the ``largest`` revenue learned from."""
    bounded = F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.log1p(F.lit(HIGHEST * largest)))
    return model.transform(assembled(rows, fills)).withColumn("predicted_revenue", F.expm1(bounded))


def log_errors(forecast: DataFrame, median: float) -> dict:
    """Mean absolute error of ln(1 + revenue), of the forecast and of always predicting ``median``."""
    actual = F.log1p(F.col("revenue").cast("double"))
    error = lambda guess: F.avg(F.abs(F.log1p(guess) - actual))
    row = forecast.where(F.col("revenue") >= 0).agg(
        F.count(F.lit(1)).alias("campaigns"), error(F.col("predicted_revenue")).alias("model"), error(F.lit(median)).alias("median")).first()
    return row.asDict()
