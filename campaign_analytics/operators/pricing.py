"""How units sold respond to price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_analytics.operators.distinct import one_per_key, tasks_for


def prices_paid(facts: DataFrame, dim: DataFrame, invoices: DataFrame) -> DataFrame:
    """Units sold and the mean price paid, in cents, per campaign and SKU; only where both are above 0.

    Copies of a line or of its invoice row count once, and lines without a known amount not at all.
    """
    tasks = tasks_for(facts, invoices)
    lines = one_per_key(facts, "line_item_id", tasks=tasks).select("line_item_id", "campaign_product_id")
    amounts = one_per_key(invoices.where(F.col("units").isNotNull() & F.col("unit_price").isNotNull()), "line_item_id", tasks=tasks) \
        .select("line_item_id", "units", (F.col("units") * F.col("unit_price")).alias("amount"))
    per_product = lines.join(amounts, "line_item_id").groupBy("campaign_product_id").agg(F.sum("units").alias("units"), F.sum("amount").alias("amount"))
    # Whole cents over whole units: equal prices give equal quotients.
    cents = (F.sum("amount") * 100).cast("double")
    return (
        per_product.join(dim.where(F.col("sku").isNotNull()).select("campaign_product_id", "campaign_id", "sku"), "campaign_product_id")
        .groupBy("campaign_id", "sku").agg(F.sum("units").alias("units"), (cents / F.sum("units")).alias("price"))
        .where((F.col("units") > 0) & (F.col("price") > 0))
    )


def price_response(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Price elasticity of the units sold per product category.

    ``sales`` are the rows of ``prices_paid``. It is the slope of log units over log
    price, where each SKU is compared only with itself in other campaigns: a SKU's
    deviations from its own means are added up per SKU first, then per category. A SKU
    with several categories counts in each, one without features in NULL. The
    elasticity is NULL where no SKU had two different prices.
    """
    x, y, n = F.ln("price"), F.ln("units"), F.count(F.lit(1))
    changed = F.min("price") < F.max("price")
    per_sku = sales.groupBy("sku").agg(
        n.alias("observations"), F.when(changed, F.covar_pop(x, y) * n).alias("together"), F.when(changed, F.var_pop(x) * n).alias("spread"))
    categories = features.select("sku", "product_category_value").distinct()
    return per_sku.join(categories, "sku", "left").groupBy("product_category_value").agg(
        F.count(F.lit(1)).alias("skus"), F.sum("observations").alias("observations"),
        (F.sum("together") / F.sum("spread")).alias("elasticity"))
