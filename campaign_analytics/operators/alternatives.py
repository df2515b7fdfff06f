"""What to recommend in place of a SKU that sold out while its campaign went on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaign_analytics.operators.similarity import mean_vectors
from campaign_analytics.operators.skew import lookup_join
from campaign_analytics.operators.stock import listing_stock, sold_out, units_over_time
from campaign_analytics.plans.storage import written

ALTERNATIVES = "campaign_id long, sku string, alternative_sku string, similarity double"


def stocked_skus(facts: DataFrame, dim: DataFrame, invoices: DataFrame, features: DataFrame) -> DataFrame:
    """Every SKU that a campaign had in stock and that has a vector: ``campaign_id``, ``sku``, ``sold_out_at`` and ``vector``."""
    ended = sold_out(units_over_time(facts, dim, invoices), dim).select("listing_id", "sold_out_at")
    stocked = listing_stock(dim).where((F.col("campaign_product_id") == F.col("listing_id")) & (F.col("stock") > 0) & F.col("sku").isNotNull())
    # The lookup reads its rows several times to find SKUs that many campaigns offer.
    offers = written(stocked.select("listing_id", "campaign_id", "sku").join(ended, "listing_id", "left"), "stocked_listings")
    return lookup_join(offers, mean_vectors(features, "sku"), "sku", "listing_id", "inner") \
        .select("campaign_id", "sku", "sold_out_at", "vector")


def sold_out_alternatives(offers: DataFrame, k: int = 5, block: int = 1000) -> DataFrame:
    """For each SKU that sold out, the ``k`` SKUs most like it that its campaign still had at that time.

    ``offers`` are the rows of ``stocked_skus``. A SKU that sold out at the same time or
    earlier is no alternative. The SKUs of a campaign that sold out, and all that it
    offered, are dealt into blocks of about ``block``; each pair of blocks is one group,
    compared by a matrix product that keeps ``k`` for each row. So a campaign with very
    many SKUs spreads over many tasks, and no pairs become rows before the best are
    chosen. Returns fewer than ``k`` where there are fewer, and of equally similar ones any.

    ``offers`` is read twice and should be a written table.
    """
    blocks = lambda n: F.ceil(n / block).cast("int")
    sizes = offers.groupBy("campaign_id").agg(blocks(F.count("sold_out_at")).alias("asking"), blocks(F.count(F.lit(1))).alias("offering")) \
        .where(F.col("asking") > 0)
    sized = offers.join(sizes, "campaign_id").select(
        "*", F.pmod(F.xxhash64("sku"), "asking").alias("ask"), F.pmod(F.xxhash64("sku", F.lit(1)), "offering").alias("offer"))
    row = ["campaign_id", "sku", F.unix_micros("sold_out_at").alias("ended"), "vector"]
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n).cast("long") - 1))
    asking = sized.where(F.col("sold_out_at").isNotNull()).select(*row, F.lit(True).alias("asks"), "ask", every("offering").alias("offer"))
    offering = sized.select(*row, F.lit(False).alias("asks"), every("asking").alias("ask"), "offer")

    def most_alike(group: pa.Table) -> pa.Table:
        asks, names = group["asks"].to_numpy(), group["sku"].to_numpy()
        ended = group["ended"].fill_null(np.iinfo(np.int64).max).to_numpy()
        held = group["vector"].combine_chunks().flatten().to_numpy().reshape(len(asks), -1)
        held = held / np.abs(held).max(axis=1, keepdims=True)
        held /= np.linalg.norm(held, axis=1, keepdims=True)
        cosine = np.clip(held[asks] @ held[~asks].T, -1, 1)
        cosine[ended[~asks] <= ended[asks][:, None]] = -np.inf
        n = min(k, cosine.shape[1])
        best = np.argpartition(-cosine, n - 1, axis=1)[:, :n] if n else np.zeros((len(cosine), 0), np.int64)
        alike = np.take_along_axis(cosine, best, axis=1)
        real = np.isfinite(alike)
        asked = np.broadcast_to(names[asks][:, None], best.shape)
        campaign = pa.array(np.full(real.sum(), group["campaign_id"][0].as_py()), pa.int64())
        return pa.table([campaign, pa.array(asked[real], pa.string()), pa.array(names[~asks][best][real], pa.string()), pa.array(alike[real])],
                        names=["campaign_id", "sku", "alternative_sku", "similarity"])

    found = asking.unionByName(offering).groupBy("campaign_id", "ask", "offer").applyInArrow(most_alike, ALTERNATIVES)
    place = F.row_number().over(Window.partitionBy("campaign_id", "sku").orderBy(F.desc("similarity"), "alternative_sku"))
    return found.withColumn("place", place).where(F.col("place") <= k).drop("place")
