"""Joins of a skewed fact table to a lookup with one row per key.

Sold lines cluster on a few campaign products: one may hold a large share of
all lines. A shuffle join on that key would send the whole hot group to one
task. ``lookup_join`` avoids it: a lookup that passes the size check is
broadcast; otherwise only the hot keys are salted. Hot keys are found from a
per-key count that aggregates map-side, and there can be at most
``1 / hot_share`` of them, so their list is small enough to broadcast by
construction. Facts of a hot key spread over ``buckets`` salts; the lookup
row of a hot key is copied once per salt; all other keys join unsalted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_analytics.operators.broadcast import DEFAULT_BROADCAST_BYTES, broadcast_if_small

SALT = "_salt"
HOT = "_hot"


def hot_keys(facts: DataFrame, key: str, hot_share: float = 0.01) -> DataFrame:
    """Keys carrying more than ``hot_share`` of the facts' rows (at most ``1 / hot_share`` keys)."""
    counts = facts.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    return counts.where(F.col("_n") > total * F.lit(hot_share)).select(key, F.lit(True).alias(HOT))


def salted_join(facts: DataFrame, lookup: DataFrame, key: str, spread: str, how: str = "left",
                hot_share: float = 0.01, buckets: int = 64, hot_from: DataFrame | None = None) -> DataFrame:
    """Shuffle join of ``facts`` to ``lookup`` on ``key`` with the hot keys salted by ``spread``.

    Hot keys are counted on ``hot_from`` when given: the raw table the facts
    derive from, whose per-key count needs no shuffle beyond map-side partials.
    """
    hot = F.broadcast(hot_keys(facts if hot_from is None else hot_from, key, hot_share))
    salt = F.when(F.col(HOT), F.pmod(F.xxhash64(spread), F.lit(buckets))).otherwise(F.lit(0)).cast("int")
    salted_facts = facts.join(hot, key, "left").withColumn(SALT, salt).drop(HOT)
    copies = F.when(F.col(HOT), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_lookup = lookup.join(hot, key, "left").withColumn(SALT, F.explode(copies)).drop(HOT)
    return salted_facts.join(salted_lookup, [key, SALT], how).drop(SALT)


def lookup_join(facts: DataFrame, lookup: DataFrame, key: str, spread: str, how: str = "left",
                max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES, hot_share: float = 0.01,
                buckets: int = 64, hot_from: DataFrame | None = None) -> DataFrame:
    """Join ``facts`` to ``lookup`` (at most one row per ``key``) without a hot task.

    ``spread`` is a column of ``facts`` with many values per key, such as a line
    id, used to spread a hot key's rows. ``how`` is ``left`` or ``inner``.
    """
    small, fits = broadcast_if_small(lookup, max_broadcast_bytes)
    if fits:
        return facts.join(small, key, how)
    return salted_join(facts, lookup, key, spread, how, hot_share, buckets, hot_from)
