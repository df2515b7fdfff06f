"""Small hand-built source tables with the library's declared schemas.

Campaigns, listings and variants built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from campaign_analytics.sources.schemas import SCHEMAS


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


def money(x):
    return None if x is None else Decimal(str(x))


def frame(spark, table: str, rows):
    """A DataFrame of ``table``'s declared schema from dicts; missing keys are NULL."""
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


BASE_CAMPAIGN = dict(id=1, name="Spring", type="EDIT", start=ts("2020-03-10 09:00:00"),
                     stop=ts("2020-03-20 09:00:00"), start_premium=None, stop_premium=None)
BASE_LISTING = dict(campaign_id=1, variant_id=10, sale_price=money(30), stock_total=5, stock_out=1,
                    is_deleted=0, created_ts=ts("2020-02-01 00:00:00"), modified_ts=ts("2020-03-01 00:00:00"))
BASE_VARIANT = dict(id=10, sku="SKU-1", product_id=100, retail_price=money(40))


def one_listing(spark, campaign=None, listing=None, variant=None):
    """campaigns, campaign_variants and variants for a single listing built from the base rows."""
    return (
        frame(spark, "campaigns", [{**BASE_CAMPAIGN, **(campaign or {})}]),
        frame(spark, "campaign_variants", [{**BASE_LISTING, **(listing or {})}]),
        frame(spark, "variants", [{**BASE_VARIANT, **(variant or {})}]),
    )
