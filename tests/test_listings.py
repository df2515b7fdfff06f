"""Campaign cleaning on single hand-built listings: NULLs, boundaries and step order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import frame, money, one_listing, ts
from campaign_analytics.operators import components, features, listings, products
from campaign_analytics.plans import storage


def clean(spark, **changes):
    return listings.campaign_listings(*one_listing(spark, **changes))


def flagship(spark, **changes):
    empty = products.select_feature_columns(frame(spark, "product_snapshots", []))
    return features.listing_features(clean(spark, **changes), empty)


@pytest.mark.parametrize(
    "campaign, listing, kept, year, duration",
    [
        ({}, {}, True, 2020, 10),
        ({"start_premium": ts("2019-12-31 09:00:00")}, {}, True, 2019, 80),
        ({"start": None, "start_premium": ts("2020-03-08 09:00:00")}, {}, True, 2020, 12),
        ({"type": "SHOP", "start": None, "stop": None}, {}, False, None, None),
        ({}, {"is_deleted": 1}, False, None, None),
        ({}, {"is_deleted": 1, "modified_ts": ts("2020-03-10 09:00:00")}, True, 2020, 10),
        ({}, {"is_deleted": 1, "modified_ts": None}, True, 2020, 10),
        ({}, {"is_deleted": None}, True, 2020, 10),
        ({"start_premium": ts("2020-03-08 09:00:00")},
         {"is_deleted": 1, "modified_ts": ts("2020-03-09 00:00:00")}, True, 2020, 12),
        ({"name": "Greatest Hits"}, {}, False, None, None),
        ({"name": None}, {}, False, None, None),
        ({"type": "edit"}, {}, False, None, None),
        ({"start": ts("2020-03-10 23:00:00"), "stop": ts("2020-03-11 01:00:00")}, {}, True, 2020, 1),
        ({"stop": ts("2020-03-09 09:00:00")}, {}, True, 2020, -1),
    ],
)
def test_cleaning_cases(spark, campaign, listing, kept, year, duration):
    rows = flagship(spark, campaign=campaign, listing=listing).collect()
    assert len(rows) == (1 if kept else 0)
    if kept:
        assert (rows[0]["year"], rows[0]["duration"]) == (year, duration)


def test_null_sku_dropped_but_empty_sku_kept(spark):
    assert clean(spark, variant={"sku": None}).count() == 0
    assert clean(spark, variant={"sku": ""}).count() == 1


def test_rejects_and_listings_partition_the_candidates(spark):
    campaigns = frame(spark, "campaigns", [
        dict(id=1, name="Spring", type="EDIT", start=ts("2020-03-10 09:00:00"), stop=ts("2020-03-20 09:00:00")),
        dict(id=2, name="test run", type="EDIT", start=ts("2020-03-10 09:00:00"), stop=ts("2020-03-20 09:00:00")),
        dict(id=3, name="Shop", type="SHOP"),
        dict(id=4, name="New", type="NEW MEMBER", start=ts("2020-03-10 09:00:00"), stop=ts("2020-03-20 09:00:00")),
    ])
    cv = frame(spark, "campaign_variants", [
        dict(campaign_id=c, variant_id=v, is_deleted=d, modified_ts=ts("2020-03-01 00:00:00"))
        for c in (1, 2, 3, 4) for v, d in ((10, 0), (11, 0), (12, 1))
    ])
    variants = frame(spark, "variants", [dict(id=10, sku="A"), dict(id=11, sku=None), dict(id=12, sku="C")])
    kept = listings.campaign_listings(campaigns, cv, variants).count()
    reasons = {r["campaign_id"]: r["reason"] for r in
               listings.listing_rejects(campaigns, cv, variants).where(F.col("sku") == "A").collect()}
    all_reasons = [r["reason"] for r in listings.listing_rejects(campaigns, cv, variants).collect()]
    assert kept == 1
    assert reasons == {2: "test_name", 3: "no_period", 4: "campaign_type"}
    assert all_reasons.count("null_sku") == 4
    assert all_reasons.count("deleted_before_start") == 3
    assert kept + len(all_reasons) == 12


def test_real_campaign_names(spark):
    names = ["OLD stock", "old-style", "Golden days", "Bold", "testimonial", "Spring  ", "Été ☀"]
    campaigns = frame(spark, "campaigns", [
        dict(id=i, name=n, type="BOOST", start=ts("2020-01-01 00:00:00"), stop=ts("2020-01-02 00:00:00"))
        for i, n in enumerate(names)
    ])
    kept = {r["name"] for r in listings.real_campaigns(campaigns).collect()}
    assert kept == {"Golden days", "Bold", "Spring  ", "Été ☀"}


def test_available_before_start_and_timeline(spark):
    campaigns = frame(spark, "campaigns", [
        dict(id=1, name="S", type="EDIT", start=ts("2020-03-31 00:00:00"), stop=ts("2020-04-05 00:00:00"))])
    cv = frame(spark, "campaign_variants", [
        dict(campaign_id=1, variant_id=10, created_ts=ts("2020-03-01 00:00:00"), is_deleted=0),
        dict(campaign_id=1, variant_id=11, created_ts=ts("2020-03-21 00:00:00"), is_deleted=1,
             modified_ts=ts("2020-03-29 12:00:00")),
        dict(campaign_id=1, variant_id=12, created_ts=None, is_deleted=0),
        dict(campaign_id=1, variant_id=13, created_ts=ts("2020-03-30 00:00:00"), is_deleted=None),
    ])
    variants = frame(spark, "variants", [dict(id=10, sku="A"), dict(id=11, sku="B"),
                                         dict(id=12, sku="C"), dict(id=13, sku="A")])
    early = listings.available_before_start(campaigns, cv, variants, days=30).collect()
    assert [r["sku"] for r in early] == ["A"]
    timeline = {r["days_before_start"]: r["available_skus"]
                for r in listings.assortment_timeline(campaigns, cv, variants, days=30).collect()}
    assert len(timeline) == 31
    # B exists from lead day 10 and is deleted 1.5 days before the start, so it counts on days 2..10.
    assert timeline[0] == 1 and timeline[1] == 1 and timeline[2] == 2 and timeline[10] == 2
    assert timeline[11] == 1 and timeline[30] == 1


def test_listing_history_orders_ties_by_campaign(spark):
    start = ts("2020-01-01 00:00:00")
    rows = [dict(campaign_id=c, name="n", type="EDIT", start=s, stop=s, sku="A", product_id=1,
                 retail_price=money(1), sale_price=money(1), available_units=1, is_deleted=0, modified_ts=s)
            for c, s in ((2, start), (1, start), (3, ts("2020-02-01 00:00:00")))]
    df = spark.createDataFrame(rows).select(*listings.LISTING_COLUMNS)
    out = {r["campaign_id"]: (r["previously_sold"], r["lag_start"]) for r in features.listing_history(df).collect()}
    assert out == {1: (0, None), 2: (1, start), 3: (1, start)}


def test_variants_group_through_a_long_chain_of_links(spark):
    """Variant i shares its product with the next one and its SKU with the one before, in other case or with blanks around."""
    chain = [dict(id=500 - i, product_id=i // 2, sku=f" sk{(i + 1) // 2} " if i % 2 else f"SK{(i + 1) // 2}") for i in range(300)]
    alone = [dict(id=i, product_id=None, sku=s) for i, s in enumerate([None, None, "", "  ", "x", "x\t"])]
    found = components.product_groups(frame(spark, "variants", chain + alone), storage.written)
    assert {tuple(r) for r in found.collect()} == {(v["id"], 201) for v in chain} | {(v["id"], v["id"]) for v in alone}
