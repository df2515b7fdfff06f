"""Listing columns, repeated keys, counts per type, feature versions, subchannels and category
codes, each on a few rows made up for the test with the result worked out by hand."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from builders import frame, money, one_listing, ts

from campaign_analytics.operators import channels, listings, preparation, products, quality, reports


def tuples(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_columns_of_a_cleaned_listing(spark):
    """The premium period widens the regular one and is then left out, as are the raw stock and the variant's id."""
    offer = one_listing(spark, campaign=dict(start_premium=ts("2020-03-08 09:00:00"), stop_premium=ts("2020-03-21 09:00:00")))
    found = listings.campaign_listings(*offer)
    assert found.columns == ["campaign_id", "name", "type", "start", "stop", "sku", "product_id", "retail_price",
                             "sale_price", "available_units", "is_deleted", "modified_ts"]
    assert tuples(found) == [(1, "Spring", "EDIT", ts("2020-03-08 09:00:00"), ts("2020-03-21 09:00:00"), "SKU-1", 100,
                              money("40.00"), money("30.00"), 4, 0, ts("2020-03-01 00:00:00"))]


@pytest.mark.parametrize("total, out, units", [(5, 1, 4), (5, 5, 0), (2, 3, -1), (None, 1, None), (5, None, None)])
def test_available_units(spark, total, out, units):
    stock = spark.createDataFrame([(total, out)], "stock_total long, stock_out long")
    assert listings.with_available_units(stock).first().available_units == units


def test_repeated_listings_are_one_row_unless_a_returned_column_differs(spark):
    """NULLs equal each other; 5 - 1 and 6 - 2 units are the same stock; another price is another listing."""
    campaigns, offers, variants = one_listing(spark, listing=dict(modified_ts=None))
    for change in (dict(), dict(stock_total=6, stock_out=2), dict(created_ts=None), dict(sale_price=money(29))):
        offers = offers.union(one_listing(spark, listing=dict(modified_ts=None) | change)[1])
    found = listings.listing_extract(campaigns, offers, variants)
    assert sorted(r.sale_price for r in found.collect()) == [money(29), money(30)]


REPEATS = [(1, "A", 10), (1, "A", 10), (1, "A", 11), (1, "a", 12), (2, "A", 13), (2, None, 14), (2, None, 15)]


def test_keys_in_several_rows(spark):
    """A key is compared as written, and a NULL in it equals another."""
    rows = spark.createDataFrame(REPEATS, "campaign_id long, sku string, price int")
    assert tuples(quality.duplicate_keys(rows)) == [(1, "A", 3), (2, None, 2)]
    assert tuples(quality.with_duplicate_count(rows)) == sorted(
        ((*r, {(1, "A"): 3, (2, None): 2}.get(r[:2], 1)) for r in REPEATS), key=repr)
    repeated = quality.duplicate_rows(rows.select("price", "campaign_id", "sku"))
    assert repeated.columns == ["campaign_id", "sku", "count", "price"]
    assert tuples(repeated) == [(1, "A", 3, 10), (1, "A", 3, 10), (1, "A", 3, 11), (2, None, 2, 14), (2, None, 2, 15)]


def test_campaigns_and_listings_per_type(spark):
    """A campaign counts once however many listings it has; listings count with their repeats."""
    rows = spark.createDataFrame([("EDIT", 1), ("EDIT", 1), ("EDIT", 2), ("BOOST", 3), (None, 4)], "type string, campaign_id long")
    assert tuples(reports.campaigns_by_type(rows)) == [("BOOST", 1), ("EDIT", 2), (None, 1)]
    assert tuples(reports.listings_by_type(rows)) == [("BOOST", 1), ("EDIT", 3), (None, 1)]


def test_features_of_one_time_zone_and_version(spark):
    """Copies are one row, even with a NaN or NULL in them; the label column is no embedding."""
    nan = float("nan")
    rows = [("A", "utc", "20200801", nan), ("A", "utc", "20200801", nan), ("A", "UTC", "20200801", 1.0), ("B", "pst", "20200801", 2.0),
            ("C", "utc", "20200101", 3.0), ("D", None, "20200801", 4.0), ("E", "utc", "20200801", None), ("E", "utc", "20200801", None)]
    snapshot = frame(spark, "product_snapshots", [
        dict(sku=s, timezone=z, version=v, product_category_value="shoes", product_brand_value=str(i), product_doc2vec_index_0_value=x)
        for i, (s, z, v, x) in enumerate(rows)])
    found = products.product_features(snapshot)
    assert found.columns == ["sku", "product_category_value", "product_subcategory1_value", *[f"product_doc2vec_index_{i}_value" for i in range(8)]]
    assert [(r[0], r[1], r[2], str(r[3])) for r in found.orderBy("sku").collect()] == [("A", "shoes", None, "nan"), ("E", "shoes", None, "None")]
    assert [r.sku for r in products.product_features(snapshot, "pst").collect()] == ["B"]
    assert [r.sku for r in products.product_features(snapshot, version="20200101").collect()] == ["C"]


def test_subchannels_are_those_of_the_whole_campaign(spark):
    """Campaign 1 sold its other SKU through two subchannels and an unknown one; nothing was sold in campaign 2."""
    offers = spark.createDataFrame([(1, "A"), (1, "A"), (2, "A")], "campaign_id long, sku string")
    revenue = frame(spark, "member_revenue", [
        dict(campaign_id=c, sku="B", subchannel=s) for c, s in ((1, "EDIT"), (1, "EDIT"), (1, "edit"), (1, None), (3, "SHOP"), (None, "SHOP"))])
    assert tuples(channels.attach_subchannel(offers, revenue)) == [(1, "A", "EDIT"), (1, "A", "edit"), (1, "A", None), (2, "A", None)]


def test_category_codes_follow_frequency_then_name(spark):
    """Many values share a frequency and lie in several parts; NULL has no code."""
    rng = random.Random(5)
    values = [f"c{min(rng.randrange(300), rng.randrange(300))}" for _ in range(900)] + [None, "", "Z", "é"]
    df = spark.createDataFrame([(v,) for v in values], "product_category_value string").repartition(6)
    order = sorted(Counter(v for v in values if v is not None).items(), key=lambda x: (-x[1], x[0].encode()))
    # Otherwise so few values would be merged into one part.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        codes = preparation.encode_categories(df)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [(r.value, r.frequency, r["index"]) for r in codes.orderBy("index").collect()] == [(v, n, i) for i, (v, n) in enumerate(order)]
