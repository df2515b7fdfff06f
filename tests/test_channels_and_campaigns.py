"""Channels, campaign features and revenue on small tables made for the tests, with results worked out by hand."""

from __future__ import annotations

import pytest
from builders import BASE_CAMPAIGN, frame, money, ts

from campaign_analytics.operators import channels, sales
from campaign_analytics.operators.campaigns import campaign_features


@pytest.fixture()
def sold(spark):
    """SKU A sold through two channels under two product records, SKU B through one."""
    record = dict(campaign_id=1, campaign_type="edit", product_id=100)
    dim = [{**record, "campaign_product_id": i, "sku": sku, "total_stock": stock} for i, sku, stock in ((11, "A", 5), (12, "A", 9), (13, "B", 3))]
    lines = [(1, 11, 1), (1, 11, 1), (2, 12, 2), (3, 13, 2), (4, 13, 99), (5, 77, 1), (6, 13, None)]
    return (
        frame(spark, "campaigns", [BASE_CAMPAIGN]), frame(spark, "campaign_product_dim", dim),
        frame(spark, "line_item_facts", [dict(line_item_id=i, campaign_product_id=p, sales_channel_id=c) for i, p, c in lines]),
        frame(spark, "sales_channels", [dict(sales_channel_id=1, subchannel="EDIT"), dict(sales_channel_id=2, subchannel="Season")]),
    )


def test_channel_that_differs_from_the_type_is_dropped_only_among_several(sold):
    kept = {(r.sku, r.subchannel, r.total_stock) for r in channels.channel_listings(*sold).collect()}
    dropped = {(r.sku, r.subchannel, r.total_stock) for r in channels.subchannel_conflicts(*sold).collect()}
    assert kept == {("A", "edit", 9), ("B", "season", 3)}
    assert dropped == {("A", "season", 9)}


def test_revenue_pairs_by_outcome(spark):
    listings = spark.createDataFrame([(1, "A", "EDIT")], "campaign_id long, sku string, type string")
    rows = [(1, "A", "edit"), (1, "A", "edit"), (1, "B", "edit"), (2, "A", "edit"), (1, "A", "shop"), (1, "A", None)]
    revenue = frame(spark, "member_revenue", [dict(campaign_id=c, sku=s, subchannel=x) for c, s, x in rows])
    found = {(r.subchannel, r.outcome): r.pairs for r in channels.reconcile_channels(revenue, listings).collect()}
    assert found == {("edit", "match"): 1, ("edit", "unlisted_sku"): 1, ("edit", "unknown_campaign"): 1,
                     ("shop", "type_mismatch"): 1, (None, "type_mismatch"): 1}


def test_campaign_features(spark):
    january, february = ts("2020-01-01 00:00:00"), ts("2020-02-01 00:00:00")
    rows = [
        (1, 100, 2, money(40), money(30), january, 1.0), (1, 100, 3, money(40), money(20), january, 3.0),
        (1, 200, 5, money(100), money(50), january, 4.0), (1, None, 7, money(10), money(10), january, 99.0),
        (2, 100, 1, money(40), money(40), february, 5.0), (2, 300, 3, money(20), money(20), february, None),
    ]
    listed = spark.createDataFrame(
        [(*r, 2020, 4) for r in rows], "campaign_id long, product_id long, available_units long, retail_price decimal(12,2), "
        "sale_price decimal(12,2), start timestamp, product_doc2vec_index_0_value double, year int, duration int")
    found = {r.campaign_id: tuple(r)[1:] for r in campaign_features(listed).collect()}
    assert found == {1: (2020, 4, 2, 17, 5.0, 70.0, 70.0, 1.0, 0.0, 0.4375, 0.4375), 2: (2020, 4, 2, 4, 2.0, 30.0, 30.0, 0.0, 0.5, 0.0, 0.0)}


def test_campaign_revenue(spark, sold):
    """Line 1 is loaded twice, line 2 is a return, line 3 has no price, line 4 no invoice row."""
    invoices = spark.createDataFrame(
        [(1, 2, money("10.50")), (1, 2, money("10.50")), (2, -1, money(4)), (3, 1, None), (6, 1, money(0)), (9, 5, money(5))],
        "line_item_id long, units long, unit_price decimal(12,2)")
    _, dim, facts, _ = sold
    assert [tuple(r) for r in sales.campaign_revenue(facts, dim, invoices).collect()] == [(1, 5, 2, 2, money("17.00"))]
