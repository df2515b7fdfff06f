"""Listings with their product features, worked out by hand."""

from __future__ import annotations

import pytest
from builders import frame, one_listing, ts
from pyspark.sql import functions as F
from campaign_analytics.operators import features, listings, products


def test_every_feature_row_of_a_sku_repeats_its_listing(spark):
    """Only the asked version counts, its copies are one row, and SKUs are compared exactly."""
    rows = [("A", "utc", "20200801", "shoes"), ("A", "utc", "20200801", "shoes"), ("A", "utc", "20200801", "hats"),
            ("A", "pst", "20200801", "bags"), ("A", "utc", "20200101", "belts"), ("b", "utc", "20200801", "coats")]
    snapshot = frame(spark, "product_snapshots", [
        dict(sku=s, timezone=z, version=v, product_category_value=c, product_doc2vec_index_0_value=0.5) for s, z, v, c in rows])
    offers = [listings.campaign_listings(*one_listing(spark, variant=dict(sku=s))) for s in ("A", "B")]
    found = features.listing_features(offers[0].union(offers[1]), products.product_features(snapshot))
    assert found.columns[0] == "sku"
    assert sorted((r.sku, r.product_category_value or "", r.product_doc2vec_index_0_value, r.available_units, r.year, r.duration) for r in found.collect()) \
        == [("A", "hats", 0.5, 4, 2020, 10), ("A", "shoes", 0.5, 4, 2020, 10), ("B", "", None, 4, 2020, 10)]


def test_listings_get_the_newest_features_from_before_their_start(spark):
    """One snapshot is taken on a start day itself, and one holds only another version; SKU B is missing from the second."""
    taken = [("2020-01-01", "A", "old"), ("2020-01-01", "B", "old"), ("2020-02-01", "A", "new"), ("2020-02-01", "A", "new"), ("2020-03-10", "A", "late")]
    rows = [dict(snapshot_date=ts(d).date(), sku=s, timezone="utc", version="20200801", product_category_value=c) for d, s, c in taken]
    rows.append(dict(snapshot_date=ts("2020-03-05").date(), sku="A", timezone="utc", version="20200101", product_category_value="other"))
    starts = [("2020-01-01 23:00:00", None, None, None), ("2020-02-01 00:00:00", "2020-01-01", "old", "old"),
              ("2020-02-02 00:00:00", "2020-02-01", "new", None), ("2020-03-10 12:00:00", "2020-03-05", None, None), ("2020-03-11 00:00:00", "2020-03-10", "late", None)]
    offers = [listings.campaign_listings(*one_listing(spark, campaign=dict(id=i, start=ts(start)), listing=dict(campaign_id=i), variant=dict(sku=sku)))
              for i, (start, *_) in enumerate(starts) for sku in "AB"]
    for of_campaign in offers[1:]:
        offers[0] = offers[0].union(of_campaign)
    found = features.listing_features_at_start(offers[0], frame(spark, "product_snapshots", rows))
    assert found.columns[-3:] == ["year", "duration", "feature_date"]
    seen = {(r.campaign_id, r.sku): (r.feature_date and str(r.feature_date), r.product_category_value) for r in found.collect()}
    assert seen == {(i, sku): (date, c) for i, (_, date, a, b) in enumerate(starts) for sku, c in (("A", a), ("B", b))}


def test_features_of_many_dates_equal_those_of_each(spark):
    """A has differing rows on one date, B misses a date, C is in no snapshot, and the last date holds another version only."""
    taken = [("2020-01-01", "A", "shoes"), ("2020-01-01", "A", "hats"), ("2020-01-02", "A", None), ("2020-01-02", "B", "bags"), ("2020-01-03", "A", "late")]
    snapshots = frame(spark, "product_snapshots", [
        dict(snapshot_date=ts(d).date(), sku=s, timezone="utc", version="20200101" if c == "late" else "20200801", product_category_value=c) for d, s, c in taken])
    a, b, c = (listings.campaign_listings(*one_listing(spark, variant=dict(sku=s))) for s in "ABC")
    offers, days = a.union(b).union(c), sorted({ts(d).date() for d, _, _ in taken})
    found = features.listing_features_by_date(offers, snapshots, days)
    seen = sorted((r.as_of, r.sku, r.product_category_value or "", r.duration) for r in found.collect())
    each = {d: features.listing_features(offers, products.product_features(snapshots.where(F.col("snapshot_date") == d))) for d in days}
    assert seen == sorted((d, r.sku, r.product_category_value or "", r.duration) for d, df in each.items() for r in df.collect())
    assert len(seen) == 10
