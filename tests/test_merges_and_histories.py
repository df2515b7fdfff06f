"""Merged tables and listing histories on small tables made for the tests."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pytest

from campaign_analytics.operators import features
from campaign_analytics.operators import preparation as prep
from campaign_analytics.plans import storage


def newest(rows):
    return storage.latest_per_key(rows, ["k"])


def test_merged_table_keeps_one_row_per_key(spark, scratch):
    path = f"{scratch}/t"
    batches = [[(1, "a"), (2, "a"), (None, "a")], [(2, "b"), (None, "b")], [(3, "c")]]
    for n, rows in enumerate(batches):
        for _ in range(2):  # the second time is a replay
            storage.merge_batch(spark.createDataFrame(rows, "k int, v string"), path, n, ["k"], newest)
    found = storage.read_merged(spark, path).collect()
    assert len(found) == 4 and {(r.k, r.v) for r in found} == {(1, "a"), (2, "b"), (None, "b"), (3, "c")}
    with pytest.raises(ValueError, match="another checkpoint"):
        storage.merge_batch(spark.createDataFrame([(9, "z")], "k int, v string"), path, 0, ["k"], newest)


def test_stopped_merge_loses_nothing(spark, scratch):
    path = f"{scratch}/t"
    for n in range(3):
        storage.merge_batch(spark.createDataFrame([(n, "a")], "k int, v string"), path, n, ["k"], newest)
    broken = spark.createDataFrame([(9, "z")], "k int, v string").selectExpr("k", "raise_error('stop') AS v")
    with pytest.raises(Exception, match="stop"):
        storage.merge_batch(broken, path, 3, ["k"], newest)
    assert {r.k for r in storage.read_merged(spark, path).collect()} == {0, 1, 2}
    storage.merge_batch(spark.createDataFrame([(3, "a")], "k int, v string"), path, 3, ["k"], newest)
    assert {r.k for r in storage.read_merged(spark, path).collect()} == {0, 1, 2, 3}


def test_a_batch_rewrites_only_the_buckets_of_its_keys(spark, scratch):
    path = f"{scratch}/t"
    storage.merge_batch(spark.range(1000).selectExpr("id AS k", "'a' AS v"), path, 0, ["k"], newest)
    files = lambda: {str(f): f.stat().st_mtime_ns for f in Path(path).glob("rows/*/*/*.parquet")}
    before = files()
    for n in (1, 2, 3):
        storage.merge_batch(spark.createDataFrame([(5, "b"), (2000 + n, "b")], "k long, v string"), path, n, ["k"], newest)
    after = files()
    untouched = {f for f in before if after.get(f) == before[f]}
    assert len({Path(f).parent.parent for f in before}) == storage.BUCKETS
    assert len({Path(f).parent.parent for f in untouched}) >= storage.BUCKETS - 4
    found = {r.k: r.v for r in storage.read_merged(spark, path).collect()}
    assert found == {k: "b" if k == 5 or k > 1000 else "a" for k in [*range(1000), 2001, 2002, 2003]}


@pytest.mark.parametrize("tasks", [8, 2 * storage.BUCKETS])
def test_a_bucket_is_written_as_few_files(spark, scratch, tasks):
    # As in a stream, which runs without adaptive execution.
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", tasks)
    storage.merge_batch(session.range(5000).selectExpr("nullif(id, 0) AS k", "'a' AS v"), f"{scratch}/t", 0, ["k"], newest)
    files = [f.parent for f in Path(scratch).glob("t/rows/*/*/*.parquet")]
    assert len({*files}) == storage.BUCKETS and len(files) == max(tasks, storage.BUCKETS)
    assert storage.read_merged(session, f"{scratch}/t").distinct().count() == 5000


def test_the_first_batch_is_computed_once(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def row(k):
        seen.add(1)
        return k, "a"

    batch = spark.createDataFrame(spark.sparkContext.parallelize(range(10)).map(row), "k int, v string")
    storage.merge_batch(batch, f"{scratch}/t", 0, ["k"], newest)
    assert seen.value == 10


def test_merged_table_without_rows(spark, scratch):
    storage.merge_batch(spark.createDataFrame([], "k int, v string"), f"{scratch}/t", 0, ["k"], newest)
    found = storage.read_merged(spark, f"{scratch}/t")
    assert found.columns == ["k", "v"] and found.count() == 0


def test_histories_carry_over_months(spark):
    rng = random.Random(3)
    first = dt.datetime(2020, 1, 30)
    rows = [(rng.choice("AAAB"), c, first + dt.timedelta(days=rng.choice([0, 1, 2, 40, 41, 200])), rng.choice([1, 1, 2])) for c in range(60)]
    listings = spark.createDataFrame([(s, c, "n", t, p) for s, c, t, p in rows], "sku string, campaign_id long, name string, start timestamp, product_id long")
    found = {r.campaign_id: (r.previously_sold, r.lag_start) for r in features.listing_history(listings).collect()}
    by_product = {r.campaign_id: (r.earlier_campaigns, r.days_since_last) for r in features.product_listing_history(listings).collect()}
    for sku, campaign, start, product in rows:
        before = sorted((t, c) for s, c, t, _ in rows if s == sku and (t, c) < (start, campaign))
        assert found[campaign] == (int(bool(before)), before[-1][0] if before else None)
        earlier = [t for _, _, t, p in rows if p == product and t < start]
        assert by_product[campaign] == (len(earlier), (start - max(earlier)).days if earlier else None)


def test_medians_by_rank(spark):
    df = spark.createDataFrame([(1.0, 5, None), (2.0, 7, None), (10.0, None, None), (4.0, 6, None)], "`a.b` double, c int, none double")
    assert prep.fill_values(df, df.columns, "median") == {"a.b": 3.0, "c": 6.0, "none": None}
