"""Sold-out times, alternatives, price response, competing campaigns, similar products and the revenue forecast, worked out by hand or brute force."""

from __future__ import annotations

import datetime as dt
import functools
import json
import re

import numpy as np
import pytest
from builders import frame, money, ts
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from campaign_analytics.operators import alternatives, competition, pricing, similarity, stock
from campaign_analytics.plans import forecasts


@pytest.fixture(scope="module")
def sales(spark):
    """One listing with two records (stock 5), one with a return, one that never sells out and one without a SKU."""
    dim = frame(spark, "campaign_product_dim", [
        dict(campaign_product_id=i, campaign_id=1, sku=s, total_stock=n) for i, s, n in
        [(1, "A", 5), (2, "A", 3), (3, "B", 4), (4, "C", 100), (5, None, 1), (6, "D", None)]])
    lines = [  # line, product, time, units
        (1, 1, "10:00", 2), (2, 2, "10:20", 2), (3, 1, "11:30", 1), (4, 1, "12:00", 3),
        (5, 3, "10:00", 3), (6, 3, "10:30", -1), (7, 3, "11:00", 1), (8, 3, "11:00", 1), (9, 3, "11:10", -4),
        (10, 4, "10:30", 4), (11, 4, "11:30", 4), (12, 4, "18:00", 8), (13, 5, "10:00", None), (14, 5, "13:00", 1), (15, 99, "09:00", 9)]
    facts = frame(spark, "line_item_facts", [dict(line_item_id=i, campaign_product_id=p, sold_ts=ts(f"2020-03-11 {t}:00")) for i, p, t, _ in lines * 2])
    invoices = spark.createDataFrame([(i, u) for i, _, _, u in lines * 2 if i != 13], "line_item_id long, units long")
    return facts, dim, invoices


def test_sold_out_when_the_running_total_reaches_the_stock(sales):
    found = {(r.sku, r.stock): f"{r.sold_out_at:%H:%M}" for r in stock.sold_out_times(*sales).collect()}
    assert found == {("A", 5): "11:30", ("B", 4): "11:00", (None, 1): "13:00"}


def test_demand_follows_the_pace_of_listings_that_never_sold_out(sales):
    found = {r.sku: (r.units, r.demand) for r in stock.demand_without_stockouts(*sales).collect()}
    # By 11:30 half of C's 16 units were sold, by 11:00 a quarter, by 13:00 half.
    assert found == {"A": (8, 10.0), "B": (0, 16.0), "C": (16, 16.0), None: (1, 2.0), "D": (0, 0.0)}


@pytest.mark.parametrize("rows_per_task, few_keys", [(2, True), (2, False), (500_000, False)])
def test_demand_is_the_same_for_busy_listings_and_many_keys(sales, monkeypatch, rows_per_task, few_keys):
    expected = stock.demand_without_stockouts(*sales).collect()
    monkeypatch.setattr(stock, "ROWS_PER_TASK", rows_per_task)
    if not few_keys:
        monkeypatch.setattr(stock, "broadcast_if_small", lambda keys: (keys, False))
    assert sorted(stock.demand_without_stockouts(*sales).collect(), key=str) == sorted(expected, key=str)


def test_lines_are_read_twice_to_find_when_they_sold_out(sales):
    moves = stock.units_over_time(*sales)
    plan = stock.sold_out(moves, sales[1])._jdf.queryExecution().executedPlan().toString()
    # Once to put them in order and once for the hours of busy listings; both need the stock.
    assert len(re.findall(r"FileScan parquet \[[^]]*\bstock#", plan)) == 2


@pytest.fixture(scope="module")
def stock_levels(spark):
    """Sales before, in and after a campaign of 9 days, some at unknown times; the expected levels are counted day by day."""
    rng = np.random.default_rng(5)
    first, skus = dt.date(2020, 3, 10), ["A", "B", "C", None, "late", "early", "none"]
    campaigns = frame(spark, "campaigns", [dict(id=1, start=ts("2020-03-10 09:00:00"), stop=ts("2020-03-18 09:00:00")), dict(id=2, start=ts("2020-03-10 09:00:00")),
                                           dict(id=3, start=ts("2020-03-10 09:00:00"), stop=ts("2020-03-09 09:00:00"))])
    dim = frame(spark, "campaign_product_dim", [dict(campaign_product_id=10 * c + i, campaign_id=c, sku=s, total_stock=9) for c in (1, 2, 3) for i, s in enumerate(skus)]
                + [dict(campaign_product_id=8, campaign_id=1, sku="A", total_stock=20), dict(campaign_product_id=9, campaign_id=1, sku="no stock")])
    days = {"late": [9, 11], "early": [-3, -2]}
    lines = [(i, int(p), days.get(skus[p % 10], [*range(-3, 12), None])) for i, p in enumerate(rng.choice([*range(10, 16), *range(20, 26)], 60))]
    lines = [(i, p, among[rng.integers(len(among))], int(rng.integers(-1, 4))) for i, p, among in lines] + [(100, 8, 4, 5), (101, 9, 4, 5)]
    at = lambda n: None if n is None else dt.datetime(2020, 3, 10, 12) + dt.timedelta(days=n)
    facts = frame(spark, "line_item_facts", [dict(line_item_id=i, campaign_product_id=p, sold_ts=at(n)) for i, p, n, _ in lines * 2])
    invoices = spark.createDataFrame([(i, u) for i, _, _, u in lines * 2], "line_item_id long, units long")
    sold = [("A" if p == 8 else skus[p - 10], -99 if n is None else n, u) for i, p, n, u in lines if p == 8 or 10 <= p < 20]
    expected = {(1, s, first + dt.timedelta(days=d)): (sum(u for k, n, u in sold if k == s and n == d), (20 if s == "A" else 9) - sum(u for k, n, u in sold if k == s and n <= d))
                for s in skus for d in range(9)}
    return stock.daily_stock_levels(facts, dim, invoices, campaigns), expected


def test_daily_stock_levels_equal_a_count_by_day(stock_levels):
    levels, expected = stock_levels
    rows = levels.collect()
    assert len(rows) == len(expected) and {(r.campaign_id, r.sku, r.day): (r.units_sold, r.stock_left) for r in rows} == expected


def test_quiet_days_are_not_shuffled(stock_levels):
    above, days, below = stock_levels[0]._jdf.queryExecution().executedPlan().toString().partition("Generate explode")
    assert days and "Exchange" not in above and "Exchange" in below


def test_overlaps_and_shared_skus_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    day = lambda n: dt.datetime(2020, 1, 1) + dt.timedelta(hours=int(n))
    periods = {c: (int(a), int(a + n)) for c, a, n in zip(range(40), rng.integers(0, 900, 40), rng.integers(-20, 400, 40))}
    periods |= {40: (0, 100), 41: (100, 200), 42: (-5000, 5000)}
    offers = {c: {"EVERYWHERE", *(f"S{i}" for i in rng.integers(0, 30, 5))} for c in periods}
    rows = [(c, s, day(periods[c][0]), day(periods[c][1])) for c in periods for s in [*offers[c], None, "EVERYWHERE"]]
    found = competition.competing_campaigns(spark.createDataFrame(rows, "campaign_id long, sku string, start timestamp, stop timestamp"))
    expected = {}
    for a in periods:
        for b in periods:
            start, stop = max(periods[a][0], periods[b][0]), min(periods[a][1], periods[b][1])
            if a < b and start < stop:
                expected[a, b] = (len(offers[a] & offers[b]), day(start), day(stop))
    assert {(r.campaign_id, r.other_campaign_id): tuple(r)[2:] for r in found.collect()} == expected


@pytest.mark.parametrize("cell_products, probes", [(1000, 16), (60, 12), (5, 1)])
def test_similar_products_are_nearly_the_true_ones(spark, tmp_path, cell_products, probes):
    """A third of the products have one vector; with tiny cells some must be compared with all products."""
    rng = np.random.default_rng(4)
    held = rng.normal(size=(900, 6))
    held[::3] = held[0]
    rows = [(int(i) * 7, v.tolist()) for i, v in enumerate(held)]
    spark.createDataFrame(rows, "product_id long, vector array<double>").write.parquet(str(tmp_path / "vectors"))
    found = similarity.similar_products(spark.read.parquet(str(tmp_path / "vectors")), 10, cell_products, probes).collect()
    unit = held / np.linalg.norm(held, axis=1, keepdims=True)
    cosine = unit @ unit.T
    np.fill_diagonal(cosine, -2)
    tenth = np.sort(cosine, axis=1)[:, -10]
    assert len({(r.product_id, r.similar_product_id) for r in found}) == len(found) == 9000
    assert all(r.similarity == pytest.approx(cosine[r.product_id // 7, r.similar_product_id // 7]) for r in found)
    share = np.mean([r.similarity >= tenth[r.product_id // 7] - 1e-9 for r in found])
    assert share >= (0.9 if probes > 1 else 0.3)


def test_vectors_of_products(spark):
    features = spark.createDataFrame(
        [("a", 1.0, 2.0), ("b", 3.0, float("nan")), ("c", None, 1.0), ("d", 0.0, 0.0), ("e", 1.0, 1.0)],
        "sku string, product_doc2vec_index_0_value double, product_doc2vec_index_1_value double")
    variants = frame(spark, "variants", [dict(id=i, sku=s, product_id=p) for i, (s, p) in enumerate([("a", 1), ("b", 1), ("a", 1), ("c", 2), ("d", 3), ("e", None)])])
    assert [tuple(r) for r in similarity.product_vectors(features, variants).collect()] == [(1, [2.0, 2.0])]
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "product_id long, vector array<double>")
    assert sorted(tuple(r) for r in similarity.similar_products(vectors).collect()) == [(1, 2, 0.0), (2, 1, 0.0)]
    assert similarity.similar_products(vectors.limit(1)).count() == 0


@pytest.mark.parametrize("block", [1000, 7])
def test_alternatives_were_still_in_stock(spark, block):
    """Against all pairs of a campaign; many SKUs sell out at the same time, and one campaign has a single SKU."""
    rng = np.random.default_rng(5)
    sold = {(c, f"S{i}"): int(rng.integers(0, 12)) if i % 3 else None for c, n in ((1, 90), (2, 4), (3, 1), (4, 30)) for i in range(1, n + 1) if c != 4 or i % 3 == 0}
    vector = {f"S{i}": rng.normal(size=4) for i in range(1, 91)}
    rows = [(c, s, None if h is None else ts("2020-03-11") + dt.timedelta(hours=h), vector[s].tolist()) for (c, s), h in sold.items()]
    found = alternatives.sold_out_alternatives(spark.createDataFrame(rows, "campaign_id long, sku string, sold_out_at timestamp, vector array<double>"), 5, block)
    cosine = lambda a, b: float(vector[a] @ vector[b] / np.linalg.norm(vector[a]) / np.linalg.norm(vector[b]))
    expected = {}
    for (c, s), h in sold.items():
        left = [o for (d, o), end in sold.items() if d == c and o != s and (end is None or end > h)] if h is not None else []
        expected |= {(c, s, o): cosine(s, o) for o in sorted(left, key=lambda o: -cosine(s, o))[:5]}
    assert {tuple(r)[:3]: r.similarity for r in found.collect()} == pytest.approx(expected)


def test_listings_with_more_lines_than_a_task_holds_give_the_same_demand(spark, sales, monkeypatch):
    found = lambda: sorted(map(tuple, stock.demand_without_stockouts(*sales).collect()), key=str)
    whole = found()
    monkeypatch.setattr(stock, "ROWS_PER_TASK", 0)
    assert found() == whole


def test_only_stocked_skus_with_a_vector_are_offered(spark, sales):
    features = spark.createDataFrame([("A", 1.0), ("A", 3.0), ("B", float("inf")), ("C", -1.0), ("D", 1.0)], "sku string, product_doc2vec_index_0_value double")
    found = {r.sku: (r.sold_out_at and f"{r.sold_out_at:%H:%M}", r.vector) for r in alternatives.stocked_skus(*sales, features).collect()}
    assert found == {"A": ("11:30", [2.0]), "C": (None, [-1.0])}


def test_sold_out_times_are_found_once_for_a_large_catalogue(spark, sales, monkeypatch, capsys):
    """With more vectors than can be broadcast, the lookup counts its rows first and joins them then."""
    features = spark.createDataFrame([("A", 1.0), ("C", -1.0)], "sku string, product_doc2vec_index_0_value double")
    monkeypatch.setattr(alternatives, "lookup_join", functools.partial(alternatives.lookup_join, max_broadcast_bytes=0))
    offers = alternatives.stocked_skus(*sales, features)
    assert {r.sku: r.sold_out_at and f"{r.sold_out_at:%H:%M}" for r in offers.collect()} == {"A": "11:30", "C": None}
    offers.explain()
    assert "Window" not in capsys.readouterr().out


def test_price_response_compares_a_sku_only_with_itself(spark):
    """Units fall with the square of the price of A and B, which differ in level; C never changes its price, D has no features."""
    sales = [(1, "A", 100, 10), (2, "A", 25, 20), (1, "B", 8, 100), (2, "B", 2, 200), (1, "C", 9, 5), (2, "C", 90, 5), (1, "D", 3, 7), (3, "C", -1, 5)]
    dim = frame(spark, "campaign_product_dim", [dict(campaign_product_id=i, campaign_id=c, sku=s) for i, (c, s, _, _) in enumerate(sales)])
    facts = frame(spark, "line_item_facts", [dict(line_item_id=i, campaign_product_id=i % 10, sold_ts=ts("2020-03-11")) for i in [*range(8), 0, 10]])
    amounts = [(i, n, money(p)) for i, (_, _, n, p) in enumerate(sales)] + [(0, 100, money(10)), (10, None, money(3))]
    invoices = spark.createDataFrame(amounts, "line_item_id long, units long, unit_price decimal(12,2)")
    features = spark.createDataFrame([("A", "shoes"), ("B", "shoes"), ("B", "hats"), ("C", "bags"), ("C", "bags")], "sku string, product_category_value string")
    found = {r[0]: tuple(r)[1:] for r in pricing.price_response(pricing.prices_paid(facts, dim, invoices), features).collect()}
    assert found == {"shoes": (2, 4, pytest.approx(-2)), "hats": (1, 2, pytest.approx(-2)), "bags": (1, 2, None), None: (1, 1, None)}


def test_forecast_learns_only_from_earlier_sales(spark, small_dir, data_root, tmp_path):
    given, changed = data_root / "sf0.01", tmp_path / "changed"
    changed.mkdir()
    for table in given.iterdir():
        if table.name != "line_item_facts.parquet":
            (changed / table.name).symlink_to(table)
    facts = spark.read.parquet(str(given / "line_item_facts.parquet"))
    facts.where("sold_ts < '2021-01-01'").write.parquet(str(changed / "line_item_facts.parquet"))
    out = str(tmp_path / "out")
    first = {r.campaign_id: r for r in forecasts.campaign_revenue_forecast(spark, str(given), out_dir=out).collect()}
    again = {r.campaign_id: r for r in forecasts.campaign_revenue_forecast(spark, str(changed)).collect()}
    assert first and {i: r.predicted_revenue for i, r in again.items()} == pytest.approx({i: r.predicted_revenue for i, r in first.items()})
    assert all(0 <= r.predicted_revenue < float("inf") for r in first.values())
    report = json.loads(spark.read.text(f"{out}/report").first()[0])
    assert report["model"] <= 0.8 * report["median"]
    assert LinearRegressionModel.load(f"{out}/model").numFeatures == 8
    with pytest.raises(ValueError):
        forecasts.campaign_revenue_forecast(spark, small_dir, split_date="2000-01-01")
