"""Column helpers: discount, season, UTC calendar, NULL profile, periods."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from campaign_analytics.functions import columns as C
from campaign_analytics.operators import quality


def test_discount_fraction(spark):
    money = T.DecimalType(12, 2)
    schema = T.StructType([T.StructField("retail_price", money), T.StructField("sale_price", money)])
    pairs = [(40, 30), (200, 171), (10, 12), (0, 5), (None, 5), (40, 39.8), (100, 98.5)]
    df = spark.createDataFrame([(None if r is None else Decimal(str(r)), Decimal(str(s))) for r, s in pairs], schema)
    got = [r[0] for r in df.select(C.discount_fraction()).collect()]
    assert got == [0.25, 0.15, -0.2, None, None, 0.01, 0.02]


def test_season_of(spark):
    df = spark.createDataFrame([("2020-1",), ("2020-4",), ("2020-9",), ("2020-x",), ("",), (None,), ("2020-2 ",)],
                               "order_season string")
    got = [r[0] for r in df.select(C.season_of()).collect()]
    assert got == ["spring", "winter", None, None, None, None, None]


def test_utc_calendar_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 12, 31, 23, 30), dt.datetime(2021, 1, 1, 0, 30))], "a timestamp, b timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = df.select(C.utc_year("a"), C.utc_day_diff("b", "a")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(row) == (2020, 1)


def test_null_profile_counts_nulls_not_nan(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    assert quality.null_profile(df).first()["x"] == 1
    assert quality.null_profile(df.where("false")).first()["x"] == 0


stamps = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2018, 1, 1), max_value=dt.datetime(2022, 1, 1)))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(stamps, stamps, stamps, stamps), min_size=1, max_size=20))
def test_effective_period_never_narrows(spark, rows):
    df = spark.createDataFrame(rows, "start timestamp, start_premium timestamp, stop timestamp, stop_premium timestamp")
    for r in df.select("*", C.effective_start().alias("s"), C.effective_stop().alias("e")).collect():
        starts = [x for x in (r["start"], r["start_premium"]) if x is not None]
        stops = [x for x in (r["stop"], r["stop_premium"]) if x is not None]
        assert r["s"] == (min(starts) if starts else None)
        assert r["e"] == (max(stops) if stops else None)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(1, 40), st.sampled_from(["a", "b", "c", "d"])),
                min_size=1, max_size=30, unique_by=lambda t: t[1]))
def test_option_index_runs_from_zero_without_gaps(spark, rows):
    from campaign_analytics.operators import surveys
    df = spark.createDataFrame([(q, f, v, None) for q, f, v in rows],
                               "question_id bigint, field_id bigint, value string, sku string")
    out = surveys.with_option_index(surveys.collapse_regional_options(df)).collect()
    by_q = {}
    for r in out:
        by_q.setdefault(r["question_id"], []).append(r["nth_alt"])
    for idx in by_q.values():
        assert sorted(idx) == list(range(len(idx)))


def brute_quantile(values, q):
    """Smallest value with at least a fraction q of the values at or below it."""
    values = sorted(values)
    k = max(math.ceil(q * len(values)), 1)
    return values[k - 1]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-5, 40)), min_size=0, max_size=60),
       st.integers(1, 7))
def test_exact_quantiles_match_sorted_ranks(spark, xs, parts):
    from campaign_analytics.operators import reports
    # A hot value holding a third of the rows, NULLs, and a second column with fewer values.
    hot = [7] * (len(xs) // 2)
    rows = [(x, None if x is None or x % 3 else x * 0.5) for x in xs + hot]
    df = spark.createDataFrame(rows, "a int, b double").repartition(parts)
    probs = (0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0)
    got = {(r["column_index"], r["q"]): r["value"] for r in reports.exact_quantiles(df, ["a", "b"], probs).collect()}
    want = {}
    for i in range(2):
        col = [r[i] for r in rows if r[i] is not None]
        for q in probs:
            if col:
                want[(i, q)] = float(brute_quantile(col, q))
    assert got == want


def test_discount_band(spark):
    money = T.DecimalType(12, 2)
    schema = T.StructType([T.StructField("retail_price", money), T.StructField("sale_price", money)])
    # 29% -> 20; 30% exactly -> 30; 9.5% rounds half up to 10%; 9.4% -> 0; 3% above retail -> -10;
    # zero retail and a missing price have no band; a full giveaway is 100.
    pairs = [(100, 71), (10, 7), (200, 181), (1000, 906), (100, 103), (0, 5), (40, None), (25, 0)]
    df = spark.createDataFrame([(Decimal(str(r)), None if s is None else Decimal(str(s))) for r, s in pairs], schema)
    got = [r[0] for r in df.select(C.discount_band()).collect()]
    assert got == [20, 30, 10, 0, -10, None, None, 100]
