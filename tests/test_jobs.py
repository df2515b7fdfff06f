"""Jobs end to end: run dates, gates, written tables, reruns, incremental and streaming loads."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import oracle
from campaign_analytics.plans import channel_runs, feature_runs, listing_runs, sales_runs
from campaign_analytics.sources import check_as_of, read_table
from campaign_analytics.sources.schemas import SCHEMAS
from campaign_analytics.sources.tables import table_path


def rows(df):
    return oracle.multiset(oracle.spark_rows(df)[1])


def plan_text(df, mode="formatted") -> str:
    """What ``df.explain(mode)`` prints."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_as_of_must_precede_today():
    today = dt.datetime.now(dt.timezone.utc).date()
    with pytest.raises(ValueError):
        check_as_of(today)
    assert check_as_of("2022-01-01") == dt.date(2022, 1, 1)


def test_snapshot_read_prunes_to_the_date(spark, small_dir):
    plan = plan_text(feature_runs.snapshot_for_date(spark, small_dir, "2022-01-01"))
    assert "PushedFilters" in plan and "EqualTo(snapshot_date,2022-01-01)" in plan


def test_missing_date_gives_no_rows(spark, small_dir):
    assert feature_runs.snapshot_for_date(spark, small_dir, "2019-06-01").count() == 0


def test_no_python_evaluation_in_plans(spark, small_dir):
    for df in (feature_runs.listing_features_for(spark, small_dir, dt.date(2022, 1, 1)),
               channel_runs.channel_reconciliation(spark, small_dir),
               sales_runs.top_campaign_products(spark, small_dir)):
        plan = plan_text(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def split_table(spark, data_dir, out_dir, name, parts, order=None):
    """Write ``name`` as ``parts`` files under ``out_dir``, to arrive as separate stream batches."""
    df = read_table(spark, data_dir, name)
    if order is not None:
        df = df.orderBy(order)
    numbered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(F.monotonically_increasing_id())))
    # One write per part, in order: a file stream takes files by modification time.
    for part in range(1, parts + 1):
        (numbered.where(F.col("_part") == part).drop("_part").coalesce(1)
         .write.mode("append").parquet(table_path(out_dir, name)))
        time.sleep(0.05)


def stream_fixture(spark, data_dir, scratch, name, parts=4, order=None):
    src = f"{scratch}/src"
    split_table(spark, data_dir, src, name, parts, order)
    for other in ("campaign_product_dim", "sales_channels"):
        read_table(spark, data_dir, other).write.parquet(table_path(src, other))
    return src


def test_incremental_sold_lines_match_batch_and_survive_replay(spark, small_dir, scratch):
    src = stream_fixture(spark, small_dir, scratch, "line_item_facts", parts=5, order=F.rand(7))
    out = f"{scratch}/out"
    first = rows(sales_runs.sold_lines_incremental(spark, src, out, max_files_per_trigger=1))
    expected = rows(sales_runs.sold_lines(spark, small_dir, f"{scratch}/batch"))
    assert first == expected
    # A rerun resumes from the checkpoint; replaying an already merged batch inserts nothing.
    from campaign_analytics.plans import incremental
    from campaign_analytics.sources import read_table as rt
    dim, chans = rt(spark, src, "campaign_product_dim"), rt(spark, src, "sales_channels")
    replay = spark.read.schema(SCHEMAS["line_item_facts"]).parquet(table_path(src, "line_item_facts")).limit(500)
    incremental.merge_sold_lines(spark, replay, dim, chans, f"{out}/sold_lines", f"{out}/sold_line_quarantine")
    assert rows(sales_runs.sold_lines_incremental(spark, src, out, max_files_per_trigger=1)) == expected
    quarantine = spark.read.parquet(f"{out}/sold_line_quarantine")
    assert quarantine.count() == quarantine.select("line_item_id").distinct().count()


def test_latest_listing_versions_ignore_batching(spark, small_dir, scratch):
    src = f"{scratch}/src"
    split_table(spark, small_dir, src, "campaign_variants", 6, order=F.rand(3))
    streamed = rows(listing_runs.latest_listing_versions(spark, src, f"{scratch}/a", max_files_per_trigger=2))
    whole = rows(listing_runs.latest_listing_versions(spark, small_dir, f"{scratch}/b"))
    assert streamed == whole


def test_stream_totals_equal_batch_totals(spark, small_dir, scratch):
    src = stream_fixture(spark, small_dir, scratch, "line_item_facts", parts=4, order=F.rand(11))
    got = rows(sales_runs.sales_stream_totals(spark, src, f"{scratch}/t", max_files_per_trigger=1))
    want = rows(sales_runs.sales_by_campaign_product(spark, small_dir).select("campaign_product_id", "lines", "last_sold"))
    assert got == want


def test_stream_daily_counts_in_arrival_order(spark, small_dir, scratch):
    # Lines arrive in file order, late by at most the promised 20 days, so the
    # 30-day watermark drops nothing and the windows equal the batch counts.
    src = stream_fixture(spark, small_dir, scratch, "line_item_facts", parts=4)
    got = rows(sales_runs.sales_stream_daily(spark, src, f"{scratch}/d", max_files_per_trigger=1))
    facts = read_table(spark, small_dir, "line_item_facts")
    day = F.window("sold_ts", "1 day")
    want = rows(facts.groupBy("campaign_product_id", day.alias("w"))
                .agg(F.count_distinct("line_item_id").alias("lines"))
                .select("campaign_product_id", F.col("w.start"), F.col("w.end"), "lines"))
    assert got == want


def test_approx_price_quantiles_within_rank_error(spark, odd_dir):
    joined = listing_runs.joined_listings(spark, odd_dir)
    approx = {r["q"]: r for r in listing_runs.approx_price_quantiles(spark, odd_dir).collect()}
    for col in listing_runs.PRICE_COLUMNS:
        values = sorted(float(r[0]) for r in joined.select(col).collect() if r[0] is not None)
        n = len(values)
        for q, row in approx.items():
            v = row[col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.001 * n <= q * n <= hi + 0.001 * n


def test_approx_distinct_skus_close_to_exact(spark, small_dir):
    rev = read_table(spark, small_dir, "member_revenue")
    exact = {r[0]: r[1] for r in rev.groupBy(F.lower(F.trim("subchannel"))).agg(F.count_distinct("sku")).collect()}
    approx = {r[0]: r[1] for r in channel_runs.approx_distinct_skus(spark, small_dir).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.02 * max(n, 1)


def test_salted_lookup_join_equals_plain_join(spark, odd_dir):
    from campaign_analytics.operators import sales
    facts, dim, chans, campaigns = (read_table(spark, odd_dir, n) for n in
                                    ("line_item_facts", "campaign_product_dim", "sales_channels", "campaigns"))
    lines = sales.distinct_lines(facts)
    broadcast = rows(sales.with_line_reject_reason(lines, dim, chans))
    salted = sales.with_line_reject_reason(lines, dim, chans, max_broadcast_bytes=0)
    assert rows(salted) == broadcast
    assert "xxhash64" in plan_text(salted, "extended")
    assert rows(sales.sales_after_close(facts, dim, campaigns, max_broadcast_bytes=0)) == \
        rows(sales.sales_after_close(facts, dim, campaigns))


def is_sorted(keys):
    """Ascending with NULLs first, Spark's default order."""
    def key(k):
        return tuple((v is not None, v) for v in k)
    return all(key(a) <= key(b) for a, b in zip(keys, keys[1:]))


def test_ordered_results(spark, small_dir, odd_dir):
    from campaign_analytics.plans import survey_runs
    from campaign_analytics.sources import read_table as rt
    hist = listing_runs.listing_history(spark, small_dir).collect()
    pairs = {(r["campaign_id"], r["sku"], r["product_id"])
             for r in listing_runs.cleaned_listings(spark, small_dir).collect()}
    pid = {(c, s): p for c, s, p in pairs}
    assert len(pid) == len(pairs)
    assert is_sorted([(pid[(r["campaign_id"], r["sku"])], r["campaign_id"]) for r in hist])
    cal = listing_runs.campaign_calendar(spark, odd_dir).collect()
    assert is_sorted([(r["start"],) for r in cal])
    report = listing_runs.duplicate_listing_report(spark, odd_dir).collect()
    assert is_sorted([(r["campaign_id"], r["sku"]) for r in report])
    sid = rt(spark, odd_dir, "survey_options").agg(F.min("id")).first()[0]
    fields = survey_runs.survey_option_fields(spark, odd_dir, sid).collect()
    assert is_sorted([(r["question_id"], r["field_id"]) for r in fields])


def test_results_ignore_input_order_and_partitioning(spark, odd_dir):
    from campaign_analytics.operators import channels, listings
    from campaign_analytics.sources import read_table as rt
    names = ("campaigns", "campaign_variants", "variants", "campaign_product_dim", "line_item_facts", "sales_channels")
    src = {n: rt(spark, odd_dir, n) for n in names}
    mixed = {n: df.repartition(7).orderBy(F.rand(5)) for n, df in src.items()}
    for build in (
        lambda t: listings.campaign_listings(t["campaigns"], t["campaign_variants"], t["variants"]),
        lambda t: listings.assortment_timeline(t["campaigns"], t["campaign_variants"], t["variants"]),
        lambda t: channels.channel_listings(t["campaigns"], t["campaign_product_dim"], t["line_item_facts"],
                                            t["sales_channels"]),
    ):
        assert rows(build(mixed)) == rows(build(src))


def test_single_campaign_features_equal_the_combined_table(spark, odd_dir):
    from campaign_analytics.operators import campaigns
    lf = feature_runs.listing_features_for(spark, odd_dir, dt.date(2022, 1, 1))
    combined = campaigns.campaign_features(lf)
    for name in campaigns.CAMPAIGN_FEATURE_COLUMNS[3:]:
        single = getattr(campaigns, name)(lf)
        assert rows(single) == rows(combined.select("campaign_id", name)), name
    price = campaigns.product_variance(lf, ["retail_price"]).withColumnRenamed("product_variance", "v")
    check = campaigns.campaign_price_variance(lf).join(price, "campaign_id")
    assert all(r["price_variance"] is None and r["v"] is None or abs(r["price_variance"] - r["v"]) < 1e-9
               for r in check.collect())


def test_combined_gate_pass_equals_each_gate(spark, odd_dir):
    counts = listing_runs.gate_counts(listing_runs.listing_extract(spark, odd_dir))
    assert counts == {
        "unique_listing_gate": listing_runs.unique_listing_gate(spark, odd_dir).first()["violations"],
        "deleted_before_start_gate": listing_runs.deleted_before_start_gate(spark, odd_dir).first()["violations"],
    }


def test_timeline_bitmask_equals_exploded_days(spark, odd_dir):
    from campaign_analytics.operators import listings
    from campaign_analytics.plans.inputs import listing_sources
    src = listing_sources(spark, odd_dir)
    days = listings.MASK_DAYS
    df = listings._dated_listings(*src)
    lo, hi = listings._availability_spans(df, days)
    assert rows(listings.assortment_timeline(*src, days=days)) == rows(listings._exploded_timeline(df, lo, hi, days))
    longer = listings.assortment_timeline(*src, days=days + 5)
    head = longer.where(F.col("days_before_start") <= days)
    assert rows(head) == rows(listings.assortment_timeline(*src, days=days))
