"""Daily counts of sold lines that arrive in batches. The lines are made up for the tests."""

from __future__ import annotations

from builders import frame, ts
from campaign_analytics.plans import sales_runs
from campaign_analytics.sources.tables import table_path


def test_daily_counts_keep_only_lines_that_may_still_get_copies(spark, scratch):
    source, out = f"{scratch}/source", f"{scratch}/out"

    def counts(*lines):
        rows = [dict(line_item_id=i, campaign_product_id=7, sold_ts=ts(f"2021-{day} 10:00:00")) for i, day in lines]
        frame(spark, "line_item_facts", rows).coalesce(1).write.mode("append").parquet(table_path(source, "line_item_facts"))
        result = sales_runs.sales_stream_daily(spark, source, out).collect()
        return {r.window_start.strftime("%m-%d"): r.lines for r in result}

    assert counts((1, "03-01"), (1, "03-01"), (2, "03-20")) == {"03-01": 1, "03-20": 1}
    # Copies from an earlier batch count once; a late line still counts.
    assert counts((1, "03-01"), (3, "03-01"), (4, "04-10")) == {"03-01": 2, "03-20": 1, "04-10": 1}
    kept = spark.read.parquet(f"{out}/recent_lines/1")
    assert sorted(r.line_item_id for r in kept.collect()) == [2, 4]
    # More than 30 days before the newest line: too late.
    assert counts((5, "03-05"), (2, "03-20"), (6, "03-20")) == {"03-01": 2, "03-20": 2, "04-10": 1}
