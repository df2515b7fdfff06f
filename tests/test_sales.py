"""Sales rollups over hand-built product records and sold lines, checked against plain Python."""

from __future__ import annotations

import math
from collections import defaultdict

from builders import frame, money, ts

from campaign_analytics.operators import sales


def band_of(msrp, sale):
    if msrp is None or sale is None or msrp == 0:
        return None
    return math.floor(round(100 * (msrp - sale) / msrp) / 10) * 10


def test_sell_through_by_discount_matches_brute_force(spark):
    # Product records: (id, campaign, sku, stock, msrp, sale). Record 2 repeats record 1's listing with
    # another stock; record 4 is the same SKU at a deeper discount; record 6 has no price; record 7
    # has no campaign; record 8 sells nothing.
    records = [
        (1, 1, "A", 10, 100, 71), (2, 1, "A", 14, 100, 75), (3, 1, "B", 5, 10, 7), (4, 1, "A", 6, 100, 45),
        (5, 2, "A", 8, 100, 103), (6, 2, "C", 4, 50, None), (7, None, "D", 3, 20, 10), (8, 3, "E", 0, 20, 10),
    ]
    dim = frame(spark, "campaign_product_dim", [
        dict(campaign_product_id=i, campaign_id=c, sku=s, total_stock=n, msrp=money(m), sale_price=money(p))
        for i, c, s, n, m, p in records
    ])
    # Lines: (line id, product id); line 100 is loaded three times, product 1 is hot, product 99 is unknown.
    line_rows = [(100, 1), (100, 1), (100, 1)] + [(101 + k, 1) for k in range(30)] + [
        (200, 2), (201, 3), (202, 3), (203, 4), (204, 5), (205, 6), (206, 7), (207, 99)]
    facts = frame(spark, "line_item_facts", [
        dict(line_item_id=i, campaign_product_id=p, sales_channel_id=1, sold_ts=ts("2020-03-11 10:00:00"))
        for i, p in line_rows
    ])

    lines_of = defaultdict(set)
    for line, product in line_rows:
        lines_of[product].add(line)
    groups = defaultdict(lambda: [None, 0])
    for i, c, s, n, m, p in records:
        g = groups[(c, s, band_of(m, p))]
        g[0] = n if g[0] is None else max(g[0], n)
        g[1] += len(lines_of[i])
    want = defaultdict(lambda: [0, 0, 0])
    for (_, _, band), (stock, lines) in groups.items():
        want[band][0] += 1
        want[band][1] += stock
        want[band][2] += lines
    expected = {band: (g, s, n, n / s if s else None) for band, (g, s, n) in want.items()}

    got = {r["discount_band"]: (r["groups"], r["stock"], r["lines"], r["rate"])
           for r in sales.sell_through_by_discount(facts, dim).collect()}
    assert got == expected
    assert set(got) == {20, 30, 50, -10, None}


def test_sell_through_by_discount_reads_two_fact_columns_in_the_jvm(spark, small_dir):
    from campaign_analytics.plans import sales_runs

    plan = sales_runs.sell_through_by_discount(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line_item_id:bigint,campaign_product_id:bigint>" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
