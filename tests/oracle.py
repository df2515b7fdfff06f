"""Comparison of job results with their reference SQL run in DuckDB.

Both sides are reduced to plain Python values (timestamps as naive UTC,
decimals and floats to nine significant digits, NaN as a marker, lists as
tuples) and compared as multisets of rows, since most jobs promise no order.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from campaign_analytics.plans.listing_runs import SOURCE_TABLES
from campaign_analytics.sources.tables import table_path


def normalize(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        return float(f"{f:.9g}") + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    return v


def duckdb_rows(data_dir: str, sql: str):
    """Columns and rows of ``sql`` over the source tables of ``data_dir``, as DuckDB views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (*SOURCE_TABLES, "invoice_line_items"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def spark_rows(df):
    return list(df.columns), [tuple(r) for r in df.collect()]


def multiset(rows):
    return Counter(tuple(normalize(v) for v in r) for r in rows)


def differences(expected, actual, limit: int = 5):
    """A short description of how two row multisets differ, or '' if they are equal."""
    e, a = multiset(expected), multiset(actual)
    if e == a:
        return ""
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    return (f"{sum((e - a).values())} expected rows missing, {sum((a - e).values())} unexpected; "
            f"missing e.g. {missing}; unexpected e.g. {extra}")
