"""Column expressions shared by the operators.

Each helper returns a ``Column`` made of Spark built-ins, so it compiles into
whole-stage code and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "ALLOWED_CAMPAIGN_TYPES",
    "TEST_NAME_PATTERN",
    "RETIRED_NAME_PATTERN",
    "SEASON_BY_DIGIT",
    "MICROS_PER_DAY",
    "MICROS_PER_HOUR",
    "col",
    "effective_start",
    "effective_stop",
    "available_units",
    "deleted_before",
    "known_false",
    "is_allowed_type",
    "has_test_name",
    "has_retired_name",
    "discount_fraction",
    "discount_band",
    "season_of",
    "utc_date",
    "utc_year",
    "utc_day_diff",
    "trimmed_lower",
]

# Campaign types that are real sales; new-member and add-on campaigns are left out.
ALLOWED_CAMPAIGN_TYPES = ("EDIT", "SHOP", "SEASON", "BOOST")

# Names of test and placeholder campaigns, matched anywhere in any case.
TEST_NAME_PATTERN = "(?i)test|placeholder"

# The whole word "old" in any case, bounded by the text's ends or by anything but
# ASCII letters, digits and underscore: retired campaigns such as "OLD stock".
RETIRED_NAME_PATTERN = "(?i)(^|[^A-Za-z0-9_])old([^A-Za-z0-9_]|$)"

# Last character of an order season code and the season it names.
SEASON_BY_DIGIT = (("1", "spring"), ("2", "summer"), ("3", "fall"), ("4", "winter"))

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def effective_start(start="start", premium="start_premium") -> Column:
    """Earlier of the regular and early-access start; NULL only if both are NULL."""
    return F.least(col(start), col(premium))


def effective_stop(stop="stop", premium="stop_premium") -> Column:
    """Later of the regular and early-access stop; NULL only if both are NULL."""
    return F.greatest(col(stop), col(premium))


def available_units(total="stock_total", out="stock_out") -> Column:
    """Units stocked minus units sold out. NULL propagates and negatives stay."""
    return col(total) - col(out)


def deleted_before(cutoff, is_deleted="is_deleted", modified="modified_ts") -> Column:
    """True when a soft-deleted row was last modified strictly before ``cutoff``.

    NULL when either side is unknown; callers decide what unknown means.
    """
    return (col(is_deleted).cast("int") == F.lit(1)) & (col(modified) < col(cutoff))


def known_false(condition: Column) -> Column:
    """True unless ``condition`` is known to hold: an unknown condition keeps the row."""
    return ~F.coalesce(condition, F.lit(False))


def is_allowed_type(type_col="type", types=ALLOWED_CAMPAIGN_TYPES) -> Column:
    """Exact, case-sensitive membership; a NULL type is not allowed."""
    return F.coalesce(col(type_col).isin(list(types)), F.lit(False))


def has_test_name(name="name", pattern=TEST_NAME_PATTERN) -> Column:
    """True for test or placeholder names and for a NULL name."""
    return F.coalesce(col(name).rlike(pattern), F.lit(True))


def has_retired_name(name="name") -> Column:
    """True for names with the word "old"; "Golden" and "Bold" do not count."""
    return F.coalesce(col(name).rlike(RETIRED_NAME_PATTERN), F.lit(True))


def discount_fraction(retail="retail_price", sale="sale_price") -> Column:
    """(retail - sale) / retail, computed in decimals and rounded half up to 2 places.

    A fraction, not a percentage. NULL for a missing price or a zero retail price;
    negative when the sale price is above retail.
    """
    exact = F.try_divide(col(retail) - col(sale), col(retail))
    return F.round(exact, 2).cast("double")


def discount_band(retail="retail_price", sale="sale_price", width=10) -> Column:
    """Lower bound, in whole percent, of the ``width``-percent band holding the discount.

    The discount is the fraction of :func:`discount_fraction`, rounded half up
    to 2 places in decimals, so the band of a 29% discount is 20 and that of a
    price 3% above retail is -10. Banding stays in decimals, free of binary
    rounding. NULL where the discount is NULL.
    """
    percent = F.round(F.try_divide(col(retail) - col(sale), col(retail)), 2) * F.lit(100)
    return (F.floor(percent / F.lit(width)) * F.lit(width)).cast("int")


def season_of(code="order_season") -> Column:
    """Named season from the last character of a season code, NULL for anything else."""
    last = F.substring(col(code), -1, 1)
    expr = None
    for digit, season in SEASON_BY_DIGIT:
        expr = (F.when(last == digit, season) if expr is None else expr.when(last == digit, season))
    return expr


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_year(ts) -> Column:
    return F.year(utc_date(ts))


def utc_day_diff(end, begin) -> Column:
    """Calendar days from the UTC date of ``begin`` to that of ``end``; same day is 0."""
    return F.datediff(utc_date(end), utc_date(begin))


def trimmed_lower(c) -> Column:
    """Lower-cased text with leading and trailing blanks removed."""
    return F.lower(F.trim(col(c)))
