"""Column expressions shared by the operators: periods, prices, names, dates."""

from campaign_analytics.functions import columns
from campaign_analytics.functions.columns import (
    ALLOWED_CAMPAIGN_TYPES,
    RETIRED_NAME_PATTERN,
    TEST_NAME_PATTERN,
    available_units,
    deleted_before,
    discount_band,
    discount_fraction,
    effective_start,
    effective_stop,
    season_of,
    utc_date,
    utc_day_diff,
    utc_year,
)

__all__ = [
    "columns",
    "ALLOWED_CAMPAIGN_TYPES",
    "RETIRED_NAME_PATTERN",
    "TEST_NAME_PATTERN",
    "available_units",
    "deleted_before",
    "discount_band",
    "discount_fraction",
    "effective_start",
    "effective_stop",
    "season_of",
    "utc_date",
    "utc_day_diff",
    "utc_year",
]
