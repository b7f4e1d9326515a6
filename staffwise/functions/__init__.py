"""Column expressions shared by the cleaning jobs and the reports."""

from staffwise.functions.dates import (
    completed_years,
    first_of_month,
    parse_day_month_abbrev,
    parse_day_month_year,
)
from staffwise.functions.rounding import cents, exact_mean, exact_ratio, percent, round_half_up
from staffwise.functions.vocabulary import (
    count_where,
    is_active,
    is_attrited,
    is_successful,
    is_unsuccessful,
    perf_order,
    zone_order,
)

__all__ = [
    "cents",
    "completed_years",
    "count_where",
    "exact_mean",
    "exact_ratio",
    "first_of_month",
    "is_active",
    "is_attrited",
    "is_successful",
    "is_unsuccessful",
    "parse_day_month_abbrev",
    "parse_day_month_year",
    "percent",
    "perf_order",
    "round_half_up",
    "zone_order",
]
