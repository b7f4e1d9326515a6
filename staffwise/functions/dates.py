"""Parsing of the text dates found in the HR exports.

Two shapes occur:

* ``day-MonthAbbrev-year`` such as ``20-Sep-19`` or ``5-sep-2019``: English month
  abbreviation in any case, a two- or four-digit year. Two-digit years 00-69 mean
  2000-2069 and 70-99 mean 1970-1999.
* ``day/month/year`` or ``day-month-year`` such as ``5/3/1990`` or ``05-03-1990``:
  one or two digits for day and month, four for the year, one separator kind.

Anything else, and impossible calendar dates, become NULL; the row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pivot for two-digit years: below it the year is 20xx, from it 19xx.
TWO_DIGIT_YEAR_PIVOT = 70

_MON_PATTERNS = {
    (2, 4): r"^\s*(\d{1,2}-[A-Za-z]{3}-(?:\d{2}|\d{4}))\s*\z",
    (2,): r"^\s*(\d{1,2}-[A-Za-z]{3}-\d{2})\s*\z",
    (4,): r"^\s*(\d{1,2}-[A-Za-z]{3}-\d{4})\s*\z",
}
# One separator kind: the second separator must repeat the first.
_DMY_PATTERN = r"^\s*(\d{1,2}([/-])\d{1,2}\2\d{4})\s*\z"
_MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _iso_date(year: Column, month: Column, day: Column) -> Column:
    """Date from the digits of its parts; NULL when there is no such day."""
    return F.concat_ws("-", year, month, day).try_cast("date")


def expand_year(year: Column) -> Column:
    """Four-digit year text from two- or four-digit year text."""
    return (
        F.when(F.length(year) == 4, year)
        .when(year < str(TWO_DIGIT_YEAR_PIVOT), F.concat(F.lit("20"), year))
        .otherwise(F.concat(F.lit("19"), year))
    )


def parse_day_month_abbrev(text, year_digits: tuple[int, ...] = (2, 4)) -> Column:
    """Date from ``d-Mon-yy`` or ``d-Mon-yyyy`` text; NULL when it does not parse.

    ``year_digits`` says which year widths are accepted.
    """
    pattern = _MON_PATTERNS[tuple(sorted(year_digits))]
    # One regular expression validates the shape and strips the text; what doesn't match becomes empty,
    # which is no date. The parts are then cut out and put together as an ISO date, which is much cheaper than
    # a date format or one extraction per part. Outside a condition, Spark strips the text once for all parts.
    text = F.regexp_extract(_col(text), pattern, 1)
    day, year = F.substring_index(text, "-", 1), F.substring_index(text, "-", -1)
    name = F.lower(F.substring_index(F.substring_index(text, "-", 2), "-", -1))
    # Months are four signs apart, so the position tells the number; an unknown name gives month 0.
    month = F.floor((F.instr(F.lit(_MONTHS), name) + 3) / 4)
    return _iso_date(expand_year(year), month.cast("string"), day)


def parse_day_month_year(text) -> Column:
    """Date from ``d/m/yyyy`` or ``d-m-yyyy`` text; NULL when it does not parse."""
    text = F.translate(F.regexp_extract(_col(text), _DMY_PATTERN, 1), "/", "-")
    day, year = F.substring_index(text, "-", 1), F.substring_index(text, "-", -1)
    month = F.substring_index(F.substring_index(text, "-", 2), "-", -1)
    return _iso_date(year, month, day)


def completed_years(start, as_of) -> Column:
    """Whole years from ``start`` to ``as_of``; 2020-02-29 to 2021-02-28 is 0."""
    return F.timestamp_diff("YEAR", _col(start), _col(as_of)).cast("bigint")


def first_of_month(day) -> Column:
    """The first day of the month of a date."""
    return F.trunc(_col(day), "month")
