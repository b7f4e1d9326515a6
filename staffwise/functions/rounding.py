"""Exact rounding of ratios.

Report measures are ratios of integer counts or of cent amounts, rounded half away
from zero. Floating point would misround values such as 1.005, so the rounding is
done in integer (decimal(38,0)) arithmetic and only the final, already rounded
value is turned into a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_ratio(num, den, digits: int, scale: int = 1) -> Column:
    """``scale * num / den`` rounded half away from zero to ``digits`` decimals.

    ``num`` and ``den`` must be integer-valued columns (counts, cents, scaled
    integers). The result is a double, or NULL when ``den`` is zero or NULL.
    """
    m = 10**digits
    n = _col(num).cast(_WIDE) * F.lit(scale * m).cast(_WIDE)
    d = _col(den).cast(_WIDE)
    top = F.abs(n) * 2 + F.abs(d)
    bottom = F.abs(d) * 2
    mag = floor_divide(top, bottom)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    value = (mag * sign).cast("double") / F.lit(float(m))
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast("double")).otherwise(value)


def floor_divide(top: Column, bottom: Column) -> Column:
    """Exact ``top div bottom`` for non-negative integer decimals, ``bottom > 0``.

    Decimal division rounds its last digit, which could lift the quotient to the
    next integer; the product check takes that back.
    """
    q = F.floor(F.try_divide(top, bottom)).cast(_WIDE)
    return F.when(q * bottom > top, q - 1).otherwise(q)


def percent(num, den, digits: int) -> Column:
    """``100 * num / den`` rounded exactly; NULL when ``den`` is zero."""
    return exact_ratio(num, den, digits, scale=100)


def exact_mean(total, count, digits: int, scale: int = 1) -> Column:
    """Mean of ``count`` values summing to the integer ``total``, rounded exactly.

    For money, pass the total in cents and ``count * 100`` as the count.
    """
    return exact_ratio(total, count, digits, scale=scale)


def cents(amount) -> Column:
    """A decimal(…,2) amount as an integer number of cents."""
    return (_col(amount) * 100).cast(_WIDE)


def round_half_up(value, digits: int) -> Column:
    """Round a decimal or double value half away from zero (Spark ``round``)."""
    return F.round(_col(value).cast("decimal(38,18)"), digits)
