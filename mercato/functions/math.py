"""Rounding and share arithmetic.

Money sums are exact decimals. Rounded results are computed with integer
arithmetic (``div`` on longs), so a half-way value rounds the same way at any
data size and never drifts through floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_half_up(num, den, digits: int) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` decimals, as a double.

    ``num`` and ``den`` are integral; null when ``den`` is 0 or either is null.
    """
    num, den = _col(num).cast("bigint"), _col(den).cast("bigint")
    scale = 10 ** digits
    mag = F.call_function("div", F.abs(num) * F.lit(2 * scale) + den, den * F.lit(2))
    value = (F.signum(num) * mag).cast("decimal(38,0)") / F.lit(scale)
    return F.when(den != 0, value.cast("double"))


def pct_half_up(part, whole, digits: int) -> Column:
    """``100 * part / whole`` of counts, rounded half away from zero; null when ``whole`` is 0."""
    return ratio_half_up(_col(part).cast("bigint") * F.lit(100), whole, digits)


def pct(part, whole) -> Column:
    """``100 * part / whole`` as a double, not rounded; null when ``whole`` is 0."""
    whole = _col(whole).cast("double")
    return F.when(whole != 0, F.lit(100.0) * _col(part).cast("double") / whole)


def cents(c) -> Column:
    """A ``DECIMAL(*, 2)`` amount as a whole number of cents."""
    return (_col(c) * F.lit(100)).cast("bigint")


def round_money(c) -> Column:
    """Round a decimal amount half away from zero to cents, keeping it decimal."""
    return F.round(_col(c), 2).cast("decimal(38,2)")


def half_up(c, digits: int) -> Column:
    """Round an exact decimal half away from zero, returning a double."""
    return F.round(_col(c).cast("decimal(38,10)"), digits).cast("double")
