"""Date arithmetic on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_days_between(later, earlier) -> Column:
    """Whole days from ``earlier`` to ``later``, floored: minus one hour is -1.

    ``datediff`` counts midnights and ``timestampdiff(DAY)`` truncates toward
    zero, so the exact microsecond difference is floored instead.
    """
    micros = F.timestamp_diff("MICROSECOND", _col(earlier), _col(later))
    return F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("bigint")


def month_start(c) -> Column:
    """First day of the calendar month, as a date (null stays null)."""
    return F.trunc(F.to_date(_col(c)), "month")
