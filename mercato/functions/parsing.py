"""Lenient parsers for text exports: bad values become null, never errors.

The raw exports carry every value as text, with junk such as ``N/A``,
``0000-00-00 00:00:00``, ``2020-02-30 10:00:00``, ``R$ 12,90`` or ``NaN``.
These parsers accept only the well-formed shapes and return null otherwise,
also under ANSI mode. The patterns end in ``\\z``, as ``$`` would let a final
line break pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: ASCII digits, optionally a point and more digits.
PLAIN_NUMBER = r"^[0-9]+(\.[0-9]+)?\z"
# A whole number, which may carry zeros behind a point.
WHOLE_NUMBER = r"^[0-9]+(\.0+)?\z"
# A zone-less timestamp written exactly as yyyy-MM-dd HH:mm:ss.
PLAIN_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss`` naming a real calendar time, else null."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_TIMESTAMP), c.try_cast("timestamp_ntz"))


def parse_decimal(c, precision: int = 18, scale: int = 2) -> Column:
    """Plain decimal text as ``DECIMAL(precision, scale)``, else null.

    Money keeps its cents exactly; a value with more decimals rounds half up.
    """
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast(f"decimal({precision},{scale})"))


def parse_double(c) -> Column:
    """Plain decimal text as a double, else null (``NaN`` text gives null)."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))


def parse_integral(c) -> Column:
    """Integer text such as ``3`` or ``3.0`` as an int; fractions and junk give null."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER), F.substring_index(c, ".", 1).try_cast("int"))
