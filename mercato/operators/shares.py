"""Shares of a total."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.math import pct, pct_half_up


def with_share(df: DataFrame, count_col: str, out: str, digits: int | None = None) -> DataFrame:
    """Add ``out = 100 * count / sum(count)`` over all rows of ``df``.

    The total is a scalar subquery (computed once, then a constant in every
    task) rather than an unpartitioned window or a join.
    """
    total = df.select(F.sum(count_col)).scalar()
    share = pct(F.col(count_col), total) if digits is None else pct_half_up(F.col(count_col), total, digits)
    return df.withColumn(out, share)
