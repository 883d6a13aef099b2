"""Key-based row selection."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_row_per_key(df: DataFrame, keys: list[str], order: str = "line_no") -> DataFrame:
    """Keep, for each key, the row with the lowest ``order`` value (its first export row).

    All null keys form one group. The plan is one shuffle of the rows by key
    with ``min_by``; the partial aggregate combines a key's rows before the
    shuffle, so a key repeated many times (or a large null group) never piles
    up in one task. String fields in the buffer make Spark use its sort-based
    aggregate, which spills instead of failing when partitions are large.
    Rows equal in ``order`` are exact copies, so which one wins is immaterial.

    A narrower plan (aggregate only key and ``order``, then join back) reads
    the table three times and only wins while the repeated keys fit in a
    broadcast; with a percent of re-sends at cluster scale they do not, and it
    turns into two full shuffles, so it is not used.
    """
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*others), F.col(order)).alias("_first"))
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"_first.{c}").alias(c) for c in others]) \
        .select(*df.columns)


def drop_null_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows in which any of ``cols`` is null.

    Written as ``IS NOT NULL`` tests (not ``dropna``) so the filter reaches the
    Parquet reader, which can skip row groups by their null counts.
    """
    return df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
