"""Reusable cleaning transforms over whole DataFrames.

Each returns ``df`` with the listed columns replaced in place (same names,
same positions); other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions import parse_decimal, parse_double, parse_integral, parse_timestamp
from mercato.functions.text import strip_unicode, title_case_letter_runs
from mercato.operators.selection import medians


def _replace(df: DataFrame, exprs: dict) -> DataFrame:
    return df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


def coerce_timestamps(df: DataFrame, cols) -> DataFrame:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text to TIMESTAMP_NTZ; anything else becomes null."""
    return _replace(df, {c: parse_timestamp(c) for c in cols})


def coerce_numerics(df: DataFrame, cols, kind: str = "double") -> DataFrame:
    """Parse plain decimal text as ``double``, ``money`` (DECIMAL(18,2)) or ``integer`` (3 or 3.0)."""
    parser = {"double": parse_double, "money": parse_decimal, "integer": parse_integral}[kind]
    return _replace(df, {c: parser(c) for c in cols})


def normalize_text(df: DataFrame, cases: dict[str, str]) -> DataFrame:
    """Trim Unicode white space, then apply ``lower``, ``upper`` or ``title`` case per column."""
    casing = {"lower": F.lower, "upper": F.upper, "title": title_case_letter_runs}
    return _replace(df, {c: casing[case](strip_unicode(c)) for c, case in cases.items()})


def impute_median(df: DataFrame, cols) -> DataFrame:
    """Fill nulls with each column's exact median over all rows (a column with no value stays null).

    The medians are found by a few scans of these columns, all in the same scans.
    """
    middle = medians(df, {c: F.col(c) for c in cols})
    return _replace(df, {c: F.coalesce(c, F.lit(m).cast("double")) for c, m in middle.items()})
