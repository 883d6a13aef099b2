"""Parsers and text normalisation on dirty values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from mercato.functions import (floor_days_between, parse_decimal, parse_double, parse_integral, parse_timestamp,
                               pct_half_up, ratio_half_up, strip_unicode, title_case_letter_runs)


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_timestamps_need_the_exact_shape_and_a_real_date(spark):
    got = one_col(spark, ["2019-01-02 00:15:23", "2017-02-30 10:00:00", "0000-00-00 00:00:00", "x", "",
                          "2019-1-02 00:15:23", "2019-01-02T00:15:23", " 2019-01-02 00:15:23", None], parse_timestamp)
    assert got == [dt.datetime(2019, 1, 2, 0, 15, 23)] + [None] * 8


def test_money_parses_plain_decimals_only(spark):
    got = one_col(spark, ["12.5", "12.90", "7", "abc", "NaN", "R$ 12,90", "1.2.3", "-3", "", None], parse_decimal)
    assert got == [Decimal("12.50"), Decimal("12.90"), Decimal("7.00")] + [None] * 7
    assert one_col(spark, ["700", "700.0", "NaN", "null"], parse_double) == [700.0, 700.0, None, None]


def test_integers_accept_integral_decimals(spark):
    got = one_col(spark, ["3", "3.0", "2.0", "3.5", "one", "?", "NaN", "0", "6", None], parse_integral)
    assert got == [3, 3, 2, None, None, None, None, 0, 6, None]


def test_strip_handles_unicode_space(spark):
    got = one_col(spark, ["\tDELIVERED ", "  delivered\xa0", "\ndelivered\n", "a b", None], strip_unicode)
    assert got == ["DELIVERED", "delivered", "delivered", "a b", None]


def test_title_case_by_letter_runs(spark):
    got = one_col(spark, ["santa barbara d'oeste", "mogi-guacu", "SÃO paulo", "3a rua", "vila d'oeste-gua",
                          "mogi-guaçu", None], title_case_letter_runs)
    assert got == ["Santa Barbara D'Oeste", "Mogi-Guacu", "São Paulo", "3A Rua", "Vila D'Oeste-Gua",
                   "Mogi-Guaçu", None]


def test_floor_days(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 1, 2, 0), dt.datetime(2018, 1, 2, 1)),
                                (dt.datetime(2018, 1, 10, 9), dt.datetime(2018, 1, 5, 10)),
                                (None, dt.datetime(2018, 1, 1))], "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(floor_days_between("a", "b")).collect()] == [-1, 4, None]


def test_exact_half_up_rounding(spark):
    df = spark.createDataFrame([(1, 8), (5, 3), (2, 3), (0, 5), (1, 0), (100_000_005, 10_000_000)], "p long, q long")
    assert [r[0] for r in df.select(pct_half_up("p", "q", 1)).collect()] == [12.5, 166.7, 66.7, 0.0, None, 1000.0]
    assert [r[0] for r in df.select(ratio_half_up("p", "q", 1)).collect()] == [0.1, 1.7, 0.7, 0.0, None, 10.0]


def test_histogram_edges(spark):
    from mercato.plans.delivery import delivery_histogram
    const = spark.createDataFrame([(7,), (7,)], "delivery_days bigint")
    rows = delivery_histogram(const).collect()
    assert len(rows) == 50 and rows[0].lo == 6.5 and rows[-1].hi == 7.5 and sum(r.n for r in rows) == 2
    spread = spark.createDataFrame([(0,), (5,), (10,), (None,)], "delivery_days bigint")
    rows = delivery_histogram(spread).collect()
    assert rows[0].n == 1 and rows[25].n == 1 and rows[49].n == 1 and sum(r.n for r in rows) == 3
    empty = spark.createDataFrame([(None,)], "delivery_days bigint")
    assert delivery_histogram(empty).count() == 0
