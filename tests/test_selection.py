"""Places in an order, tiles and medians equal those of a sorted list."""

from __future__ import annotations

import random
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from mercato.operators import selection
from mercato.operators.selection import Place, keys_at, medians, with_tiles


@pytest.fixture(params=[(300, 100), (300, 1500), (4_000, 50_000)], ids=["many rounds", "few rounds", "listed"])
def sample_size(request, monkeypatch):
    monkeypatch.setattr(selection, "SAMPLED", request.param[0])
    monkeypatch.setattr(selection, "LISTED", request.param[1])


def rows(n):
    pick = random.Random(4)
    value = lambda: pick.choice([None, 1, 1, 1, 1, 2, pick.randint(0, 50), pick.randint(-10**12, 10**12)])
    return [(f"{pick.randint(0, 10**6)}-{i}" if i else None, value(), pick.choice([1.0, 2.0, 2.5, None])) for i in range(n)]


@pytest.mark.parametrize("n", [0, 1, 3, 3000])
def test_tiles_equal_ntile(spark, sample_size, n):
    df = spark.createDataFrame(rows(n), "id string, value long, other double").cache()
    orders = {"by_value": (F.col("value"), F.col("id")), "by_other": (-F.col("other"), F.col("id"))}
    found = with_tiles(df, orders, 4)
    for name, key in orders.items():
        expected = F.ntile(4).over(Window.orderBy(*[k.asc_nulls_first() for k in key]))
        assert found.withColumn("expected", expected).where(F.col(name) != F.col("expected")).count() == 0
    assert found.count() == n


def test_medians_with_ties_and_nulls(spark, sample_size):
    data = rows(2001)
    df = spark.createDataFrame(data, "id string, value long, other double").withColumn("none", F.lit(None).cast("double")).cache()
    expected = {"value": median(v for _, v, _ in data if v is not None), "other": median(o for *_, o in data if o is not None), "none": None}
    assert medians(df, {name: F.col(name) for name in expected}) == expected


def test_places_among_some_rows(spark, sample_size):
    df = spark.range(5000)
    odd = F.col("id") % 2 == 1
    found = keys_at(df, [Place((F.col("id"),), lambda n, r=r: r, odd) for r in (0, 1, 1250, 2500, 2501)])
    assert [f and f[0] for f in found] == [None, 1, 2499, 4999, None]
