"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import os

import pytest

from mercato.jobs import reports


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_approx_active_customers_within_five_percent(spark, scale):
    location = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    exact = {r.month: r.customers for r in reports.monthly_active_customers(spark, location).collect()}
    approx = {r.month: r.customers for r in reports.approx_monthly_active_customers(spark, location).collect()}
    assert set(approx) == set(exact)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_delivery_quantiles_rank_error_within_one_percent(spark, scale):
    location = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    values = sorted(r.delivery_days for r in reports.delivery_durations(spark, location).collect()
                    if r.delivery_days is not None)
    n = len(values)
    got = {r.quantile: r.delivery_days for r in reports.delivery_days_quantiles(spark, location).collect()}
    assert sorted(got) == [0.25, 0.5, 0.75, 0.9, 0.99]
    for q, v in got.items():
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert any((q - 0.01) * n <= r <= (q + 0.01) * n for r in ranks), (q, v)
