"""Hand-checked results on a six-order marketplace, pinning the semantic corner cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mercato.jobs import churn, reports
from mercato.plans import forecast, sales
from tests.fixtures import SMALL_SHOP, write_raw


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_raw(str(tmp_path_factory.mktemp("shop")), SMALL_SHOP)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_funnel_counts_stages_independently(spark, shop):
    # o4 is delivered by status but has no delivery date.
    assert rows(reports.order_funnel(spark, shop)) == [(6, 5, 5, 3, 83.3, 50.0)]


def test_lifetime_value_rounds_half_up_and_tiles_fewer_rows(spark, shop):
    got = {r.customer_id: tuple(r)[1:] for r in reports.customer_lifetime_value(spark, shop).collect()}
    assert got == {"c2": (1, 200.0, 0, 200.0, 1, "High Value"),
                   "c1": (2, 180.05, 63, 90.03, 2, "Mid Value"),
                   "c3": (1, 80.0, 0, 80.0, 3, "Low Value")}


def test_installment_comparison_multiplies_by_payment_rows(spark, shop):
    got = sorted(rows(reports.installment_comparison(spark, shop)))
    assert got == [("Installment", 2, 250.0, 200.0, 300.0, 70.71), ("Single Payment", 2, 55.03, 30.05, 80.0, 35.32)]
    by_order = dict((r[0], r[2]) for r in rows(reports.installment_comparison_by_order(spark, shop)))
    assert by_order["Installment"] == 175.0


def test_repeat_mix_leaves_out_empty_classes(spark, shop):
    assert sorted(rows(reports.repeat_customer_mix(spark, shop))) == [("Occasional", 1, 33.3), ("One-Time", 2, 66.7)]


def test_late_review_impact_counts_review_rows(spark, shop):
    assert sorted(rows(reports.late_delivery_review_impact(spark, shop))) == [
        ("Late", 3, 2.33, 75.0), ("On Time", 1, 5.0, 25.0)]


def test_cumulative_revenue_has_no_empty_months(spark, shop):
    got = [(r.month.isoformat(), r.monthly_revenue, r.cumulative_revenue)
           for r in reports.cumulative_revenue(spark, shop).collect()]
    assert got == [("2018-01-01", 350.0, 350.0), ("2018-03-01", 110.05, 460.05)]


def test_business_summary_keeps_unknown_delay_in_denominator(spark, shop):
    (r,) = reports.business_summary(spark, shop).collect()
    assert (r.total_revenue, r.total_orders, r.total_customers) == (460.05, 4, 3)
    assert r.avg_order_value == pytest.approx(115.0125)
    assert r.avg_review_score == pytest.approx(2.6)
    assert r.late_pct == pytest.approx(25.0)


def test_three_late_rates_differ(spark, shop):
    (p,) = reports.delivery_punctuality(spark, shop).collect()
    assert (p.avg_delivery_days, p.on_time, p.late) == (10.0, 2, 1)
    assert p.late_pct == pytest.approx(100 / 3)


def test_top_categories_and_states(spark, shop):
    assert [(r[0], r[1]) for r in rows(reports.top_categories(spark, shop))] == [
        ("books", 250.0), ("toys", 130.05), ("unknown", 80.0)]
    assert [(r[0], r[1], r[3]) for r in rows(reports.revenue_by_state(spark, shop))] == [
        ("SP", 260.05, True), ("RJ", 200.0, True)]


def test_worst_reviewed_weights_reviews_by_lines(spark, shop):
    got = {r[0]: r[1] for r in rows(reports.worst_reviewed_categories(spark, shop))}
    assert got == pytest.approx({"books": 8 / 3, "toys": 4.5})


def test_monthly_active_counts_returning_buyers(spark, shop):
    got = [(r.month.isoformat(), r.customers) for r in reports.monthly_active_customers(spark, shop).collect()]
    assert got == [("2018-01-01", 2), ("2018-03-01", 3), ("2018-09-01", 1)]


def test_delivery_durations_floor_days(spark, shop):
    got = {r.order_id: (r.delivery_days, r.delay_days) for r in reports.delivery_durations(spark, shop).collect()}
    assert got == {"o1": (4, -5), "o2": (10, 0), "o3": (16, 4), "o4": (None, None)}


def test_churn_labels_boundary(spark, shop):
    got = {r.customer_id: (r.days_since_purchase, r.churned) for r in churn.churn_labels(spark, shop).collect()}
    assert got == {"c1": (184, 1), "c2": (233, 1), "c3": (180, 0), "c4": (0, 0), "c5": (181, 1)}


def test_churn_features_use_per_feature_status_filters(spark, shop):
    got = {r.customer_id: (r.order_frequency, r.total_spend, r.avg_order_value, r.avg_review_score,
                           r.avg_installments) for r in churn.churn_features(spark, shop).collect()}
    assert got["c1"] == pytest.approx((2, 180.05, 180.05 / 3, 4.5, 5 / 3))
    assert got["c2"] == pytest.approx((1, 200, 200, 1.5, 8))
    assert got["c3"] == pytest.approx((1, 80, 80, 0, 0))
    assert got["c4"] == pytest.approx((0, 0, 0, 1, 1))
    assert got["c5"] == pytest.approx((0, 0, 0, 0, 0))


def test_rule_score_applies_literally(spark, shop):
    got = {r.customer_id: (r.score, r.risk) for r in churn.churn_rule_score(spark, shop).collect()}
    assert got == {"c1": (0, "Low"), "c2": (80, "High"), "c3": (85, "High"), "c4": (45, "Medium"),
                   "c5": (45, "Medium")}


def test_products_bought_together(spark):
    baskets = {"o1": "pq", "o2": "pqr", "o3": "p", "o4": "s"}
    orders = spark.createDataFrame([(o, "delivered") for o in baskets], "order_id string, order_status string")
    # Every line is repeated, which must not change a count.
    items = spark.createDataFrame([(o, p) for o, ps in baskets.items() for p in ps * 2], "order_id string, product_id string")
    got = {(r[0], r[1]): (r[2], round(r[3], 4)) for r in rows(sales.products_bought_together(orders, items))}
    assert got == {("p", "q"): (2, 1.3333), ("p", "r"): (1, 1.3333), ("q", "r"): (1, 2.0)}


def test_integrity_check_counts_missing_and_unused_parents(spark, shop):
    assert rows(reports.warehouse_integrity_check(spark, shop)) == [
        ("items", "order_id", "orders", 7, 0, 0, 0), ("items", "product_id", "products", 7, 0, 0, 0),
        ("items", "seller_id", "sellers", 7, 7, 0, 0), ("payments", "order_id", "orders", 6, 0, 0, 1),
        ("reviews", "order_id", "orders", 5, 0, 0, 2), ("orders", "customer_id", "customers", 6, 0, 0, 0)]


def test_backtest_finds_a_weekly_pattern(spark):
    days = spark.range(365).select(F.expr("date_add(DATE'2017-01-01', CAST(id AS INT))").alias("day"),
                                   F.col("id").cast("int").alias("day_index"))
    daily = days.withColumn("revenue", 100.0 * F.dayofweek("day"))
    got = rows(forecast.sales_forecast_backtest(daily))
    assert len(got) == 30 and got[-1][0].isoformat() == "2017-12-31"
    assert all(abs(predicted - actual) <= 0.1 * actual for _, actual, predicted, _ in got)
    assert rows(forecast.sales_forecast_backtest(daily.where("day_index < 30"))) == []
