"""Report entry points over raw exports: ``name(spark, location) -> DataFrame``.

Each cleans just the columns it needs from the raw exports in ``location``
and runs one report from ``mercato.plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.plans import cleaning, customers, delivery, forecast, integrity, orders, payments, reviews, sales
from mercato.plans.tables import Marketplace

_O = ("order_id", "customer_id", "order_status", "order_purchase_timestamp")


def _t(spark: SparkSession, location: str) -> Marketplace:
    return Marketplace(spark, location)


# Cleaning ------------------------------------------------------------------

def clean_orders(spark: SparkSession, location: str) -> DataFrame:
    return _t(spark, location).orders()


def clean_items(spark: SparkSession, location: str) -> DataFrame:
    return _t(spark, location).items()


def clean_customers(spark: SparkSession, location: str) -> DataFrame:
    return _t(spark, location).customers()


def clean_sellers(spark: SparkSession, location: str) -> DataFrame:
    return _t(spark, location).sellers()


def clean_products(spark: SparkSession, location: str) -> DataFrame:
    return _t(spark, location).products()


def clean_payments(spark: SparkSession, location: str) -> DataFrame:
    return _t(spark, location).payments()


def clean_reviews(spark: SparkSession, location: str) -> DataFrame:
    return _t(spark, location).reviews()


def product_dimension_medians(spark: SparkSession, location: str) -> DataFrame:
    return cleaning.product_dimension_medians(_t(spark, location).raw("products"))


# Sales ---------------------------------------------------------------------

def delivered_sales(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return sales.delivered_sales(t.orders(), t.items())


def cumulative_revenue(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return sales.cumulative_revenue(t.orders(*_O), t.items("order_id", "price"))


def monthly_revenue(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return sales.monthly_revenue(t.orders(*_O), t.items("order_id", "price"))


def mom_growth(spark: SparkSession, location: str) -> DataFrame:
    return sales.mom_growth(monthly_revenue(spark, location))


def executive_kpis(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return sales.executive_kpis(t.orders(*_O), t.items("order_id", "price"), t.reviews("review_id", "review_score"))


def business_summary(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return sales.business_summary(
        t.orders(*_O, "order_delivered_customer_date", "order_estimated_delivery_date"),
        t.items("order_id", "price"), t.reviews("review_id", "review_score"))


def top_categories(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return sales.top_categories(t.orders(*_O), t.items("order_id", "product_id", "price"),
                                t.products("product_id", "product_category_name"))


def revenue_by_state(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return sales.revenue_by_state(t.orders(*_O), t.items("order_id", "price"),
                                  t.customers("customer_id", "customer_state"))


def top_sellers(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return sales.top_sellers(t.orders(*_O), t.items("order_id", "seller_id", "price"),
                             t.sellers("seller_id", "seller_state"))


def category_monthly_revenue(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return sales.category_monthly_revenue(t.orders(*_O), t.items("order_id", "product_id", "price"),
                                          t.products("product_id", "product_category_name"))


def freight_share_by_state(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return sales.freight_share_by_state(t.orders(*_O), t.items("order_id", "price", "freight_value"),
                                        t.customers("customer_id", "customer_state"))


# Orders --------------------------------------------------------------------

def order_funnel(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return orders.order_funnel(t.orders("order_id", "order_status", "order_delivered_carrier_date",
                                        "order_delivered_customer_date"))


def order_status_breakdown(spark: SparkSession, location: str) -> DataFrame:
    return orders.order_status_breakdown(_t(spark, location).orders("order_id", "order_status"))


def monthly_active_customers(spark: SparkSession, location: str) -> DataFrame:
    return orders.monthly_active_customers(_t(spark, location).orders(*_O))


def approx_monthly_active_customers(spark: SparkSession, location: str) -> DataFrame:
    return orders.approx_monthly_active_customers(_t(spark, location).orders(*_O))


def monthly_new_customers(spark: SparkSession, location: str) -> DataFrame:
    return orders.monthly_new_customers(_t(spark, location).orders(*_O))


# Buyers --------------------------------------------------------------------

def customer_lifetime_value(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return customers.customer_lifetime_value(t.orders(*_O), t.items("order_id", "price"))


def repeat_customer_mix(spark: SparkSession, location: str) -> DataFrame:
    return customers.repeat_customer_mix(_t(spark, location).orders(*_O))


def cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    return customers.cohort_retention(_t(spark, location).orders(*_O))


def rfm_segments(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return customers.rfm_segments(t.orders(*_O), t.items("order_id", "price"))


def customers_by_state(spark: SparkSession, location: str) -> DataFrame:
    return customers.customers_by_state(_t(spark, location).customers("customer_id", "customer_state"))


# Delivery ------------------------------------------------------------------

_D = ("order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date",
      "order_estimated_delivery_date")


def delivery_durations(spark: SparkSession, location: str) -> DataFrame:
    return delivery.delivery_durations(_t(spark, location).orders(*_D))


def delivery_histogram(spark: SparkSession, location: str) -> DataFrame:
    return delivery.delivery_histogram(delivery_durations(spark, location))


def delivery_punctuality(spark: SparkSession, location: str) -> DataFrame:
    return delivery.delivery_punctuality(delivery_durations(spark, location))


def delivery_days_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return delivery.delivery_days_quantiles(delivery_durations(spark, location))


def delivery_days_by_state(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return delivery.delivery_days_by_state(t.orders(*_D), t.customers("customer_id", "customer_state"))


def late_delivery_review_impact(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return delivery.late_delivery_review_impact(t.orders(*_D), t.reviews("review_id", "order_id", "review_score"))


def seller_delivery_performance(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return delivery.seller_delivery_performance(t.orders(*_D), t.items("order_id", "seller_id"),
                                                t.sellers("seller_id", "seller_state"))


# Reviews -------------------------------------------------------------------

def review_score_distribution(spark: SparkSession, location: str) -> DataFrame:
    return reviews.review_score_distribution(_t(spark, location).reviews("review_id", "review_score"))


def five_star_share(spark: SparkSession, location: str) -> DataFrame:
    return reviews.five_star_share(_t(spark, location).reviews("review_id", "review_score"))


def worst_reviewed_categories(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return reviews.worst_reviewed_categories(
        t.orders("order_id", "order_status"), t.items("order_id", "product_id"),
        t.products("product_id", "product_category_name"), t.reviews("review_id", "order_id", "review_score"))


def review_response_times(spark: SparkSession, location: str) -> DataFrame:
    return reviews.review_response_times(_t(spark, location).reviews(
        "review_id", "review_score", "review_creation_date", "review_answer_timestamp"))


# Payments ------------------------------------------------------------------

def installment_comparison(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return payments.installment_comparison(
        t.orders("order_id", "order_status"), t.items("order_id", "price"),
        t.payments("order_id", "payment_installments"))


def installment_comparison_by_order(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return payments.installment_comparison_by_order(
        t.orders("order_id", "order_status"), t.items("order_id", "price"),
        t.payments("order_id", "payment_installments"))


def payment_method_mix(spark: SparkSession, location: str) -> DataFrame:
    return payments.payment_method_mix(_t(spark, location).payments("order_id", "payment_type"))


def revenue_by_payment_type(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return payments.revenue_by_payment_type(t.orders("order_id", "order_status"),
                                            t.payments("order_id", "payment_type", "payment_value"))


def payment_installment_buckets(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return payments.payment_installment_buckets(t.orders("order_id", "order_status"),
                                                t.payments("order_id", "payment_installments", "payment_value"))


# Forecast ------------------------------------------------------------------

def sales_forecast(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return forecast.sales_forecast(forecast.daily_revenue(t.orders(*_O), t.items("order_id", "price")))


def sales_forecast_backtest(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return forecast.sales_forecast_backtest(forecast.daily_revenue(t.orders(*_O), t.items("order_id", "price")))


def order_payment_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return payments.order_payment_reconciliation(
        t.orders("order_id", "order_status"), t.items("order_id", "product_id", "price", "freight_value"),
        t.payments("order_id", "payment_value"))


# Dependence and loyalty ----------------------------------------------------

def seller_revenue_concentration(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return sales.seller_revenue_concentration(t.orders("order_id", "order_status"), t.items("order_id", "seller_id", "price"))


def repeat_purchase_interval(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return customers.repeat_purchase_interval(t.orders(*_O), t.customers("customer_id", "customer_state"))


def products_bought_together(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return sales.products_bought_together(t.orders("order_id", "order_status"), t.items("order_id", "product_id"))


def warehouse_integrity_check(spark: SparkSession, location: str) -> DataFrame:
    return integrity.warehouse_integrity_check(_t(spark, location))
