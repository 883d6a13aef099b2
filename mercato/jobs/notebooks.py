"""Whole analysis jobs over the warehouse: exploratory report, dashboard and headline refresh, churn training.

Each job reads the stored warehouse tables, writes every table it produces
under an output folder (one sub-folder per table, as a new run version) and
returns its headline rows. The ``(spark, location)`` entry points load the
warehouse from the raw exports first when it is not there yet or older than they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions import pct
from mercato.jobs.etl import default_warehouse, ensure_warehouse, store_exports
from mercato.plans import (churn, customers, delivery, evaluation, explain, forecast, models, orders, payments, reviews,
                           risk, sales)
from mercato.plans.tables import Warehouse
from mercato.session import work_path
from mercato.sources.warehouse import commit, new_run_id, read_warehouse, write_version

_O = ("order_id", "customer_id", "order_status", "order_purchase_timestamp")
_D = (*_O, "order_delivered_customer_date", "order_estimated_delivery_date")


class _Run:
    """Writes the tables of one run and commits them together, so that readers never mix two runs."""

    def __init__(self, spark: SparkSession, out: str) -> None:
        self.spark, self.out, self.run_id, self.written = spark, out, new_run_id(), {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        self.written[name] = write_version(df, self.out, name, self.run_id)
        return read_warehouse(self.spark, self.out, name, self.written)

    def commit(self, headline: DataFrame) -> DataFrame:
        """Make all tables current; returns ``headline``."""
        commit(self.spark, self.out, self.written)
        return headline


def run_exploratory_report(spark: SparkSession, warehouse: str, out: str) -> DataFrame:
    """Revenue, category, review, delivery and geography tables; returns the business summary."""
    w = Warehouse(spark, warehouse)
    run = _Run(spark, out)
    write = run.write
    o, items = w.orders(*_D), w.items("order_id", "product_id", "price")
    rv = w.reviews("review_id", "order_id", "review_score")
    cats = w.products("product_id", "product_category_name")
    write("monthly_revenue", sales.monthly_revenue(o, items))
    write("top_categories", sales.top_categories(o, items, cats))
    write("review_score_distribution", reviews.review_score_distribution(rv))
    write("five_star_share", reviews.five_star_share(rv))
    write("worst_reviewed_categories", reviews.worst_reviewed_categories(o, items, cats, rv))
    durations = write("delivery_durations", delivery.delivery_durations(o))
    write("delivery_histogram", delivery.delivery_histogram(durations))
    write("delivery_punctuality", delivery.delivery_punctuality(durations))
    write("revenue_by_state", sales.revenue_by_state(o, items, w.customers("customer_id", "customer_state")))
    return run.commit(write("business_summary", sales.business_summary(o, items, rv)))


def run_dashboard_refresh(spark: SparkSession, warehouse: str, out: str) -> DataFrame:
    """Overview, buyer and churn-form page tables; returns the executive figures."""
    w = Warehouse(spark, warehouse)
    run = _Run(spark, out)
    write = run.write
    o, items = w.orders(*_O), w.items("order_id", "product_id", "price")
    rv = w.reviews("review_id", "order_id", "review_score")
    write("monthly_revenue", sales.monthly_revenue(o, items))
    write("top_categories", sales.top_categories(o, items, w.products("product_id", "product_category_name")))
    write("revenue_by_state", sales.revenue_by_state(o, items, w.customers("customer_id", "customer_state")))
    write("review_score_distribution", reviews.review_score_distribution(rv))
    write("payment_method_mix", payments.payment_method_mix(w.payments("order_id", "payment_type")))
    write("monthly_active_customers", orders.monthly_active_customers(o))
    features = churn.churn_features(o, items, rv, w.payments("order_id", "payment_installments"))
    write("churn_rule_score", churn.churn_rule_score(features))
    return run.commit(write("executive_kpis", sales.executive_kpis(o, items, rv)))


def run_churn_model_training(spark: SparkSession, warehouse: str, out: str,
                             settings: models.ModelSettings = models.ModelSettings()) -> DataFrame:
    """Labels, features, split, three models, test metrics, attributions and risk of all buyers.

    The feature table and the split are written first and read back, which
    cuts their lineage before the iterative model fits. Returns the test AUC
    of each model.
    """
    w = Warehouse(spark, warehouse)
    run = _Run(spark, out)
    write = run.write
    features = write("churn_features", churn.churn_features(
        w.orders(*_O), w.items("order_id", "price"), w.reviews("review_id", "order_id", "review_score"),
        w.payments("order_id", "payment_installments")))
    split = write("stratified_split", churn.stratified_split(features))
    fitted = models.train_churn_models(features, split, settings)
    for key, model in (("logistic", fitted.logistic), ("forest", fitted.forest), ("boosted", fitted.boosted)):
        model.write().overwrite().save(f"{out.rstrip('/')}/models/{key}-{new_run_id()}")
    scored = write("test_scores", fitted.all_test_scores())
    auc = write("model_auc", evaluation.model_auc(scored))
    write("classification_report", evaluation.classification_report(scored))
    write("roc_curve", evaluation.roc_curve(scored))
    test_rows = features.join(split.filter(F.col("split") == "test").select("customer_id"), "customer_id")
    write("shap_values", explain.shap_values(fitted.boosted, test_rows))
    segments = write("churn_risk_segments", risk.churn_risk_segments(fitted.boosted, features))
    write("revenue_at_risk", risk.revenue_at_risk(segments))
    return run.commit(auc)


def run_headline_refresh(spark: SparkSession, raw_location: str, warehouse: str, out: str,
                         settings: models.ModelSettings = models.ModelSettings()) -> DataFrame:
    """Load the raw exports, write the analyses, the forecast and the churn risks; returns the headline figures in one row.

    All tables come from this one load, and they are committed together after
    the last is written. So readers of ``out`` never mix two runs, and a run that
    was stopped leaves the former tables in place.
    """
    w = Warehouse(spark, warehouse, store_exports(spark, raw_location, warehouse))
    run = _Run(spark, out)
    write = run.write
    o, items, rv = w.orders(), w.items("order_id", "seller_id", "price"), w.reviews("review_id", "order_id", "review_score")
    buyers, paid = w.customers("customer_id", "customer_state"), w.payments()
    write("order_funnel", orders.order_funnel(o))
    write("order_status_breakdown", orders.order_status_breakdown(o))
    write("monthly_new_customers", orders.monthly_new_customers(o))
    write("customer_lifetime_value", customers.customer_lifetime_value(o, items))
    write("repeat_customer_mix", customers.repeat_customer_mix(o))
    write("cohort_retention", customers.cohort_retention(o))
    write("rfm_segments", customers.rfm_segments(o, items))
    write("customers_by_state", customers.customers_by_state(buyers))
    write("installment_comparison", payments.installment_comparison(o, items, paid))
    write("revenue_by_payment_type", payments.revenue_by_payment_type(o, paid))
    write("late_delivery_review_impact", delivery.late_delivery_review_impact(o, rv))
    write("delivery_days_by_state", delivery.delivery_days_by_state(o, buyers))
    write("cumulative_revenue", sales.cumulative_revenue(o, items))
    write("mom_growth", sales.mom_growth(sales.monthly_revenue(o, items)))
    write("top_sellers", sales.top_sellers(o, items, w.sellers("seller_id", "seller_state")))
    days = write("sales_forecast", forecast.sales_forecast(forecast.daily_revenue(o, items)))

    features = write("churn_features", churn.churn_features(o, items, rv, paid))
    split = write("stratified_split", churn.stratified_split(features))
    train = features.join(split.filter(F.col("split") == "train").select("customer_id"), "customer_id")
    model = models.fit_boosted(*models.binned(train), settings)
    segments = write("churn_risk_segments", risk.churn_risk_segments(model, features))
    at_risk = write("revenue_at_risk", risk.revenue_at_risk(segments)).filter(F.col("risk_segment") == "High Risk")

    figures = sales.business_summary(o, items, rv).select(
        "total_revenue", "total_orders", "avg_order_value", "avg_review_score", "late_pct",
        churn.churn_labels(o).select(pct(F.count_if(F.col("churned") == 1), F.count(F.lit(1)))).scalar().alias("churn_pct"),
        at_risk.select("total_revenue_at_risk").scalar().alias("revenue_at_risk"),
        days.select(F.sum("forecast")).scalar().alias("forecast_revenue"))
    return run.commit(write("headline_metrics", figures))


def exploratory_report(spark: SparkSession, location: str) -> DataFrame:
    warehouse = ensure_warehouse(spark, location)
    return run_exploratory_report(spark, warehouse, work_path(spark, "reports", "exploratory"))


def dashboard_refresh(spark: SparkSession, location: str) -> DataFrame:
    warehouse = ensure_warehouse(spark, location)
    return run_dashboard_refresh(spark, warehouse, work_path(spark, "reports", "dashboard"))


def churn_model_training(spark: SparkSession, location: str) -> DataFrame:
    warehouse = ensure_warehouse(spark, location)
    return run_churn_model_training(spark, warehouse, work_path(spark, "reports", "churn"))



def headline_metrics_refresh(spark: SparkSession, location: str) -> DataFrame:
    return run_headline_refresh(spark, location, default_warehouse(spark, location), work_path(spark, "reports", "headline"))
