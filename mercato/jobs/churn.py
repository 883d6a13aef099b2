"""Churn entry points over raw exports: ``name(spark, location) -> DataFrame``.

Each model is fitted once per application and location, by the first query that needs
it, and kept for the other churn queries, as fitting dominates their cost. When the
exports change, the next query fits anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.plans import churn, evaluation, explain, models, risk
from mercato.plans.tables import Marketplace
from mercato.sources.raw import exports_state

# The exports that the models are fitted on.
MODEL_EXPORTS = ("purchase_orders", "order_items", "reviews", "payments")
# By application and location: the state of the exports, and the models fitted on it.
_FITTED: dict[tuple[str, str], tuple[int, models.ChurnModels]] = {}


def _features(spark: SparkSession, location: str) -> DataFrame:
    t = Marketplace(spark, location)
    return churn.churn_features(
        t.orders("order_id", "customer_id", "order_status", "order_purchase_timestamp"),
        t.items("order_id", "price"), t.reviews("review_id", "order_id", "review_score"),
        t.payments("order_id", "payment_installments"))


def fitted_models(spark: SparkSession, location: str) -> models.ChurnModels:
    """The churn models for the present exports in ``location``, each fitted on first use."""
    key, state = (spark.sparkContext.applicationId, location), exports_state(spark, location, MODEL_EXPORTS)
    fitted = _FITTED.get(key)
    if fitted is None or fitted[0] != state:
        if fitted:
            fitted[1].release()
        features = _features(spark, location).persist()
        split = churn.stratified_split(features)
        _FITTED[key] = state, models.train_churn_models(features, split)
    return _FITTED[key][1]


def churn_labels(spark: SparkSession, location: str) -> DataFrame:
    t = Marketplace(spark, location)
    return churn.churn_labels(t.orders("order_id", "customer_id", "order_purchase_timestamp"))


def churn_rate(spark: SparkSession, location: str) -> DataFrame:
    return churn.churn_rate(churn_labels(spark, location))


def churn_features(spark: SparkSession, location: str) -> DataFrame:
    return _features(spark, location)


def stratified_split(spark: SparkSession, location: str) -> DataFrame:
    return churn.stratified_split(_features(spark, location))


def standardize_features(spark: SparkSession, location: str) -> DataFrame:
    features = _features(spark, location)
    return churn.standardize_features(features, churn.stratified_split(features))


def churn_rule_score(spark: SparkSession, location: str) -> DataFrame:
    return churn.churn_rule_score(_features(spark, location))


def churn_logistic(spark: SparkSession, location: str) -> DataFrame:
    return fitted_models(spark, location).test_scores("logistic")


def churn_random_forest(spark: SparkSession, location: str) -> DataFrame:
    return fitted_models(spark, location).test_scores("forest")


def churn_boosted_trees(spark: SparkSession, location: str) -> DataFrame:
    return fitted_models(spark, location).test_scores("boosted")


def model_auc(spark: SparkSession, location: str) -> DataFrame:
    return evaluation.model_auc(fitted_models(spark, location).all_test_scores())


def classification_report(spark: SparkSession, location: str) -> DataFrame:
    return evaluation.classification_report(fitted_models(spark, location).all_test_scores())


def roc_curve(spark: SparkSession, location: str) -> DataFrame:
    return evaluation.roc_curve(fitted_models(spark, location).all_test_scores())


def _test_features(m: models.ChurnModels) -> DataFrame:
    return m.features.join(m.split.filter(F.col("split") == "test").select("customer_id"), "customer_id")


def shap_values(spark: SparkSession, location: str) -> DataFrame:
    m = fitted_models(spark, location)
    return explain.shap_values(m.boosted, _test_features(m))


def shap_importance(spark: SparkSession, location: str) -> DataFrame:
    return explain.shap_importance(shap_values(spark, location))


def churn_risk_segments(spark: SparkSession, location: str) -> DataFrame:
    m = fitted_models(spark, location)
    return risk.churn_risk_segments(m.boosted, m.features)


def revenue_at_risk(spark: SparkSession, location: str) -> DataFrame:
    return risk.revenue_at_risk(churn_risk_segments(spark, location))
