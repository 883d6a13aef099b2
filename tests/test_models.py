"""Churn models, metrics and attributions on features built by the test.

The data is made up for the test: churn is planted as ``total_spend < 100``
and the other features are noise.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.plans import churn, evaluation

N = 2000


def test_split_is_exactly_stratified_and_stable(spark):
    rows = [(f"p{i}", 1) for i in range(70)] + [(f"n{i}", 0) for i in range(30)]
    df = spark.createDataFrame(rows, "customer_id string, churned int")
    one = churn.stratified_split(df)
    counts = {(r.churned, r.split): r["count"] for r in one.groupBy("churned", "split").count().collect()}
    assert counts == {(1, "test"): 14, (1, "train"): 56, (0, "test"): 6, (0, "train"): 24}
    other = churn.stratified_split(df.repartition(7))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, other.collect()))


def test_shuffled_labels_give_chance_auc(spark):
    rng = np.random.default_rng(3)
    rows = [("m", f"c{i}", int(rng.integers(0, 2)), float(rng.uniform())) for i in range(4000)]
    scored = spark.createDataFrame(rows, "model string, customer_id string, churned int, probability double")
    (r,) = evaluation.model_auc(scored).collect()
    assert abs(r.auc - 0.5) < 0.05


def test_auc_law_and_ties(spark):
    scored = spark.createDataFrame([("m", "a", 0, 0.1), ("m", "b", 0, 0.4), ("m", "c", 1, 0.35), ("m", "d", 1, 0.8),
                                    ("t", "a", 0, 0.5), ("t", "b", 1, 0.5), ("u", "a", 1, 0.5)],
                                   "model string, customer_id string, churned int, probability double")
    got = {r.model: r.auc for r in evaluation.model_auc(scored).collect()}
    assert got == {"m": 0.75, "t": 0.5, "u": None}


def test_classification_report_arithmetic(spark):
    scored = spark.createDataFrame([("m", "a", 1, 1, 0.9), ("m", "b", 1, 0, 0.2), ("m", "c", 0, 0, 0.1),
                                    ("m", "d", 0, 1, 0.7), ("m", "e", 0, 0, 0.3)],
                                   "model string, customer_id string, churned int, prediction int, probability double")
    got = {r["class"]: (r.precision, r.recall, r.f1, r.support) for r in evaluation.classification_report(scored).collect()}
    assert got["1"] == pytest.approx((0.5, 0.5, 0.5, 2))
    assert got["0"] == pytest.approx((2 / 3, 2 / 3, 2 / 3, 3))
    assert got["accuracy"][2] == pytest.approx(0.6) and got["accuracy"][0] is None
    assert got["macro avg"] == pytest.approx((7 / 12, 7 / 12, 7 / 12, 5))
    assert got["weighted avg"] == pytest.approx(((0.5 * 2 + 2) / 5, (0.5 * 2 + 2) / 5, (0.5 * 2 + 2) / 5, 5))


def test_recency_is_never_a_feature():
    assert "days_since_purchase" not in churn.FEATURES


@pytest.mark.parametrize("metric", [evaluation.model_auc, evaluation.roc_curve])
def test_metrics_read_the_scored_rows_once(spark, metric):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for rows in batches:
            read.add(len(rows))
            yield rows

    scored = spark.range(100).select(F.lit("m").alias("model"), (F.col("id") % 2).cast("int").alias("churned"),
                                     (F.col("id") / 100).alias("probability"))
    metric(scored.mapInPandas(counted, scored.schema)).collect()
    assert read.value == 100
