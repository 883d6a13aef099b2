"""Model metrics on scored test rows: ROC-AUC, ROC points and the classification report.

Input rows carry ``model``, ``churned`` (0/1) and ``probability`` (and
``prediction`` for the report). Scores are first counted per distinct
(model, probability); the ROC needs cumulative counts over scores in order,
computed with the distributed running totals of ``mercato.operators`` rather
than a single-partition window. Totals per model (a handful of rows) are
subtracted so the running counts restart for each model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.operators import running_totals
from mercato.session import checkpointed


def _score_counts(scored: DataFrame) -> DataFrame:
    """Churned and retained rows per model and score, stored once, as ordering and totals read them several times."""
    return checkpointed(scored.groupBy("model", "probability").agg(
        F.count_if(F.col("churned") == 1).alias("_pos"), F.count_if(F.col("churned") == 0).alias("_neg")))


def _per_model_running(counts: DataFrame, descending: bool) -> DataFrame:
    """Running positives and negatives per model over scores (ascending or descending)."""
    score_order = F.col("probability").desc() if descending else F.col("probability").asc()
    run = running_totals(counts, [F.col("model").asc(), score_order], {"_cpos": "_pos", "_cneg": "_neg"})
    totals = counts.groupBy("model").agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    before = Window.orderBy("model").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("model", "_P", "_N",
                            F.coalesce(F.sum("_P").over(before), F.lit(0)).alias("_Pb"),
                            F.coalesce(F.sum("_N").over(before), F.lit(0)).alias("_Nb"))
    return (run.join(F.broadcast(offsets), "model")
            .withColumn("_cpos", F.col("_cpos") - F.col("_Pb"))
            .withColumn("_cneg", F.col("_cneg") - F.col("_Nb")))


def model_auc(scored: DataFrame) -> DataFrame:
    """Per model: probability that a churned row outscores a retained one, ties counting half.

    Null when a model's test rows lack one of the classes.
    """
    run = _per_model_running(_score_counts(scored), descending=False)
    below = F.col("_cneg") - F.col("_neg")
    part = F.col("_pos").cast("double") * (below.cast("double") + F.lit(0.5) * F.col("_neg"))
    return (run.groupBy("model").agg(F.sum(part).alias("_u"), F.first("_P").alias("_P"), F.first("_N").alias("_N"))
            .select("model", F.when((F.col("_P") > 0) & (F.col("_N") > 0),
                                    F.col("_u") / (F.col("_P").cast("double") * F.col("_N"))).alias("auc"))
            .orderBy("model"))


def roc_curve(scored: DataFrame) -> DataFrame:
    """Per model: one point per distinct score s (rows with probability >= s), plus the origin."""
    counts = _score_counts(scored)
    run = _per_model_running(counts, descending=True)
    points = run.select(
        "model", F.col("probability").alias("threshold"),
        F.when(F.col("_N") > 0, F.col("_cneg") / F.col("_N").cast("double")).alias("fpr"),
        F.when(F.col("_P") > 0, F.col("_cpos") / F.col("_P").cast("double")).alias("tpr"))
    origin = counts.select("model").distinct().select(
        "model", F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return points.unionByName(origin).orderBy("model", F.col("threshold").desc_nulls_first())


def classification_report(scored: DataFrame) -> DataFrame:
    """Per model: precision, recall, F1 and support per class, accuracy, macro and weighted means.

    Any 0/0 is taken as 0. Built from the four confusion counts of each model.
    """
    cm = scored.groupBy("model").agg(
        F.count_if((F.col("churned") == 1) & (F.col("prediction") == 1)).alias("tp"),
        F.count_if((F.col("churned") == 0) & (F.col("prediction") == 1)).alias("fp"),
        F.count_if((F.col("churned") == 1) & (F.col("prediction") == 0)).alias("fn"),
        F.count_if((F.col("churned") == 0) & (F.col("prediction") == 0)).alias("tn"))

    def div(a, b):
        return F.when(b > 0, a.cast("double") / b).otherwise(F.lit(0.0))

    def f1(p, r):
        return F.when(p + r > 0, F.lit(2.0) * p * r / (p + r)).otherwise(F.lit(0.0))

    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    p1, r1 = div(tp, tp + fp), div(tp, tp + fn)
    p0, r0 = div(tn, tn + fn), div(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    n = s0 + s1
    m = cm.select("model", p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"), s0.alias("s0"),
                  p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1"), s1.alias("s1"),
                  div(tp + tn, n).alias("acc"), n.alias("n"))

    def wavg(a, b):
        return div(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    def row(name, precision, recall, f1_value, support):
        return F.struct(F.lit(name).alias("class"), precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f1_value.cast("double").alias("f1"),
                        support.cast("bigint").alias("support"))

    c = F.col
    none = F.lit(None)
    rows = F.array(
        row("0", c("p0"), c("r0"), c("f0"), c("s0")),
        row("1", c("p1"), c("r1"), c("f1"), c("s1")),
        row("accuracy", none, none, c("acc"), c("n")),
        row("macro avg", (c("p0") + c("p1")) / 2, (c("r0") + c("r1")) / 2, (c("f0") + c("f1")) / 2, c("n")),
        row("weighted avg", wavg("p0", "p1"), wavg("r0", "r1"), wavg("f0", "f1"), c("n")),
    )
    return (m.select("model", F.explode(rows).alias("r"))
            .select("model", "r.class", "r.precision", "r.recall", "r.f1", "r.support"))
