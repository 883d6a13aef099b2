"""Churn labels, behaviour features, the train/test split and the rule score.

Everything is one row per buyer. Features come from one pass over an
order-level table (each order with its line, review and payment aggregates),
grouped by buyer; the partial aggregate absorbs a buyer with very many orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions import floor_days_between
from mercato.operators import Place, keys_at, with_share
from mercato.plans.cleaning import clean_tables_sql, sql_floor_days
from mercato.session import checkpointed

FEATURES = ("order_frequency", "total_spend", "avg_order_value", "avg_review_score", "avg_installments")
CHURN_DAYS = 180


def _order_level(orders: DataFrame, items: DataFrame, reviews: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per cleaned order with its line, review and payment aggregates."""
    lines = items.groupBy("order_id").agg(F.sum("price").alias("_price_sum"), F.count("price").alias("_price_n"))
    revs = reviews.groupBy("order_id").agg(F.sum("review_score").alias("_score_sum"),
                                           F.count("review_score").alias("_score_n"))
    pays = payments.groupBy("order_id").agg(F.sum("payment_installments").alias("_inst_sum"),
                                            F.count("payment_installments").alias("_inst_n"))
    return (orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
            .join(lines, "order_id", "left").join(revs, "order_id", "left").join(pays, "order_id", "left"))


def churn_labels(orders: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Per buyer: last purchase, whole days from it to the data's last purchase, churned flag.

    Churned means more than ``days`` whole (floored) days; an unknown last
    purchase is not churned.
    """
    latest_purchase = orders.select(F.max("order_purchase_timestamp")).scalar()
    last = (orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.max("order_purchase_timestamp").alias("last_purchase_date")))
    since = floor_days_between(latest_purchase, F.col("last_purchase_date"))
    return last.select(
        "customer_id", "last_purchase_date", since.alias("days_since_purchase"),
        F.when(since > days, 1).otherwise(0).cast("int").alias("churned"))


def churn_rate(labels: DataFrame) -> DataFrame:
    """Buyers per churned value and the share of each."""
    counts = labels.groupBy("churned").agg(F.count(F.lit(1)).alias("n"))
    return with_share(counts, "n", "pct").orderBy("churned")


def churn_features(orders: DataFrame, items: DataFrame, reviews: DataFrame, payments: DataFrame,
                   days: int = CHURN_DAYS) -> DataFrame:
    """Label columns plus five behaviour features per buyer, 0 where nothing qualifies.

    Frequency, spend and mean line price use delivered orders; review and
    installment means use the buyer's orders of any status. The recency used
    by the label is never a feature.
    """
    per_order = _order_level(orders, items, reviews, payments)
    delivered = F.col("order_status") == "delivered"
    per_buyer = per_order.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("order_purchase_timestamp").alias("last_purchase_date"),
        F.count_if(delivered).alias("_freq"),
        F.sum(F.when(delivered, F.col("_price_sum"))).alias("_spend"),
        F.sum(F.when(delivered, F.col("_price_n"))).alias("_lines"),
        F.sum("_score_sum").alias("_ssum"), F.sum("_score_n").alias("_sn"),
        F.sum("_inst_sum").alias("_isum"), F.sum("_inst_n").alias("_in"))
    latest_purchase = per_order.select(F.max("order_purchase_timestamp")).scalar()
    since = floor_days_between(latest_purchase, F.col("last_purchase_date"))

    def mean(total, n):
        return F.when(F.col(n) > 0, F.col(total).cast("double") / F.col(n)).otherwise(F.lit(0.0))

    return per_buyer.select(
        "customer_id", "last_purchase_date",
        F.coalesce(since, F.lit(0)).cast("bigint").alias("days_since_purchase"),
        F.when(since > days, 1).otherwise(0).cast("int").alias("churned"),
        F.col("_freq").cast("double").alias("order_frequency"),
        F.coalesce(F.col("_spend").cast("double"), F.lit(0.0)).alias("total_spend"),
        mean("_spend", "_lines").alias("avg_order_value"),
        mean("_ssum", "_sn").alias("avg_review_score"),
        mean("_isum", "_in").alias("avg_installments"),
    )


def stratified_split(features: DataFrame, test_fraction: float = 0.2, seed: int = 42,
                     key: str = "customer_id", label: str = "churned") -> DataFrame:
    """Exactly stratified, reproducible train/test split.

    Within each class of ``n`` rows, the ``round(test_fraction * n)`` rows
    (halves up) with the lowest ``md5(seed:key)`` are ``test``. Membership
    depends only on the seed and the key, never on partitioning. One cut point per
    class tells the two sets apart; a few scans find it, and no row is sorted.
    """
    tenths = int(round(test_fraction * 1000))
    hashed = features.select(key, label, F.md5(F.concat(F.lit(f"{seed}:"), F.col(key))).alias("_h"))
    hashed = checkpointed(hashed.where(F.col(label).isNotNull()))
    classes = [row[0] for row in hashed.select(label).distinct().collect()]
    quota = lambda size: (2 * tenths * size + 1000) // 2000
    place = (F.col("_h"), F.col(key))
    cuts = keys_at(hashed, [Place(place, quota, F.col(label) == c) for c in classes])
    is_test = F.lit(False)
    for value, cut in zip(classes, cuts):
        if cut is not None:
            upto = (F.col("_h") < cut[0]) | (F.col("_h") == cut[0]) & (F.col(key) <= cut[1])
            is_test = is_test | (F.col(label) == value) & upto
    return hashed.select(key, label, F.when(is_test, "test").otherwise("train").alias("split"))


def standardize_features(features: DataFrame, split: DataFrame, cols=FEATURES) -> DataFrame:
    """Z-scores of ``cols`` from the training rows' means and population deviations (0 gives 1)."""
    joined = features.select("customer_id", *cols).join(split.select("customer_id", "split"), "customer_id")
    train = joined.filter(F.col("split") == "train")
    stats = train.select(F.struct(*[F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("dev")).alias(c) for c in cols]))
    of = joined.withColumn("_stats", stats.scalar())
    scale = lambda c: F.when(F.col(f"_stats.{c}.dev") == 0, F.lit(1.0)).otherwise(F.col(f"_stats.{c}.dev"))
    return of.select("customer_id", "split", *[((F.col(c) - F.col(f"_stats.{c}.mean")) / scale(c)).alias(c) for c in cols])


RULE_ACTIONS = {
    "High": "Send retention offer or discount coupon immediately.",
    "Medium": "Send re-engagement email within 7 days.",
    "Low": "Continue standard engagement.",
}


def churn_rule_score(features: DataFrame) -> DataFrame:
    """Additive churn score, capped at 100, with a risk level and a recommended action.

    +40 for a single order, +20 for spend under 100, +25 for a review mean
    under 3, +15 for more than 6 installments on average. High from 60,
    Medium from 30. Rules apply literally, also to zero features.
    """
    score = F.least(
        F.when(F.col("order_frequency") == 1, 40).otherwise(0)
        + F.when(F.col("total_spend") < 100, 20).otherwise(0)
        + F.when(F.col("avg_review_score") < 3, 25).otherwise(0)
        + F.when(F.col("avg_installments") > 6, 15).otherwise(0),
        F.lit(100)).cast("int")
    risk = F.when(F.col("score") >= 60, "High").when(F.col("score") >= 30, "Medium").otherwise("Low")
    action = F.create_map(*[x for k, v in RULE_ACTIONS.items() for x in (F.lit(k), F.lit(v))])
    return (features.select("customer_id", score.alias("score"))
            .withColumn("risk", risk).withColumn("action", action[F.col("risk")]))


# Reference SQL (DuckDB dialect) over the raw exports; tests compare with it.

_LABELS_CTE = """
, ref AS (SELECT max(order_purchase_timestamp) AS r FROM orders_c),
last_c AS (SELECT customer_id, max(order_purchase_timestamp) AS last_purchase_date FROM orders_c
           WHERE customer_id IS NOT NULL GROUP BY 1),
labels_c AS (SELECT customer_id, last_purchase_date, """ + sql_floor_days("ref.r", "last_purchase_date") + \
    """ AS days_since_purchase,
  CAST(CASE WHEN """ + sql_floor_days("ref.r", "last_purchase_date") + """ > 180 THEN 1 ELSE 0 END AS INTEGER) AS churned
  FROM last_c, ref)
"""

CHURN_LABELS_SQL = clean_tables_sql("orders_c") + _LABELS_CTE + "SELECT * FROM labels_c"

CHURN_RATE_SQL = clean_tables_sql("orders_c") + _LABELS_CTE + """
SELECT churned, CAST(count(*) AS BIGINT) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM labels_c GROUP BY 1 ORDER BY 1
"""

_FEATURES_CTE = _LABELS_CTE + """
, freq AS (SELECT customer_id, count(DISTINCT order_id) AS f FROM orders_c WHERE order_status = 'delivered' GROUP BY 1),
spend AS (SELECT o.customer_id, sum(i.price) AS s, CAST(sum(i.price) AS DOUBLE) / count(i.price) AS a
          FROM orders_c o JOIN items_c i ON o.order_id = i.order_id WHERE o.order_status = 'delivered' GROUP BY 1),
rev AS (SELECT o.customer_id, CAST(sum(r.review_score) AS DOUBLE) / count(r.review_score) AS a
        FROM orders_c o JOIN reviews_c r ON o.order_id = r.order_id GROUP BY 1),
inst AS (SELECT o.customer_id, CAST(sum(p.payment_installments) AS DOUBLE) / count(p.payment_installments) AS a
         FROM orders_c o JOIN payments_c p ON o.order_id = p.order_id GROUP BY 1),
features_c AS (SELECT l.customer_id, l.last_purchase_date,
  CAST(coalesce(l.days_since_purchase, 0) AS BIGINT) AS days_since_purchase, l.churned,
  CAST(coalesce(freq.f, 0) AS DOUBLE) AS order_frequency, CAST(coalesce(spend.s, 0) AS DOUBLE) AS total_spend,
  coalesce(spend.a, 0.0) AS avg_order_value, coalesce(rev.a, 0.0) AS avg_review_score,
  coalesce(inst.a, 0.0) AS avg_installments
  FROM labels_c l LEFT JOIN freq ON l.customer_id = freq.customer_id
  LEFT JOIN spend ON l.customer_id = spend.customer_id LEFT JOIN rev ON l.customer_id = rev.customer_id
  LEFT JOIN inst ON l.customer_id = inst.customer_id)
"""

CHURN_FEATURES_SQL = clean_tables_sql("orders_c", "items_c", "reviews_c", "payments_c") + _FEATURES_CTE + \
    "SELECT * FROM features_c"

CHURN_RULE_SCORE_SQL = clean_tables_sql("orders_c", "items_c", "reviews_c", "payments_c") + _FEATURES_CTE + """
, sc AS (SELECT customer_id, CAST(least(100, (CASE WHEN order_frequency = 1 THEN 40 ELSE 0 END)
    + (CASE WHEN total_spend < 100 THEN 20 ELSE 0 END) + (CASE WHEN avg_review_score < 3 THEN 25 ELSE 0 END)
    + (CASE WHEN avg_installments > 6 THEN 15 ELSE 0 END)) AS INTEGER) AS score FROM features_c)
SELECT customer_id, score,
  CASE WHEN score >= 60 THEN 'High' WHEN score >= 30 THEN 'Medium' ELSE 'Low' END AS risk,
  CASE WHEN score >= 60 THEN 'Send retention offer or discount coupon immediately.'
       WHEN score >= 30 THEN 'Send re-engagement email within 7 days.'
       ELSE 'Continue standard engagement.' END AS action
FROM sc
"""

STRATIFIED_SPLIT_SQL = clean_tables_sql("orders_c", "items_c", "reviews_c", "payments_c") + _FEATURES_CTE + """
, h AS (SELECT customer_id, churned, md5('42:' || customer_id) AS hh FROM features_c),
r AS (SELECT customer_id, churned, row_number() OVER (PARTITION BY churned ORDER BY hh, customer_id) AS rk,
             count(*) OVER (PARTITION BY churned) AS n FROM h)
SELECT customer_id, churned, CASE WHEN rk <= (400 * n + 1000) // 2000 THEN 'test' ELSE 'train' END AS split FROM r
"""
