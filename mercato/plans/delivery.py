"""Delivery reports: durations, histogram, punctuality and per-state means."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions import floor_days_between, pct, pct_half_up, ratio_half_up
from mercato.plans.sales import delivered_orders
from mercato.plans.cleaning import clean_tables_sql, sql_floor_days


def delivery_durations(orders: DataFrame) -> DataFrame:
    """Per delivered order: whole days from purchase to delivery, and of delay past the estimate.

    Whole days are floored, so an hour early is -1; negative values are kept.
    """
    return delivered_orders(orders).select(
        "order_id",
        floor_days_between("order_delivered_customer_date", "order_purchase_timestamp").alias("delivery_days"),
        floor_days_between("order_delivered_customer_date", "order_estimated_delivery_date").alias("delay_days"),
    )


def delivery_histogram(durations: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histogram of ``delivery_days`` with all ``bins`` bins, empty ones as 0.

    Bins are ``[lo, hi)`` except the last, which also holds the maximum. A
    constant column spans value +- 0.5. The bin of each value is computed
    from the bin edges themselves, so a value on an edge lands where the
    edge comparison puts it. The data is read once, to count rows per
    distinct day value; bounds and bins are then worked out on that small
    table (one row per distinct value).
    """
    values = (durations.filter(F.col("delivery_days").isNotNull())
              .groupBy(F.col("delivery_days").cast("double").alias("v")).agg(F.count(F.lit(1)).alias("_k")))
    # One row per distinct day value: a window over all of them is a small single-task sort.
    everything = Window.partitionBy()
    mn, mx = F.min("v").over(everything), F.max("v").over(everything)
    stats = values.select("v", "_k", F.when(mn == mx, mn - 0.5).otherwise(mn).alias("_lo0"),
                          F.when(mn == mx, mx + 0.5).otherwise(mx).alias("_hi0"))
    stats = stats.withColumn("_w", (F.col("_hi0") - F.col("_lo0")) / F.lit(bins))

    def edge(b):
        return F.col("_lo0") + b * F.col("_w")

    guess = F.least(F.greatest(F.floor((F.col("v") - F.col("_lo0")) / F.col("_w")), F.lit(0)), F.lit(bins - 1))
    binned = stats.withColumn("_b", guess)
    binned = binned.withColumn("_b", F.when(F.col("v") < edge(F.col("_b")), F.col("_b") - 1).otherwise(F.col("_b")))
    binned = binned.withColumn("_b", F.when((F.col("_b") < bins - 1) & (F.col("v") >= edge(F.col("_b") + 1)),
                                            F.col("_b") + 1).otherwise(F.col("_b")))
    counts = binned.groupBy(F.greatest(F.col("_b"), F.lit(0)).cast("int").alias("bin")).agg(F.sum("_k").alias("n"))
    grid = stats.select("_lo0", "_w").limit(1).select(
        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"), "_lo0", "_w")
    return (grid.join(counts, "bin", "left")
            .select("bin", edge(F.col("bin")).alias("lo"), edge(F.col("bin") + 1).alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).alias("n"))
            .orderBy("bin"))


def delivery_punctuality(durations: DataFrame) -> DataFrame:
    """Mean delivery days and on-time (delay <= 0) versus late (delay > 0) counts."""
    counts = durations.agg(
        F.avg("delivery_days").alias("avg_delivery_days"),
        F.count_if(F.col("delay_days") <= 0).alias("on_time"),
        F.count_if(F.col("delay_days") > 0).alias("late"),
    )
    return counts.select("avg_delivery_days", "on_time", "late",
                         pct("late", F.col("on_time") + F.col("late")).alias("late_pct"))


def delivery_days_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean whole delivery days per buyer state, and how many orders were averaged."""
    days = delivered_orders(orders).select(
        "customer_id",
        floor_days_between("order_delivered_customer_date", "order_purchase_timestamp").alias("_days"),
    ).filter(F.col("_days").isNotNull())
    per_buyer = days.groupBy("customer_id").agg(F.sum("_days").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    return (per_buyer.join(customers.select("customer_id", "customer_state"), "customer_id")
            .filter(F.col("customer_state").isNotNull())
            .groupBy("customer_state")
            .agg((F.sum("_sum") / F.sum("_n")).alias("avg_days"), F.sum("_n").alias("orders"))
            .orderBy("customer_state"))


def delivery_days_quantiles(durations: DataFrame, quantiles=(0.25, 0.5, 0.75, 0.9, 0.99),
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``delivery_days`` (Greenwald-Khanna sketch, rank error 1/accuracy)."""
    values = durations.filter(F.col("delivery_days").isNotNull())
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = values.agg(F.percentile_approx("delivery_days", qs, accuracy).alias("_est"),
                     F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 0)
    zipped = est.select(F.explode(F.arrays_zip(qs.alias("quantile"), F.col("_est").alias("delivery_days"))).alias("z"))
    return zipped.select(F.col("z.quantile").alias("quantile"),
                         F.col("z.delivery_days").cast("bigint").alias("delivery_days")).orderBy("quantile")


def late_delivery_review_impact(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review scores of on-time versus late deliveries, counted over review rows.

    Late compares exact timestamps; an unknown estimate counts as late.
    """
    delivered = delivered_orders(orders).filter(F.col("order_delivered_customer_date").isNotNull()).select(
        "order_id",
        F.when(F.col("order_delivered_customer_date") <= F.col("order_estimated_delivery_date"), F.lit("On Time"))
        .otherwise(F.lit("Late")).alias("delivery_type"),
    )
    rows = reviews.select("order_id", "review_score").join(delivered, "order_id")
    per_type = rows.groupBy("delivery_type").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("review_score").alias("_sum"), F.count("review_score").alias("_cnt"))
    total = per_type.select(F.sum("total_orders")).scalar()
    return per_type.select(
        "delivery_type", "total_orders",
        ratio_half_up("_sum", "_cnt", 2).alias("avg_review_score"),
        pct_half_up("total_orders", total, 1).alias("percentage"),
    ).orderBy("delivery_type")


def seller_delivery_performance(orders: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller: delivered orders with a delivery date, how many arrived a whole day or more late, and the mean delay.

    Each (seller, order) pair counts once, however many of the order's lines
    the seller shipped; pairs are formed by a distinct over the two keys
    before the per-seller aggregate.
    """
    delivered = delivered_orders(orders).filter(F.col("order_delivered_customer_date").isNotNull()).select(
        "order_id",
        floor_days_between("order_delivered_customer_date", "order_estimated_delivery_date").alias("_delay"))
    pairs = (items.select("order_id", "seller_id").filter(F.col("seller_id").isNotNull()).distinct()
             .join(delivered, "order_id"))
    per_seller = pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("_delay") >= 1).alias("late_orders"),
        F.avg("_delay").alias("avg_delay_days"))
    return (per_seller.join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
            .select("seller_id", "seller_state", "orders", "late_orders",
                    pct("late_orders", "orders").alias("late_pct"), "avg_delay_days")
            .orderBy(F.col("late_pct").desc(), F.col("seller_id").asc()))


# Reference SQL (DuckDB dialect) over the raw exports; tests compare with it.

DELIVERY_DURATIONS_SQL = clean_tables_sql("orders_c") + """
SELECT order_id, """ + sql_floor_days("order_delivered_customer_date", "order_purchase_timestamp") + \
    """ AS delivery_days, """ + sql_floor_days("order_delivered_customer_date", "order_estimated_delivery_date") + \
    """ AS delay_days FROM orders_c WHERE order_status = 'delivered'
"""

DELIVERY_HISTOGRAM_SQL = "WITH d AS (" + DELIVERY_DURATIONS_SQL + """),
v AS (SELECT CAST(delivery_days AS DOUBLE) AS v FROM d WHERE delivery_days IS NOT NULL),
b AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo0,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi0 FROM v HAVING count(*) > 0),
g AS (SELECT CAST(i AS INTEGER) AS bin, lo0 + i * ((hi0 - lo0) / 50) AS lo, lo0 + (i + 1) * ((hi0 - lo0) / 50) AS hi,
             hi0 FROM b, range(50) r(i))
SELECT g.bin, g.lo, g.hi, CAST(count(v.v) AS BIGINT) AS n
FROM g LEFT JOIN v ON v.v >= g.lo AND (v.v < g.hi OR (g.bin = 49 AND v.v <= g.hi0))
GROUP BY g.bin, g.lo, g.hi ORDER BY g.bin
"""

DELIVERY_PUNCTUALITY_SQL = "WITH d AS (" + DELIVERY_DURATIONS_SQL + """),
c AS (SELECT avg(delivery_days) AS a, count(*) FILTER (WHERE delay_days <= 0) AS on_time,
             count(*) FILTER (WHERE delay_days > 0) AS late FROM d)
SELECT a AS avg_delivery_days, CAST(on_time AS BIGINT) AS on_time, CAST(late AS BIGINT) AS late,
  CASE WHEN on_time + late > 0 THEN 100.0 * late / (on_time + late) END AS late_pct FROM c
"""

DELIVERY_DAYS_BY_STATE_SQL = clean_tables_sql("orders_c", "customers_c") + """
, d AS (SELECT customer_id, """ + sql_floor_days("order_delivered_customer_date", "order_purchase_timestamp") + \
    """ AS days FROM orders_c WHERE order_status = 'delivered')
SELECT c.customer_state, avg(d.days) AS avg_days, CAST(count(*) AS BIGINT) AS orders
FROM d JOIN customers_c c ON d.customer_id = c.customer_id
WHERE d.days IS NOT NULL AND c.customer_state IS NOT NULL GROUP BY 1 ORDER BY 1
"""

LATE_DELIVERY_REVIEW_IMPACT_SQL = clean_tables_sql("orders_c", "reviews_c") + """
, r AS (SELECT CASE WHEN o.order_delivered_customer_date <= o.order_estimated_delivery_date THEN 'On Time'
               ELSE 'Late' END AS delivery_type, rv.review_score
        FROM reviews_c rv JOIN orders_c o ON rv.order_id = o.order_id
        WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL),
g AS (SELECT delivery_type, count(*) AS n, sum(review_score) AS s, count(review_score) AS c FROM r GROUP BY 1)
SELECT delivery_type, CAST(n AS BIGINT) AS total_orders,
  CASE WHEN c > 0 THEN CAST((200 * s + c) // (2 * c) AS DOUBLE) / 100 END AS avg_review_score,
  CAST((2000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ()) AS DOUBLE) / 10 AS percentage
FROM g ORDER BY 1
"""

SELLER_DELIVERY_PERFORMANCE_SQL = clean_tables_sql("orders_c", "items_c", "sellers_c") + """
, d AS (SELECT order_id, """ + sql_floor_days("order_delivered_customer_date", "order_estimated_delivery_date") + \
    """ AS delay FROM orders_c WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
pairs AS (SELECT DISTINCT i.order_id, i.seller_id FROM items_c i WHERE i.seller_id IS NOT NULL),
g AS (SELECT p.seller_id, count(*) AS n, count(*) FILTER (WHERE d.delay >= 1) AS late, avg(d.delay) AS a
      FROM pairs p JOIN d ON p.order_id = d.order_id GROUP BY 1)
SELECT g.seller_id, s.seller_state, CAST(g.n AS BIGINT) AS orders, CAST(g.late AS BIGINT) AS late_orders,
  100.0 * g.late / g.n AS late_pct, g.a AS avg_delay_days
FROM g LEFT JOIN sellers_c s ON g.seller_id = s.seller_id ORDER BY late_pct DESC, g.seller_id
"""
