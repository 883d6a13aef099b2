"""Buyer reports: lifetime value, repeat mix, cohorts, RFM and buyers by state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions import cents, floor_days_between, month_start, pct, ratio_half_up, round_money
from mercato.operators import with_share, with_tiles
from mercato.plans.cleaning import clean_tables_sql, sql_floor_days
from mercato.plans.sales import delivered_orders, delivered_sales
from mercato.session import checkpointed

CLV_SEGMENTS = {1: "High Value", 2: "Mid Value", 3: "Low Value", 4: "Churned Risk"}


def customer_lifetime_value(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per buyer: delivered orders with lines, spend, lifespan, order value, quartile and segment.

    Lines are summed per order first; a null buyer id is one buyer. Quartiles
    follow spend descending (unknown spend first), ties by buyer id, as
    consecutive groups whose sizes differ by at most one. The buyers are
    stored once, and three cut points found by scanning them tell the quartiles.
    """
    per_order = items.groupBy("order_id").agg(F.sum("price").alias("_spent"))
    delivered = delivered_orders(orders).select("order_id", "customer_id", "order_purchase_timestamp")
    per_buyer = delivered.join(per_order, "order_id").groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        round_money(F.sum("_spent")).alias("_total"),
        F.min("order_purchase_timestamp").alias("_first"),
        F.max("order_purchase_timestamp").alias("_last"))
    tiled = with_tiles(checkpointed(per_buyer), {"clv_quartile": (-cents("_total"), F.col("customer_id"))}, 4)
    segment = F.create_map(*[x for k, v in CLV_SEGMENTS.items() for x in (F.lit(k), F.lit(v))])
    return tiled.select(
        "customer_id", "total_orders",
        F.col("_total").cast("double").alias("total_spent"),
        floor_days_between("_last", "_first").alias("customer_lifespan_days"),
        ratio_half_up(cents("_total"), F.col("total_orders") * 100, 2).alias("avg_order_value"),
        "clv_quartile",
        segment[F.col("clv_quartile")].alias("clv_segment"),
    )


def repeat_customer_mix(orders: DataFrame) -> DataFrame:
    """Buyers by delivered order count: one-time (1), occasional (2-3), loyal (more), with shares."""
    per_buyer = delivered_orders(orders).groupBy("customer_id").agg(F.count_distinct("order_id").alias("_n"))
    typed = per_buyer.select(
        F.when(F.col("_n") == 1, "One-Time").when(F.col("_n").between(2, 3), "Occasional")
        .otherwise("Loyal").alias("customer_type"))
    counts = typed.groupBy("customer_type").agg(F.count(F.lit(1)).alias("customer_count"))
    return with_share(counts, "customer_count", "percentage", digits=1) \
        .orderBy(F.col("customer_count").desc(), F.col("customer_type").asc())


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Monthly cohorts by first delivered purchase and the share active in each later month.

    Orders are reduced to one row per buyer and month first, so a buyer with
    many orders has as few rows as months when the buyer's first month is joined.
    """
    base = (delivered_orders(orders)
            .filter(F.col("customer_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
            .select("customer_id", month_start("order_purchase_timestamp").alias("_month")).distinct())
    cohorts = base.groupBy("customer_id").agg(F.min("_month").alias("cohort_month"))
    active = (base.join(cohorts, "customer_id")
              .select("customer_id", "cohort_month",
                      F.months_between("_month", "cohort_month").cast("int").alias("month_offset"))
              .groupBy("cohort_month", "month_offset")
              .agg(F.count(F.lit(1)).alias("customers")))
    sizes = active.filter(F.col("month_offset") == 0).select("cohort_month", F.col("customers").alias("_size"))
    return (active.join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "customers", pct("customers", "_size").alias("retention_pct"))
            .orderBy("cohort_month", "month_offset"))


def repeat_purchase_interval(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Whole days between a buyer's consecutive delivered purchases, summarised per buyer state.

    Shows how soon buyers of a region come back. Orders at the same time are 0
    days apart. Intervals are counted per buyer and length before buyers are joined, and
    the median is found in those counts.
    """
    bought = delivered_orders(orders).filter(F.col("customer_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
    before = F.lag("order_purchase_timestamp").over(Window.partitionBy("customer_id").orderBy("order_purchase_timestamp"))
    intervals = (bought.select("customer_id", "order_purchase_timestamp", before.alias("_before"))
                 .filter(F.col("_before").isNotNull())
                 .groupBy("customer_id", floor_days_between("order_purchase_timestamp", "_before").alias("_days"))
                 .agg(F.count(F.lit(1)).alias("_n")))
    return (intervals.join(customers.select("customer_id", "customer_state"), "customer_id")
            .filter(F.col("customer_state").isNotNull())
            .groupBy("customer_state")
            .agg(F.count_distinct("customer_id").alias("buyers"), F.sum("_n").alias("intervals"),
                 (F.sum(F.col("_days") * F.col("_n")) / F.sum("_n")).alias("avg_days"),
                 F.percentile("_days", 0.5, F.col("_n")).alias("median_days"))
            .orderBy("customer_state"))


def rfm_segments(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Recency, frequency and monetary quintiles (5 is best) per buyer and a segment from their sum.

    The buyers' measures are stored once. The twelve cut points come from the same scans of them.
    """
    sales = delivered_sales(orders.select("order_id", "order_status", "customer_id", "order_purchase_timestamp"),
                            items.select("order_id", "price"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    per_buyer = (sales.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.timestamp_diff("MICROSECOND", epoch, F.max("order_purchase_timestamp")).alias("_recency"),
        F.count_distinct("order_id").alias("_frequency"),
        cents(F.sum("price")).alias("_monetary")))
    measures = {"r": "_recency", "f": "_frequency", "m": "_monetary"}
    scored = with_tiles(checkpointed(per_buyer), {out: (F.col(c), F.col("customer_id")) for out, c in measures.items()}, 5)
    total = F.col("r") + F.col("f") + F.col("m")
    return scored.select(
        "customer_id", "r", "f", "m",
        F.when(total >= 13, "Champion").when(total >= 10, "Loyal").when(total >= 7, "Potential")
        .otherwise("At Risk").alias("segment"))


def customers_by_state(customers: DataFrame) -> DataFrame:
    """Distinct buyers per non-null state, buyers without orders included."""
    return (customers.filter(F.col("customer_state").isNotNull())
            .groupBy("customer_state").agg(F.count_distinct("customer_id").alias("n"))
            .orderBy(F.col("n").desc(), F.col("customer_state").asc()))



# Reference SQL (DuckDB dialect) over the raw exports; tests compare with it.

CUSTOMER_LIFETIME_VALUE_SQL = clean_tables_sql("orders_c", "items_c") + """
, l AS (SELECT order_id, sum(price) AS s FROM items_c GROUP BY 1),
b AS (SELECT o.customer_id, count(DISTINCT o.order_id) AS n, round(sum(l.s), 2) AS total,
             min(o.order_purchase_timestamp) AS f, max(o.order_purchase_timestamp) AS la
      FROM orders_c o JOIN l ON o.order_id = l.order_id WHERE o.order_status = 'delivered' GROUP BY 1),
q AS (SELECT *, CAST(ntile(4) OVER (ORDER BY total DESC NULLS FIRST, customer_id ASC NULLS FIRST) AS INTEGER) AS t FROM b)
SELECT customer_id, CAST(n AS BIGINT) AS total_orders, CAST(total AS DOUBLE) AS total_spent,
  """ + sql_floor_days("la", "f") + """ AS customer_lifespan_days,
  CAST((2 * CAST(total * 100 AS HUGEINT) + n) // (2 * n) AS DOUBLE) / 100 AS avg_order_value,
  t AS clv_quartile,
  CASE t WHEN 1 THEN 'High Value' WHEN 2 THEN 'Mid Value' WHEN 3 THEN 'Low Value' ELSE 'Churned Risk' END AS clv_segment
FROM q
"""

REPEAT_CUSTOMER_MIX_SQL = clean_tables_sql("orders_c") + """
, b AS (SELECT customer_id, count(DISTINCT order_id) AS n FROM orders_c WHERE order_status = 'delivered' GROUP BY 1),
t AS (SELECT CASE WHEN n = 1 THEN 'One-Time' WHEN n BETWEEN 2 AND 3 THEN 'Occasional' ELSE 'Loyal' END AS customer_type
      FROM b),
g AS (SELECT customer_type, count(*) AS c FROM t GROUP BY 1)
SELECT customer_type, CAST(c AS BIGINT) AS customer_count,
  CAST((2000 * c + sum(c) OVER ()) // (2 * sum(c) OVER ()) AS DOUBLE) / 10 AS percentage
FROM g ORDER BY c DESC, customer_type
"""

COHORT_RETENTION_SQL = clean_tables_sql("orders_c") + """
, base AS (SELECT customer_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS m FROM orders_c
           WHERE order_status = 'delivered' AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
co AS (SELECT customer_id, min(m) AS cohort_month FROM base GROUP BY 1),
a AS (SELECT co.cohort_month, CAST(date_diff('month', co.cohort_month, base.m) AS INTEGER) AS month_offset,
             count(DISTINCT base.customer_id) AS customers
      FROM base JOIN co ON base.customer_id = co.customer_id GROUP BY 1, 2)
SELECT a.cohort_month, a.month_offset, CAST(a.customers AS BIGINT) AS customers,
  100.0 * a.customers / s.customers AS retention_pct
FROM a JOIN a s ON s.cohort_month = a.cohort_month AND s.month_offset = 0
ORDER BY 1, 2
"""

RFM_SEGMENTS_SQL = clean_tables_sql("orders_c", "items_c") + """
, s AS (SELECT o.customer_id, o.order_id, o.order_purchase_timestamp, i.price
        FROM orders_c o JOIN items_c i ON o.order_id = i.order_id
        WHERE o.order_status = 'delivered' AND o.customer_id IS NOT NULL),
b AS (SELECT customer_id, max(order_purchase_timestamp) AS rec, count(DISTINCT order_id) AS fr, sum(price) AS mo
      FROM s GROUP BY 1),
q AS (SELECT customer_id,
  CAST(ntile(5) OVER (ORDER BY rec ASC NULLS FIRST, customer_id) AS INTEGER) AS r,
  CAST(ntile(5) OVER (ORDER BY fr ASC NULLS FIRST, customer_id) AS INTEGER) AS f,
  CAST(ntile(5) OVER (ORDER BY mo ASC NULLS FIRST, customer_id) AS INTEGER) AS m FROM b)
SELECT customer_id, r, f, m,
  CASE WHEN r + f + m >= 13 THEN 'Champion' WHEN r + f + m >= 10 THEN 'Loyal'
       WHEN r + f + m >= 7 THEN 'Potential' ELSE 'At Risk' END AS segment
FROM q
"""

CUSTOMERS_BY_STATE_SQL = clean_tables_sql("customers_c") + """
SELECT customer_state, CAST(count(DISTINCT customer_id) AS BIGINT) AS n FROM customers_c
WHERE customer_state IS NOT NULL GROUP BY 1 ORDER BY n DESC, customer_state
"""
