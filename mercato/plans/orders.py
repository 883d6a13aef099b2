"""Order-level reports: funnel, status mix and buyer activity by month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions import month_start, pct_half_up
from mercato.operators import with_share
from mercato.plans.cleaning import clean_tables_sql


def order_funnel(orders: DataFrame) -> DataFrame:
    """Distinct orders placed, not canceled, handed to the carrier and delivered.

    The stages are independent tests on each order (a delivery date counts
    whatever the status), so they need not nest. Rates are percentages of
    all orders to one decimal. The cleaned table has one row per id, so plain
    conditional counts are distinct counts.
    """
    known = F.col("order_id").isNotNull()
    counts = orders.agg(
        F.count_if(known).alias("total_orders"),
        F.count_if(known & F.col("order_status").isNotNull() & (F.col("order_status") != "canceled"))
        .alias("approved_orders"),
        F.count_if(known & F.col("order_delivered_carrier_date").isNotNull()).alias("shipped_orders"),
        F.count_if(known & F.col("order_delivered_customer_date").isNotNull()).alias("delivered_orders"),
    )
    return counts.select(
        "total_orders", "approved_orders", "shipped_orders", "delivered_orders",
        pct_half_up("approved_orders", "total_orders", 1).alias("approval_rate"),
        pct_half_up("delivered_orders", "total_orders", 1).alias("delivery_rate"),
    )


def order_status_breakdown(orders: DataFrame) -> DataFrame:
    """Orders per cleaned status (null is its own status) with their share."""
    counts = orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("n"))
    return with_share(counts, "n", "pct").orderBy(F.col("n").desc(), F.col("order_status").asc_nulls_last())


def monthly_active_customers(orders: DataFrame) -> DataFrame:
    """Distinct buyers with an order in each purchase month, any status."""
    return (orders.filter(F.col("order_purchase_timestamp").isNotNull())
            .groupBy(month_start("order_purchase_timestamp").alias("month"))
            .agg(F.count_distinct("customer_id").alias("customers"))
            .orderBy("month"))


def approx_monthly_active_customers(orders: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct buyers per purchase month from HyperLogLog sketches, for very long histories.

    The months are exact; each count is estimated from a DataSketches HLL
    sketch with ``2**lg_k`` buckets (relative standard error about
    ``1.04 / sqrt(2**lg_k)``, 0.8% at the default). Sketches are small and
    mergeable, so the aggregate never holds the buyer ids themselves.
    """
    return (orders.filter(F.col("order_purchase_timestamp").isNotNull())
            .groupBy(month_start("order_purchase_timestamp").alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("customers"))
            .select("month", F.col("customers").cast("bigint").alias("customers"))
            .orderBy("month"))


def monthly_new_customers(orders: DataFrame) -> DataFrame:
    """Buyers per calendar month of their first order, any status."""
    first = (orders.filter(F.col("customer_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
             .groupBy("customer_id").agg(F.min("order_purchase_timestamp").alias("_first")))
    return (first.groupBy(month_start("_first").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy("month"))


# Reference SQL (DuckDB dialect) over the raw exports; tests compare with it.

def _sql_pct1(part: str, whole: str) -> str:
    return f"CASE WHEN {whole} > 0 THEN CAST((2000 * {part} + {whole}) // (2 * {whole}) AS DOUBLE) / 10 END"


ORDER_FUNNEL_SQL = clean_tables_sql("orders_c") + """
, c AS (SELECT count(DISTINCT order_id) AS t,
  count(DISTINCT order_id) FILTER (WHERE order_status IS NOT NULL AND order_status <> 'canceled') AS a,
  count(DISTINCT order_id) FILTER (WHERE order_delivered_carrier_date IS NOT NULL) AS s,
  count(DISTINCT order_id) FILTER (WHERE order_delivered_customer_date IS NOT NULL) AS d FROM orders_c)
SELECT CAST(t AS BIGINT) AS total_orders, CAST(a AS BIGINT) AS approved_orders, CAST(s AS BIGINT) AS shipped_orders,
  CAST(d AS BIGINT) AS delivered_orders, """ + _sql_pct1("a", "t") + " AS approval_rate, " + _sql_pct1("d", "t") + \
    """ AS delivery_rate FROM c
"""

ORDER_STATUS_BREAKDOWN_SQL = clean_tables_sql("orders_c") + """
SELECT order_status, CAST(count(*) AS BIGINT) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM orders_c GROUP BY 1
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = clean_tables_sql("orders_c") + """
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM orders_c WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1 ORDER BY 1
"""

MONTHLY_NEW_CUSTOMERS_SQL = clean_tables_sql("orders_c") + """
, f AS (SELECT customer_id, min(order_purchase_timestamp) AS first_ts FROM orders_c
        WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY 1)
SELECT CAST(date_trunc('month', first_ts) AS DATE) AS month, CAST(count(*) AS BIGINT) AS n
FROM f GROUP BY 1 ORDER BY 1
"""
