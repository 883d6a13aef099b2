"""Payment reports: installment comparison, method mix and paid amount by type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions import cents, half_up, ratio_half_up
from mercato.operators import with_share
from mercato.plans.sales import delivered_orders
from mercato.plans.cleaning import clean_tables_sql


def _order_values(orders: DataFrame, items: DataFrame, payments: DataFrame, fanout: bool) -> DataFrame:
    """Per delivered order with lines and payments: value and payment group.

    Lines and payments are each reduced to one row per order before the
    join. With ``fanout`` the value is the line total times the order's
    payment rows, which is what summing over a join of lines with payments
    yields; without it, the true line total.
    """
    line_sum = items.groupBy("order_id").agg(F.sum("price").alias("_items"))
    pay = payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("_pays"),
                                           F.max("payment_installments").alias("_inst"))
    per_order = (delivered_orders(orders).select("order_id")
                 .join(line_sum, "order_id").join(pay, "order_id"))
    value = F.col("_items") * F.col("_pays") if fanout else F.col("_items")
    return per_order.select(
        "order_id",
        F.when(F.col("_inst") > 1, F.lit("Installment")).otherwise(F.lit("Single Payment")).alias("payment_group"),
        value.cast("decimal(38,2)").alias("order_value"),
    )


def _value_stats(values: DataFrame) -> DataFrame:
    stats = values.groupBy("payment_group").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("order_value").alias("_sum"), F.count("order_value").alias("_cnt"),
        F.min("order_value").alias("_min"), F.max("order_value").alias("_max"),
        F.stddev_samp(F.col("order_value").cast("double")).alias("_std"))
    return stats.select(
        "payment_group", "total_orders",
        ratio_half_up(cents("_sum"), F.col("_cnt") * 100, 2).alias("avg_order_value"),
        half_up("_min", 2).alias("min_order_value"),
        half_up("_max", 2).alias("max_order_value"),
        half_up("_std", 2).alias("std_dev"),
    ).orderBy("payment_group")


def installment_comparison(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Order value statistics, installments versus single payment, values multiplied by payment rows."""
    return _value_stats(_order_values(orders, items, payments, fanout=True))


def installment_comparison_by_order(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """As ``installment_comparison`` with each order's true line total."""
    return _value_stats(_order_values(orders, items, payments, fanout=False))


def order_payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order, what its lines charge against what was paid, to find payments that don't add up.

    Both amounts are summed per order before the joins, so neither multiplies the
    other. An amount with an unknown part, or without any row, is null.
    """
    whole = lambda amount: F.when(F.count_if(amount.isNull()) == 0, F.sum(amount)).cast("decimal(28,2)")
    charged = items.groupBy("order_id").agg(whole(F.col("price") + F.col("freight_value")).alias("charged"))
    paid = payments.groupBy("order_id").agg(whole(F.col("payment_value")).alias("paid"))
    return (orders.select("order_id", "order_status").join(charged, "order_id", "left").join(paid, "order_id", "left")
            .withColumn("difference", (F.col("paid") - F.col("charged")).cast("decimal(28,2)")))


def payment_method_mix(payments: DataFrame) -> DataFrame:
    """Share of payment rows per non-null payment type, all orders, largest first."""
    counts = (payments.filter(F.col("payment_type").isNotNull())
              .groupBy("payment_type").agg(F.count(F.lit(1)).alias("n")))
    return with_share(counts, "n", "pct").orderBy(F.col("n").desc(), F.col("payment_type").asc())


def revenue_by_payment_type(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Paid amount and payment rows of delivered orders per non-null payment type."""
    delivered = delivered_orders(orders).select("order_id")
    paid = payments.join(delivered, "order_id", "left_semi").filter(F.col("payment_type").isNotNull())
    return (paid.groupBy("payment_type")
            .agg(F.coalesce(F.sum("payment_value"), F.lit(0)).cast("double").alias("revenue"),
                 F.count(F.lit(1)).alias("payments"))
            .orderBy(F.col("revenue").desc(), F.col("payment_type").asc()))


INSTALLMENT_BUCKETS = ("1", "2-3", "4-6", "7-12", "13+", "Unknown")


def payment_installment_buckets(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Delivered orders and their paid value by the order's largest installment count.

    Buckets: 1 (also 0), 2-3, 4-6, 7-12, 13+, and Unknown when no payment row
    of the order states installments. Payments are reduced to one row per
    order before the join with delivered orders; ``pct`` is the bucket's
    share of those orders.
    """
    per_order = payments.groupBy("order_id").agg(F.max("payment_installments").alias("_inst"),
                                                 F.sum("payment_value").alias("_paid"))
    paid = per_order.join(delivered_orders(orders).select("order_id"), "order_id")
    n = F.col("_inst")
    bucket = (F.when(n.isNull(), "Unknown").when(n <= 1, "1").when(n <= 3, "2-3").when(n <= 6, "4-6")
              .when(n <= 12, "7-12").otherwise("13+"))
    counts = paid.groupBy(bucket.alias("installments")).agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("_paid"), F.lit(0)).cast("double").alias("paid_value"))
    order = F.array_position(F.array(*[F.lit(b) for b in INSTALLMENT_BUCKETS]), F.col("installments"))
    return with_share(counts, "orders", "pct").orderBy(order)


# Reference SQL (DuckDB dialect) over the raw exports; tests compare with it.

def _installment_sql(fanout: bool) -> str:
    value = "l.s * p.n" if fanout else "l.s"
    return clean_tables_sql("orders_c", "items_c", "payments_c") + f"""
, l AS (SELECT order_id, sum(price) AS s FROM items_c GROUP BY 1),
p AS (SELECT order_id, count(*) AS n, max(payment_installments) AS mi FROM payments_c GROUP BY 1),
v AS (SELECT CASE WHEN p.mi > 1 THEN 'Installment' ELSE 'Single Payment' END AS payment_group,
             CAST({value} AS DECIMAL(38,2)) AS order_value
      FROM orders_c o JOIN l ON o.order_id = l.order_id JOIN p ON o.order_id = p.order_id
      WHERE o.order_status = 'delivered'),
g AS (SELECT payment_group, count(*) AS n, sum(order_value) AS s, count(order_value) AS c,
             min(order_value) AS mn, max(order_value) AS mx, stddev_samp(CAST(order_value AS DOUBLE)) AS sd
      FROM v GROUP BY 1)
SELECT payment_group, CAST(n AS BIGINT) AS total_orders,
  CASE WHEN c > 0 THEN CAST((2 * CAST(s * 100 AS HUGEINT) + c) // (2 * c) AS DOUBLE) / 100 END
    AS avg_order_value,
  CAST(round(mn, 2) AS DOUBLE) AS min_order_value, CAST(round(mx, 2) AS DOUBLE) AS max_order_value,
  CAST(round(CAST(sd AS DECIMAL(38,10)), 2) AS DOUBLE) AS std_dev
FROM g ORDER BY 1
"""


INSTALLMENT_COMPARISON_SQL = _installment_sql(True)
INSTALLMENT_COMPARISON_BY_ORDER_SQL = _installment_sql(False)

PAYMENT_METHOD_MIX_SQL = clean_tables_sql("payments_c") + """
SELECT payment_type, CAST(count(*) AS BIGINT) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM payments_c WHERE payment_type IS NOT NULL GROUP BY 1 ORDER BY n DESC, payment_type
"""

REVENUE_BY_PAYMENT_TYPE_SQL = clean_tables_sql("orders_c", "payments_c") + """
SELECT payment_type, CAST(coalesce(sum(payment_value), 0) AS DOUBLE) AS revenue, CAST(count(*) AS BIGINT) AS payments
FROM payments_c WHERE payment_type IS NOT NULL
  AND order_id IN (SELECT order_id FROM orders_c WHERE order_status = 'delivered')
GROUP BY 1 ORDER BY revenue DESC, payment_type
"""

PAYMENT_INSTALLMENT_BUCKETS_SQL = clean_tables_sql("orders_c", "payments_c") + """
, p AS (SELECT order_id, max(payment_installments) AS n, sum(payment_value) AS paid FROM payments_c GROUP BY 1),
b AS (SELECT CASE WHEN n IS NULL THEN 'Unknown' WHEN n <= 1 THEN '1' WHEN n <= 3 THEN '2-3' WHEN n <= 6 THEN '4-6'
                  WHEN n <= 12 THEN '7-12' ELSE '13+' END AS installments, paid
      FROM p WHERE order_id IN (SELECT order_id FROM orders_c WHERE order_status = 'delivered')),
g AS (SELECT installments, count(*) AS orders, CAST(coalesce(sum(paid), 0) AS DOUBLE) AS paid_value FROM b GROUP BY 1)
SELECT installments, CAST(orders AS BIGINT) AS orders, paid_value, 100.0 * orders / sum(orders) OVER () AS pct FROM g
"""
