"""Revenue reports over delivered order lines.

Revenue is the sum of line ``price`` of orders whose status is ``delivered``.
Money stays ``DECIMAL`` until the last step so sums are exact; reports that
round do so half away from zero on the exact value.

Sales lines are aggregated to the grain a report needs (order, product,
buyer, seller) before any join with a dimension, so a hot product, seller or
buyer is collapsed by the partial aggregate before it reaches a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions import floor_days_between, month_start, pct, round_money
from mercato.operators import global_position, join_spread
from mercato.plans.cleaning import clean_tables_sql, sql_floor_days

SALES_COLUMNS = ("order_id", "customer_id", "order_purchase_timestamp", "order_delivered_customer_date",
                 "order_estimated_delivery_date", "order_item_id", "product_id", "seller_id", "price",
                 "freight_value")


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Cleaned orders whose status is ``delivered``."""
    return orders.filter(F.col("order_status") == "delivered")


def delivered_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order lines of delivered orders, with the order's buyer and dates.

    Exact repeats of a line stay separate rows; lines of unknown or
    undelivered orders are absent.
    """
    order_cols = [c for c in ("order_id", "customer_id", "order_purchase_timestamp",
                              "order_delivered_customer_date", "order_estimated_delivery_date")
                  if c in orders.columns]
    line_cols = [c for c in ("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
                 if c in items.columns]
    sales = delivered_orders(orders).select(*order_cols).join(items.select(*line_cols), "order_id")
    return sales.select(*[c for c in SALES_COLUMNS if c in sales.columns])


def cumulative_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Monthly delivered revenue, rounded to cents, and its running total.

    A null purchase time forms its own month, sorted last. The running total
    is over at most a few hundred month rows, so one small window suffices.
    """
    sales = delivered_sales(orders.select("order_id", "order_status", "order_purchase_timestamp"),
                            items.select("order_id", "price"))
    monthly = (sales.groupBy(month_start("order_purchase_timestamp").alias("month"))
               .agg(round_money(F.sum("price")).alias("monthly_revenue")))
    running = Window.orderBy(F.col("month").asc_nulls_last()).rowsBetween(Window.unboundedPreceding,
                                                                          Window.currentRow)
    return monthly.select(
        "month",
        F.col("monthly_revenue").cast("double").alias("monthly_revenue"),
        round_money(F.sum("monthly_revenue").over(running)).cast("double").alias("cumulative_revenue"),
    ).orderBy(F.col("month").asc_nulls_last())


def monthly_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Delivered revenue and distinct delivered orders per purchase month."""
    sales = delivered_sales(orders.select("order_id", "order_status", "order_purchase_timestamp"),
                            items.select("order_id", "price"))
    return (sales.filter(F.col("order_purchase_timestamp").isNotNull())
            .groupBy(month_start("order_purchase_timestamp").alias("month"))
            .agg(F.coalesce(F.sum("price"), F.lit(0)).cast("double").alias("revenue"),
                 F.count_distinct("order_id").alias("orders"))
            .orderBy("month"))


def mom_growth(monthly: DataFrame) -> DataFrame:
    """Month-over-month change of revenue, against the closest earlier month present."""
    prev = Window.orderBy("month")
    with_prev = monthly.select("month", "revenue", F.lag("revenue").over(prev).alias("prev_revenue"))
    return with_prev.withColumn(
        "growth_pct",
        F.when(F.col("prev_revenue") != 0,
               F.lit(100.0) * (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue")),
    ).orderBy("month")


def _sales_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue, orders and buyers of delivered orders with lines; lines are summed per order before the join."""
    per_order = items.groupBy("order_id").agg(F.sum("price").alias("_price"))
    sales = delivered_orders(orders).select("order_id", "customer_id").join(per_order, "order_id")
    return sales.agg(F.coalesce(F.sum("_price"), F.lit(0)).alias("_revenue"),
                     F.count(F.lit(1)).alias("total_orders"),
                     F.count_distinct("customer_id").alias("total_customers"))


def executive_kpis(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Headline figures: delivered revenue, delivered orders, order value, review mean.

    The review mean covers every review, whatever its order's status.
    """
    totals = _sales_totals(orders, items)
    return totals.select(
        F.col("_revenue").cast("double").alias("total_revenue"),
        "total_orders",
        F.when(F.col("total_orders") > 0,
               F.col("_revenue").cast("double") / F.col("total_orders")).alias("avg_order_value"),
        reviews.select(F.avg("review_score")).scalar().alias("avg_review_score"),
    )


def business_summary(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Executive figures plus distinct buyers and the late share of delivered orders.

    An order is late when delivered at least one whole day after its
    estimate; a delivered order with an unknown delay stays in the
    denominator.
    """
    totals = _sales_totals(orders, items)
    delay = floor_days_between("order_delivered_customer_date", "order_estimated_delivery_date")
    late = delivered_orders(orders).select(pct(F.count_if(delay >= 1), F.count(F.lit(1)))).scalar()
    return totals.select(
        F.col("_revenue").cast("double").alias("total_revenue"),
        "total_orders", "total_customers",
        F.when(F.col("total_orders") > 0,
               F.col("_revenue").cast("double") / F.col("total_orders")).alias("avg_order_value"),
        reviews.select(F.avg("review_score")).scalar().alias("avg_review_score"),
        late.alias("late_pct"),
    )


def _revenue_by(orders: DataFrame, items: DataFrame, key: str) -> DataFrame:
    """Delivered revenue per ``key`` of the sales lines (partial aggregate before any join)."""
    order_cols = ["order_id", "order_status"] + (["customer_id"] if key == "customer_id" else [])
    line_cols = ["order_id", "price"] + ([key] if key != "customer_id" else [])
    sales = delivered_sales(orders.select(*order_cols), items.select(*line_cols))
    return sales.groupBy(key).agg(F.sum("price").alias("_revenue"))


def top_categories(orders: DataFrame, items: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product categories with the highest delivered revenue (ties by name)."""
    by_product = _revenue_by(orders, items, "product_id")
    by_category = (by_product.join(products.select("product_id", "product_category_name"), "product_id")
                   .groupBy("product_category_name")
                   .agg(F.coalesce(F.sum("_revenue"), F.lit(0)).alias("_revenue")))
    top = by_category.orderBy(F.col("_revenue").desc(), F.col("product_category_name").asc()).limit(k)
    rank = Window.orderBy(F.col("_revenue").desc(), F.col("product_category_name").asc())
    return top.select("product_category_name", F.col("_revenue").cast("double").alias("revenue"),
                      F.row_number().over(rank).cast("int").alias("rank"))


def revenue_by_state(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered revenue per buyer state, ranked, with the top three marked."""
    by_buyer = _revenue_by(orders, items, "customer_id")
    by_state = (by_buyer.join(customers.select("customer_id", "customer_state"), "customer_id")
                .filter(F.col("customer_state").isNotNull())
                .groupBy("customer_state")
                .agg(F.coalesce(F.sum("_revenue"), F.lit(0)).alias("_revenue")))
    rank = Window.orderBy(F.col("_revenue").desc(), F.col("customer_state").asc())
    return (by_state.select("customer_state", F.col("_revenue").cast("double").alias("revenue"),
                            F.row_number().over(rank).cast("int").alias("rank"))
            .withColumn("is_top3", F.col("rank") <= 3)
            .orderBy("rank"))


def top_sellers(orders: DataFrame, items: DataFrame, sellers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the highest delivered revenue, with their state."""
    by_seller = (_revenue_by(orders, items, "seller_id").filter(F.col("seller_id").isNotNull())
                 .withColumn("_revenue", F.coalesce(F.col("_revenue"), F.lit(0))))
    top = by_seller.orderBy(F.col("_revenue").desc(), F.col("seller_id").asc()).limit(k)
    rank = Window.orderBy(F.col("_revenue").desc(), F.col("seller_id").asc())
    return (top.join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
            .select("seller_id", "seller_state", F.col("_revenue").cast("double").alias("revenue"),
                    F.row_number().over(rank).cast("int").alias("rank"))
            .orderBy("rank"))


def category_monthly_revenue(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Delivered revenue, orders and lines per purchase month and translated category.

    Lines of unknown products or with no purchase time are left out. An order
    counts once per category however many of its lines fall in it, so products
    are joined to single lines; a product with many of them is spread.
    """
    sales = delivered_sales(orders.select("order_id", "order_status", "order_purchase_timestamp"),
                            items.select("order_id", "product_id", "price"))
    return (join_spread(sales.filter(F.col("order_purchase_timestamp").isNotNull()),
                        products.select("product_id", "product_category_name"), "product_id", "order_id", items.select("product_id"))
            .groupBy(month_start("order_purchase_timestamp").alias("month"), "product_category_name")
            .agg(F.coalesce(F.sum("price"), F.lit(0)).cast("double").alias("revenue"),
                 F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"))
            .orderBy("month", "product_category_name"))


def seller_revenue_concentration(orders: DataFrame, items: DataFrame, tops=(1, 10, 50)) -> DataFrame:
    """Share of delivered revenue held by the top 1%, 10% and 50% of sellers.

    A high share of few sellers means that the marketplace depends on them. The
    number of sellers is rounded up. Ranks come from a distributed rank.
    """
    by_seller = (_revenue_by(orders, items, "seller_id").filter(F.col("seller_id").isNotNull())
                 .select("seller_id", F.coalesce("_revenue", F.lit(0)).alias("_revenue")))
    ranked = global_position(by_seller, [F.col("_revenue").desc(), F.col("seller_id").asc()], "_rank", total="_n")
    within = lambda pct_: F.col("_rank") * 100 <= F.col("_n") * pct_ + 99
    sums = ranked.agg(F.coalesce(F.sum("_revenue"), F.lit(0)).alias("_all"), F.array(*[F.struct(
        F.lit(p).alias("top_pct"), F.count_if(within(p)).alias("sellers"),
        F.coalesce(F.sum(F.when(within(p), F.col("_revenue"))), F.lit(0)).alias("_top")) for p in tops]).alias("_rows"))
    return (sums.select("_all", F.inline("_rows"))
            .select("top_pct", "sellers", F.col("_top").cast("double").alias("revenue"), pct("_top", "_all").alias("revenue_share"))
            .orderBy("top_pct"))


def freight_share_by_state(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Freight as a percentage of item price per buyer state, over delivered lines with both amounts.

    Amounts are summed per buyer before the join with buyers, so a buyer with
    many orders is one row by then.
    """
    sales = delivered_sales(orders.select("order_id", "order_status", "customer_id"),
                            items.select("order_id", "price", "freight_value"))
    per_buyer = (sales.filter(F.col("price").isNotNull() & F.col("freight_value").isNotNull())
                 .groupBy("customer_id").agg(F.sum("price").alias("_price"), F.sum("freight_value").alias("_freight"),
                                             F.count(F.lit(1)).alias("_lines")))
    return (per_buyer.join(customers.select("customer_id", "customer_state"), "customer_id")
            .filter(F.col("customer_state").isNotNull())
            .groupBy("customer_state")
            .agg(F.sum("_price").alias("_p"), F.sum("_freight").alias("_f"), F.sum("_lines").alias("lines"))
            .select("customer_state", F.col("_p").cast("double").alias("price"),
                    F.col("_f").cast("double").alias("freight"),
                    F.when(F.col("_p") > 0, F.lit(100.0) * F.col("_f").cast("double") / F.col("_p").cast("double"))
                    .alias("freight_pct"), "lines")
            .orderBy("customer_state"))


# Reference SQL (DuckDB dialect) over the raw exports, as views under their
# raw names. Tests compare the Spark plans with it.

def products_bought_together(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of products that delivered orders hold together, for cross-selling.

    ``orders`` counts the orders with both; ``lift`` is how many times more that
    is than if products were bought independently. A product on several lines
    of an order counts once. All pairs are returned, however rare.
    """
    baskets = delivered_sales(orders.select("order_id", "order_status"), items.select("order_id", "product_id")).distinct()
    first, second = (baskets.withColumnRenamed("product_id", name) for name in ("product_a", "product_b"))
    pairs = (first.join(second, "order_id").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")))
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    # A product in many orders has many partners, so its pairs are spread.
    pairs = join_spread(pairs, sold.withColumnsRenamed({"product_id": "product_a", "n": "_a"}), "product_a", "product_b", first)
    pairs = join_spread(pairs, sold.withColumnsRenamed({"product_id": "product_b", "n": "_b"}), "product_b", "product_a", second)
    total = baskets.select(F.count_distinct("order_id")).scalar()
    lift = F.col("orders").cast("double") * total / (F.col("_a").cast("double") * F.col("_b"))
    return pairs.select("product_a", "product_b", "orders", lift.alias("lift"))


_SALES_CTE = """, sales_c AS (SELECT o.order_id, o.customer_id, o.order_purchase_timestamp,
  o.order_delivered_customer_date, o.order_estimated_delivery_date, i.order_item_id, i.product_id,
  i.seller_id, i.price, i.freight_value
  FROM orders_c o JOIN items_c i ON o.order_id = i.order_id WHERE o.order_status = 'delivered')
"""

DELIVERED_SALES_SQL = clean_tables_sql("orders_c", "items_c") + _SALES_CTE + "SELECT * FROM sales_c"

CUMULATIVE_REVENUE_SQL = clean_tables_sql("orders_c", "items_c") + _SALES_CTE + """
, m AS (SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
        round(sum(price), 2) AS monthly_revenue FROM sales_c GROUP BY 1)
SELECT month, CAST(monthly_revenue AS DOUBLE) AS monthly_revenue,
  CAST(round(sum(monthly_revenue) OVER (ORDER BY month ASC NULLS LAST
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS cumulative_revenue
FROM m ORDER BY month ASC NULLS LAST
"""

MONTHLY_REVENUE_SQL = clean_tables_sql("orders_c", "items_c") + _SALES_CTE + """
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
  CAST(coalesce(sum(price), 0) AS DOUBLE) AS revenue, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM sales_c WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1 ORDER BY 1
"""

MOM_GROWTH_SQL = "WITH mr AS (" + MONTHLY_REVENUE_SQL + """)
SELECT month, revenue, lag(revenue) OVER (ORDER BY month) AS prev_revenue,
  CASE WHEN lag(revenue) OVER (ORDER BY month) <> 0
       THEN 100.0 * (revenue - lag(revenue) OVER (ORDER BY month)) / lag(revenue) OVER (ORDER BY month) END
  AS growth_pct
FROM mr ORDER BY month
"""

EXECUTIVE_KPIS_SQL = clean_tables_sql("orders_c", "items_c", "reviews_c") + _SALES_CTE + """
, t AS (SELECT coalesce(sum(price), 0) AS rev, count(DISTINCT order_id) AS n FROM sales_c)
SELECT CAST(rev AS DOUBLE) AS total_revenue, CAST(n AS BIGINT) AS total_orders,
  CASE WHEN n > 0 THEN CAST(rev AS DOUBLE) / n END AS avg_order_value,
  (SELECT avg(review_score) FROM reviews_c) AS avg_review_score
FROM t
"""

BUSINESS_SUMMARY_SQL = clean_tables_sql("orders_c", "items_c", "reviews_c") + _SALES_CTE + """
, t AS (SELECT coalesce(sum(price), 0) AS rev, count(DISTINCT order_id) AS n,
        count(DISTINCT customer_id) AS nc FROM sales_c),
late AS (SELECT CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE
          """ + sql_floor_days("order_delivered_customer_date", "order_estimated_delivery_date") + """ >= 1)
          / count(*) END AS late_pct
        FROM orders_c WHERE order_status = 'delivered')
SELECT CAST(rev AS DOUBLE) AS total_revenue, CAST(n AS BIGINT) AS total_orders, CAST(nc AS BIGINT) AS total_customers,
  CASE WHEN n > 0 THEN CAST(rev AS DOUBLE) / n END AS avg_order_value,
  (SELECT avg(review_score) FROM reviews_c) AS avg_review_score, late.late_pct
FROM t, late
"""

TOP_CATEGORIES_SQL = clean_tables_sql("orders_c", "items_c", "products_c") + _SALES_CTE + """
, c AS (SELECT p.product_category_name, coalesce(sum(s.price), 0) AS rev
        FROM sales_c s JOIN products_c p ON s.product_id = p.product_id GROUP BY 1)
SELECT product_category_name, CAST(rev AS DOUBLE) AS revenue,
  CAST(row_number() OVER (ORDER BY rev DESC, product_category_name ASC) AS INTEGER) AS rank
FROM c ORDER BY rev DESC, product_category_name ASC LIMIT 10
"""

REVENUE_BY_STATE_SQL = clean_tables_sql("orders_c", "items_c", "customers_c") + _SALES_CTE + """
, st AS (SELECT c.customer_state, coalesce(sum(s.price), 0) AS rev
         FROM sales_c s JOIN customers_c c ON s.customer_id = c.customer_id
         WHERE c.customer_state IS NOT NULL GROUP BY 1)
SELECT customer_state, CAST(rev AS DOUBLE) AS revenue,
  CAST(row_number() OVER (ORDER BY rev DESC, customer_state ASC) AS INTEGER) AS rank,
  row_number() OVER (ORDER BY rev DESC, customer_state ASC) <= 3 AS is_top3
FROM st ORDER BY rank
"""

TOP_SELLERS_SQL = clean_tables_sql("orders_c", "items_c", "sellers_c") + _SALES_CTE + """
, r AS (SELECT seller_id, coalesce(sum(price), 0) AS rev FROM sales_c WHERE seller_id IS NOT NULL GROUP BY 1),
top AS (SELECT * FROM r ORDER BY rev DESC, seller_id ASC LIMIT 10)
SELECT top.seller_id, s.seller_state, CAST(top.rev AS DOUBLE) AS revenue,
  CAST(row_number() OVER (ORDER BY top.rev DESC, top.seller_id ASC) AS INTEGER) AS rank
FROM top LEFT JOIN sellers_c s ON top.seller_id = s.seller_id ORDER BY rank
"""

CATEGORY_MONTHLY_REVENUE_SQL = clean_tables_sql("orders_c", "items_c", "products_c") + _SALES_CTE + """
SELECT CAST(date_trunc('month', s.order_purchase_timestamp) AS DATE) AS month, p.product_category_name,
  CAST(coalesce(sum(s.price), 0) AS DOUBLE) AS revenue, CAST(count(DISTINCT s.order_id) AS BIGINT) AS orders,
  CAST(count(*) AS BIGINT) AS lines
FROM sales_c s JOIN products_c p ON s.product_id = p.product_id
WHERE s.order_purchase_timestamp IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

FREIGHT_SHARE_BY_STATE_SQL = clean_tables_sql("orders_c", "items_c", "customers_c") + _SALES_CTE + """
, g AS (SELECT c.customer_state, sum(s.price) AS p, sum(s.freight_value) AS f, count(*) AS n
        FROM sales_c s JOIN customers_c c ON s.customer_id = c.customer_id
        WHERE s.price IS NOT NULL AND s.freight_value IS NOT NULL AND c.customer_state IS NOT NULL GROUP BY 1)
SELECT customer_state, CAST(p AS DOUBLE) AS price, CAST(f AS DOUBLE) AS freight,
  CASE WHEN p > 0 THEN 100.0 * CAST(f AS DOUBLE) / CAST(p AS DOUBLE) END AS freight_pct, CAST(n AS BIGINT) AS lines
FROM g ORDER BY 1
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = clean_tables_sql("orders_c", "items_c") + _SALES_CTE + """
, b AS (SELECT DISTINCT order_id, product_id FROM sales_c),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT p.product_a, p.product_b, p.orders,
  CAST(p.orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / (CAST(na.n AS DOUBLE) * nb.n) AS lift
FROM p JOIN n na ON na.product_id = p.product_a JOIN n nb ON nb.product_id = p.product_b
"""
