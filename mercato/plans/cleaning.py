"""Cleaning of the raw exports into warehouse tables.

Each ``clean_*`` function takes the raw export (as read by
``mercato.sources.read_raw``) and returns the warehouse table. Dedupe happens on
the export's ``line_no``: the first export row of an id wins, as the raw files
are append-only and later rows are re-sends.

``columns`` (where offered) narrows the output to the columns a report needs.
Which row is kept depends only on the key and ``line_no``, so the result equals
the full table projected on those columns, and Parquet reads only them. Names
beyond the warehouse columns are passed through from the export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions import (parse_decimal, parse_double, parse_integral, parse_timestamp,
                               strip_unicode, title_case_letter_runs)
from mercato.operators import coerce_numerics, drop_null_keys, first_row_per_key, impute_median, medians

ORDER_TIMESTAMPS = ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
                    "order_delivered_customer_date", "order_estimated_delivery_date")
ORDER_COLUMNS = ("order_id", "customer_id", "order_status", *ORDER_TIMESTAMPS, "line_no")
ITEM_COLUMNS = ("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
                "price", "freight_value")
PAYMENT_COLUMNS = ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value")
REVIEW_COLUMNS = ("review_id", "order_id", "review_score", "review_creation_date",
                  "review_answer_timestamp", "line_no")
CUSTOMER_COLUMNS = ("customer_id", "customer_zip_code_prefix", "customer_city", "customer_state", "line_no")
SELLER_COLUMNS = ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state", "line_no")
PRODUCT_MEASURES = ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")
PRODUCT_COLUMNS = ("product_id", "product_category_name", "product_photos_qty", *PRODUCT_MEASURES, "line_no")


def _pick(all_cols, columns, key):
    if columns is None:
        return list(all_cols)
    return [*[c for c in all_cols if c in set(columns) | {key}], *[c for c in columns if c not in all_cols]]


def _with_line(out):
    return out if "line_no" in out else [*out, "line_no"]


def normalize_status(c):
    """Status text trimmed of any Unicode white space and lower-cased."""
    return F.lower(strip_unicode(c))


def clean_orders(raw: DataFrame, columns=None) -> DataFrame:
    """First export row per ``order_id``, five timestamps parsed, status normalised."""
    out = _pick(ORDER_COLUMNS, columns, "order_id")
    carried = _with_line(out)
    first = first_row_per_key(raw.select(*carried), ["order_id"], "line_no")
    exprs = {"order_status": normalize_status(F.col("order_status"))}
    exprs.update({c: parse_timestamp(c) for c in ORDER_TIMESTAMPS})
    return first.select(*[exprs.get(c, F.col(c)).alias(c) for c in out])


def clean_items(raw: DataFrame, columns=None) -> DataFrame:
    """Order lines with parsed money and limit date; lines lacking an order or product id dropped.

    Nothing is deduplicated: exact repeats are separate lines.
    """
    out = _pick(ITEM_COLUMNS, columns, "order_id")
    kept = drop_null_keys(raw, ["order_id", "product_id"])
    exprs = {"shipping_limit_date": parse_timestamp("shipping_limit_date"),
             "price": parse_decimal("price"), "freight_value": parse_decimal("freight_value")}
    return kept.select(*[exprs.get(c, F.col(c)).alias(c) for c in out])


def clean_payments(raw: DataFrame, columns=None) -> DataFrame:
    """Payment rows with parsed value and installments; rows without an order id dropped."""
    out = _pick(PAYMENT_COLUMNS, columns, "order_id")
    kept = drop_null_keys(raw, ["order_id"])
    exprs = {"payment_installments": parse_integral("payment_installments"),
             "payment_value": parse_decimal("payment_value")}
    return kept.select(*[exprs.get(c, F.col(c)).alias(c) for c in out])


def clean_reviews(raw: DataFrame, columns=None) -> DataFrame:
    """First export row per ``review_id``; dates and score parsed; comment text dropped."""
    out = _pick(REVIEW_COLUMNS, columns, "review_id")
    carried = _with_line(out)
    first = first_row_per_key(raw.select(*carried), ["review_id"], "line_no")
    exprs = {"review_score": parse_integral("review_score"),
             "review_creation_date": parse_timestamp("review_creation_date"),
             "review_answer_timestamp": parse_timestamp("review_answer_timestamp")}
    return first.select(*[exprs.get(c, F.col(c)).alias(c) for c in out])


def _clean_place(raw: DataFrame, key: str, all_cols, city: str, state: str, columns) -> DataFrame:
    out = _pick(all_cols, columns, key)
    carried = _with_line(out)
    first = first_row_per_key(raw.select(*carried), [key], "line_no")
    exprs = {state: F.upper(strip_unicode(state)), city: title_case_letter_runs(strip_unicode(city))}
    return first.select(*[exprs.get(c, F.col(c)).alias(c) for c in out])


def clean_customers(raw: DataFrame, columns=None) -> DataFrame:
    """First export row per buyer; state trimmed and upper case, city trimmed and title case."""
    return _clean_place(raw, "customer_id", CUSTOMER_COLUMNS, "customer_city", "customer_state", columns)


def clean_sellers(raw: DataFrame, columns=None) -> DataFrame:
    """First export row per seller; state trimmed and upper case, city trimmed and title case."""
    return _clean_place(raw, "seller_id", SELLER_COLUMNS, "seller_city", "seller_state", columns)


def translate_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """English category name where the lookup has one, else the raw name, else ``unknown``.

    The match is exact text equality. The lookup is a short list of category
    names; the planner broadcasts it when its measured size is under the
    broadcast threshold and shuffles otherwise.
    """
    lookup = translation.select(F.col("product_category_name").alias("_raw_cat"),
                                F.col("product_category_name_english").alias("_english"))
    joined = products.join(lookup, products["product_category_name"] == lookup["_raw_cat"], "left")
    return joined.withColumn(
        "product_category_name",
        F.coalesce(F.col("_english"), F.col("product_category_name"), F.lit("unknown")),
    ).drop("_raw_cat", "_english")


def product_dimension_medians(raw_products: DataFrame) -> DataFrame:
    """Exact median of each parsed measurement over all raw product rows (one row).

    They are found by counting around samples, so no task holds all distinct values.
    """
    found = medians(raw_products, {c: parse_double(c) for c in PRODUCT_MEASURES})
    return raw_products.sparkSession.range(1).select(*[F.lit(m).cast("double").alias(c) for c, m in found.items()])


def clean_products(raw: DataFrame, translation: DataFrame, columns=None) -> DataFrame:
    """Translate, parse and median-impute the four measurements, then first row per product.

    The medians are taken over all raw rows, repeated ids included, before
    the dedupe, as the export is cleaned column by column.
    """
    out = _pick(PRODUCT_COLUMNS, columns, "product_id")
    parsed = coerce_numerics(raw.select(*dict.fromkeys([*PRODUCT_COLUMNS, *out])), PRODUCT_MEASURES, "double")
    parsed = impute_median(parsed, [c for c in PRODUCT_MEASURES if c in out])
    if "product_category_name" in out:
        parsed = translate_categories(parsed, translation)
    carried = _with_line(out)
    first = first_row_per_key(parsed.select(*carried), ["product_id"], "line_no")
    return first.select(*out)


# Reference SQL (DuckDB dialect) stating each cleaning step over the raw
# exports, registered as views under their raw names. Tests compare the Spark
# plans with it.

def _sql_strip(c: str) -> str:
    return f"regexp_replace({c}, '^[\\s\\x{{0B}}\\pZ\\x{{85}}]+|[\\s\\x{{0B}}\\pZ\\x{{85}}]+$', '', 'g')"


def _sql_ts(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END")


def _sql_num(c: str, typ: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({c} AS {typ}) END"


def _sql_int(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]+(\\.0+)?') THEN TRY_CAST(split_part({c}, '.', 1) AS INTEGER) END"


def sql_floor_days(later: str, earlier: str) -> str:
    """Whole days from ``earlier`` to ``later``, floored, in DuckDB SQL."""
    return f"CAST(floor((epoch_us({later}) - epoch_us({earlier})) / 86400000000.0) AS BIGINT)"


def _sql_title(c: str) -> str:
    return ("array_to_string(list_transform(regexp_extract_all(" + c + ", '(\\pL+|\\PL+)'), "
            "lambda w: CASE WHEN regexp_matches(w, '^\\pL') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '')")


CLEAN_ORDERS_SQL = f"""
SELECT order_id, customer_id, lower({_sql_strip('order_status')}) AS order_status,
  {_sql_ts('order_purchase_timestamp')} AS order_purchase_timestamp,
  {_sql_ts('order_approved_at')} AS order_approved_at,
  {_sql_ts('order_delivered_carrier_date')} AS order_delivered_carrier_date,
  {_sql_ts('order_delivered_customer_date')} AS order_delivered_customer_date,
  {_sql_ts('order_estimated_delivery_date')} AS order_estimated_delivery_date,
  line_no
FROM purchase_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_no) = 1
"""

CLEAN_ITEMS_SQL = f"""
SELECT order_id, order_item_id, product_id, seller_id,
  {_sql_ts('shipping_limit_date')} AS shipping_limit_date,
  {_sql_num('price', 'DECIMAL(18,2)')} AS price,
  {_sql_num('freight_value', 'DECIMAL(18,2)')} AS freight_value
FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
"""

CLEAN_PAYMENTS_SQL = f"""
SELECT order_id, payment_sequential, payment_type,
  {_sql_int('payment_installments')} AS payment_installments,
  {_sql_num('payment_value', 'DECIMAL(18,2)')} AS payment_value
FROM payments WHERE order_id IS NOT NULL
"""

CLEAN_REVIEWS_SQL = f"""
SELECT review_id, order_id, {_sql_int('review_score')} AS review_score,
  {_sql_ts('review_creation_date')} AS review_creation_date,
  {_sql_ts('review_answer_timestamp')} AS review_answer_timestamp, line_no
FROM reviews
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY line_no) = 1
"""

CLEAN_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_zip_code_prefix,
  {_sql_title(_sql_strip('customer_city'))} AS customer_city,
  upper({_sql_strip('customer_state')}) AS customer_state, line_no
FROM customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no) = 1
"""

CLEAN_SELLERS_SQL = f"""
SELECT seller_id, seller_zip_code_prefix,
  {_sql_title(_sql_strip('seller_city'))} AS seller_city,
  upper({_sql_strip('seller_state')}) AS seller_state, line_no
FROM sellers
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY line_no) = 1
"""

PRODUCT_DIMENSION_MEDIANS_SQL = f"""
SELECT median({_sql_num('product_weight_g', 'DOUBLE')})::DOUBLE AS product_weight_g,
  median({_sql_num('product_length_cm', 'DOUBLE')})::DOUBLE AS product_length_cm,
  median({_sql_num('product_height_cm', 'DOUBLE')})::DOUBLE AS product_height_cm,
  median({_sql_num('product_width_cm', 'DOUBLE')})::DOUBLE AS product_width_cm
FROM products
"""

CLEAN_PRODUCTS_SQL = f"""
WITH med AS ({PRODUCT_DIMENSION_MEDIANS_SQL})
SELECT p.product_id,
  coalesce(t.product_category_name_english, p.product_category_name, 'unknown') AS product_category_name,
  p.product_photos_qty,
  coalesce({_sql_num('p.product_weight_g', 'DOUBLE')}, med.product_weight_g) AS product_weight_g,
  coalesce({_sql_num('p.product_length_cm', 'DOUBLE')}, med.product_length_cm) AS product_length_cm,
  coalesce({_sql_num('p.product_height_cm', 'DOUBLE')}, med.product_height_cm) AS product_height_cm,
  coalesce({_sql_num('p.product_width_cm', 'DOUBLE')}, med.product_width_cm) AS product_width_cm,
  p.line_no
FROM products p CROSS JOIN med
LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
QUALIFY row_number() OVER (PARTITION BY p.product_id ORDER BY p.line_no) = 1
"""


def clean_tables_sql(*names: str) -> str:
    """A ``WITH`` clause defining cleaned tables (``orders_c``, ``items_c``, ...) over the raw exports."""
    defs = {"orders_c": CLEAN_ORDERS_SQL, "items_c": CLEAN_ITEMS_SQL, "payments_c": CLEAN_PAYMENTS_SQL,
            "reviews_c": CLEAN_REVIEWS_SQL, "customers_c": CLEAN_CUSTOMERS_SQL,
            "sellers_c": CLEAN_SELLERS_SQL, "products_c": CLEAN_PRODUCTS_SQL}
    return "WITH " + ",\n".join(f"{n} AS ({defs[n]})" for n in names)
