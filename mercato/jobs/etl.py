"""Whole ETL job: raw exports -> cleaned warehouse tables, with row counts and rejects."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.plans import cleaning, validation
from mercato.session import work_path
from mercato.sources.raw import RAW_SCHEMAS, exports_state, read_csv_text, read_raw_tables
from mercato.sources.warehouse import (WAREHOUSE_TABLES, commit, current_tables, new_run_id, read_warehouse,
                                      table_row_counts, write_version)

# Warehouse table -> (raw export, cleaning step).
LOAD_PLAN = {
    "orders": ("purchase_orders", cleaning.clean_orders),
    "items": ("order_items", cleaning.clean_items),
    "customers": ("customers", cleaning.clean_customers),
    "products": ("products", cleaning.clean_products),
    "sellers": ("sellers", cleaning.clean_sellers),
    "payments": ("payments", cleaning.clean_payments),
    "reviews": ("reviews", cleaning.clean_reviews),
}


# Free text that the warehouse leaves out. Other columns that an export adds are stored as they are.
REVIEW_COMMENTS = ("review_comment_title", "review_comment_message")


# Stands in the commit log beside the tables of a load, with the state of the exports that they came from.
EXPORTS = "_exports"


def store_exports(spark: SparkSession, raw_location: str, warehouse: str, fmt: str = "parquet") -> dict[str, str]:
    """Clean the raw exports and replace the seven warehouse tables; return the folder of each.

    All tables are written first and then committed together.
    """
    state = exports_state(spark, raw_location, fmt=fmt)
    raw = read_raw_tables(spark, raw_location, fmt)
    run_id, written = new_run_id(), {}
    for name, (source, clean) in LOAD_PLAN.items():
        lookup = [raw["category_translation"]] if name == "products" else []
        columns = [c for c in raw[source].columns if c not in REVIEW_COMMENTS]
        table = clean(raw[source], *lookup, columns=columns)
        written[name] = write_version(table, warehouse, name, run_id)
    commit(spark, warehouse, {**written, EXPORTS: str(state)})
    return written


def load_warehouse(spark: SparkSession, raw_location: str, warehouse: str, fmt: str = "parquet") -> DataFrame:
    """Load the raw exports by ``store_exports``; return the row counts of the stored tables, which are read back."""
    written = store_exports(spark, raw_location, warehouse, fmt)
    return table_row_counts({name: read_warehouse(spark, warehouse, name, written) for name in LOAD_PLAN})


def default_warehouse(spark: SparkSession, raw_location: str) -> str:
    """Warehouse folder for ``raw_location`` under the shared folder (same source, same folder)."""
    digest = hashlib.sha1(raw_location.rstrip("/").encode()).hexdigest()[:16]
    return work_path(spark, "warehouse", digest)


def warehouse_full_load(spark: SparkSession, location: str) -> DataFrame:
    """Load the raw exports in ``location`` into the default warehouse; return stored row counts."""
    return load_warehouse(spark, location, default_warehouse(spark, location))


def ensure_warehouse(spark: SparkSession, location: str) -> str:
    """The default warehouse of ``location``, loaded first if tables are missing or the exports have changed since."""
    warehouse = default_warehouse(spark, location)
    tables = current_tables(spark, warehouse)
    if not set(WAREHOUSE_TABLES) <= set(tables) or tables.get(EXPORTS) != str(exports_state(spark, location)):
        store_exports(spark, location, warehouse)
    return warehouse


def ingest_rejects(spark: SparkSession, location: str, quarantine_location: str | None = None) -> DataFrame:
    """Write rejected raw rows to a quarantine table and return counts per table, column and reason."""
    raw = read_raw_tables(spark, location, tables=tuple(validation.RULES))
    parts = [validation.quarantine(raw[t], t) for t in validation.RULES]
    rejected = parts[0]
    for p in parts[1:]:
        rejected = rejected.unionByName(p)
    target = quarantine_location or work_path(spark, "quarantine", new_run_id())
    rejected.write.mode("errorifexists").parquet(target)
    return validation.reject_counts(spark.read.parquet(target))


def profile_csv_exports(spark: SparkSession, location: str) -> DataFrame:
    """What arrived in the CSV exports: rows, values and their characters, per table and column.

    Columns that no schema declares are included, so a changed export shows
    before it is loaded.
    """
    def profile(name: str) -> DataFrame:
        df = read_csv_text(spark, f"{location.rstrip('/')}/{name}.csv").drop("_metadata")
        columns = [F.struct(F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("row_count"), F.count(c).alias("value_count"),
                            F.coalesce(F.sum(F.char_length(c)), F.lit(0)).cast("bigint").alias("char_count")) for c in df.columns]
        return df.agg(F.array(*columns).alias("columns")).select(F.lit(name).alias("table_name"), F.inline("columns"))

    return reduce(DataFrame.unionByName, map(profile, RAW_SCHEMAS))


# Reference SQL (DuckDB dialect) of the stored row counts over the raw exports.
WAREHOUSE_ROW_COUNTS_SQL = cleaning.clean_tables_sql(
    "orders_c", "items_c", "customers_c", "products_c", "sellers_c", "payments_c", "reviews_c") + """
SELECT 'orders' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM orders_c
UNION ALL SELECT 'items', count(*) FROM items_c
UNION ALL SELECT 'customers', count(*) FROM customers_c
UNION ALL SELECT 'products', count(*) FROM products_c
UNION ALL SELECT 'sellers', count(*) FROM sellers_c
UNION ALL SELECT 'payments', count(*) FROM payments_c
UNION ALL SELECT 'reviews', count(*) FROM reviews_c
"""
