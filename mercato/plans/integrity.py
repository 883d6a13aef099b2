"""Do the keys of the cleaned tables find their parent rows?"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.plans.cleaning import clean_tables_sql
from mercato.plans.tables import Marketplace, Warehouse

# Table, key column and the parent table whose column of the same name it refers to.
REFERENCES = (
    ("items", "order_id", "orders"),
    ("items", "product_id", "products"),
    ("items", "seller_id", "sellers"),
    ("payments", "order_id", "orders"),
    ("reviews", "order_id", "orders"),
    ("orders", "customer_id", "customers"),
)


def _check(tables: Marketplace | Warehouse, table: str, key: str, parent: str) -> DataFrame:
    # Both sides are counted per key first, so a hot key is one row in the join. Null keys match nothing.
    rows = getattr(tables, table)(key).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    parents = getattr(tables, parent)(key).groupBy(key).agg(F.count(F.lit(1)).alias("parents"))
    joined = rows.join(parents.withColumnRenamed(key, "_parent"), F.col(key) == F.col("_parent"), "full")
    total = lambda column, where: F.coalesce(F.sum(F.when(where, F.col(column))), F.lit(0))
    return joined.agg(
        total("n", F.lit(True)).alias("row_count"),
        total("n", F.col(key).isNull()).alias("null_count"),
        total("n", F.col(key).isNotNull() & F.col("parents").isNull()).alias("orphan_count"),
        total("parents", F.col("n").isNull()).alias("unreferenced_count"),
    ).select(F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), F.lit(parent).alias("parent_table"), "*")


def warehouse_integrity_check(tables: Marketplace | Warehouse) -> DataFrame:
    """One row per reference: rows, rows without a key, rows whose parent is missing, and parents without rows.

    An inner join to the parent keeps ``row_count - null_count - orphan_count``
    rows. Keys are compared as they are, without trimming or case folding.
    """
    return reduce(DataFrame.unionByName, [_check(tables, *reference) for reference in REFERENCES])


# Reference SQL (DuckDB dialect) over the raw exports.
WAREHOUSE_INTEGRITY_CHECK_SQL = clean_tables_sql(
    "orders_c", "items_c", "customers_c", "products_c", "sellers_c", "payments_c", "reviews_c") + " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{key}' AS column_name, '{parent}' AS parent_table,
  (SELECT count(*) FROM {table}_c) AS row_count,
  (SELECT count(*) FROM {table}_c WHERE {key} IS NULL) AS null_count,
  (SELECT count(*) FROM {table}_c c WHERE {key} IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM {parent}_c p WHERE p.{key} = c.{key})) AS orphan_count,
  (SELECT count(*) FROM {parent}_c p
     WHERE NOT EXISTS (SELECT 1 FROM {table}_c c WHERE c.{key} = p.{key})) AS unreferenced_count
""" for table, key, parent in REFERENCES)
