"""Ingest validation: which raw rows each cleaning step drops or nullifies, and why.

One pass per raw table tags each row with the rejections it triggers
(``duplicate_key``, ``null_key`` or ``unparseable``, with the column), explodes
them into a quarantine table of raw rows and counts them per
(table, column, reason). The rules are those of ``mercato.plans.cleaning``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions import parse_decimal, parse_double, parse_integral, parse_timestamp
from mercato.plans.cleaning import ORDER_TIMESTAMPS, PRODUCT_MEASURES

# Per raw table: dedupe key, columns whose null drops the row, and parsed columns with their parser.
RULES = {
    "purchase_orders": ("order_id", (), {c: parse_timestamp for c in ORDER_TIMESTAMPS}),
    "order_items": (None, ("order_id", "product_id"), {"shipping_limit_date": parse_timestamp,
                                                       "price": parse_decimal, "freight_value": parse_decimal}),
    "customers": ("customer_id", (), {}),
    "products": ("product_id", (), {c: parse_double for c in PRODUCT_MEASURES}),
    "sellers": ("seller_id", (), {}),
    "payments": (None, ("order_id",), {"payment_installments": parse_integral, "payment_value": parse_decimal}),
    "reviews": ("review_id", (), {"review_score": parse_integral, "review_creation_date": parse_timestamp,
                                  "review_answer_timestamp": parse_timestamp}),
}

QUARANTINE_SCHEMA = "table_name string, column_name string, reason string, line_no bigint, raw_row string"


def _tag(c: str, reason: str, cond):
    return F.when(cond, F.struct(F.lit(c).alias("column_name"), F.lit(reason).alias("reason")))


def _duplicates(raw: DataFrame, key: str) -> DataFrame:
    """Raw rows dropped by the first-row dedupe: later rows of a key, and extra copies of its first row.

    The first ``line_no`` per key comes from a hash aggregate (combined
    before the shuffle, so a hot or null key is one small row), joined back
    with null-safe equality. Keys with a single row lose nothing and are left out of
    the join. Exact copies of a first row are grouped on all columns and re-emitted
    ``copies - 1`` times.
    """
    firsts = (raw.groupBy(key).agg(F.min("line_no").alias("_first"), F.count(F.lit(1)).alias("_rows"))
              .filter(F.col("_rows") > 1).drop("_rows"))
    joined = raw.join(firsts.withColumnRenamed(key, "_fk"), raw[key].eqNullSafe(F.col("_fk"))).drop("_fk")
    later = joined.filter(~F.col("line_no").eqNullSafe(F.col("_first"))).drop("_first")
    at_first = joined.filter(F.col("line_no").eqNullSafe(F.col("_first"))).drop("_first")
    copies = (at_first.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
              .filter(F.col("_copies") > 1)
              .select(*raw.columns, F.explode(F.array_repeat(F.lit(1), (F.col("_copies") - 1).cast("int"))))
              .select(*raw.columns))
    return later.unionByName(copies)


def _rows(df: DataFrame, table: str, column: str, reason: str) -> DataFrame:
    line = F.col("line_no") if "line_no" in df.columns else F.lit(None).cast("bigint")
    return df.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(reason).alias("reason"),
                     line.alias("line_no"), F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("raw_row"))


def quarantine(raw: DataFrame, table: str) -> DataFrame:
    """Rejected raw rows of ``table``: one row per (raw row, column, reason)."""
    key, null_keys, parsed = RULES[table]
    parts = []
    if key is not None:
        parts.append(_rows(_duplicates(raw, key), table, key, "duplicate_key"))
    tags = [_tag(c, "null_key", F.col(c).isNull()) for c in null_keys]
    tags += [_tag(c, "unparseable", F.col(c).isNotNull() & fn(c).isNull()) for c, fn in parsed.items()]
    if tags:
        line = F.col("line_no") if "line_no" in raw.columns else F.lit(None).cast("bigint")
        row = F.to_json(F.struct(*[F.col(c) for c in raw.columns]))
        tagged = raw.select(line.alias("line_no"), row.alias("raw_row"),
                            F.filter(F.array(*tags), lambda t: t.isNotNull()).alias("_tags"))
        parts.append(tagged.filter(F.size("_tags") > 0)
                     .select(F.lit(table).alias("table_name"), F.explode("_tags").alias("t"), "line_no", "raw_row")
                     .select("table_name", "t.column_name", "t.reason", "line_no", "raw_row"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reject_counts(quarantined: DataFrame) -> DataFrame:
    """Rows per (table, column, reason), from the quarantine table."""
    return (quarantined.groupBy("table_name", "column_name", "reason")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy("table_name", "column_name", "reason"))
