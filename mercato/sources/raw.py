"""Raw marketplace exports.

Each export is one table, as its CSV export lands: ids, timestamps and numbers
are text. The declared schema lists the columns the cleaning needs; a missing
one fails the read, and any extra column passes through untouched.

Exports may be Parquet (the default) or headered CSV. CSV is read with a
text-only schema; review exports carry free text with quoted newlines, so they
are read in multi-line mode, which keeps each quoted comment in one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.ranking import global_position

# Required columns of each raw export and their declared types.
RAW_SCHEMAS: dict[str, dict[str, str]] = {
    "purchase_orders": {
        "order_id": "string", "customer_id": "string", "order_status": "string",
        "order_purchase_timestamp": "string", "order_approved_at": "string",
        "order_delivered_carrier_date": "string", "order_delivered_customer_date": "string",
        "order_estimated_delivery_date": "string", "line_no": "bigint",
    },
    "order_items": {
        "order_id": "string", "order_item_id": "int", "product_id": "string", "seller_id": "string",
        "shipping_limit_date": "string", "price": "string", "freight_value": "string",
    },
    "payments": {
        "order_id": "string", "payment_sequential": "int", "payment_type": "string",
        "payment_installments": "string", "payment_value": "string",
    },
    "reviews": {
        "review_id": "string", "order_id": "string", "review_score": "string",
        "review_creation_date": "string", "review_answer_timestamp": "string", "line_no": "bigint",
    },
    "customers": {
        "customer_id": "string", "customer_zip_code_prefix": "string", "customer_city": "string",
        "customer_state": "string", "line_no": "bigint",
    },
    "sellers": {
        "seller_id": "string", "seller_zip_code_prefix": "string", "seller_city": "string",
        "seller_state": "string", "line_no": "bigint",
    },
    "products": {
        "product_id": "string", "product_category_name": "string", "product_photos_qty": "string",
        "product_weight_g": "string", "product_length_cm": "string", "product_height_cm": "string",
        "product_width_cm": "string", "line_no": "bigint",
    },
    "category_translation": {
        "product_category_name": "string", "product_category_name_english": "string",
    },
}

# Words that stand for a missing value in CSV exports.
MISSING_WORDS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
                 "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

# Raw tables whose text may hold quoted line breaks.
_MULTILINE = {"reviews"}


class MissingColumnError(ValueError):
    """A raw export lacks a column the cleaning needs."""


def conform(df: DataFrame, table: str) -> DataFrame:
    """Check the required columns and cast them to their declared types.

    Required columns come first in declared order; extra columns follow. A
    value that does not fit its declared type becomes null.
    """
    declared = RAW_SCHEMAS[table]
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    missing = [c for c in declared if c not in actual]
    if missing:
        raise MissingColumnError(f"raw table {table!r} lacks required columns {missing}")
    names = list(actual)
    if names[:len(declared)] == list(declared) and all(actual[c] == t for c, t in declared.items()):
        return df
    typed = [F.col(c).try_cast(t).alias(c) for c, t in declared.items()]
    extra = [F.col(c) for c in names if c not in declared]
    return df.select(*typed, *extra)


def with_line_numbers(df: DataFrame, out: str = "line_no") -> DataFrame:
    """Number rows 1, 2, ... in file order (file path, then offset of the file split, then row in split).

    For exports that carry no line number: "first row of a key" then means
    the first in the file, as when the file is read top to bottom. The
    numbering is an exact distributed rank, so it does not depend on how
    the files are split into tasks.
    """
    tagged = df.select("*", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.file_block_start").alias("_block"),
                       F.monotonically_increasing_id().alias("_row"))
    ranked = global_position(tagged, [F.col("_file"), F.col("_block"), F.col("_row")], out)
    return ranked.drop("_file", "_block", "_row")


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Every column of a headered CSV export as text, words for a missing value as null, and ``_metadata`` of the file.

    ``multi_line`` allows line breaks inside quoted fields. All other text arrives as it is.
    """
    reader = spark.read.options(header=True, escape='"', inferSchema=False, mode="PERMISSIVE", multiLine=multi_line)
    if multi_line:
        reader = reader.option("lineSep", "\n")
    df = reader.csv(path)
    return df.select(*[F.when(~F.col(c).isin(*MISSING_WORDS), F.col(c)).alias(c) for c in df.columns], "_metadata")


def read_raw(spark: SparkSession, location: str, table: str, fmt: str = "parquet",
             extra_columns: bool = True) -> DataFrame:
    """Read one raw export from ``location`` (a folder holding ``<table>.<fmt>``).

    A missing required column fails. Extra columns pass through unless
    ``extra_columns`` is false. In CSV exports the usual words for a missing
    value are nulls, and a file without a ``line_no`` column gets one from its
    order of rows.
    """
    path = f"{location.rstrip('/')}/{table}.{fmt}"
    if fmt == "csv":
        df = read_csv_text(spark, path, table in _MULTILINE)
    else:
        df = spark.read.format(fmt).load(path)
    if "line_no" in RAW_SCHEMAS[table] and "line_no" not in df.columns:
        df = with_line_numbers(df)
    df = conform(df.drop("_metadata") if fmt == "csv" else df, table)
    return df if extra_columns else df.select(*RAW_SCHEMAS[table])


def read_raw_tables(spark: SparkSession, location: str, fmt: str = "parquet",
                    tables: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    """Read several raw exports; all eight by default."""
    return {t: read_raw(spark, location, t, fmt) for t in (tables or tuple(RAW_SCHEMAS))}


def exports_state(spark: SparkSession, location: str, tables=tuple(RAW_SCHEMAS), fmt: str = "parquet") -> int:
    """A hash of the names, sizes and times of the exports' files; it changes when an export does."""
    state = 0
    for name in tables:
        files = spark.read.format(fmt).load(f"{location.rstrip('/')}/{name}.{fmt}").select(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        state ^= files.agg(F.coalesce(F.bit_xor(F.xxhash64(*files.columns)), F.lit(0))).first()[0]
    return state
