"""Access to the cleaned marketplace tables, from raw exports or the warehouse.

Reports take cleaned DataFrames. ``Marketplace`` cleans raw exports on the fly
(lazily: nothing runs until a report is evaluated), and ``Warehouse`` reads the
stored warehouse tables. Both hand out only the columns a report asks for, so
each scan reads just those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.plans import cleaning
from mercato.sources.raw import read_raw
from mercato.sources.warehouse import current_tables, read_warehouse


class Marketplace:
    """Cleaned views over the raw exports in ``location``.

    Only declared columns are read; an export that lacks one fails.
    """

    def __init__(self, spark: SparkSession, location: str, fmt: str = "parquet"):
        self.spark, self.location, self.fmt = spark, location, fmt
        self._raw: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_raw(self.spark, self.location, name, self.fmt, extra_columns=False)
        return self._raw[name]

    def orders(self, *cols: str) -> DataFrame:
        return cleaning.clean_orders(self.raw("purchase_orders"), cols or None)

    def items(self, *cols: str) -> DataFrame:
        return cleaning.clean_items(self.raw("order_items"), cols or None)

    def payments(self, *cols: str) -> DataFrame:
        return cleaning.clean_payments(self.raw("payments"), cols or None)

    def reviews(self, *cols: str) -> DataFrame:
        return cleaning.clean_reviews(self.raw("reviews"), cols or None)

    def customers(self, *cols: str) -> DataFrame:
        return cleaning.clean_customers(self.raw("customers"), cols or None)

    def sellers(self, *cols: str) -> DataFrame:
        return cleaning.clean_sellers(self.raw("sellers"), cols or None)

    def products(self, *cols: str) -> DataFrame:
        return cleaning.clean_products(self.raw("products"), self.raw("category_translation"), cols or None)


class Warehouse:
    """The warehouse tables in ``location`` as they stand when this is made, with the same accessors.

    ``tables`` names other folders to read, such as those that one load wrote.
    """

    def __init__(self, spark: SparkSession, location: str, tables: dict[str, str] | None = None):
        self.spark, self.location = spark, location
        self._current = current_tables(spark, location) if tables is None else tables

    def _table(self, name: str, cols) -> DataFrame:
        df = read_warehouse(self.spark, self.location, name, self._current)
        return df.select(*cols) if cols else df

    def orders(self, *cols: str) -> DataFrame:
        return self._table("orders", cols)

    def items(self, *cols: str) -> DataFrame:
        return self._table("items", cols)

    def payments(self, *cols: str) -> DataFrame:
        return self._table("payments", cols)

    def reviews(self, *cols: str) -> DataFrame:
        return self._table("reviews", cols)

    def customers(self, *cols: str) -> DataFrame:
        return self._table("customers", cols)

    def sellers(self, *cols: str) -> DataFrame:
        return self._table("sellers", cols)

    def products(self, *cols: str) -> DataFrame:
        return self._table("products", cols)
