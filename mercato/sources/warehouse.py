"""Warehouse tables: one Parquet table per cleaned entity, replaced as a whole.

Tables are written to new folders, ``<warehouse>/<table>/v-<run id>`` by a load
and ``<warehouse>/<table>/stream-<id>`` by a stream, which adds a folder per
micro-batch there. A commit record names the folder that each table now consists
of. A load writes one record after all its tables, in a single file, so readers
see either the whole load or none of it. After every few dozen commits a snapshot names
the folders of all tables, so that readers need only it and the latest commits. Nothing
is deleted: superseded folders stay until an operator purges them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import first_row_per_key
from mercato.sources.batches import BatchTable

WAREHOUSE_TABLES = ("orders", "items", "customers", "products", "sellers", "payments", "reviews")
# Tables with one row per id. A stream adds every batch's first rows; readers keep the first of them all.
FIRST_ROW_KEYS = {"orders": "order_id", "reviews": "review_id"}
COMMIT_SCHEMA = "commit_id string, table_name string, folder string"
# Commits after which a snapshot is due, and the milliseconds before it whose commits are still read, as one of them
# may have been written later than its id was made.
SNAPSHOT_EVERY, OVERLAP = 50, 600_000


def new_run_id() -> str:
    """Sortable id of one load run: start time in milliseconds, then a random suffix."""
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"


def write_version(df: DataFrame, warehouse: str, name: str, run_id: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` to a new folder of table ``name`` and return it; readers see it once it is committed."""
    folder = f"{name}/v-{run_id}"
    df.write.mode("errorifexists").parquet(f"{warehouse.rstrip('/')}/{folder}", partitionBy=partition_by)
    return folder


def commit(spark: SparkSession, warehouse: str, folders: dict[str, str]) -> None:
    """Make the given folders the current contents of their tables, all at once."""
    commit_id = new_run_id()
    rows = spark.createDataFrame([(commit_id, name, folder) for name, folder in folders.items()], COMMIT_SCHEMA)
    rows.coalesce(1).write.mode("errorifexists").parquet(f"{warehouse.rstrip('/')}/commits/{commit_id}")
    if len(_log_folders(spark, warehouse, overlap=0)) > SNAPSHOT_EVERY:
        _latest(spark, warehouse).coalesce(1).write.mode("errorifexists").parquet(f"{warehouse.rstrip('/')}/snapshots/{commit_id}")


def _written(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders below ``path`` that were written to their end, oldest first."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(path)
    files = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = files.globStatus(jvm.org.apache.hadoop.fs.Path(base, "*/_SUCCESS")) if files.exists(base) else None
    return sorted(status.getPath().getParent().getName() for status in done or [])


def _log_folders(spark: SparkSession, warehouse: str, overlap: int) -> list[str]:
    """The last snapshot, if there is one, and the commits since ``overlap`` milliseconds before it."""
    root = warehouse.rstrip("/")
    last = _written(spark, f"{root}/snapshots")[-1:]
    since = f"{int(last[0].split('-')[0]) - overlap:013d}" if last and overlap else last[0] if last else ""
    return [*(f"{root}/snapshots/{s}" for s in last), *(f"{root}/commits/{c}" for c in _written(spark, f"{root}/commits") if c > since)]


def _latest(spark: SparkSession, warehouse: str) -> DataFrame | None:
    """The last commit of every table; None without any commit."""
    folders = _log_folders(spark, warehouse, OVERLAP)
    if not folders:
        return None
    records = spark.read.schema(COMMIT_SCHEMA).parquet(*folders)
    return records.groupBy("table_name").agg(F.max(F.struct("commit_id", "folder")).alias("last")).select(
        "last.commit_id", "table_name", "last.folder")


def current_tables(spark: SparkSession, warehouse: str) -> dict[str, str]:
    """The committed folder of every table, as of now."""
    latest = _latest(spark, warehouse)
    return {} if latest is None else {row.table_name: row.folder for row in latest.collect()}


def write_warehouse(spark: SparkSession, df: DataFrame, warehouse: str, name: str, run_id: str | None = None,
                    partition_by: list[str] | None = None) -> str:
    """Replace table ``name`` by ``df`` and return its folder in the warehouse."""
    folder = write_version(df, warehouse, name, run_id or new_run_id(), partition_by)
    commit(spark, warehouse, {name: folder})
    return folder


def read_warehouse(spark: SparkSession, warehouse: str, name: str, tables: dict[str, str] | None = None) -> DataFrame:
    """Read table ``name``. Reports over several tables pass the ``tables`` that ``current_tables`` gave once."""
    folder = (current_tables(spark, warehouse) if tables is None else tables).get(name)
    if folder is None:
        raise FileNotFoundError(f"warehouse table {name!r} has no committed version in {warehouse}")
    path = f"{warehouse.rstrip('/')}/{folder}"
    if folder.startswith(f"{name}/stream-"):
        rows = spark.read.parquet(*BatchTable(spark, path).committed())
        return first_row_per_key(rows, [FIRST_ROW_KEYS[name]], "line_no") if name in FIRST_ROW_KEYS else rows
    return spark.read.parquet(path)


def table_row_counts(tables: dict[str, DataFrame], expected: dict[str, int] | None = None) -> DataFrame:
    """Row count per table, one row each; with ``expected``, also the expected count and whether they match."""
    out = None
    for name, df in tables.items():
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        if expected is not None:
            row = row.withColumn("expected_count", F.lit(expected.get(name)).cast("bigint")) \
                .withColumn("matches", F.col("row_count") == F.col("expected_count"))
        out = row if out is None else out.unionByName(row)
    return out


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               batch_size: int = 1000, mode: str = "overwrite") -> None:
    """Store ``df`` in a database table through JDBC, inserting ``batch_size`` rows per batch.

    ``mode="overwrite"`` replaces the table, as a full reload does. The JDBC
    driver of the database must be on the cluster's classpath.
    """
    df.write.mode(mode).option("batchsize", batch_size).jdbc(url, table, properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a database table through JDBC, split into ``num_partitions`` ranges of ``partition_column``."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
                           numPartitions=num_partitions, properties=properties or {})
