"""Exact global ranks and running totals without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row to one task. Here the
rows are range-partitioned on the sort key instead: every partition holds a
contiguous slice of the global order, so a row's global position is its
position inside its partition plus the row count of all earlier partitions.
Only one small table (one row per partition) is brought together.

The range-partitioned rows are checkpointed to the shared checkpoint folder
before positions are read, so a retried task sees the same partitions and the
positions stay consistent after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import checkpointed

_PID = "_range_pid"

def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _ranged(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    ranged = (df.repartitionByRange(_partitions(df, partitions), *order)
              .sortWithinPartitions(*order)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id()))
    return checkpointed(ranged)


def _offsets(ranged: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """Per partition: totals of all earlier partitions, and the row count of all (one row per partition)."""
    per = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"), *[v.alias(k) for k, v in sums.items()])
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    cols = ["_n", *sums]
    return per.select(_PID, *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_before{c}") for c in cols],
                      F.sum("_n").over(Window.partitionBy()).alias("_all_n"))


def global_position(df: DataFrame, order: list[Column], out: str = "position",
                    partitions: int | None = None, total: str | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row in the total ``order``.

    ``order`` must be a total order (break ties with a key) for the result to
    be deterministic. With ``total``, also add the number of rows, which
    comes for free from the same pass.
    """
    ranged = _ranged(df, order, partitions)
    offsets = _offsets(ranged, {})
    local = F.col("_mono") - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    out_df = ranged.join(F.broadcast(offsets), _PID).withColumn(out, F.col("_before_n") + local + F.lit(1))
    if total:
        out_df = out_df.withColumn(total, F.col("_all_n"))
    return out_df.drop(_PID, "_mono", "_before_n", "_all_n")


def running_totals(df: DataFrame, order: list[Column], sums: dict[str, str],
                   partitions: int | None = None) -> DataFrame:
    """Add inclusive running sums of columns in the total ``order``.

    ``sums`` maps an output name to the input column it accumulates.
    """
    ranged = _ranged(df, order, partitions)
    offsets = _offsets(ranged, {f"_s_{k}": F.sum(v) for k, v in sums.items()})
    local = Window.partitionBy(_PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = ranged.join(F.broadcast(offsets), _PID)
    for k, v in sums.items():
        out = out.withColumn(k, F.col(f"_before_s_{k}") + F.sum(v).over(local))
    return out.drop(_PID, "_mono", "_before_n", "_all_n", *[f"_before_s_{k}" for k in sums])


def ntile_of_position(position, total, tiles: int) -> Column:
    """NTILE bucket (1-based) of a 1-based position among ``total`` rows.

    Buckets are consecutive and their sizes differ by at most one, larger
    ones first, as SQL's NTILE; fewer rows than tiles give one row per bucket.
    """
    i = (F.col(position) if isinstance(position, str) else position).cast("bigint")
    n = (F.col(total) if isinstance(total, str) else total).cast("bigint")
    q = F.call_function("div", n, F.lit(tiles))
    r = n - q * F.lit(tiles)
    big = r * (q + 1)
    return F.when(i <= big, F.call_function("div", i - 1, q + 1) + 1) \
        .otherwise(r + F.call_function("div", i - 1 - big, q) + 1).cast("int")
