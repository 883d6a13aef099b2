"""Joins whose many side has keys that hold a large part of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one key that a task may get. Keys with more are frequent.
MOST_ROWS = 1_000_000


def join_spread(many: DataFrame, one: DataFrame, key: str, spread_by: str, keyed: DataFrame | None = None,
                most: int = MOST_ROWS) -> DataFrame:
    """Inner join of ``many`` to ``one`` on ``key``, with the rows of each frequent key dealt over several tasks.

    Keys are counted first. Those with more than ``most`` rows are dealt, by ``spread_by``, over as
    many parts as keep each part below that number, and only their rows of ``one`` are repeated, once
    per part. So no task gets a fixed share of a hot key, whatever the size of the table. The result
    is that of the plain join.

    ``keyed`` is a table to count the keys in where ``many`` is costly to read twice; its counts
    only decide the number of parts. The frequent keys are broadcast: they are fewer than its rows
    divided by ``most``.
    """
    counts = (many if keyed is None else keyed).groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > most)
    frequent = F.broadcast(counts.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_frequent"), F.ceil(F.col("_rows") / most).cast("int").alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = (many.join(frequent, many[key] == F.col("_frequent"), "left")
             .withColumn("_part", F.pmod(F.xxhash64(spread_by), parts).cast("int")).drop("_frequent", "_parts"))
    repeated = (one.join(frequent, one[key] == F.col("_frequent"), "left")
                .withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_frequent", "_parts"))
    return dealt.join(repeated, [key, "_part"]).drop("_part")
