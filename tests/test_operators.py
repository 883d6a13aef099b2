"""Distributed rank and running totals agree with single-node window functions."""

from __future__ import annotations

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mercato.operators import first_row_per_key, global_position, ntile_of_position, running_totals


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=0, max_size=40),
       st.integers(1, 6), st.integers(1, 5))
def test_ntile_matches_sql(spark, values, tiles, parts):
    rows = [(f"k{i:03d}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k string, v int")
    n = len(rows)
    ranked = global_position(df, [F.col("v").desc_nulls_first(), F.col("k").asc()], "pos", partitions=parts)
    got = sorted((r.k, r.t) for r in ranked.select("k", ntile_of_position("pos", F.lit(n), tiles).alias("t")).collect())
    con = duckdb.connect()
    con.execute("CREATE TABLE t (k VARCHAR, v INTEGER)")
    if rows:
        con.executemany("INSERT INTO t VALUES (?, ?)", rows)
    expected = sorted(con.execute(
        f"SELECT k, ntile({tiles}) OVER (ORDER BY v DESC NULLS FIRST, k) FROM t").fetchall())
    assert got == expected


def test_positions_are_a_permutation_under_any_partitioning(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v"))
    for parts in (1, 3, 16):
        ranked = global_position(df, [F.col("v")], partitions=parts)
        assert [r.position for r in ranked.orderBy("v").collect()] == list(range(1, 1001))


def test_running_totals(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(50)], "k int, x int")
    xs = [k % 3 for k in range(49, -1, -1)]
    run = running_totals(df, [F.col("k").desc()], {"c": "x"}, partitions=4)
    assert [r.c for r in run.orderBy(F.desc("k")).collect()] == [sum(xs[:i + 1]) for i in range(50)]


def test_first_row_per_key_keeps_lowest_line(spark):
    df = spark.createDataFrame([("a", 2, "late"), ("a", 1, "first"), (None, 5, "n2"), (None, 4, "n1"), ("b", 3, "only")],
                               "k string, line_no long, v string")
    got = sorted(first_row_per_key(df, ["k"]).collect(), key=lambda r: r.line_no)
    assert [(r.k, r.v) for r in got] == [("a", "first"), ("b", "only"), (None, "n1")]


def test_hot_key_holding_a_third_of_rows(spark):
    n = 30_000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), F.col("id").cast("string"))).alias("k"),
        (F.lit(n) - F.col("id")).alias("line_no"), F.col("id").alias("v"))
    firsts = {r.k: r.v for r in first_row_per_key(df, ["k"]).collect()}
    assert len(firsts) == 1 + 2 * n // 3 and firsts["hot"] == 29_997


def test_quartiles_with_a_third_of_rows_tied(spark):
    rows = [(f"c{i:05d}", 0 if i % 3 == 0 else i) for i in range(3001)]
    df = spark.createDataFrame(rows, "k string, v int")
    ranked = global_position(df, [F.col("v").desc(), F.col("k").asc()], "pos", partitions=8, total="n")
    tiles = ranked.select(ntile_of_position("pos", "n", 4).alias("t")).groupBy("t").count().collect()
    assert sorted(r["count"] for r in tiles) == [750, 750, 750, 751]
