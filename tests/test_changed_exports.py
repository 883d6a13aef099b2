"""Reading faulty exports, restarts, uneven joins and reports worked out by hand."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from mercato.functions import parse_decimal, parse_integral, parse_timestamp
from mercato.jobs import etl, notebooks, reports
from mercato.operators import join_spread
from mercato.session import shared_dir
from mercato.sources.raw import MissingColumnError, exports_state, read_raw
from mercato.sources import warehouse as warehouse_module
from mercato.sources.warehouse import current_tables, read_warehouse, write_warehouse
from tests.fixtures import SMALL_SHOP, write_raw


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_a_final_line_break_is_not_a_number_or_time(spark):
    df = spark.createDataFrame([("12.90\n", "3\n", "2020-01-01 10:00:00\n")], "m string, i string, t string")
    assert rows(df.select(parse_decimal("m"), parse_integral("i"), parse_timestamp("t"))) == [(None, None, None)]


def test_csv_exports_with_junk_numbers_and_words_for_missing(spark, scratch):
    os.makedirs(f"{scratch}/order_items.csv")
    with open(f"{scratch}/order_items.csv/part.csv", "w") as file:
        file.write("order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value,channel\n"
                   "o1,x,p1,NA,,1.00,2.00,web\n")
    (row,) = read_raw(spark, scratch, "order_items", "csv").collect()
    assert (row.order_item_id, row.seller_id, row.product_id, row.channel) == (None, None, "p1", "web")


def test_a_missing_column_fails_instead_of_being_null(spark, scratch):
    write_raw(scratch, SMALL_SHOP)
    orders = spark.read.parquet(f"{scratch}/purchase_orders.parquet").drop("order_status")
    orders.write.parquet(f"{scratch}/broken/purchase_orders.parquet")
    with pytest.raises(MissingColumnError):
        reports.order_status_breakdown(spark, f"{scratch}/broken")


def test_added_columns_reach_the_warehouse(spark, scratch):
    shop = {**SMALL_SHOP, "purchase_orders": [{**r, "sales_channel": "app"} for r in SMALL_SHOP["purchase_orders"]],
            "reviews": [{**r, "review_comment_message": "free text"} for r in SMALL_SHOP["reviews"]]}
    etl.load_warehouse(spark, write_raw(scratch, shop), f"{scratch}/warehouse")
    assert {r.sales_channel for r in read_warehouse(spark, f"{scratch}/warehouse", "orders").collect()} == {"app"}
    assert "review_comment_message" not in read_warehouse(spark, f"{scratch}/warehouse", "reviews").columns


def test_the_shared_folder_is_the_configured_one(spark):
    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")


def test_changed_exports_are_noticed(spark, scratch):
    write_raw(scratch, SMALL_SHOP)
    before = exports_state(spark, scratch)
    assert exports_state(spark, scratch) == before
    write_raw(scratch, {**SMALL_SHOP, "reviews": SMALL_SHOP["reviews"][:2]})
    assert exports_state(spark, scratch) != before


@pytest.mark.parametrize("most", [100, 1_000_000])
def test_spread_join_equals_plain_join_with_a_hot_key(spark, most):
    many = spark.range(3000).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 50).alias("k"), "id")
    one = spark.range(40).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    expected = sorted(rows(many.join(one, "k")))
    assert sorted(rows(join_spread(many, one, "k", "id", most=most))) == expected
    assert sorted(rows(join_spread(many, one, "k", "id", many.select("k"), most))) == expected


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_raw(str(tmp_path_factory.mktemp("shop")), {
        **SMALL_SHOP,
        "order_items": [{**r, "seller_id": s, "freight_value": "1.00"} for r, s in zip(
            SMALL_SHOP["order_items"], ["s1", "s1", "s2", "s3", None, "s4", "s4"])],
        "payments": [{"order_id": "o1", "payment_sequential": i, "payment_value": v} for i, v in enumerate(["100.00", "52.00"])]
        + [{"order_id": "o2", "payment_sequential": 1, "payment_value": "junk"}, {"order_id": "o3", "payment_sequential": 1, "payment_value": "200.00"}]})


def test_seller_concentration(spark, shop):
    # Delivered revenue: s3 200.00, s1 150.00, s2 30.05.
    assert rows(reports.seller_revenue_concentration(spark, shop)) == [
        (1, 1, 200.0, pytest.approx(100 * 200 / 380.05)), (10, 1, 200.0, pytest.approx(100 * 200 / 380.05)),
        (50, 2, 350.0, pytest.approx(100 * 350 / 380.05))]


def test_repeat_purchase_interval(spark, shop):
    # c1 buys on January 5 at 10:00 and on March 10 at 08:00.
    assert rows(reports.repeat_purchase_interval(spark, shop)) == [("SP", 1, 1, 63.0, 63.0)]


def test_order_payment_reconciliation(spark, shop):
    got = {r[0]: tuple(None if v is None else float(v) for v in r[2:]) for r in rows(reports.order_payment_reconciliation(spark, shop))}
    assert got["o1"] == (152.0, 152.0, 0.0) and got["o2"] == (31.05, None, None)
    assert got["o3"] == (201.0, 200.0, -1.0) and got["o6"] == (11.0, None, None)


def test_cohorts_growth_and_delivery_days(spark, shop):
    assert [(r[0].isoformat(), *r[1:]) for r in rows(reports.cohort_retention(spark, shop))] == [
        ("2018-01-01", 0, 2, 100.0), ("2018-01-01", 2, 1, 50.0), ("2018-03-01", 0, 1, 100.0)]
    # c1 waits 4 and 10 days, c2 16.
    assert rows(reports.delivery_days_by_state(spark, shop)) == [("RJ", 16.0, 1), ("SP", 7.0, 2)]
    (_, march) = reports.mom_growth(spark, shop).collect()
    assert march.growth_pct == pytest.approx(100 * (110.05 - 350) / 350)


def test_whole_numbers_have_no_other_digits_behind_the_point(spark):
    texts = ["3", "3.0", "007.000", "3.0000000001", "3.5", "3.", "", None, "99999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in rows(df.select(parse_integral("t")))] == [3, 3, 7, None, None, None, None, None, None]


def test_a_shop_without_sales_has_no_forecast(spark, scratch):
    write_raw(scratch, {**SMALL_SHOP, "purchase_orders": [{**r, "order_status": "canceled"} for r in SMALL_SHOP["purchase_orders"]]})
    found = reports.sales_forecast(spark, scratch)
    assert rows(found) == [] and found.columns == ["day", "forecast"]
    assert rows(reports.sales_forecast_backtest(spark, scratch)) == []


def test_reports_follow_changed_exports_and_appear_together(spark, scratch):
    write_raw(scratch, SMALL_SHOP)
    first = notebooks.dashboard_refresh(spark, scratch).first()
    assert notebooks.dashboard_refresh(spark, scratch).first() == first
    warehouse = etl.default_warehouse(spark, scratch)
    loaded = current_tables(spark, warehouse)
    write_raw(scratch, {**SMALL_SHOP, "reviews": SMALL_SHOP["reviews"][:1]})
    assert notebooks.dashboard_refresh(spark, scratch).first().avg_review_score != first.avg_review_score
    assert current_tables(spark, warehouse) != loaded
    out = notebooks.work_path(spark, "reports", "dashboard")
    assert len({folder.split("/")[1] for folder in current_tables(spark, out).values()}) == 1


def test_snapshots_replace_old_commits(spark, scratch, monkeypatch):
    monkeypatch.setattr(warehouse_module, "SNAPSHOT_EVERY", 3)
    monkeypatch.setattr(warehouse_module, "OVERLAP", 0)
    most = 0
    for i in range(9):
        write_warehouse(spark, spark.range(i), scratch, "ab"[i % 2])
        most = max(most, len(warehouse_module._log_folders(spark, scratch, 0)))
        assert read_warehouse(spark, scratch, "ab"[i % 2]).count() == i
    assert read_warehouse(spark, scratch, "b").count() == 7 and most <= 4
