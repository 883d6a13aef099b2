"""Whole jobs: warehouse load, raw CSV exports, ingest rejects, notebooks and the forecast."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from mercato.jobs import churn, etl, notebooks, reports
from mercato.plans import cleaning, forecast
from mercato.sources.raw import RAW_SCHEMAS, MissingColumnError, read_raw
from mercato.sources.warehouse import WAREHOUSE_TABLES, read_warehouse, write_version
from tests.oracle import duck


def test_load_replaces_tables_and_counts_stored_rows(spark, sf001, scratch):
    wh = os.path.join(scratch, "wh")
    first = dict(map(tuple, etl.load_warehouse(spark, sf001, wh).collect()))
    expected = {"orders": reports.clean_orders, "items": reports.clean_items, "customers": reports.clean_customers,
                "products": reports.clean_products, "sellers": reports.clean_sellers,
                "payments": reports.clean_payments, "reviews": reports.clean_reviews}
    assert first == {name: fn(spark, sf001).count() for name, fn in expected.items()}
    before = read_warehouse(spark, wh, "orders").orderBy("order_id").collect()
    second = dict(map(tuple, etl.load_warehouse(spark, sf001, wh).collect()))
    assert second == first
    assert read_warehouse(spark, wh, "orders").orderBy("order_id").collect() == before
    # A load stopped halfway leaves whole tables that no commit names, which readers ignore.
    write_version(read_warehouse(spark, wh, "orders").limit(1), wh, "orders", "9999999999999-000000000000")
    assert read_warehouse(spark, wh, "orders").count() == first["orders"]


def test_missing_required_column_fails(spark, scratch):
    path = os.path.join(scratch, "raw")
    os.makedirs(path)
    spark.createDataFrame([("x",)], "order_id string").write.parquet(os.path.join(path, "purchase_orders.parquet"))
    with pytest.raises(MissingColumnError):
        read_raw(spark, path, "purchase_orders")


def test_csv_reviews_keep_quoted_newlines_in_one_row(spark, scratch):
    path = os.path.join(scratch, "csv")
    os.makedirs(path)
    # A made-up review export whose comment holds a newline, a comma and a doubled quote.
    with open(os.path.join(path, "reviews.csv"), "w", encoding="utf-8") as f:
        f.write("review_id,order_id,review_score,review_comment_title,review_comment_message,"
                "review_creation_date,review_answer_timestamp,line_no\n")
        f.write('r1,o1,5,,"great, really\nfast ""delivery""",2018-01-01 00:00:00,2018-01-02 10:00:00,1\n')
        f.write("r2,o2,4.0,,,2018-01-03 00:00:00,,2\n")
    raw = read_raw(spark, path, "reviews", fmt="csv")
    rows = raw.orderBy("line_no").collect()
    assert len(rows) == 2 and rows[0].review_comment_message == 'great, really\nfast "delivery"'


def test_csv_without_line_numbers_is_numbered_in_file_order(spark, scratch):
    path = os.path.join(scratch, "csv")
    os.makedirs(path)
    with open(os.path.join(path, "purchase_orders.csv"), "w", encoding="utf-8") as f:
        f.write("order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,"
                "order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date\n")
        for i in range(2000):
            f.write(f"o{i % 1500:05d},c{i:05d},{'delivered' if i < 1500 else 'canceled'},,,,,\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        raw = read_raw(spark, path, "purchase_orders", fmt="csv")
        rows = raw.select("customer_id", "line_no").collect()
        assert sorted((r.line_no, r.customer_id) for r in rows) == [(i + 1, f"c{i:05d}") for i in range(2000)]
        statuses = {r.order_id: r.order_status for r in cleaning.clean_orders(raw).collect()}
        assert set(statuses.values()) == {"delivered"}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_rejects_counts_match_sql(spark, scale):
    location = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {(r.table_name, r.column_name, r.reason): r.row_count for r in etl.ingest_rejects(spark, location).collect()}
    con = duck(location)
    expected = {}
    for table, key in (("purchase_orders", "order_id"), ("customers", "customer_id"), ("products", "product_id"),
                       ("sellers", "seller_id"), ("reviews", "review_id")):
        n = con.execute(f"SELECT count(*) - count(DISTINCT {key}) - (count(*) > count({key}))::INT "
                        f"FROM {table}").fetchall()[0][0]
        if n:
            expected[(table, key, "duplicate_key")] = n
    for table, col in (("order_items", "order_id"), ("order_items", "product_id"), ("payments", "order_id")):
        n = con.execute(f"SELECT count(*) FROM {table} WHERE {col} IS NULL").fetchall()[0][0]
        if n:
            expected[(table, col, "null_key")] = n
    assert {k: v for k, v in got.items() if k[2] != "unparseable"} == expected
    bad_price = con.execute("SELECT count(*) FROM order_items WHERE price IS NOT NULL AND NOT "
                            "regexp_full_match(price, '[0-9]+(\\.[0-9]+)?')").fetchall()[0][0]
    assert got.get(("order_items", "price", "unparseable"), 0) == bad_price


def test_exploratory_report_writes_tables_and_returns_summary(spark, sf001, scratch):
    wh, out = os.path.join(scratch, "wh"), os.path.join(scratch, "out")
    etl.load_warehouse(spark, sf001, wh).collect()
    summary = notebooks.run_exploratory_report(spark, wh, out).collect()
    assert summary == reports.business_summary(spark, sf001).collect()
    for name in ("monthly_revenue", "top_categories", "delivery_histogram", "revenue_by_state"):
        assert read_warehouse(spark, out, name).count() > 0
    kpis = notebooks.run_dashboard_refresh(spark, wh, os.path.join(scratch, "dash")).collect()
    assert kpis == reports.executive_kpis(spark, sf001).collect()


def test_invariants_between_reports(spark, sf001):
    last = reports.cumulative_revenue(spark, sf001).orderBy(F.col("month").desc_nulls_first()).first()
    kpi = reports.executive_kpis(spark, sf001).first()
    assert last.cumulative_revenue == pytest.approx(kpi.total_revenue)
    tiles = reports.customer_lifetime_value(spark, sf001).groupBy("clv_quartile").count().collect()
    sizes = [r["count"] for r in tiles]
    assert max(sizes) - min(sizes) <= 1
    new = reports.monthly_new_customers(spark, sf001).agg(F.sum("n")).first()[0]
    buyers = reports.clean_orders(spark, sf001).filter("customer_id IS NOT NULL AND "
                                                      "order_purchase_timestamp IS NOT NULL") \
        .select("customer_id").distinct().count()
    assert new == buyers


def test_forecast_repeats_a_weekday_pattern(spark):
    start = dt.date(2020, 1, 1)
    pattern = [100.0, 120.0, 90.0, 300.0, 80.0, 60.0, 200.0]
    rows = [(start + dt.timedelta(days=i), i, pattern[(start + dt.timedelta(days=i)).weekday()]) for i in range(365)]
    daily = spark.createDataFrame(rows, "day date, day_index int, revenue double")
    out = forecast.sales_forecast(daily).collect()
    assert [r.day for r in out] == [start + dt.timedelta(days=365 + k) for k in range(30)]
    for r in out:
        assert r.forecast == pytest.approx(pattern[r.day.weekday()], abs=5.0)


def test_warehouse_tables_named_as_documented():
    assert WAREHOUSE_TABLES == ("orders", "items", "customers", "products", "sellers", "payments", "reviews")


def test_churn_training_job_writes_every_table(spark, scratch):
    location = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    wh, out = os.path.join(scratch, "wh"), os.path.join(scratch, "churn")
    etl.load_warehouse(spark, location, wh).collect()
    auc = {r.model: r.auc for r in notebooks.run_churn_model_training(spark, wh, out).collect()}
    assert set(auc) == {"Logistic Regression", "Random Forest", "Boosted Trees"}
    assert all(v is None or 0.0 <= v <= 1.0 for v in auc.values())
    features = read_warehouse(spark, out, "churn_features").count()
    assert read_warehouse(spark, out, "stratified_split").count() == features
    assert read_warehouse(spark, out, "churn_risk_segments").count() == features
    test_rows = read_warehouse(spark, out, "stratified_split").filter("split = 'test'").count()
    assert read_warehouse(spark, out, "test_scores").count() == 3 * test_rows
    assert read_warehouse(spark, out, "shap_values").count() == 5 * test_rows
    for name in ("classification_report", "roc_curve", "revenue_at_risk"):
        assert read_warehouse(spark, out, name).count() > 0
    assert any(name.startswith("boosted-") for name in os.listdir(os.path.join(out, "models")))


def test_profile_of_csv_exports_counts_what_arrived(spark, scratch):
    for name in RAW_SCHEMAS:
        with open(os.path.join(scratch, f"{name}.csv"), "w", encoding="utf-8", newline="") as file:
            file.write('id,note\n1," a ""b"",\r\n\\c"\n2,NA\n3,""\n4, NA\n' if name == "reviews" else "id\n")
    got = {tuple(r[:2]): tuple(r[2:]) for r in etl.profile_csv_exports(spark, scratch).collect()}
    assert len(got) == 9 and got["payments", "id"] == (0, 0, 0)
    assert got["reviews", "id"] == (4, 4, 4) and got["reviews", "note"] == (4, 2, 14)
