"""Physical plans: built-in expressions only, pruned scans and pushed filters."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from mercato.jobs import reports
from mercato.plans import validation
from mercato.plans.cleaning import ORDER_TIMESTAMPS

REPORTS = ["cumulative_revenue", "customer_lifetime_value", "order_funnel", "worst_reviewed_categories",
           "installment_comparison", "revenue_by_state", "cohort_retention", "rfm_segments", "delivery_histogram",
           "late_delivery_review_impact", "category_monthly_revenue", "seller_delivery_performance"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_without_python(spark, sf001, name):
    plan = plan_of(getattr(reports, name)(spark, sf001))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas", plan)


def test_scans_read_only_needed_columns(spark, sf001):
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = plan_of(reports.order_funnel(spark, sf001))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("customer_id" not in s and "order_purchase_timestamp" not in s for s in schemas)


def test_null_key_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(reports.clean_items(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(order_id\)", plan)


def test_only_rows_of_repeated_keys_are_compared_as_a_whole(spark):
    raw = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "order_id string, line_no bigint")
    rejected = validation.quarantine(raw.withColumns({c: F.lit(None).cast("string") for c in ORDER_TIMESTAMPS}), "purchase_orders")
    assert [r.line_no for r in rejected.collect()] == [2]
    assert re.search(r"Filter \(_rows#\d+L > 1\)", plan_of(rejected))
