"""Cleaning transforms and steps on dirty and boundary rows."""

from __future__ import annotations

import os

from mercato.jobs import reports
from mercato.operators import coerce_numerics, impute_median, normalize_text
from mercato.plans import cleaning
from tests.fixtures import write_raw


def test_median_is_exact(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "x double")
    assert [r.x for r in impute_median(df, ["x"]).collect()] == [1.0, 2.0, 4.0, 10.0, 3.0]


def test_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert [r.x for r in impute_median(df, ["x"]).collect()] == [None, None]


def test_normalize_and_coerce(spark):
    df = spark.createDataFrame([("\tDELIVERED ", " sp ", "12.5"), ("x", None, "abc")], "s string, st string, v string")
    out = coerce_numerics(normalize_text(df, {"s": "lower", "st": "upper"}), ["v"]).collect()
    assert [tuple(r) for r in out] == [("delivered", "SP", 12.5), ("x", None, None)]


def test_translation_falls_back_to_raw_name_then_unknown(spark):
    products = spark.createDataFrame([("p1", "brinquedos"), ("p2", "livros"), ("p3", None)],
                                     "product_id string, product_category_name string")
    lookup = spark.createDataFrame([("brinquedos", "toys")], "product_category_name string, "
                                                             "product_category_name_english string")
    got = {r.product_id: r.product_category_name for r in cleaning.translate_categories(products, lookup).collect()}
    assert got == {"p1": "toys", "p2": "livros", "p3": "unknown"}


def test_products_median_comes_before_dedupe(spark, scratch):
    folder = write_raw(os.path.join(scratch, "raw"), {"products": [
        {"product_id": "a", "product_weight_g": "1"}, {"product_id": "a", "product_weight_g": "1"},
        {"product_id": "b", "product_weight_g": "10"}, {"product_id": "c", "product_weight_g": None}]})
    got = {r.product_id: r.product_weight_g for r in reports.clean_products(spark, folder).collect()}
    assert got == {"a": 1.0, "b": 10.0, "c": 1.0}


def test_items_keep_repeats_and_null_prices(spark, scratch):
    line = {"order_id": "o1", "order_item_id": 1, "product_id": "p1", "price": "10.00"}
    folder = write_raw(os.path.join(scratch, "raw"), {"order_items": [
        line, dict(line), {**line, "price": None}, {**line, "product_id": None}]})
    got = [(r.product_id, r.price) for r in reports.clean_items(spark, folder).collect()]
    assert len(got) == 3 and got.count(("p1", None)) == 1


def test_reviews_keep_first_row_and_drop_comments(spark, scratch):
    # Made-up review rows: one id re-sent on another order, with comment text.
    folder = write_raw(os.path.join(scratch, "raw"), {"reviews": [
        {"review_id": "r1", "order_id": "o1", "review_score": "4.0", "review_comment_message": "ok"},
        {"review_id": "r1", "order_id": "o2", "review_score": "1"}]})
    rows = reports.clean_reviews(spark, folder).collect()
    assert [(r.review_id, r.order_id, r.review_score) for r in rows] == [("r1", "o1", 4)]
    assert "review_comment_message" not in rows[0].asDict()


def test_cleaning_is_idempotent_on_orders(spark, sf001):
    once = reports.clean_orders(spark, sf001)
    raw_again = once.select(*[once[c].cast("string").alias(c) if c != "line_no" else once[c]
                              for c in once.columns])
    twice = cleaning.clean_orders(raw_again)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_table_row_counts_compare_with_expected(spark):
    from mercato.sources.warehouse import table_row_counts
    tables = {"a": spark.range(3), "b": spark.range(0)}
    got = {r.table_name: (r.row_count, r.expected_count, r.matches)
           for r in table_row_counts(tables, {"a": 3, "b": 1}).collect()}
    assert got == {"a": (3, 3, True), "b": (0, 1, False)}
