"""Cleaning rules on small made-up tables: repairs, keep-first, fills and rejection."""

from __future__ import annotations

import datetime as dt

import pytest

from rawdata import base_tables, clean_tables


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_base_tables_pass_every_contract(spark):
    clean = clean_tables(spark, base_tables())
    assert {r.name: r.status for r in clean.all_results()} == {
        "customers": "ok", "geolocation": "ok", "order_payments": "ok", "order_reviews": "ok", "orders": "ok",
        "products": "ok", "sellers": "ok", "category_translation": "ok", "order_items": "ok"}


def test_geolocation_repeats_drop_before_title_case(spark):
    t = base_tables()
    t["raw_geolocation"] = [(2000, 1.0, 1.0, "rio", "RJ"), (2000, 1.0, 1.0, "rio", "RJ"),
                            (2000, 1.0, 1.0, "RIO", "RJ")]
    geo = clean_tables(spark, t).get("geolocation")
    assert _rows(geo, "geolocation_city") == [("Rio",), ("Rio",)]


def test_slug_collision_rejects_translation(spark):
    t = base_tables()
    t["raw_category_translation"] = [("Casa Boa", "HOME"), ("casa_boa", "home")]
    res = clean_tables(spark, t).result("category_translation")
    assert res.status == "failed" and "unique" in res.reason


def test_translation_fills_unknown_and_slugs_both_names(spark):
    t = base_tables()
    t["raw_category_translation"] = [(None, "Other Things"), ("Cama Mesa", "BED TABLE"), ("Cama Mesa", "BED TABLE")]
    got = _rows(clean_tables(spark, t).get("category_translation"),
                "product_category_name", "product_category_name_english")
    assert got == [("cama_mesa", "bed_table"), ("unknown", "other_things")]


def test_payment_repairs(spark):
    t = base_tables()
    t["raw_order_payments"] = [("o1", 1, None, 0, 1.0), ("o1", 2, "boleto", None, 1.0), ("o1", 3, "voucher", 3, 1.0)]
    got = _rows(clean_tables(spark, t).get("order_payments"), "payment_sequential", "payment_type",
                "payment_installments")
    assert got == [(1, "not_defined", 1), (2, "boleto", None), (3, "voucher", 3)]


def test_unlisted_payment_type_skips_items_and_analytics(spark):
    t = base_tables()
    t["raw_order_payments"] = [("o1", 1, "cash", 1, 44.0)]
    clean = clean_tables(spark, t)
    assert clean.result("order_payments").status == "failed"
    assert clean.result("order_items").status == "skipped"
    assert clean.result("orders").status == "ok"


def test_reviews_keep_the_first_row_in_file_order(spark):
    t = base_tables()
    t["raw_order_reviews"] = [
        ("r9", "o1", 2, "first", None, "2018-01-08 00:00:00", None),
        ("r9", "o2", 5, "second", None, "2018-01-08 00:00:00", None),
    ]
    got = clean_tables(spark, t).get("order_reviews").collect()
    assert [(r.order_id, r.review_score, r.review_comment_message) for r in got] == [("o1", 2, "")]


def test_review_text_is_kept_byte_for_byte(spark):
    got = clean_tables(spark, base_tables()).get("order_reviews").first()
    assert got.review_comment_message == "bom\r\nproduto"
    assert got.review_comment_title == ""


def test_junk_approved_stamp_becomes_null(spark):
    orders = clean_tables(spark, base_tables()).get("orders")
    got = {r.order_id: r.order_approved_at for r in orders.collect()}
    assert got == {"o1": dt.datetime(2018, 1, 6, 1, 0), "o2": None}


def test_junk_purchase_stamp_rejects_orders(spark):
    t = base_tables()
    t["raw_orders"][1] = ("o2", "c2", "shipped", "31/12/2022 14:00", None, None, None, "2018-01-30 00:00:00")
    assert clean_tables(spark, t).result("orders").status == "failed"


def test_junk_shipping_limit_rejects_items(spark):
    t = base_tables()
    t["raw_order_items"][0] = ("o1", 1, "pr1", "s1", "2018-02-30 00:00:00", 10.0, 2.0)
    res = clean_tables(spark, t).result("order_items")
    assert res.status == "failed" and "parse" in res.reason


def test_products_drop_unsized_then_fill_with_exact_median(spark):
    t = base_tables()
    t["raw_products"] = [
        ("a", "x", 10.0, 1.0, 2, 1, 1, 1, 1),
        ("b", "x", 21.0, 1.0, 2, 1, 1, 1, 1),
        ("c", None, None, 1.0, None, 1, 1, 1, 1),
        ("d", "x", 1000.0, 1.0, 2, None, 1, 1, 1),
    ]
    got = _rows(clean_tables(spark, t).get("products"), "product_id", "product_category_name",
                "product_name_length", "product_photos_qty")
    assert got == [("a", "x", 10.0, 2), ("b", "x", 21.0, 2), ("c", "unknown", 15.5, 1)]


@pytest.mark.parametrize("zip_code, ok", [(999, False), (1000, True), (None, True)])
def test_customer_zip_bound(spark, zip_code, ok):
    t = base_tables()
    t["raw_customers"][0] = ("c1", "p1", zip_code, "são paulo", "SP")
    assert clean_tables(spark, t).has("customers") is ok


@pytest.mark.parametrize("score, ok", [(0, False), (5, True), (None, True)])
def test_review_score_bound(spark, score, ok):
    t = base_tables()
    t["raw_order_reviews"][0] = ("r1", "o1", score, None, None, "2018-01-08 00:00:00", None)
    assert clean_tables(spark, t).has("order_reviews") is ok


def test_items_get_delivery_days_and_summed_installments(spark):
    items = clean_tables(spark, base_tables()).get("order_items")
    got = _rows(items, "order_id", "order_item_id", "total_price", "profit_margin", "delivery_time_days",
                "payment_installments")
    assert got == [("o1", 1, 12.0, 8.0, 1.5, 5), ("o1", 2, 30.0, 30.0, 1.5, 5), ("o2", 1, 21.5, 18.5, None, None)]


def test_all_null_installments_sum_to_zero(spark):
    t = base_tables()
    t["raw_order_payments"] = [("o1", 1, "boleto", None, 44.0)]
    items = clean_tables(spark, t).get("order_items")
    assert {r.order_id: r.payment_installments for r in items.collect()} == {"o1": 0, "o2": None}
