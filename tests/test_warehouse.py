"""Star schema and reports on small made-up tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartwheel.plans.checks import check_foreign_keys, check_primary_keys
from cartwheel.plans.reports import category_sales, seller_delivery, state_orders
from cartwheel.plans.warehouse import build_star, dim_customers, dim_date, dim_products, fact_order_items
from rawdata import base_tables, clean_tables


def test_date_dimension_has_observed_dates_only(spark):
    dates = dim_date(clean_tables(spark, base_tables()).get("orders"))
    got = sorted((r.date_id, r.day_of_week, r.is_weekend) for r in dates.collect())
    assert got == [(20180106, 5, 1), (20180107, 6, 1)]


def test_missing_lookups_give_unknown_and_null_coordinates(spark):
    c = clean_tables(spark, base_tables())
    untranslated = dim_products(c.get("products"), None)
    assert {r.product_category_name_english for r in untranslated.collect()} == {"Unknown"}
    translated = {r.product_id: r.product_category_name_english
                  for r in dim_products(c.get("products"), c.get("category_translation")).collect()}
    assert translated == {"pr1": "bed_table", "pr2": None}
    assert {(r.geolocation_lat, r.geolocation_lng) for r in dim_customers(c.get("customers"), None).collect()} \
        == {(None, None)}
    geo = {r.customer_id: r.geolocation_lat for r in dim_customers(c.get("customers"), c.get("geolocation")).collect()}
    assert geo["c1"] == -23.6 and geo["c2"] is None


def test_fact_keys_sentinel_and_whole_days(spark):
    c = clean_tables(spark, base_tables())
    fact = {(r.order_id, r.order_item_id): r for r in fact_order_items(c.get("order_items"), c.get("orders")).collect()}
    assert fact[("o1", 1)].purchase_date_id == 20180106 and fact[("o1", 1)].delivery_date_id == 20180107
    assert fact[("o1", 1)].delivery_time == 1 and fact[("o1", 1)].payment_installments == 5
    assert fact[("o2", 1)].delivery_date_id == 0 and fact[("o2", 1)].delivery_time == 0
    assert fact[("o2", 1)].payment_installments is None


def test_default_installments_when_lines_lack_them(spark):
    c = clean_tables(spark, base_tables())
    lines = c.get("order_items").drop("payment_installments")
    fact = fact_order_items(lines, c.get("orders"), c.get("order_payments"))
    assert {r.order_id: r.payment_installments for r in fact.collect()} == {"o1": 5, "o2": 1}
    without = fact_order_items(lines, c.get("orders"), None, payments_available=False)
    assert {r.payment_installments for r in without.collect()} == {1}


def test_category_report_counts_lines_and_keeps_untranslated_groups_apart(spark):
    t = base_tables()
    t["raw_products"] = [("pr1", "a", 1.0, 1.0, 1, 1, 1, 1, 1), ("pr2", "b", 1.0, 1.0, 1, 1, 1, 1, 1)]
    t["raw_category_translation"] = [("z", "zed")]
    star = build_star(clean_tables(spark, t))
    got = sorted((r.category, r.order_count) for r in category_sales(star["fact_order_items"],
                                                                      star["dim_products"]).collect())
    assert got == [(None, 1), (None, 2)]


def test_seller_delivery_truncates_and_drops_undelivered(spark):
    fact = spark.createDataFrame(
        [("o1", 1, "s1", 20180107, 1), ("o2", 1, "s1", 20180107, 2), ("o3", 1, "s1", 0, 0),
         ("o4", 1, "s2", 20180107, -3), ("o5", 1, "s2", 20180107, 0)],
        "order_id string, order_item_id bigint, seller_id string, delivery_date_id int, delivery_time int")
    sellers = spark.createDataFrame([("s1",), ("s2",)], "seller_id string")
    dates = spark.createDataFrame([(20180107,)], "date_id int")
    got = {r.seller_id: r.avg_delivery for r in seller_delivery(fact, sellers, dates).collect()}
    assert got == {"s1": 1, "s2": -1}


def test_state_report_counts_customer_ids_not_persons(spark):
    star = build_star(clean_tables(spark, base_tables()))
    got = [tuple(r) for r in state_orders(star["fact_order_items"], star["dim_customers"]).collect()]
    assert got == [("SP", 2, 2)]


def test_key_checks_report_orphans_and_sentinels(spark):
    t = base_tables()
    t["raw_products"] = [("pr1", "cama_mesa", 1.0, 1.0, 1, 1, 1, 1, 1), ("pr2", None, 1.0, 1.0, 1, None, 1, 1, 1)]
    star = build_star(clean_tables(spark, t))
    fk = {r.fact_column: (r.null_rows, r.sentinel_rows, r.orphan_rows) for r in check_foreign_keys(star).collect()}
    assert fk["product_id"] == (0, 0, 1)
    assert fk["delivery_date_id"] == (0, 1, 0)
    pk = {r.table_name: (r.row_count, r.null_key_rows, r.repeated_keys) for r in check_primary_keys(star).collect()}
    assert pk["fact_order_items"] == (3, 0, 0) and pk["dim_products"] == (1, 0, 0)
    assert star["fact_order_items"].count() == 3
    assert star["fact_order_items"].where(F.col("product_id") == "pr2").count() == 1


def test_a_failed_load_leaves_all_old_tables(spark, scratch_dir, monkeypatch):
    from cartwheel.plans import warehouse
    from cartwheel.schemas import STAR_ORDER
    from cartwheel.sources.warehouse import ErrorLog, Warehouse

    target, log = Warehouse.parquet(spark, f"{scratch_dir}/dw"), ErrorLog(spark, f"{scratch_dir}/errors")
    tables = base_tables()
    assert not warehouse.load_star(clean_tables(spark, tables), target, log).error
    old = {name: sorted(map(str, target.read(name).collect())) for name in STAR_ORDER}
    tables["raw_sellers"] = tables["raw_sellers"][:1]
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "publish", lambda *_: (_ for _ in ()).throw(OSError("storage is away")))
        failed = warehouse.load_star(clean_tables(spark, tables), target, log)
    assert {status for _, status, _ in failed.statuses} == {"failed"}
    assert {name: sorted(map(str, target.read(name).collect())) for name in STAR_ORDER} == old
    assert not warehouse.load_star(clean_tables(spark, tables), target, log).error
    assert target.read("dim_sellers").count() == 1


def test_single_table_jobs_write_their_tables_anew_when_raw_files_change(spark, scratch_dir):
    from cartwheel.plans.cleaning import clean_sellers
    from cartwheel.plans.warehouse import dim_sellers_table
    from cartwheel.session import job_dir
    from cartwheel.sources.raw import raw_path
    from rawdata import base_tables, frames

    sellers, folder = base_tables()["raw_sellers"], job_dir(spark, "tables", scratch_dir)
    for rows in (sellers, sellers[:1]):
        frames(spark, {"raw_sellers": rows})["raw_sellers"].write.mode("overwrite").parquet(raw_path(scratch_dir, "raw_sellers"))
        for name, job in (("clean_sellers", clean_sellers), ("dim_sellers", dim_sellers_table)):
            assert job(spark, scratch_dir).count() == len(rows) == spark.read.parquet(f"{folder}/{name}").count()
