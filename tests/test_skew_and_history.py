"""Spread joins, a change undone between two syncs, deleted rows and changes without a key."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from tests.shop import L0, ShopBuilder, category, customer, line, order, payment, product, ts
from tidemark.config import TABLES
from tidemark.plans import business, mirror_jobs, quality_jobs
from tidemark.plans.mirror import ShopMirror
from tidemark.sources.tables import read_if_present

DAY = ts("2026-02-01 00:00:00")
PRODUCT = (1, "sku-1", "Lamp", 1, 500, "bright", DAY, DAY)


def _customer(country: str) -> dict:
    return {"customer_id": 1, "email": "a@example.org", "first_name": "A", "last_name": "B", "country": country, "created_at": DAY, "updated_at": DAY}


def test_a_change_undone_between_two_syncs_does_not_delay_convergence(spark):
    shop = ShopBuilder().snapshot("customers", (1, "a@example.org", "A", "B", "DE", DAY, DAY))
    shop.change("customers", "U", L0 + 30, _customer("FR")).change("customers", "U", L0 + 35, _customer("DE"))
    shop.sync_batch(1, L0 + 10).sync_batch(2, L0 + 20).sync_batch(3, L0 + 40)
    assert quality_jobs.gold_convergence(spark, shop.write(spark)).first()["converged_lsn"] == L0 + 10


def test_deleted_product_has_zero_weight_and_keyless_changes_reach_no_table(spark):
    shop = ShopBuilder().snapshot("products", PRODUCT)
    shop.change("products", "I", L0 + 5, {"sku": "no-key", "name": "x"}).change("products", "D", L0 + 10, {"product_id": 1}).sync_batch(1, L0 + 20)
    root = shop.write(spark)
    found = {(r.product_id, r._version): r.weight_grams for r in mirror_jobs.add_columns(spark, root).collect()}
    assert found == {(1, L0): 0, (1, L0 + 10): 0}
    assert mirror_jobs.current_products(spark, root).count() == 0


def test_only_a_missing_table_reads_as_none(spark, tmp_path):
    assert read_if_present(spark, str(tmp_path / "nothing")) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("not Parquet")
    with pytest.raises(Exception) as error:
        read_if_present(spark, str(tmp_path / "broken")).count()
    assert not isinstance(error.value, AttributeError | AnalysisException)


def test_constraints_are_counted_in_one_pass_over_each_table(spark):
    shop = ShopBuilder().snapshot("products", product(1, 1, price=-5), product(2, 1), product(2, 1))
    shop.snapshot("order_items", line(1, 1, 1, 0, -1), line(2, 1, 1, 3, 1)).snapshot("orders", order(1, 1, "lost", 1))
    shop.snapshot("payments", payment(1, 1, -1, "succeeded"), payment(2, 1, 1, "odd", method="shells"))
    shop.change("products", "I", L0 + 1, {"product_id": 3, "sku": "SKU-1", "name": "x", "category_id": 1, "price_cents": 1})
    report = quality_jobs.check_constraints(spark, shop.write(spark))
    broken = {r["rule"]: r["violations"] for r in report.collect() if r["violations"]}
    assert broken.pop("products.sku_unique") == 2
    assert set(broken) - {"products.not_null"} == {
        "products.price_nonnegative", "order_items.price_nonnegative", "order_items.quantity_positive",
        "orders.status_allowed", "payments.amount_nonnegative", "payments.status_allowed", "payments.method_allowed",
    }
    assert report._jdf.queryExecution().optimizedPlan().toString().count("Relation [_table#") == len(TABLES)


def test_a_changed_gold_row_is_reported_and_listed(spark, tmp_path):
    shop = ShopBuilder().snapshot("customers", customer(1), customer(2, "b@example.com"))
    shop.snapshot("categories", category(1, "Tools")).snapshot("products", product(1, 1))
    shop.snapshot("orders", order(1, 1, "paid", 300), order(2, 1, "cancelled", 900), order(3, 1, "paid", 101))
    shop.snapshot("order_items", line(1, 1, 1, 3, 100), line(2, 2, 1, 9, 100)).snapshot("payments", payment(1, 1, 300, "succeeded"))
    root = shop.write(spark)
    ltv = business.customer_ltv(spark, root)
    views = {"customer_ltv": ltv, "orders_enriched": business.orders_enriched(spark, root)}
    views["daily_revenue_by_category"] = business.daily_revenue_by_category(spark, root)
    same = quality_jobs.compare_views(ShopMirror(spark, root), views, f"{tmp_path}/same")
    assert {(r.view_name, r.expected_rows, r.verdict) for r in same.collect()} == {
        ("customer_ltv", 2, "MATCH"), ("orders_enriched", 3, "MATCH"), ("daily_revenue_by_category", 1, "MATCH"),
    }
    views["customer_ltv"] = ltv.replace(401, 1301, ["lifetime_value_cents"])
    changed = quality_jobs.compare_views(ShopMirror(spark, root), views, f"{tmp_path}/changed")
    assert {r.view_name: (r.missing_rows, r.extra_rows, r.verdict) for r in changed.collect()}["customer_ltv"] == (1, 1, "DIFF")
    listed = spark.read.parquet(f"{tmp_path}/changed/differences/customer_ltv").collect()
    assert {(r.side, r.lifetime_value_cents) for r in listed} == {("expected_only", 401), ("actual_only", 1301)}
