"""The rules that current state and the business tables must obey, on hand-made rows.

Each test builds a tiny data root whose expected result follows by hand.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tests.shop import L0, ShopBuilder, category, customer, line, order, payment, product, ts
from tidemark.config import TABLES
from tidemark.operators.quarantine import usual_shapes, with_reason
from tidemark.plans import business, mirror_jobs, quality_jobs
from tidemark.plans.mirror import ShopMirror


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_collapse_before_filtering_deletes(spark):
    # Key 1 is live at the snapshot and a key-only tombstone afterwards.
    root = (
        ShopBuilder()
        .snapshot("customers", customer(1), customer(2))
        .change("customers", "D", L0 + 2, {"customer_id": 1})
        .write(spark)
    )
    m = ShopMirror(spark, root)
    assert _rows(m.current("customers"), "customer_id") == [(2,)]
    deleted = mirror_jobs.deleted_keys(spark, root)
    assert _rows(deleted, "table_name", "key", "_version") == [("customers", 1, L0 + 2)]


def test_reinserted_key_delivered_out_of_order_and_twice(spark):
    # Insert, delete and insert again, delivered in reverse and twice.
    b = ShopBuilder()
    for batch in (1, 2):
        b.change("customers", "I", L0 + 3, {**_cust_payload(2), "country": "FR"}, batch=batch)
        b.change("customers", "D", L0 + 2, {"customer_id": 2}, batch=batch)
        b.change("customers", "I", L0 + 1, _cust_payload(2), batch=batch)
    root = b.write(spark)
    cur = ShopMirror(spark, root).current("customers")
    assert _rows(cur, "customer_id", "country", "_version") == [(2, "FR", L0 + 3)]


def _cust_payload(cid, country="DE"):
    return {
        "customer_id": cid, "email": "a@example.com", "first_name": "Ann", "last_name": "Lee",
        "country": country, "created_at": ts("2026-03-01 00:00:00"), "updated_at": ts("2026-03-01 00:00:00"),
    }


def _product_payload(pid, **extra):
    body = {
        "product_id": pid, "sku": f"SKU-{pid}", "name": f"Product {pid}", "category_id": 1,
        "price_cents": 100, "created_at": ts("2026-03-01 00:00:00"), "updated_at": ts("2026-03-01 00:00:00"),
    }
    body.update(extra)
    return body


def test_version_replaces_whole_row_and_absent_columns_take_zero(spark):
    root = (
        ShopBuilder()
        .snapshot("products", product(3, 1, description="x"), product(4, 1, description="x"))
        # Key 3: an explicit NULL replaces the old value.
        .change("products", "U", L0 + 1, _product_payload(3, description=None))
        # Key 4: a version without the column goes blank; the renamed key is not mirrored.
        .change("products", "U", L0 + 2, _product_payload(4, product_description="x", weight_grams=7))
        .write(spark)
    )
    cur = mirror_jobs.current_products(spark, root)
    assert _rows(cur, "product_id", "description", "weight_grams") == [(3, None, 0), (4, "", 7)]


def test_snapshot_handoff_accepts_only_later_changes(spark):
    root = (
        ShopBuilder()
        .snapshot("orders", order(1, 1, "pending", 100))
        .change("orders", "U", L0 - 1, {"order_id": 1, "customer_id": 1, "status": "paid",
                                         "order_total_cents": 100, "created_at": ts("2026-03-01 00:00:00"),
                                         "updated_at": ts("2026-03-01 00:00:00")})
        .change("orders", "U", L0, {"order_id": 1, "customer_id": 1, "status": "shipped",
                                     "order_total_cents": 100, "created_at": ts("2026-03-01 00:00:00"),
                                     "updated_at": ts("2026-03-01 00:00:00")})
        .change("orders", "U", L0 + 1, {"order_id": 1, "customer_id": 1, "status": "delivered",
                                         "order_total_cents": 100, "created_at": ts("2026-03-01 00:00:00"),
                                         "updated_at": ts("2026-03-01 00:00:00")})
        .write(spark)
    )
    cur = ShopMirror(spark, root).current("orders")
    assert _rows(cur, "order_id", "status") == [(1, "delivered")]
    handoff = {r["table_name"]: r for r in mirror_jobs.snapshot_handoff(spark, root).collect()}
    assert (handoff["orders"]["accepted"], handoff["orders"]["discarded"]) == (1, 2)


def test_customer_value_rules(spark):
    root = (
        ShopBuilder()
        .snapshot("customers", customer(1), customer(2))
        # Customer 1's only order is cancelled; customer 2 has a pending and a paid one.
        .snapshot("orders", order(10, 1, "cancelled", 500), order(11, 2, "pending", 100),
                  order(12, 2, "paid", 101))
        .write(spark)
    )
    ltv = {r["customer_id"]: r for r in business.customer_ltv(spark, root).collect()}
    one, two = ltv[1], ltv[2]
    assert (one["orders"], one["lifetime_value_cents"], one["avg_order_value_cents"]) == (0, 0, 0)
    assert one["first_order_at"] is None and one["last_order_at"] is None
    assert (two["orders"], two["lifetime_value_cents"], two["avg_order_value_cents"]) == (2, 201, 100)


def test_orders_enriched_aggregates_before_joining(spark):
    root = (
        ShopBuilder()
        .snapshot("customers", customer(1))
        .snapshot("orders", order(1, 1, "paid", 900), order(2, 9, "paid", 0))
        .snapshot("order_items", line(1, 1, 1, 2, 300), line(2, 1, 1, 3, 100))
        .snapshot("payments", payment(1, 1, 500, "succeeded"), payment(2, 1, 400, "succeeded"),
                  payment(3, 1, 900, "failed"), payment(4, 2, 70, "refunded"))
        .write(spark)
    )
    rows = {r["order_id"]: r for r in business.orders_enriched(spark, root).collect()}
    first = rows[1]
    assert (first["item_count"], first["units"], first["items_total_cents"], first["paid_cents"]) == (2, 5, 900, 900)
    # No lines, only a refunded payment and no customer: zeros and empty strings.
    second = rows[2]
    assert (second["item_count"], second["units"], second["items_total_cents"], second["paid_cents"]) == (0, 0, 0, 0)
    assert (second["customer_email"], second["customer_country"]) == ("", "")


def test_daily_revenue_distinct_orders_utc_day_and_restatement(spark):
    late = ts("2026-03-01 23:30:00")
    root = (
        ShopBuilder()
        .snapshot("categories", category(1, "Garden"), category(2, "garden"))
        .snapshot("products", product(1, 1), product(2, 1))
        .snapshot("orders", order(1, 1, "paid", 0, created=late))
        .snapshot("order_items", line(1, 1, 1, 2, 2_000_000), line(2, 1, 2, 2_000, 2_000_000))
        # Product 2 moves category after it was sold: its past revenue moves too.
        .change("products", "U", L0 + 1, {**_product_payload(2), "category_id": 2, "description": "x"})
        .write(spark)
    )
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        rows = business.daily_revenue_by_category(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = sorted((str(r["day"]), r["category"], r["orders"], r["units"], r["revenue_cents"]) for r in rows)
    assert got == [
        ("2026-03-01", "Garden", 1, 2, 4_000_000),
        ("2026-03-01", "garden", 1, 2_000, 4_000_000_000),
    ]


def test_line_value_does_not_overflow(spark):
    root = ShopBuilder().snapshot("order_items", line(1, 1, 1, 2_000, 2_000_000)).write(spark)
    rows = business.line_revenue_overflow(spark, root).collect()
    assert [r["line_cents"] for r in rows] == [4_000_000_000]


def test_unmapped_tables_never_flow(spark):
    root = (
        ShopBuilder()
        .change("customers", "I", L0 + 1, _cust_payload(5))
        .change("customers", "I", L0 + 2, _cust_payload(6), table_name="public.Customers")
        .change("customers", "I", L0 + 3, {"id": 1}, table_name="public.cart_events")
        .write(spark)
    )
    assert _rows(ShopMirror(spark, root).current("customers"), "customer_id") == [(5,)]
    summary = mirror_jobs.unmapped_changes(spark, root)
    assert _rows(summary, "_table", "rows") == [("public.Customers", 1), ("public.cart_events", 1)]


@pytest.mark.parametrize(
    "payload,op,reason",
    [
        ("[1, 2]", "I", "not_object"),
        ('{"customer_id": null}', "I", "no_key"),
        ('{"customer_id": 1.5}', "U", "no_key"),
        ('{"customer_id": 1}', "X", "bad_op"),
        ('{"customer_id": 1, "created_at": "yesterday"}', "U", "bad_value"),
        ('{"customer_id": 1, "email": null}', "U", "bad_value"),
        ('{"customer_id": 1, "email": "a@b", "nickname": 3}', "U", None),
    ],
)
def test_quarantine_reasons(spark, payload, op, reason):
    # Deliberately malformed change rows, made up for the test.
    feed = spark.createDataFrame(
        [("public.customers", op, L0 + 1, ts("2026-03-01 00:00:00"), payload, 1)],
        "_table string, _op string, _lsn bigint, _commit_ts timestamp, payload string, batch_id bigint",
    )
    from tidemark.config import TABLES
    from tidemark.operators.quarantine import quarantine

    got = [r["reason"] for r in quarantine(feed, TABLES).collect()]
    assert got == ([reason] if reason else [])


def test_payloads_with_every_column_are_checked_like_others(spark):
    # Deliberately malformed change rows, made up for the test.
    when = "2026-03-01T00:00:00.000000Z"
    paid = {"payment_id": 1, "order_id": 2, "amount_cents": 3, "method": "card", "status": "failed", "processed_at": when}
    cases = [
        (paid, "U", None),
        (paid | {"processed_at": None}, "U", None),
        ({"payment_id": 1}, "D", None),
        ({"payment_id": 1}, "X", "bad_op"),
        (paid, None, None),
        (paid | {"amount_cents": 2**31}, "U", "bad_value"),
        (paid | {"amount_cents": 2**31, "note": "new"}, "U", "bad_value"),
        (paid | {"processed_at": "2026-02-30T00:00:00Z"}, "U", "bad_value"),
        (paid | {"processed_at": "2026-03-01"}, "U", "bad_value"),
        (paid | {"method": None}, "U", "bad_value"),
        (paid | {"order_id": "2"}, "U", "bad_value"),
        (paid | {"payment_id": "1"}, "U", "no_key"),
    ]
    rows = spark.createDataFrame([(i, op, json.dumps(p)) for i, (p, op, _) in enumerate(cases)], "i int, _op string, payload string")
    found = with_reason(rows, TABLES["payments"]).orderBy("i").collect()
    assert [r["reason"] for r in found] == [reason for _, _, reason in cases]
    every = spark.createDataFrame([(json.dumps(p),) for p in (paid, paid | {"processed_at": None}, {"payment_id": 1})], "payload string")
    shapes = {r[0] for r in every.select(F.schema_of_variant(F.parse_json("payload"))).collect()}
    assert shapes == set(usual_shapes(TABLES["payments"]))


def test_set_based_changes_use_the_next_position(spark):
    root = (
        ShopBuilder()
        .snapshot("orders", order(1, 1, "pending", 5, created=ts("2026-03-01 00:00:00")),
                  order(2, 1, "pending", 5, created=ts("2026-03-25 00:00:00")))
        .snapshot("order_items", line(1, 1, 1, 100, 1), line(2, 1, 1, 99, 1))
        .change("orders", "U", L0 + 7, {"order_id": 3, "customer_id": 1, "status": "paid",
                                         "order_total_cents": 1, "created_at": ts("2026-03-02 00:00:00"),
                                         "updated_at": ts("2026-03-02 00:00:00")})
        .write(spark)
    )
    cancelled = mirror_jobs.cancel_stale_pending_orders(spark, root).collect()
    assert [(r["order_id"], r["status"], r["_version"]) for r in cancelled] == [(1, "cancelled", L0 + 8)]
    deleted = mirror_jobs.delete_bulk_lines(spark, root).collect()
    assert [(r["order_item_id"], r["_is_deleted"]) for r in deleted] == [(1, True)]
    inserted = {r["table_name"]: r for r in mirror_jobs.insert_test_order(spark, root).collect()}
    assert inserted["orders"]["key"] == 4 and inserted["orders"]["_version"] == L0 + 8
    assert inserted["payments"]["_version"] == L0 + 10
    assert inserted["payments"]["method"] == ["card", "paypal", "bank_transfer"][4 % 3]


def test_history_operators(spark):
    payload = _product_payload(3)
    root = (
        ShopBuilder()
        .snapshot("products", product(3, 1, price=100, description="long text"))
        .change("products", "U", L0 + 1, {**payload, "price_cents": 120, "description": "long text"})
        .change("products", "U", L0 + 2, {**payload, "price_cents": 120, "product_description": "y"})
        .change("products", "U", L0 + 3, {**payload, "price_cents": 90, "description": ""})
        .write(spark)
    )
    prices = mirror_jobs.price_change_history(spark, root)
    assert _rows(prices, "_version", "old_price_cents", "new_price_cents") == [(L0 + 1, 100, 120), (L0 + 3, 120, 90)]
    blank = mirror_jobs.blanked_column_audit(spark, root)
    assert _rows(blank, "_version", "previous_version", "previous_description") == [(L0 + 2, L0 + 1, "long text")]


def test_zero_violations_are_reported(spark):
    root = ShopBuilder().snapshot("customers", customer(1, "a@x"), customer(2, "a@x")).write(spark)
    rules = {r["rule"]: r["violations"] for r in quality_jobs.check_constraints(spark, root).collect()}
    assert rules["customers.email_unique"] == 2
    assert rules["orders.status_allowed"] == 0 and len(rules) == 16


def test_orphans_point_at_missing_parents(spark):
    root = (
        ShopBuilder()
        .snapshot("customers", customer(1))
        .snapshot("orders", order(1, 1, "paid", 1), order(2, 7, "paid", 1))
        .snapshot("payments", payment(1, 3, 1, "succeeded"))
        .write(spark)
    )
    got = _rows(quality_jobs.orphan_rows(spark, root), "fk", "child_key", "parent_key")
    assert got == [("orders.customer_id", 2, 7), ("payments.order_id", 1, 3)]


def test_overcount_audit_shows_raw_versions_overstating(spark):
    body = {"order_id": 1, "customer_id": 1, "order_total_cents": 1000,
            "created_at": ts("2026-03-01 00:00:00"), "updated_at": ts("2026-03-01 00:00:00")}
    root = (
        ShopBuilder()
        .change("orders", "I", L0 + 1, {**body, "status": "paid"})
        .change("orders", "U", L0 + 2, {**body, "status": "shipped"})
        .change("orders", "U", L0 + 3, {**body, "status": "cancelled"})
        .write(spark)
    )
    row = business.overcount_audit(spark, root).collect()[0]
    assert (row["raw_value_cents"], row["current_value_cents"], row["overcount_cents"]) == (2000, 0, 2000)



def test_convergence_ignores_changes_that_leave_the_view_alone(spark):
    body = {"order_id": 1, "customer_id": 1, "order_total_cents": 50,
            "created_at": ts("2026-03-01 00:00:00"), "updated_at": ts("2026-03-01 00:00:00")}
    root = (
        ShopBuilder()
        .snapshot("customers", customer(1))
        .change("orders", "I", L0 + 10, {**body, "status": "pending"})
        # Customer 2 is inserted and erased again: the view ends as it was at 20.
        .change("customers", "I", L0 + 30, _cust_payload(2))
        .change("customers", "D", L0 + 40, {"customer_id": 2})
        # Paid, then shipped: lifetime value does not change.
        .change("orders", "U", L0 + 50, {**body, "status": "paid"})
        .change("orders", "U", L0 + 60, {**body, "status": "shipped"})
        .sync_batch(1, L0 + 5).sync_batch(2, L0 + 20).sync_batch(3, L0 + 35)
        .sync_batch(4, L0 + 45).sync_batch(5, L0 + 45).sync_batch(6, L0 + 70)
        .write(spark)
    )
    row = quality_jobs.gold_convergence(spark, root).collect()[0]
    assert (row["positions"], row["converged_lsn"], row["converged_batch_id"]) == (5, L0 + 45, 4)


def test_as_of_join_sees_the_customer_version_valid_at_each_order_version(spark):
    order_body = {"order_id": 1, "customer_id": 1, "status": "paid", "order_total_cents": 10,
                  "created_at": ts("2026-03-01 00:00:00"), "updated_at": ts("2026-03-01 00:00:00")}
    root = (
        ShopBuilder()
        .snapshot("customers", customer(1, country="DE"))
        .snapshot("orders", order(1, 1, "pending", 10))
        .change("customers", "U", L0 + 2, _cust_payload(1, country="FR"))
        .change("orders", "U", L0 + 3, order_body)
        .change("customers", "D", L0 + 4, {"customer_id": 1})
        .change("orders", "U", L0 + 5, {**order_body, "status": "shipped"})
        .write(spark)
    )
    got = sorted(
        (r["_version"], r["country"], r["customer_version"])
        for r in business.order_customer_as_of(spark, root).collect()
    )
    # The snapshot order sees the snapshot customer (same position, customer first);
    # after the erasure the customer is gone.
    assert got == [(L0, "DE", L0), (L0 + 3, "FR", L0 + 2), (L0 + 5, None, None)]
