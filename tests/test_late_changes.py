"""Rows restated by late changes, against the business tables computed before and after each batch."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.shop import L0, T0, ShopBuilder, category, customer, line, order, payment, product, ts
from tidemark.config import TABLES
from tidemark.operators import gold
from tidemark.plans.mirror import ShopMirror
from tidemark.plans.quality_jobs import late_change_impact
from tidemark.sources.tables import read_feed

KEYS = {"orders_enriched": ["order_id"], "customer_ltv": ["customer_id"], "daily_revenue": ["day", "category"]}


def _views(spark, root, feed) -> dict[str, dict]:
    m = ShopMirror(spark, root)
    m.feed = feed
    now = {t: m.current(t) for t in TABLES}
    found = {
        "orders_enriched": gold.orders_enriched(now["orders"], now["customers"], now["order_items"], now["payments"]),
        "customer_ltv": gold.customer_ltv(now["customers"], now["orders"]),
        "daily_revenue": gold.daily_revenue_by_category(now["order_items"], now["orders"], now["products"], now["categories"]),
    }
    return {v: {tuple(r[k] for k in KEYS[v]): r for r in df.collect()} for v, df in found.items()}


def replayed(spark, root) -> dict[int, tuple]:
    """The report by its definition: all three tables before and after every batch's late changes."""
    feed = read_feed(spark, root)
    ends = {r["batch_id"]: r["batch_end_lsn"] for r in spark.read.parquet(f"{root}/sync_batches.parquet").where("end_time IS NOT NULL").collect()}
    first = {}
    for r in feed.where((F.col("_lsn") > L0) & F.col("_table").isin([s.source_name for s in TABLES.values()])).select("_lsn", "batch_id").collect():
        if r["batch_id"] in ends:
            first[r["_lsn"]] = min(r["batch_id"], first.get(r["_lsn"], r["batch_id"]))
    out = {}
    for batch in sorted(ends):
        reached = max([end for b, end in ends.items() if b < batch], default=L0)
        late = [lsn for lsn, b in first.items() if b == batch and lsn < reached]
        if late:
            earlier = [lsn for lsn, b in first.items() if b < batch]
            old, new = (_views(spark, root, feed.where(F.col("_lsn").isin(part))) for part in (earlier, earlier + late))
            out[batch] = (len(late), *[sum(old[v].get(k) != new[v].get(k) for k in old[v].keys() | new[v].keys()) for v in KEYS])
    return out


def _report(spark, root) -> dict[int, tuple]:
    return {r["batch_id"]: tuple(r)[1:] for r in late_change_impact(spark, root).collect()}


def _shop() -> ShopBuilder:
    shop = ShopBuilder()
    shop.snapshot("categories", category(1, "a"), category(2, "b")).snapshot("products", product(1, 1), product(2, 2), product(3, 1))
    shop.snapshot("customers", *[customer(c) for c in range(1, 6)])
    shop.snapshot("orders", *[order(o, o % 5 + 1, "paid", 10 * (o % 3), ts(f"2026-02-0{o % 4 + 1} 10:00:00")) for o in range(1, 21)])
    shop.snapshot("order_items", *[line(i, i % 20 + 1, i % 3 + 1, 1, 5) for i in range(1, 31)])
    return shop.snapshot("payments", *[payment(p, p, 10, "succeeded") for p in range(1, 11)])


def test_random_late_changes_match_a_replay(spark):
    # Made-up changes; about half arrive one to three batches late, some twice.
    pick, shop = random.Random(7), _shop()
    day = lambda: ts(f"2026-02-0{pick.randint(1, 4)} 10:00:00")
    make = {
        "categories": lambda k: {"name": pick.choice("abc"), "created_at": T0},
        "customers": lambda k: {"email": pick.choice(["a@example.com", ""]), "first_name": "", "last_name": "", "country": "DE", "created_at": T0, "updated_at": T0},
        "products": lambda k: {"sku": "s", "name": "n", "category_id": pick.randint(1, 3), "price_cents": 1, "description": None, "created_at": T0, "updated_at": T0},
        "orders": lambda k: {"customer_id": pick.randint(1, 6), "status": pick.choice(["paid", "cancelled"]), "order_total_cents": 10, "created_at": day(), "updated_at": T0},
        "order_items": lambda k: {"order_id": pick.randint(1, 21), "product_id": pick.randint(1, 4), "quantity": 1, "unit_price_cents": 5, "created_at": T0},
        "payments": lambda k: {"order_id": pick.randint(1, 21), "amount_cents": 10, "method": "card", "status": pick.choice(["succeeded", "failed"]), "processed_at": None},
    }
    sizes = {"categories": 3, "customers": 6, "products": 4, "orders": 21, "order_items": 31, "payments": 11}
    for n in range(90):
        table = pick.choice([*make, "orders", "order_items"])
        key = pick.randint(1, sizes[table])
        gone = pick.random() < 0.15
        body = {TABLES[table].key: key} | ({} if gone else make[table](key))
        for _ in range(1 + (n % 9 == 0)):
            shop.change(table, "D" if gone else "U", L0 + 1 + n, body, batch=min(6, n // 18 + 1 + pick.choice([0, 0, 1, 3])))
    for batch in range(1, 7):
        shop.sync_batch(batch, L0 + 18 * batch, finished=batch != 4)
    root = shop.write(spark)
    expected = replayed(spark, root)
    assert len(expected) >= 3 and all(any(row[i] for row in expected.values()) for i in range(4))
    assert _report(spark, root) == expected


def test_swapped_orders_and_superseded_changes(spark):
    shop = _shop()
    body = lambda oid, cid, status, day: {"order_id": oid, "customer_id": cid, "status": status, "order_total_cents": 10, "created_at": ts(day), "updated_at": T0}
    shop.change("orders", "I", L0 + 1, body(50, 1, "paid", "2026-01-01 00:00:00"), batch=1).change("orders", "U", L0 + 9, body(1, 2, "cancelled", "2026-02-02 10:00:00"), batch=1)
    # One order replaces another of the same value: only the customer's first order moves.
    shop.change("orders", "U", L0 + 2, body(50, 1, "cancelled", "2026-01-01 00:00:00"), batch=2).change("orders", "I", L0 + 3, body(51, 1, "paid", "2026-01-02 00:00:00"), batch=2)
    # A newer change of this order is already there.
    shop.change("orders", "U", L0 + 4, body(1, 2, "paid", "2026-02-02 10:00:00"), batch=3)
    for batch in (1, 2, 3):
        shop.sync_batch(batch, L0 + 10)
    assert _report(spark, shop.write(spark)) == {2: (2, 2, 1, 0), 3: (1, 0, 0, 0)}


def test_no_late_changes_no_rows(spark):
    assert _report(spark, _shop().sync_batch(1, L0 + 1).write(spark)) == {}
