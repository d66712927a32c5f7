"""Changes carried through a live mirror show up exactly, and a wrong table fails the job."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.shop import L0, T0, ShopBuilder, category, customer, line, order, payment, product
from tidemark.config import TABLES
from tidemark.operators import gold
from tidemark.sources.feed import decode_changes, encode_changes


@pytest.fixture(scope="module")
def root(spark) -> str:
    shop = ShopBuilder()
    shop.snapshot("categories", category(1, "a")).snapshot("products", product(1, 1), product(10, 1))
    shop.snapshot("customers", customer(1), customer(2), customer(3))
    shop.snapshot("orders", order(1, 1, "paid", 10), order(2, 2, "paid", 20), order(3, 2, "cancelled", 30), order(4, 1, "paid", 5))
    shop.snapshot("order_items", line(1, 1, 1, 1, 5), line(2, 1, 1, 1, 5), line(3, 2, 1, 1, 20), line(4, 3, 1, 1, 30))
    shop.snapshot("payments", payment(1, 1, 10, "succeeded"))
    return shop.change("orders", "D", L0 + 1, {"order_id": 90}).write(spark)


def test_encoded_changes_decode_to_the_same_rows(spark):
    spec = TABLES["payments"]
    row = (1, 2, 3, "card", "failed", None), (2, 2, None, "", "paid", T0.replace(microsecond=123456))
    versions = spark.createDataFrame(row, spec.snapshot_schema).withColumn("_version", F.lit(5).cast("long"))
    decoded = decode_changes(encode_changes(versions, spec, "U", F.current_timestamp(), 1), spec)
    assert sorted(decoded.select(spec.column_names).collect()) == sorted(versions.select(spec.column_names).collect())
    deleted = encode_changes(versions, spec, "D", F.current_timestamp(), 1)
    assert {r["payload"] for r in deleted.collect()} == {'{"payment_id":1}', '{"payment_id":2}'}
