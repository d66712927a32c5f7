"""Builders for tiny shop data roots: a snapshot of the six tables plus a change feed.

Every row here is made up for the tests.
"""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from tidemark.config import FEED_SCHEMA, SNAPSHOT_LSN, SYNC_BATCHES_SCHEMA, TABLES

L0 = SNAPSHOT_LSN
T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


def ts(text: str) -> datetime:
    """An instant from 'YYYY-MM-DD HH:MM:SS' read as UTC."""
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)


def iso(value: datetime) -> str:
    return value.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


class ShopBuilder:
    """Collects snapshot rows and changes, then writes them as a data root."""

    def __init__(self):
        self.rows: dict[str, list[tuple]] = {t: [] for t in TABLES}
        self.changes: list[tuple] = []
        self.batch = 1
        self.sync: list[tuple] = []

    def snapshot(self, table: str, *rows: tuple) -> ShopBuilder:
        self.rows[table].extend(rows)
        return self

    def change(self, table: str, op: str, lsn: int, payload: dict, batch: int | None = None,
               table_name: str | None = None) -> ShopBuilder:
        body = {k: iso(v) if isinstance(v, datetime) else v for k, v in payload.items()}
        self.changes.append(
            (table_name or f"public.{table}", op, lsn, T0, json.dumps(body), batch or self.batch)
        )
        return self

    def sync_batch(self, batch_id: int, end_lsn: int, finished: bool = True) -> ShopBuilder:
        self.sync.append((batch_id, "shop_mirror", 1, T0, T0 if finished else None, end_lsn))
        return self

    def write(self, spark: SparkSession) -> str:
        root = tempfile.mkdtemp(prefix="shop-", dir="/tmp")
        for table, spec in TABLES.items():
            df = spark.createDataFrame(self.rows[table], spec.snapshot_schema)
            df.write.parquet(os.path.join(root, f"src_{table}.parquet"))
        spark.createDataFrame(self.changes, FEED_SCHEMA).write.parquet(os.path.join(root, "change_feed.parquet"))
        spark.createDataFrame(self.sync, SYNC_BATCHES_SCHEMA).write.parquet(os.path.join(root, "sync_batches.parquet"))
        return root


def customer(cid: int, email: str = "a@example.com", country: str = "DE") -> tuple:
    return (cid, email, "Ann", "Lee", country, T0, T0)


def order(oid: int, cid: int, status: str, total: int, created: datetime = T0) -> tuple:
    return (oid, cid, status, total, created, created)


def line(iid: int, oid: int, pid: int, qty: int, price: int) -> tuple:
    return (iid, oid, pid, qty, price, T0)


def payment(pid: int, oid: int, amount: int, status: str, method: str = "card") -> tuple:
    return (pid, oid, amount, method, status, T0)


def product(pid: int, cat: int, price: int = 100, description: str | None = "x") -> tuple:
    return (pid, f"SKU-{pid}", f"Product {pid}", cat, price, description, T0, T0)


def category(cid: int, name: str) -> tuple:
    return (cid, name, T0)
