"""Laws of the silver rewrites: compaction and resync keep current state; bad snapshots fail."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.shop import ShopBuilder, customer
from tidemark.config import TABLES
from tidemark.operators import versions as V
from tidemark.plans import mirror_jobs
from tidemark.plans.mirror import ShopMirror
from tidemark.streaming.mirror_stream import SnapshotError, load_snapshot


def _live(df):
    return sorted((r["table_name"], r["key"], r["_version"]) for r in df.collect())


def test_compaction_keeps_current_state_and_is_idempotent(spark, small_root):
    compacted = mirror_jobs.compact_silver(spark, small_root)
    live_after = compacted.where(~F.col("_is_deleted")).select("table_name", "key", "_version")
    before = mirror_jobs.mirror_current_state(spark, small_root).select("table_name", "key", "_version")
    assert _live(live_after) == _live(before)
    again = V.compact_versions(compacted, ["table_name", "key"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, compacted.collect()))


def test_resync_keeps_current_state_at_one_position(spark, small_root):
    resynced = mirror_jobs.resync_silver(spark, small_root)
    top = ShopMirror(spark, small_root).feed.agg(F.max("_lsn")).first()[0]
    assert {r["_version"] for r in resynced.collect()} == {top}
    before = mirror_jobs.mirror_current_state(spark, small_root)
    assert sorted((r["table_name"], r["key"]) for r in resynced.collect()) == sorted(
        (r["table_name"], r["key"]) for r in before.collect()
    )


def test_snapshot_with_a_repeated_key_is_rejected(spark):
    root = ShopBuilder().snapshot("customers", customer(1), customer(1)).write(spark)
    with pytest.raises(SnapshotError):
        load_snapshot(spark, root, tempfile.mkdtemp(prefix="silver-", dir="/tmp"))


def test_snapshot_load_writes_every_row_once(spark, small_root):
    loaded = mirror_jobs.snapshot_to_silver(spark, small_root)
    counts = {r["table_name"]: r["count"] for r in loaded.groupBy("table_name").count().collect()}
    m = ShopMirror(spark, small_root)
    assert counts == {t: m.snapshot(t).count() for t in TABLES}
