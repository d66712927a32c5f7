"""Daily changes of customer value, incidents, and damaged rows per batch."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tests.duck import assert_same_rows, spark_frame
from tidemark.config import SYNC_BATCHES_SCHEMA
from tidemark.operators import gold
from tidemark.plans import business, health, quality_jobs
from tidemark.plans.mirror import ShopMirror


def test_daily_changes_lead_from_the_snapshot_to_the_final_values(spark, small_root):
    m = ShopMirror(spark, small_root)
    changes = [r.asDict() for r in business.customer_ltv_changes(spark, small_root).collect()]
    values = lambda upto: {r["customer_id"]: tuple(r) for r in gold.customer_ltv(m.current("customers", upto), m.current("orders", upto)).collect()}
    state = values(m.snapshot_lsn)
    checked = {min(c["day"] for c in changes) + timedelta(days=n) for n in (3, 16)}
    for day in sorted({c["day"] for c in changes}):
        for c in (c for c in changes if c["day"] == day):
            row = tuple(c[name] for name in gold.CUSTOMER_LTV_COLUMNS)
            assert c["op"] == ("I" if c["customer_id"] not in state else "D" if c["email"] is None else "U")
            assert state.get(c["customer_id"]) != row
            if c["op"] == "D":
                del state[c["customer_id"]]
            else:
                state[c["customer_id"]] = row
        if day in checked:
            end = datetime(day.year, day.month, day.day, tzinfo=timezone.utc) + timedelta(days=1)
            assert state == values(m.feed.where(F.col("_commit_ts") < F.lit(end)).agg(F.max("_lsn")).first()[0])
    assert state == values(None)


def test_alerts_that_overlap_or_touch_are_one_incident(spark):
    at = lambda hour, minute=0: datetime(2026, 3, 30, tzinfo=timezone.utc) + timedelta(hours=hour, minutes=minute)
    root = tempfile.mkdtemp(prefix="incidents-", dir="/tmp")
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    # Made-up logs: syncs stall from 1 to 6 and from 19 on; the log is swollen from 6 to 7 and at 12.
    syncs = [0, 1, 6, 9, 12, 15, 19]
    write("sync_batches", [(i, "shop", 1, at(h), at(h), i) for i, h in enumerate(syncs)] + [(99, "shop", 1, at(3), None, 9)], SYNC_BATCHES_SCHEMA)
    sizes = [(5, 1), (6, 20_000_000), (6, 5), (6.5, None), (7, 10_000_000), (12, 10_000_001), (13, 0)]
    write("slot_sizes", [(at(h), "s", "p", n, "reserved") for h, n in sizes], "updated_at timestamp, slot_name string, peer_name string, slot_size long, wal_status string")
    tries = [(6, "succeeded"), (6.9, "failed"), (8, "failed"), (8.5, "succeeded"), (22, "failed")]
    write(
        "view_refreshes", [("gold", "customer_ltv", at(h), s, 1, None, None) for h, s in tries],
        "database string, view_name string, attempt_at timestamp, status string, duration_ms long, written_rows long, exception string",
    )
    errors = [(1, "error"), (8.5, "warning"), (8.5, "warning"), (8.6, "error"), (5, "info"), (23, "error")]
    write("flow_errors", [(at(h), None, kind, "m") for h, kind in errors], "error_timestamp timestamp, flow_name string, error_type string, error_message string")
    found = health.pipeline_incidents(spark, root).select(F.unix_seconds("started_at"), F.unix_seconds("ended_at"), "sync_alerts", "slot_alerts", "refresh_alerts", "errors")
    hours = lambda s: None if s is None else (s - at(0).timestamp()) / 3600
    assert sorted((hours(r[0]), hours(r[1]), *r[2:]) for r in found.collect()) == [(1, 8.5, 1, 1, 1, 3), (12, 13, 0, 1, 0, 0), (19, None, 1, 0, 1, 1)]


def test_damaged_rows_per_batch_add_up(spark, small_root):
    m = ShopMirror(spark, small_root)
    rows = quality_jobs.quarantine_by_batch(spark, small_root)
    bad = quality_jobs.quarantine(m.table("raw_feed"), quality_jobs.TABLES)
    assert bad.count() > 0
    assert_same_rows(spark_frame(rows.groupBy("reason").agg(F.sum("rows").alias("n"))), spark_frame(bad.groupBy("reason").agg(F.count("*").alias("n"))))
    unlisted = rows.join(m.table("sync_batches").where("end_time IS NOT NULL"), "batch_id", "left_anti")
    assert unlisted.where("finished_at IS NOT NULL").count() == 0
