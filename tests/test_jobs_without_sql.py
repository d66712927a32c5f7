"""Jobs without a SQL statement, checked by brute force or an exact round trip."""

from __future__ import annotations

import json

from tidemark.config import MAPPED_TABLES, SNAPSHOT_LSN, TABLES
from tidemark.plans import business, health, quality_jobs, streaming_jobs


def test_refresh_cycle_publishes_every_view_whole(spark, small_root):
    published = {r["view_name"]: r["rows"] for r in streaming_jobs.gold_refresh_cycle(spark, small_root).collect()}
    assert published == {
        "orders_enriched": business.orders_enriched(spark, small_root).count(),
        "customer_ltv": business.customer_ltv(spark, small_root).count(),
        "daily_revenue_by_category": business.daily_revenue_by_category(spark, small_root).count(),
    }


def test_published_views_match_an_independent_recomputation(spark, small_root):
    report = quality_jobs.verify_gold_views(spark, small_root).collect()
    assert {r["view_name"] for r in report} == set(published_names())
    assert all(r["verdict"] == "MATCH" and r["expected_rows"] == r["actual_rows"] for r in report)


def published_names():
    return ("orders_enriched", "customer_ltv", "daily_revenue_by_category")


def test_status_report_has_every_section(spark, small_root):
    sections = {r["section"] for r in health.mirror_status_report(spark, small_root).collect()}
    assert sections == {
        "replication_lag", "recent_batches", "table_change_counts",
        "latest_slot_size", "recent_errors", "refresh_health",
    }


def test_propagation_probes_match_brute_force(spark, small_root):
    feed = spark.read.parquet(f"{small_root}/change_feed.parquet").collect()
    latest = {}
    for r in feed:
        table = MAPPED_TABLES.get(r["_table"])
        if table is None or r["_lsn"] <= SNAPSHOT_LSN:
            continue
        slot = (table, r["_op"])
        if slot not in latest or r["_lsn"] > latest[slot][0]:
            latest[slot] = (r["_lsn"], json.loads(r["payload"])[TABLES[table].key])
    got = {(r["table_name"], r["op"]): (r["probe_lsn"], r["key"], r["visible"])
           for r in quality_jobs.propagation_check(spark, small_root).collect()}
    assert {k: v[:2] for k, v in got.items()} == latest
    assert all(v[2] for v in got.values())


def _unescape(text: str):
    if text == "\\N":
        return None
    out, i = [], 0
    while i < len(text):
        if text[i] == "\\" and i + 1 < len(text):
            out.append({"t": "\t", "n": "\n", "\\": "\\"}[text[i + 1]])
            i += 2
        else:
            out.append(text[i])
            i += 1
    return "".join(out)


def test_canonical_lines_round_trip_to_the_rows(spark, small_root):
    lines = [r["line"] for r in streaming_jobs.canonical_rows(spark, small_root).collect()]
    assert lines == sorted(lines, key=lambda s: s.encode("utf-8"))
    parsed = sorted(tuple(_unescape(f) for f in line.split("\t")) for line in lines)
    ltv = business.customer_ltv(spark, small_root)
    expected = sorted(
        (
            str(r["customer_id"]), r["email"], r["country"], str(r["orders"]), str(r["lifetime_value_cents"]),
            str(r["avg_order_value_cents"]),
            r["first_order_at"] and r["first_order_at"].strftime("%Y-%m-%d %H:%M:%S.%f"),
            r["last_order_at"] and r["last_order_at"].strftime("%Y-%m-%d %H:%M:%S.%f"),
        )
        for r in ltv.collect()
    )
    assert parsed == expected
