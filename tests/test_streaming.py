"""The mirror stream, staged loads and gold publishing, checked against batch results."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tests.duck import assert_same_rows, spark_frame
from tidemark.config import SNAPSHOT_LSN
from tidemark.plans import business, streaming_jobs
from tidemark.plans.mirror import ShopMirror
from tidemark.sources.feed import table_mapping
from tidemark.sources.publish import canonical_rows, generations, latest_generation, publish, read_published


def _batch_changes(spark, root):
    """What one clean run must store: each distinct mapped change, first delivery's batch."""
    mapped = table_mapping(ShopMirror(spark, root).feed).where(F.col("_lsn") > F.lit(SNAPSHOT_LSN))
    return mapped.groupBy("table_name", "_lsn").agg(
        F.min("batch_id").alias("batch_id"), F.any_value("_op").alias("_op")
    ).select("table_name", F.col("_lsn").alias("_version"), "_op", "batch_id")


def test_stream_equals_batch(spark, small_root):
    streamed = streaming_jobs.change_stream_to_silver(spark, small_root).select(
        "table_name", "_version", "_op", "batch_id"
    )
    assert_same_rows(spark_frame(streamed), spark_frame(_batch_changes(spark, small_root)))


def test_crash_mid_batch_is_replayed_exactly_once(spark, small_root):
    rows = streaming_jobs.crash_replay_exactly_once(spark, small_root).collect()
    assert rows and all(r["versions"] == r["distinct_versions"] == r["expected"] for r in rows)


def test_pause_and_resume_equals_an_uninterrupted_run(spark, small_root):
    rows = {r["table_name"]: r for r in streaming_jobs.stream_pause_resume(spark, small_root).collect()}
    m = ShopMirror(spark, small_root)
    for table, row in rows.items():
        assert row["live_rows"] == m.current(table).count()
    expected = {r["table_name"]: r["n"] for r in _batch_changes(spark, small_root).groupBy("table_name")
                .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert {t: r["changes"] for t, r in rows.items() if r["changes"]} == expected


def test_streamed_gold_equals_batch_gold(spark, small_root):
    streamed = streaming_jobs.streaming_daily_revenue_by_category(spark, small_root)
    batch = business.daily_revenue_by_category(spark, small_root)
    assert_same_rows(spark_frame(streamed), spark_frame(batch))


class _FlakyState:
    """A mirror state whose order table disappears on demand."""

    def __init__(self, m):
        self.m = m
        self.spark = m.spark
        self.broken = False

    def current(self, table, upto=None):
        if self.broken and table == "orders":
            raise FileNotFoundError("source table orders is missing")
        return self.m.current(table, upto)


def test_readers_only_see_complete_generations(spark):
    root = tempfile.mkdtemp(prefix="pub-", dir="/tmp")
    df = spark.createDataFrame([(2, "b"), (1, "a")], "k int, v string")
    publish(df, root, ["k"])
    os.makedirs(os.path.join(root, "gen=000002"))  # a generation still being written
    assert [n for n, _ in generations(spark, root)] == [1, 2]
    assert latest_generation(spark, root).endswith("gen=000001")
    assert sorted(r["k"] for r in read_published(spark, root).collect()) == [1, 2]


def test_canonical_lines_escape_and_sort_by_bytes(spark):
    # Strings with a tab, a newline, a backslash and accents, made up for the test.
    df = spark.createDataFrame(
        [(2, "b\tc", None), (1, "é\\", "2026-03-01 23:30:00.000001"), (3, "line\nbreak", None)],
        "k int, s string, t string",
    ).withColumn("t", F.to_timestamp(F.concat(F.col("t"), F.lit("Z")), "yyyy-MM-dd HH:mm:ss.SSSSSSX"))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        lines = [r["line"] for r in canonical_rows(df).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert lines == ["1\té\\\\\t2026-03-01 23:30:00.000001", "2\tb\\tc\t\\N", "3\tline\\nbreak\t\\N"]


def test_bad_rows_are_quarantined_and_the_rest_applied(spark):
    from tests.shop import L0, ShopBuilder, customer
    from tidemark.streaming.mirror_stream import load_snapshot, mirror_stream, silver_changes
    from tidemark.streaming.staging import stage_batches

    good = {"customer_id": 7, "email": "b@example.com", "first_name": "Bo", "last_name": "Ek",
            "country": "SE", "created_at": "2026-03-02T00:00:00.000000Z",
            "updated_at": "2026-03-02T00:00:00.000000Z"}
    root = (
        ShopBuilder()
        .snapshot("customers", customer(1))
        .change("customers", "I", L0 + 1, good)
        # A made-up change whose email is a number: it must not become a version.
        .change("customers", "U", L0 + 2, {**good, "email": 5})
        .write(spark)
    )
    work = tempfile.mkdtemp(prefix="mirror-", dir="/tmp")
    stage_batches(ShopMirror(spark, root).feed, f"{work}/stage")
    load_snapshot(spark, root, f"{work}/silver")
    mirror_stream(spark, f"{work}/stage", f"{work}/silver", f"{work}/checkpoint").awaitTermination()
    stored = [r["_version"] for r in silver_changes(spark, f"{work}/silver").collect()]
    assert stored == [L0 + 1]
    bad = spark.read.parquet(f"{work}/silver/_quarantine").collect()
    assert [(r["table_name"], r["_lsn"], r["reason"]) for r in bad] == [("customers", L0 + 2, "bad_value")]
