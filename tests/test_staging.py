"""Staged batches: a folder each, whole, and read back as they came."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from tidemark.config import FEED_SCHEMA
from tidemark.sources.staged_batches import staged_ids
from tidemark.streaming.staging import NAMED_FOLDERS, read_staged, stage_batches


def _feed(spark, rows: int, per_batch: int, word: str = "a"):
    """Made-up changes, numbered in the order of their batches."""
    n = F.col("id")
    return spark.range(rows).select(
        F.lit("public.orders").alias("_table"),
        F.lit("U").alias("_op"),
        n.alias("_lsn"),
        F.timestamp_micros(n * 1_000_001).alias("_commit_ts"),
        F.concat(F.lit(f'{{"{word}": "'), n, F.lit('"}')).alias("payload"),
        F.floor(n / per_batch).cast("long").alias("batch_id"),
    )


def _rows(df):
    return sorted(tuple(r) for r in df.select(FEED_SCHEMA.names).collect())


def test_many_batches_come_back_as_they_were_staged(spark, tmp_path):
    stage, count = str(tmp_path / "stage"), NAMED_FOLDERS + 20
    feed = _feed(spark, 3 * count, 3)
    stage_batches(feed.unionByName(feed.where("_lsn % 7 = 0")), stage)
    assert staged_ids(stage) == list(range(count))
    expected = _rows(feed.unionByName(feed.where("_lsn % 7 = 0")))
    assert _rows(read_staged(spark, stage)) == expected
    assert _rows(spark.read.schema(FEED_SCHEMA).parquet(stage)) == expected  # any Parquet reader sees the same


def test_a_large_batch_is_written_by_several_tasks_into_one_folder(spark, tmp_path):
    stage, feed = str(tmp_path / "stage"), _feed(spark, 30_000, 25_000)
    stage_batches(feed, stage, partitions=6)
    assert len([f for f in os.listdir(f"{stage}/batch_id=0") if f.endswith(".parquet")]) > 2
    assert _rows(read_staged(spark, stage)) == _rows(feed)


def test_staging_a_batch_again_replaces_that_batch_only(spark, tmp_path):
    stage, feed = str(tmp_path / "stage"), _feed(spark, 40, 10)
    stage_batches(feed, stage)
    again = _feed(spark, 40, 10, "b").where("batch_id = 2 AND _lsn < 25")
    stage_batches(again, stage)
    assert _rows(read_staged(spark, stage)) == _rows(feed.where("batch_id <> 2").unionByName(again))
    assert _rows(read_staged(spark, stage, [2])) == _rows(again)


def test_a_long_backlog_is_read_in_as_many_tasks_as_a_shuffle_has(spark, tmp_path):
    stage = str(tmp_path / "stage")
    stage_batches(_feed(spark, NAMED_FOLDERS + 1, 1), stage)
    assert read_staged(spark, stage).rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_staging_works_in_a_thread_that_has_not_used_the_session(spark, tmp_path):
    stage, feed = str(tmp_path / "stage"), _feed(spark, 4, 2)
    with ThreadPoolExecutor(1) as pool:
        pool.submit(stage_batches, feed, stage).result()
    assert staged_ids(stage) == [0, 1]
