"""Staging: each delivered sync batch as its own folder of files before loading."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import FEED_SCHEMA, MAPPED_TABLES
from tidemark.sources.staged_batches import PREFIX, register, staged_files, staged_ids, staged_rows


#: Up to this many staged folders are opened by name.
NAMED_FOLDERS = 500


def stage_batches(feed: DataFrame, stage_root: str, partitions: int | None = None) -> str:
    """Write feed rows as one folder per ``batch_id`` (``batch_id=<n>/``).

    Every row is staged, repeats and unmapped tables included.  Staging a
    batch again replaces only its own folder.
    Range partitioning on (batch_id, _lsn) keeps each task on a contiguous
    run of batches, so files stay few, and splits an oversized batch (the
    one after a pause, say) over several tasks instead of one.
    """
    spark = feed.sparkSession
    register(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        feed.select(FEED_SCHEMA.names)
        .repartitionByRange(n, "batch_id", "_lsn")
        .sortWithinPartitions("batch_id", "_lsn")
        .write.format("staged_batches")
        .mode("append")
        .option("path", stage_root)
        .save()
    )
    return stage_root


def read_staged(spark: SparkSession, stage_root: str, batch_ids: list[int] | None = None) -> DataFrame:
    """The staged feed rows of some batches, or of all, with ``batch_id`` from the folder names."""
    batch_ids = staged_ids(stage_root) if batch_ids is None else batch_ids
    if not batch_ids:
        return spark.createDataFrame([], FEED_SCHEMA)
    if len(batch_ids) <= NAMED_FOLDERS:
        folders = [f"{stage_root}/{PREFIX}{n}" for n in batch_ids]
        return spark.read.schema(FEED_SCHEMA).option("basePath", stage_root).parquet(*folders)
    # Listing and opening many small files one by one would take Spark longer than their rows.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = spark.createDataFrame(pa.table({"batch_id": pa.array(batch_ids, pa.int64())})).repartition(n, "batch_id")
    files = ids.mapInArrow(staged_files(stage_root), "batch_id long, file string").repartition(n, "file")
    return files.mapInArrow(staged_rows(stage_root), FEED_SCHEMA)


def staged_batch_summary(staged: DataFrame) -> DataFrame:
    """Per staged batch: mapped rows, distinct positions and position range."""
    mapped = F.col("_table").isin(list(MAPPED_TABLES))
    return staged.groupBy("batch_id").agg(
        F.count_if(mapped).cast("long").alias("mapped_rows"),
        F.count_distinct("_lsn").cast("long").alias("changes"),
        F.min("_lsn").alias("min_lsn"),
        F.max("_lsn").alias("max_lsn"),
    )
