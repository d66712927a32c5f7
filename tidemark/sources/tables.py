"""Readers for the snapshot, the change feed and the mirror's own logs.

Every reader returns a lazy DataFrame over Parquet, so Catalyst pushes column
selection and filters into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tidemark.config import FEED_SCHEMA, TABLES


def table_path(root: str, name: str) -> str:
    """Location of one table under a data root (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Any table of a data root, with the schema stored in its files."""
    return spark.read.parquet(table_path(root, name))


def read_snapshot(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The snapshot of one source table (``src_<table>``), read with its declared schema."""
    spec = TABLES[table]
    return spark.read.schema(spec.snapshot_schema).parquet(table_path(root, f"src_{table}"))


def read_snapshot_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A snapshot read straight from the source database, split on the primary key.

    ``partitions`` parallel reads each take a key range between ``lower`` and
    ``upper``.  Parallel JDBC reads do not share one transaction, so the
    caller records a log position taken before the read and replays the
    whole-row changes after it; replaying converges on the same state.
    """
    spec = TABLES[table]
    df = spark.read.jdbc(
        url,
        spec.source_name,
        column=spec.key,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=properties or {},
    )
    return df.select(*[df[c].cast(t).alias(c) for c, t in spec.columns])


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """The decoded change feed: one row per delivered change record."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(root, "change_feed"))


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at a path, or None where nothing has been written yet.

    Any other error is raised: taking it for an empty table would lose data.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
