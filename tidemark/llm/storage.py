"""Intermediate tables on storage that every executor can read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a fresh folder on shared storage and read it back.

    Later steps then start from the files, also after executors were lost.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, name: str, most_rows: int = 1_000_000) -> DataFrame:
    """Store a table of a few numbers per row and broadcast it if it has no more than `most_rows`.

    A join then leaves the other, wide side where it is; a larger table joins by a shuffle.
    """
    df = stored(df, name)
    return F.broadcast(df) if df.count() <= most_rows else df
