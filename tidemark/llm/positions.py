"""Positions of rows in a total order, without one task that holds them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import broadcast_if_small, stored


def with_positions(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """All rows with their `position` (from 0) in their group and the group's `size`.

    Sorted runs count their own rows, and only a row per run and group is summed over runs,
    so a group that holds most of the rows is spread over many tasks.  Null is a group.
    """
    ordered = stored(df, name).repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ordered = stored(ordered.withColumn("_row", F.monotonically_increasing_id()), f"{name}-in-order").withColumn("_run", F.shiftright("_row", 33))
    whole = Window.partitionBy(group)
    runs = ordered.groupBy(group, "_run").agg(F.min("_row").alias("first"), F.count("*").alias("rows"))
    before = F.sum("rows").over(whole.orderBy("_run")) - F.col("rows")
    runs = runs.select(F.col(group).alias("_group"), F.col("_run").alias("_of"), (before - F.col("first")).alias("_shift"), F.sum("rows").over(whole).alias("size"))
    runs = broadcast_if_small(runs, f"{name}-runs")
    joined = ordered.join(runs, ordered[group].eqNullSafe(runs["_group"]) & (ordered["_run"] == runs["_of"]))
    return joined.withColumn("position", F.col("_row") + F.col("_shift")).drop("_row", "_run", "_group", "_of", "_shift")
