"""Row versions: stamping, resolution to current state, and set-based changes.

A silver table is an append-only log of row versions.  Current state is a
read-time interpretation: per key the highest ``_version`` wins, and only
then are tombstones (and any other filter) applied.  Filtering first would
revive deleted or cancelled rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tidemark.config import TableSpec
from tidemark.functions.scalar import zero_value

VERSION = "_version"
DELETED = "_is_deleted"

# Bits of log position per segment in the skew-safe ordered operators.  A key's
# versions are split into position ranges of 2**bits, so no single key's
# history has to be sorted in one task.
SEGMENT_BITS = 36


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def stamp_snapshot(
    snapshot: DataFrame,
    spec: TableSpec,
    lsn: int,
    synced_at: Column | None = None,
) -> DataFrame:
    """Snapshot rows as their key's first version at position ``lsn``.

    Columns the source gained after the snapshot take their zero value.
    """
    added = {c: t for c, t in spec.added_columns if c not in snapshot.columns}
    cols = [zero_value(added[c]).alias(c) if c in added else F.col(c) for c, _ in spec.mirrored_columns]
    return snapshot.select(
        *cols,
        F.lit(lsn).cast("long").alias(VERSION),
        F.lit(False).alias(DELETED),
        F.lit("I").alias("_op"),
        F.lit(None).cast("timestamp").alias("_commit_ts"),
        F.lit(None).cast("long").alias("batch_id"),
    ).withColumn("_synced_at", synced_at if synced_at is not None else F.lit(None).cast("timestamp"))


def to_versions(changes: DataFrame, synced_at: Column | None = None) -> DataFrame:
    """Stamp decoded changes as row versions (``_version = _lsn``).

    ``changes`` comes from :func:`tidemark.sources.feed.decode_changes`, which
    already sets ``_is_deleted`` exactly for deletes.
    """
    stamped = changes if VERSION in changes.columns else changes.withColumnRenamed("_lsn", VERSION)
    return stamped.withColumn(
        "_synced_at", synced_at if synced_at is not None else F.lit(None).cast("timestamp")
    )


def snapshot_handoff(snapshot_versions: DataFrame, change_versions: DataFrame, lsn: int) -> DataFrame:
    """Join snapshot and stream at one position: changes strictly after ``lsn``.

    Changes at or before the snapshot position are already reflected in the
    snapshot, so accepting them would apply them twice.
    """
    return snapshot_versions.unionByName(
        change_versions.where(F.col(VERSION) > F.lit(lsn)), allowMissingColumns=True
    )


def _latest_order(columns: Sequence[str]) -> list[Column]:
    # Highest position first.  Equal positions are redeliveries of one change;
    # should they ever differ, a tombstone wins, then the first delivery.
    order = [F.col(VERSION).desc(), F.col(DELETED).desc()]
    if "batch_id" in columns:
        order.append(F.col("batch_id").asc_nulls_first())
    return order


def latest_version(log: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """One row per key: its highest version, tombstones included.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so a key with millions of versions sends one row per map task.
    """
    w = Window.partitionBy(*_keys(keys)).orderBy(*_latest_order(log.columns))
    return log.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def current_state(log: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Live rows: the latest version per key, then tombstones removed."""
    return latest_version(log, keys).where(~F.col(DELETED))


def deleted_keys(log: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Keys whose latest version is a tombstone."""
    return latest_version(log, keys).where(F.col(DELETED))


def distinct_versions(log: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """One row per (key, version): redelivered copies of a change collapse.

    Copies of one change share key and position, so partial aggregation drops
    most of them before the shuffle; a hot key's versions still spread over
    all reducers because the position is part of the grouping.
    """
    w = Window.partitionBy(*_keys(keys), VERSION).orderBy(*_latest_order(log.columns)[1:])
    return log.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def compact_versions(log: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """The log without superseded versions; tombstones stay.

    Keeping the tombstone is what stops an older redelivered version from
    reviving a deleted row.  Compacting twice equals compacting once.
    """
    return latest_version(log, keys)


def as_of(log: DataFrame, upto: int | Column) -> DataFrame:
    """The log as it stood at a position: versions at or before ``upto``."""
    bound = upto if isinstance(upto, Column) else F.lit(upto)
    return log.where(F.col(VERSION) <= bound)


def _pos(position: int | Column) -> Column:
    return (position if isinstance(position, Column) else F.lit(position)).cast("long")


def resync_versions(current: DataFrame, position: int | Column) -> DataFrame:
    """Rebuild a log from current state: one live version per key at ``position``."""
    return current.withColumn(VERSION, _pos(position)).withColumn(DELETED, F.lit(False))


def update_where(
    current: DataFrame,
    cond: Column,
    assignments: Mapping[str, Column],
    position: int | Column,
) -> DataFrame:
    """Set-based update of current rows, emitted as whole new versions at ``position``."""
    return (
        current.where(cond)
        .withColumns(dict(assignments))
        .withColumn(VERSION, _pos(position))
        .withColumn(DELETED, F.lit(False))
    )


def delete_where(current: DataFrame, key: str, cond: Column, position: int | Column) -> DataFrame:
    """Set-based delete of current rows, emitted as key-only tombstones at ``position``."""
    return current.where(cond).select(key, _pos(position).alias(VERSION), F.lit(True).alias(DELETED))


def insert_rows(rows: DataFrame, position: int | Column) -> DataFrame:
    """New rows as inserts at a given position (the caller supplies the keys)."""
    return rows.withColumn(VERSION, _pos(position)).withColumn(DELETED, F.lit(False))


def _join_segments(rows: DataFrame, summary: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join on ``on`` where NULL matches NULL, so a NULL key keeps its group.

    Null-safe equality still plans as an equi-join (hash or sort-merge).
    """
    renamed = summary.select(
        *[F.col(c).alias(f"_j_{c}") for c in on], *[c for c in summary.columns if c not in on]
    )
    cond = [rows[c].eqNullSafe(renamed[f"_j_{c}"]) for c in on]
    return rows.join(renamed, cond, "left").drop(*[f"_j_{c}" for c in on])


def neighbour_version(
    log: DataFrame,
    keys: str | Sequence[str],
    values: Sequence[str],
    direction: str = "previous",
    prefix: str | None = None,
    segment_bits: int = SEGMENT_BITS,
) -> DataFrame:
    """Attach the previous (or next) version's position and values to each version.

    ``log`` must hold one row per (key, version).  The equivalent of
    ``lag``/``lead`` over ``partitionBy(keys).orderBy(_version)``, but skew
    safe: versions are cut into position segments, the window runs per
    (key, segment), and the first row of each segment takes the last row of
    the key's nearest earlier segment from a small per-segment summary.  A
    key holding a third of all versions is then spread over many tasks.
    Adds ``<prefix>_version`` and ``<prefix>_<value>`` columns.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    key_cols = _keys(keys)
    prefix = prefix or ("prev" if direction == "previous" else "next")
    seg = F.shiftright(F.col(VERSION), segment_bits)
    staged = log.withColumn("_seg", seg)
    carried = F.struct(F.col(VERSION).alias("v"), *[F.col(c).alias(c) for c in values])
    order = F.col(VERSION).asc() if direction == "previous" else F.col(VERSION).desc()
    w = Window.partitionBy(*key_cols, "_seg").orderBy(order)
    staged = staged.withColumn("_near", F.lag(carried).over(w))

    # One row per (key, segment): its last (or first) version, and the one of
    # the neighbouring non-empty segment before (or after) it.
    edge = F.max_by(carried, F.col(VERSION)) if direction == "previous" else F.min_by(
        carried, F.col(VERSION)
    )
    seg_order = F.col("_seg").asc() if direction == "previous" else F.col("_seg").desc()
    summary = (
        staged.groupBy(*key_cols, "_seg")
        .agg(edge.alias("_edge"))
        .withColumn("_carry", F.lag("_edge").over(Window.partitionBy(*key_cols).orderBy(seg_order)))
        .drop("_edge")
    )
    joined = _join_segments(staged, summary, [*key_cols, "_seg"])
    picked = F.coalesce(F.col("_near"), F.col("_carry"))
    return joined.select(
        *[c for c in staged.columns if c not in ("_seg", "_near")],
        picked["v"].alias(f"{prefix}_version"),
        *[picked[c].alias(f"{prefix}_{c}") for c in values],
    )


def carry_last(
    df: DataFrame,
    keys: str | Sequence[str],
    order_col: str,
    value_col: str,
    out_col: str,
    direction: str = "previous",
    segment_bits: int = SEGMENT_BITS,
) -> DataFrame:
    """For each row, the nearest non-NULL ``value_col`` strictly before (or after) it.

    Rows are ordered by the long column ``order_col`` within ``keys``.  Like
    ``last(value, ignorenulls=True)`` over the preceding rows, but skew safe in
    the same way as :func:`neighbour_version`: the window runs per (key,
    segment of ``order_col``), and each segment's first rows take the value
    carried from the nearest earlier segment that has one.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    key_cols = _keys(keys)
    staged = df.withColumn("_seg", F.shiftright(F.col(order_col), segment_bits))
    before = direction == "previous"
    order = F.col(order_col).asc() if before else F.col(order_col).desc()
    w = (
        Window.partitionBy(*key_cols, "_seg")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    staged = staged.withColumn("_near", F.last(value_col, ignorenulls=True).over(w))
    edge = (
        F.max_by(F.col(value_col), F.col(order_col))
        if before
        else F.min_by(F.col(value_col), F.col(order_col))
    )
    seg_order = F.col("_seg").asc() if before else F.col("_seg").desc()
    sw = Window.partitionBy(*key_cols).orderBy(seg_order).rowsBetween(Window.unboundedPreceding, -1)
    summary = (
        staged.where(F.col(value_col).isNotNull())
        .groupBy(*key_cols, "_seg")
        .agg(edge.alias("_edge"))
    )
    # Every segment that has rows needs a carry, also one without values.
    segments = staged.select(*key_cols, "_seg").distinct()
    carries = (
        _join_segments(segments, summary, [*key_cols, "_seg"])
        .withColumn("_carry", F.last("_edge", ignorenulls=True).over(sw))
        .drop("_edge")
    )
    joined = _join_segments(staged, carries, [*key_cols, "_seg"])
    return joined.withColumn(out_col, F.coalesce("_near", "_carry")).drop("_seg", "_near", "_carry")


def running_totals(
    df: DataFrame,
    keys: str | Sequence[str],
    order_col: str,
    columns: Sequence[str],
    segment_bits: int = SEGMENT_BITS,
) -> DataFrame:
    """Running sums of ``columns`` per key in ``order_col`` order, current row included.

    Skew safe like :func:`neighbour_version`: sums run per (key, segment) and
    each segment adds the totals of the key's earlier segments, taken from a
    per-segment summary.  ``order_col`` values must be unique per key.
    """
    key_cols = _keys(keys)
    staged = df.withColumn("_seg", F.shiftright(F.col(order_col), segment_bits))
    w = Window.partitionBy(*key_cols, "_seg").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    for c in columns:
        staged = staged.withColumn(f"_run_{c}", F.sum(c).over(w))
    sw = Window.partitionBy(*key_cols).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    summary = staged.groupBy(*key_cols, "_seg").agg(*[F.sum(c).alias(f"_seg_{c}") for c in columns])
    for c in columns:
        summary = summary.withColumn(f"_before_{c}", F.coalesce(F.sum(f"_seg_{c}").over(sw), F.lit(0)))
    summary = summary.drop(*[f"_seg_{c}" for c in columns])
    joined = _join_segments(staged, summary, [*key_cols, "_seg"])
    for c in columns:
        joined = joined.withColumn(f"{c}_total", F.col(f"_run_{c}") + F.col(f"_before_{c}"))
    return joined.drop("_seg", *[f"_run_{c}" for c in columns], *[f"_before_{c}" for c in columns])


def zero_fill(df: DataFrame, columns: Mapping[str, DataType]) -> DataFrame:
    """Give columns missing from ``df`` their zero value (schema alignment)."""
    missing = {c: zero_value(t) for c, t in columns.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df
