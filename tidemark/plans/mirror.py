"""The mirrored shop: snapshot plus change feed, resolved per table.

``ShopMirror`` is the entry point every job uses.  It names the data root and
the snapshot position, and hands out lazy DataFrames: the version log of a
table, its current state, and the same as of an earlier position.  Nothing is
computed until a job asks for rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import MAPPED_TABLES, SNAPSHOT_LSN, TABLES
from tidemark.operators import versions as V
from tidemark.operators.quarantine import with_reason
from tidemark.sources.feed import decode_changes, feed_changes, payload_fields, table_mapping
from tidemark.sources.tables import read_feed, read_snapshot, read_table


class ShopMirror:
    """Version logs and current state of the six mirrored tables under one root."""

    def __init__(self, spark: SparkSession, root: str, snapshot_lsn: int = SNAPSHOT_LSN):
        self.spark = spark
        self.root = root
        self.snapshot_lsn = snapshot_lsn

    # -- raw inputs ---------------------------------------------------------
    @cached_property
    def feed(self) -> DataFrame:
        """The change feed as delivered; filters and column pruning reach its scan."""
        return read_feed(self.spark, self.root)

    def table(self, name: str) -> DataFrame:
        """Any other table of the data root (mirror logs and the like)."""
        return read_table(self.spark, self.root, name)

    def snapshot(self, table: str) -> DataFrame:
        return read_snapshot(self.spark, self.root, table)

    def delivered(self, table: str) -> DataFrame:
        """Feed rows of one table, every position and every delivery, payload as text.

        Changes that cannot be applied are left out by the rules by which the
        stream sets them aside.
        """
        spec = TABLES[table]
        known = feed_changes(self.feed, spec).where(F.col("_op").isin("I", "U", "D"))
        return with_reason(known, spec).where(F.col("reason").isNull())

    def changes(self, table: str, fill: str = "zero") -> DataFrame:
        """Decoded changes of one table, every position and every delivery."""
        return decode_changes(self.delivered(table), TABLES[table], fill=fill)

    # -- versions -------------------------------------------------------------
    def versions(self, table: str, upto: int | None = None) -> DataFrame:
        """The table's version log: snapshot rows at the snapshot position and
        every change after it (redelivered copies not yet collapsed)."""
        spec = TABLES[table]
        snap = V.stamp_snapshot(self.snapshot(table), spec, self.snapshot_lsn)
        log = V.snapshot_handoff(snap, V.to_versions(self.changes(table)), self.snapshot_lsn)
        return V.as_of(log, upto) if upto is not None else log

    def distinct_versions(self, table: str, upto: int | None = None) -> DataFrame:
        """One row per (key, version) of the table."""
        return V.distinct_versions(self.versions(table, upto), TABLES[table].key)

    def latest(self, table: str, upto: int | None = None) -> DataFrame:
        """Latest version per key, tombstones included."""
        return V.latest_version(self.versions(table, upto), TABLES[table].key)

    def current(self, table: str, upto: int | None = None) -> DataFrame:
        """Current rows: source columns plus ``_version``."""
        spec = TABLES[table]
        cur = V.current_state(self.versions(table, upto), spec.key)
        return cur.select(*[c for c, _ in spec.mirrored_columns], V.VERSION)

    def key_log(self) -> DataFrame:
        """Keys of every version of every mapped table, in one pass over the feed.

        Columns: ``table_name``, ``key``, ``_version``, ``_is_deleted``,
        ``_op``, ``_commit_ts``, ``batch_id``.  Feed rows keep every delivery
        (copies share ``_version``); snapshot rows are at the snapshot position.
        The key is read from each payload by the table's key column name, so
        the feed is scanned once rather than once per table.
        """
        key_names = F.create_map(
            *[x for t in MAPPED_TABLES.values() for x in (F.lit(t), F.lit(TABLES[t].key))]
        )
        mapped = table_mapping(self.feed).where(F.col("_lsn") > F.lit(self.snapshot_lsn))
        changes = mapped.select(
            "table_name",
            payload_fields()[key_names[F.col("table_name")]].try_cast("long").alias("key"),
            F.col("_lsn").alias(V.VERSION),
            (F.col("_op") == "D").alias(V.DELETED),
            "_op",
            "_commit_ts",
            "batch_id",
        )
        snaps = [
            self.snapshot(t).select(
                F.lit(t).alias("table_name"),
                F.col(TABLES[t].key).alias("key"),
                F.lit(self.snapshot_lsn).cast("long").alias(V.VERSION),
                F.lit(False).alias(V.DELETED),
                F.lit("I").alias("_op"),
                F.lit(None).cast("timestamp").alias("_commit_ts"),
                F.lit(None).cast("long").alias("batch_id"),
            )
            for t in MAPPED_TABLES.values()
        ]
        out = changes
        for s in snaps:
            out = out.unionByName(s)
        return out

    def key_latest(self) -> DataFrame:
        """Latest version per table and key, tombstones included."""
        return V.latest_version(self.key_log(), ["table_name", "key"])

    def all_tables(self, build) -> DataFrame:
        """Union of ``build(table, spec)`` over the six mapped tables."""
        parts = [build(name, TABLES[name]) for name in MAPPED_TABLES.values()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def keyed(self, frame: DataFrame, table: str) -> DataFrame:
        """``frame`` with its primary key renamed to ``key`` and a table name."""
        spec = TABLES[table]
        return frame.withColumn("key", F.col(spec.key)).withColumn("table_name", F.lit(table))
