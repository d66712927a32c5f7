"""The mirror stream: staged sync batches into the silver logs, in order and exactly once.

The stream's source lists the ids of staged batches, so a checkpoint says up to which batch
the mirror has come, and a backlog drains in batch order.  Each batch is appended to the log
of each table once, in a folder of its own; of a long backlog, consecutive batches share one,
as files would otherwise be many and tiny.  Applying batches again after a crash replaces what
they left.  A change that an earlier batch brought is not written again.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType

from tidemark.config import SNAPSHOT_LSN, TABLES, TableSpec
from tidemark.operators import versions as V
from tidemark.operators.quarantine import with_reason
from tidemark.sources.feed import decode_changes, payload_fields, table_mapping
from tidemark.sources.staged_batches import register
from tidemark.sources.tables import read_snapshot
from tidemark.streaming.silver import (
    EPOCH,
    MANIFEST_SCHEMA,
    read_bases,
    read_epochs,
    read_manifest,
    read_silver,
    resync,
    table_specs,
)
from tidemark.streaming.staging import read_staged

#: Batches of a backlog that are applied together.
BATCHES_AT_ONCE = 20_000
#: Folders per table for the batches applied together.
FOLDERS_AT_ONCE = 16
#: Rows of one folder and table that go to one file.
ROWS_PER_FILE = 2_000_000


class SnapshotError(ValueError):
    """The snapshot breaks its primary key (NULL or repeated values)."""


def check_keys(df: DataFrame, key: str) -> None:
    """Reject a table whose key is NULL or repeated (one distributed aggregate)."""
    row = df.agg(
        F.count_if(F.col(key).isNull()).alias("nulls"),
        (F.count(F.lit(1)) - F.count_distinct(key)).alias("repeats"),
    ).first()
    if row["nulls"] or row["repeats"]:
        raise SnapshotError(f"key {key}: {row['nulls']} NULL and {row['repeats']} repeated values")


def load_snapshot(spark: SparkSession, root: str, silver: str, lsn: int = SNAPSHOT_LSN) -> None:
    """Write each snapshot table as the first version of its keys, at ``lsn``."""
    snapshots = {table: read_snapshot(spark, root, table) for table in TABLES}
    for table, rows in snapshots.items():
        check_keys(rows, TABLES[table].key)
    resync(spark, silver, snapshots, lsn)


def _batch_outline(parsed: DataFrame, specs: dict[str, TableSpec]) -> DataFrame:
    """Per table and batch: positions, payload keys that are not declared, and rows delivered."""
    declared = F.create_map(
        *[
            x
            for t, spec in specs.items()
            for x in (F.lit(t), F.array(*[F.lit(c) for c, _ in (*spec.mirrored_columns, *((old, None) for _, old in spec.former))]))
        ]
    )
    keys = F.when(F.col("_op") != "D", F.map_keys("_fields"))
    extra = F.array_except(F.coalesce(keys, F.array().cast("array<string>")), declared[F.col("table_name")])
    sound = F.col("fresh")
    return parsed.groupBy("table_name", "batch_id", EPOCH).agg(
        F.min(F.when(sound, F.col("_lsn"))).alias("low"),
        F.max(F.when(sound, F.col("_lsn"))).alias("high"),
        F.array_distinct(F.flatten(F.collect_set(F.when(sound, extra)))).alias("extra"),
        F.count(F.lit(1)).alias("delivered"),
        F.count_if("skipped").alias("skipped"),
        F.count("reason").alias("bad"),
    )


def _runs(batch_ids: list[int]) -> list[int]:
    """The last batch of each folder: one batch a folder, or runs of them when many wait."""
    size = -(-len(batch_ids) // FOLDERS_AT_ONCE)
    return [*batch_ids[size - 1 : -1 : size], batch_ids[-1]]


def apply_batches(
    feed: DataFrame, silver: str, batch_ids: list[int], after_write: Callable[[int, str], None] | None = None
) -> None:
    """Apply the feed rows of some sync batches to the silver logs.

    ``batch_ids`` ascends and follows every batch applied before; batches that are stored
    already are left as they are.  The batches become visible together, once all their tables
    are written.  ``after_write(batch, table)``, when given, runs after each table with the
    last batch's id.
    """
    spark = feed.sparkSession
    manifest = read_manifest(spark, silver)
    known = manifest.where(F.col("batch_id") >= batch_ids[0]).select("batch_id").distinct().collect()
    if known:
        known = {r["batch_id"] for r in known}
        batch_ids = [n for n in batch_ids if n not in known]
        if not batch_ids:
            return
        feed = feed.where(F.col("batch_id").isin(batch_ids))
    bases = read_bases(spark, silver)
    specs = table_specs(bases)
    starts = F.create_map(*[x for t, base in bases.items() for x in (F.lit(t), F.lit(base.position))])
    ends = F.array(*[F.lit(n).cast("long") for n in _runs(batch_ids)])
    # Each payload is parsed once: checked against its table's rules, split into fields,
    # and kept for the writes below.
    # Staged files are small, so their rows are first put together in fewer partitions.
    mapped = table_mapping(feed).hint("rebalance").persist()
    # Each table's rows are kept apart, so that its write reads no others.
    # Changes up to a log's start are in the snapshot that it started from.
    parsed = {
        t: with_reason(mapped.where(F.col("table_name") == t), spec)
        .withColumn("_fields", payload_fields())
        .withColumn("skipped", F.col("_lsn") <= starts[F.col("table_name")])
        .withColumn("fresh", F.col("reason").isNull() & ~F.col("skipped"))
        .withColumn(EPOCH, F.array_min(F.filter(ends, lambda end: end >= F.col("batch_id"))))
        .persist()
        for t, spec in TABLES.items()
    }
    everything = reduce(DataFrame.unionByName, parsed.values())
    batches = _batch_outline(everything, specs).persist()
    try:
        # A row per table and folder, however many batches there are.
        outline = batches.groupBy("table_name", EPOCH).agg(
            F.min("low").alias("low"),
            F.array_distinct(F.flatten(F.collect_set("extra"))).alias("extra"),
            F.sum("delivered").alias("delivered"),
            F.sum("bad").alias("bad"),
        ).collect()
        if any(r["bad"] for r in outline):
            bad = everything.where(F.col("reason").isNotNull())
            _write_folders(bad.select("table_name", "_op", "_lsn", "_commit_ts", "payload", "batch_id", "reason", EPOCH), f"{silver}/_quarantine", outline)

        def load(spec: TableSpec) -> list[str]:
            table = spec.name
            here = [r for r in outline if r["table_name"] == table and r["low"] is not None]
            if not here:
                return []
            low = min(r["low"] for r in here)
            extra = sorted({c for r in here for c in r["extra"]})
            decoded = decode_changes(parsed[table].where("fresh"), spec, columns=spec.mirrored_columns + tuple((c, StringType()) for c in extra))
            versions = V.distinct_versions(V.to_versions(decoded, synced_at=F.current_timestamp()), spec.key)
            # Only earlier batches that reach this low can have brought a change already.
            reach = (F.col("table_name") == table) & (F.col("high") >= low) & F.col(EPOCH).isNotNull()
            if earlier := [r[EPOCH] for r in manifest.where(reach).select(EPOCH).distinct().collect()]:
                stored = read_epochs(spark, silver, spec, earlier, []).where(F.col(V.VERSION) >= low)
                versions = versions.join(stored.select(V.VERSION), V.VERSION, "left_anti")
            versions = versions.withColumn(EPOCH, F.array_min(F.filter(ends, lambda end: end >= F.col("batch_id")))).persist()
            try:
                # Where a folder's changes all came before, there is nothing to write.
                found = [r[EPOCH] for r in versions.select(EPOCH).distinct().collect()]
                if found:
                    _write_folders(versions, f"{silver}/{table}", here, spec.key, V.VERSION)
            finally:
                versions.unpersist()
            if after_write is not None:
                after_write(batch_ids[-1], table)
            return [f"{table}/{n}" for n in found]

        # The tables' writes are small and independent, so they share the cluster.
        with ThreadPoolExecutor(len(specs)) as pool:
            written = [name for names in pool.map(load, specs.values()) for name in names]
        folder = F.when(F.concat_ws("/", "table_name", EPOCH).isin(written), F.col(EPOCH))
        # The last batch counts as stored, even without a mapped row.
        last = spark.createDataFrame([(None, batch_ids[-1], None, None, None, [], 0, 0)], MANIFEST_SCHEMA)
        batches.withColumn(EPOCH, folder).select(last.columns).union(last).coalesce(1).write.mode("append").parquet(f"{silver}/_manifest")
    finally:
        for kept in (batches, *parsed.values(), mapped):
            kept.unpersist()


def _write_folders(rows: DataFrame, path: str, outline: list, *order: str) -> None:
    """One folder per run of batches, replaced if it is there already.

    It holds one file, or several for very many rows, which are then dealt over several tasks.
    """
    files = {}
    for r in outline:
        files[r[EPOCH]] = max(files.get(r[EPOCH], 1), -(-r["delivered"] // ROWS_PER_FILE))
    files = {epoch: n for epoch, n in files.items() if n > 1}
    share = F.lit(0).cast("long")
    if files:
        count = F.create_map(*[F.lit(x).cast("long") for pair in files.items() for x in pair])[F.col(EPOCH)]
        share = F.pmod(F.xxhash64(*(order or rows.columns)), F.coalesce(count, F.lit(1).cast("long")))
    (
        rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), EPOCH, share)
        .sortWithinPartitions(EPOCH, *order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(EPOCH)
        .parquet(path)
    )


def mirror_stream(
    spark: SparkSession,
    stage_root: str,
    silver: str,
    checkpoint: str,
    trigger: dict | None = None,
    batches_at_once: int = BATCHES_AT_ONCE,
    on_batch: Callable[[int], None] | None = None,
    after_write: Callable[[int, str], None] | None = None,
) -> StreamingQuery:
    """Start the mirror: stream staged batches into the silver logs, in order of their ids.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"processingTime": "10 seconds"}`` or ``{"availableNow": True}``).
    Starting again with the same checkpoint resumes after the last batch applied.
    ``on_batch(batch_id)`` runs each time that batches were applied (a gold refresh, say).
    """
    register(spark)
    ids = spark.readStream.format("staged_batches").option("path", stage_root).load()

    def handle(waiting: DataFrame, _micro_batch: int) -> None:
        batch_ids = sorted(r["batch_id"] for r in waiting.collect())
        for first in range(0, len(batch_ids), batches_at_once):
            some = batch_ids[first : first + batches_at_once]
            apply_batches(read_staged(spark, stage_root, some), silver, some, after_write)
            if on_batch is not None:
                on_batch(some[-1])

    writer = ids.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def silver_changes(spark: SparkSession, silver: str, lsn: int = SNAPSHOT_LSN) -> DataFrame:
    """Every change stored in silver above ``lsn``, with its first delivering batch.

    Columns: table_name, key, _version, _op, _is_deleted, _commit_ts, batch_id.
    """
    parts = []
    for table, spec in TABLES.items():
        log = read_silver(spark, silver, table).where(F.col(V.VERSION) > F.lit(lsn))
        stamps = [V.VERSION, "_op", V.DELETED, "_commit_ts", "batch_id"]
        parts.append(log.select(F.lit(table).alias("table_name"), F.col(spec.key).alias("key"), *stamps))
    changes = parts[0]
    for p in parts[1:]:
        changes = changes.unionByName(p)
    return changes


def silver_version_counts(spark: SparkSession, silver: str, lsn: int = SNAPSHOT_LSN) -> DataFrame:
    """Per table: stored versions above ``lsn`` and how many distinct ones."""
    parts = []
    for table in TABLES:
        log = read_silver(spark, silver, table).where(F.col(V.VERSION) > F.lit(lsn))
        parts.append(
            log.agg(
                F.count(F.lit(1)).cast("long").alias("versions"),
                F.count_distinct(V.VERSION).cast("long").alias("distinct_versions"),
            ).withColumn("table_name", F.lit(table))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

