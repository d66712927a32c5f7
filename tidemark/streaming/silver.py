"""Silver: the mirror's stored logs of row versions, which are appended to and rewritten.

Layout under a silver root::

    <silver>/<table>/_epoch=<n>/        versions that sync batch n brought first, or a run of
                                        batches that ends with n
    <silver>/_quarantine/_epoch=<n>/    their rows that could not be applied, with the reason
    <silver>/_manifest/                 what each stored batch brought and where it lies, a row per table
    <silver>/_rewritten/<id>/<table>/   a log's versions as a snapshot or compaction wrote them
    <silver>/_bases/gen=<n>/            for each table, the rewritten log that readers start from

A table's log is its newest base and the batches stored after it.  All tables switch to new
bases at once, when the one small record that names them is complete; until then readers use
the earlier bases, whose files stay.  The stream may append meanwhile.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from tidemark.config import TABLES, TableSpec
from tidemark.operators import versions as V
from tidemark.sources.publish import latest_generation, publish
from tidemark.sources.tables import read_if_present

EPOCH = "_epoch"
_BASE_SCHEMA = "table_name string, path string, after_epoch bigint, position bigint, former map<string,string>"
MANIFEST_SCHEMA = (
    "table_name string, batch_id bigint, _epoch bigint, low bigint, high bigint, extra array<string>, delivered bigint, skipped bigint"
)
_STAMPS = [
    StructField(V.VERSION, LongType()),
    StructField(V.DELETED, BooleanType()),
    StructField("_op", StringType()),
    StructField("_commit_ts", TimestampType()),
    StructField("batch_id", LongType()),
    StructField("_synced_at", TimestampType()),
]


@dataclass(frozen=True)
class Base:
    """Where a table's log starts: a rewritten log, and what follows it.

    Only batches after ``after_epoch`` add to it.  It stands for the source at ``position``,
    so that changes up to there never flow again.  ``former`` maps renamed columns to their
    earlier names.
    """

    path: str
    after_epoch: int
    position: int
    former: dict[str, str] = field(default_factory=dict)


def read_bases(spark: SparkSession, silver: str) -> dict[str, Base]:
    """The newest complete record of bases: six rows, one per table."""
    path = latest_generation(spark, f"{silver}/_bases")
    if path is None:
        return {}
    rows = spark.read.schema(_BASE_SCHEMA).parquet(path).collect()
    return {r["table_name"]: Base(r["path"], r["after_epoch"], r["position"], r["former"] or {}) for r in rows}


def table_specs(bases: Mapping[str, Base]) -> dict[str, TableSpec]:
    """The tables' columns as the silver logs name them."""
    specs = dict(TABLES)
    for table, base in bases.items():
        for new, old in base.former.items():
            specs[table] = specs[table].renamed(old, new)
    return specs


def switch_bases(spark: SparkSession, silver: str, logs: Mapping[str, tuple[DataFrame, Base]]) -> None:
    """Write new logs, then let readers start from them, all at once.

    ``logs`` has each table's versions and its base, whose path is filled in here.  Tables
    not named keep their base.
    """
    bases, folder = read_bases(spark, silver), f"{silver}/_rewritten/{uuid.uuid4().hex}"
    specs = table_specs({table: base for table, (_log, base) in logs.items()})
    for table, (log, base) in logs.items():
        key = specs[table].key
        log.repartition(key).sortWithinPartitions(key).write.parquet(f"{folder}/{table}")
        bases[table] = replace(base, path=f"{folder}/{table}")
    rows = [(t, b.path, b.after_epoch, b.position, b.former) for t, b in bases.items()]
    publish(spark.createDataFrame(rows, _BASE_SCHEMA), f"{silver}/_bases", ["table_name"], partitions=1)


def read_manifest(spark: SparkSession, silver: str) -> DataFrame:
    """A row per table and stored batch.

    ``_epoch`` is the folder that its versions lie in, NULL if that table got none.
    """
    manifest = read_if_present(spark, f"{silver}/_manifest")
    if manifest is None:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return manifest


def last_epoch(spark: SparkSession, silver: str) -> int:
    """The latest batch that is stored whole, -1 before the first."""
    found = read_manifest(spark, silver).agg(F.max("batch_id")).first()[0]
    return -1 if found is None else found


def read_epochs(spark: SparkSession, silver: str, spec: TableSpec, epochs: list[int], extra: list[str]) -> DataFrame:
    """The versions in some folders of batches, with the folder in ``_epoch``.

    Opens only these folders.  The columns are known, so no file is read for its
    schema; those in ``extra``, which are not declared, are text and NULL where a folder
    lacks them.
    """
    columns = [StructField(c, t) for c, t in (*spec.mirrored_columns, *((c, StringType()) for c in extra))]
    schema = StructType([*columns, *_STAMPS, StructField(EPOCH, LongType())])
    root = f"{silver}/{spec.name}"
    if not epochs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*[f"{root}/{EPOCH}={n}" for n in epochs])


def read_silver(spark: SparkSession, silver: str, table: str) -> DataFrame:
    """A table's version log: its newest base and every batch stored whole after it.

    The list of their folders is as long as the time since the last compaction.
    """
    bases = read_bases(spark, silver)
    base, spec = bases[table], table_specs(bases)[table]
    stored = read_manifest(spark, silver).where((F.col("table_name") == table) & (F.col(EPOCH) > base.after_epoch))
    rows = stored.groupBy(EPOCH).agg(F.array_distinct(F.flatten(F.collect_set("extra"))).alias("extra")).collect()
    log = spark.read.parquet(base.path)
    extra = sorted({c for r in rows for c in r["extra"]})
    later = read_epochs(spark, silver, spec, sorted(r[EPOCH] for r in rows), extra).drop(EPOCH)
    return V.zero_fill(log, dict(spec.added_columns)).unionByName(later, allowMissingColumns=True)


def compact(spark: SparkSession, silver: str) -> int:
    """Rewrite every log to one version per key, deletes included; returns the last batch in it.

    Current state stays the same.  Keeping deletes stops an older change that arrives late
    from reviving a row.
    """
    bases, through = read_bases(spark, silver), last_epoch(spark, silver)
    specs = table_specs(bases)
    logs = {
        table: (V.compact_versions(read_silver(spark, silver, table), specs[table].key), replace(base, after_epoch=max(through, base.after_epoch)))
        for table, base in bases.items()
    }
    switch_bases(spark, silver, logs)
    return through


def resync(
    spark: SparkSession, silver: str, snapshots: Mapping[str, DataFrame], position: int, former: Mapping[str, dict[str, str]] | None = None
) -> None:
    """Start the logs of some tables anew from their rows at the source at ``position``.

    Every batch stored so far is left behind, and the stream goes on with the changes after
    ``position``.  ``former`` names, per table, the columns that the source renamed and their
    earlier names; the snapshot has the new names already.
    """
    bases, through = read_bases(spark, silver), last_epoch(spark, silver)
    logs = {}
    for table, rows in snapshots.items():
        names = (bases[table].former if table in bases else {}) | (former or {}).get(table, {})
        base = Base("", through, position, names)
        logs[table] = V.stamp_snapshot(rows, table_specs({table: base})[table], position, synced_at=F.current_timestamp()), base
    switch_bases(spark, silver, logs)


def _file_sizes(rows: DataFrame, table: str, epoch: Column) -> DataFrame:
    about = rows.select(epoch.alias("epoch"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"))
    files = about.groupBy("epoch", "file").agg(F.first("bytes").alias("bytes"), F.count(F.lit(1)).alias("versions"))
    sums = files.groupBy("epoch").agg(F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"), F.sum("versions").alias("versions"))
    return sums.select(F.lit(table).alias("table_name"), "epoch", "files", "bytes", "versions")


def file_health(spark: SparkSession, silver: str) -> DataFrame:
    """Files, bytes and versions per table and folder of batches, for the files that readers open.

    ``epoch`` is the last batch in the folder.  The base of a log has no batch.  Many small batches beside a small base mean that
    compaction pays off.  Files without rows are not listed.
    """
    bases, parts = read_bases(spark, silver), []
    stored = read_manifest(spark, silver).where(F.col(EPOCH).isNotNull()).select("table_name", EPOCH).distinct().collect()
    for table, base in bases.items():
        parts.append(_file_sizes(spark.read.parquet(base.path), table, F.lit(None).cast("long")))
        if later := [r[EPOCH] for r in stored if r["table_name"] == table and r[EPOCH] > base.after_epoch]:
            parts.append(_file_sizes(read_epochs(spark, silver, table_specs(bases)[table], later, []), table, F.col(EPOCH)))
    return reduce(DataFrame.unionByName, parts)
