"""Mapping and decoding of the multi-table change feed.

A feed row carries one change of one source table: ``_table``, ``_op`` (I, U
or D), its log position ``_lsn``, ``_commit_ts``, a JSON ``payload`` and the
``batch_id`` of the sync batch that delivered it.  Inserts and updates carry
the whole new row; deletes carry only the primary key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from tidemark.config import MAPPED_TABLES, TableSpec
from tidemark.functions.scalar import zero_value

PAYLOAD_MAP = "map<string,string>"
#: How payloads are written: NULLs as null, instants in UTC with microseconds.
JSON_STYLE = {"ignoreNullFields": "false", "timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def table_mapping(feed: DataFrame, mapping: Mapping[str, str] = MAPPED_TABLES) -> DataFrame:
    """Keep only rows of mapped source tables and name them by destination.

    Matching is exact and case-sensitive; rows of any other table never flow.
    Repeated deliveries are kept.  The destination name is looked up in a
    literal map, so the whole step is one filter and one projection.
    """
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return feed.where(F.col("_table").isin(list(mapping))).select(
        lookup[F.col("_table")].alias("table_name"),
        "_op",
        "_lsn",
        "_commit_ts",
        "payload",
        "batch_id",
    )


def unmapped_rows(feed: DataFrame, mapping: Mapping[str, str] = MAPPED_TABLES) -> DataFrame:
    """Rows of source tables the mirror does not carry."""
    return feed.where(~F.col("_table").isin(list(mapping)))


def _typed(raw: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return raw
    return raw.try_cast(data_type)


def payload_fields(payload: Column | None = None) -> Column:
    """Parse a JSON object into a map of raw field values.

    A map keeps the difference between a key that is absent (no entry) and a
    key that holds JSON null (an entry with a NULL value).
    """
    return F.from_json(payload if payload is not None else F.col("payload"), PAYLOAD_MAP)


def decode_changes(
    changes: DataFrame,
    spec: TableSpec,
    columns: tuple[tuple[str, DataType], ...] | None = None,
    fill: str = "zero",
) -> DataFrame:
    """Typed change records of one table from its feed rows.

    ``changes`` holds feed rows of this table only (``_op``, ``_lsn``,
    ``_commit_ts``, ``payload``, ``batch_id``).  For inserts and updates every
    column comes from the payload; a column whose key is absent takes its
    zero value (``fill="zero"``) or NULL (``fill="null"``), while JSON null
    gives NULL.  A renamed column is also found under its earlier name.  For
    deletes every column other than the key is NULL.
    Timestamps are ISO-8601 instants and keep their microseconds.
    """
    if fill not in ("zero", "null"):
        raise ValueError("fill must be 'zero' or 'null'")
    cols = columns if columns is not None else spec.mirrored_columns
    m = F.col("_fields")
    is_delete = F.col("_op") == F.lit("D")
    out = []
    for name, data_type in cols:
        value = _typed(m[name], data_type)
        if name == spec.key:
            out.append(value.alias(name))
            continue
        absent = zero_value(data_type) if fill == "zero" else F.lit(None).cast(data_type)
        carried = F.when(is_delete, F.lit(None).cast(data_type)).when(F.map_contains_key(m, name), value)
        for earlier in (old for new, old in spec.former if new == name):
            carried = carried.when(F.map_contains_key(m, earlier), _typed(m[earlier], data_type))
        out.append(carried.otherwise(absent).alias(name))
    if "_fields" not in changes.columns:
        changes = changes.withColumn("_fields", payload_fields())
    return changes.select(
        *out,
        F.col("_lsn").alias("_version"),
        is_delete.alias("_is_deleted"),
        "_op",
        "_commit_ts",
        "batch_id",
    )


def feed_changes(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Feed rows of one source table (exact name match)."""
    return feed.where(F.col("_table") == F.lit(spec.source_name))


def encode_changes(versions: DataFrame, spec: TableSpec, op: str, committed_at: Column, batch_id: int) -> DataFrame:
    """Row versions of one table as the feed would deliver them: the reverse of decoding.

    Deletes carry only the key, others every source column that there is, NULLs too.
    """
    carried = [spec.key] if op == "D" else [c for c, _ in spec.mirrored_columns if c in versions.columns]
    return versions.select(
        F.lit(spec.source_name).alias("_table"),
        F.lit(op).alias("_op"),
        F.col("_version").alias("_lsn"),
        committed_at.alias("_commit_ts"),
        F.to_json(F.struct(*carried), JSON_STYLE).alias("payload"),
        F.lit(batch_id).cast("long").alias("batch_id"),
    )


def carried_values(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """``changes`` with the ``values`` that each carries, by column name, each written in one way.

    Numbers and instants that are equal give equal text.  Columns that are not declared keep
    the text they came in.
    """
    parsed = changes.withColumn("_fields", payload_fields())
    raw = F.col("_fields")
    typed = F.struct(*[_typed(raw[c], t).alias(c) for c, t in spec.mirrored_columns if not isinstance(t, StringType)])
    # Without NULLs it has no column that the change lacks.  The two maps are merged rather than
    # looked up in a lambda, which would write and read all values again for each column.
    same = F.from_json(F.to_json(typed, {**JSON_STYLE, "ignoreNullFields": "true"}), PAYLOAD_MAP)
    merged = F.map_zip_with(raw, same, lambda _name, value, written: F.coalesce(written, value))
    return parsed.withColumn("values", merged).drop("_fields")
