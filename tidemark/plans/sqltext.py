"""Independent SQL statements of what the jobs return, for cross-checking.

The statements are written for DuckDB over the same Parquet tables,
registered as views under their own names.  They resolve versions with a
grouped maximum and a join rather than a window, so they do not repeat the
Spark plan they check.
"""

from __future__ import annotations

from pyspark.sql.types import IntegerType, LongType, StringType, TimestampType

from tidemark.config import SNAPSHOT_LSN, TABLES

L0 = SNAPSHOT_LSN


def _sql_type(t) -> str:
    if isinstance(t, LongType):
        return "BIGINT"
    if isinstance(t, IntegerType):
        return "INTEGER"
    if isinstance(t, TimestampType):
        return "TIMESTAMPTZ"
    if isinstance(t, StringType):
        return "VARCHAR"
    raise TypeError(t)


def _zero(t) -> str:
    if isinstance(t, StringType):
        return "''"
    if isinstance(t, (IntegerType, LongType)):
        return "0"
    return "NULL"


def _payload_col(name: str, t, key: str) -> str:
    raw = f"(payload->>'{name}')"
    typed = raw if isinstance(t, StringType) else f"TRY_CAST({raw} AS {_sql_type(t)})"
    if name == key:
        return f"{typed} AS {name}"
    return (
        f"CASE WHEN _op = 'D' THEN NULL WHEN json_exists(payload, '$.{name}') "
        f"THEN {typed} ELSE {_zero(t)} END AS {name}"
    )


def version_log_sql(table: str, upto: str | None = None) -> str:
    """All versions of a table: snapshot rows at L0, distinct changes after it."""
    spec = TABLES[table]
    added = dict(spec.added_columns)
    snap_cols = [
        f"CAST({_zero(added[c])} AS {_sql_type(added[c])}) AS {c}" if c in added else c
        for c, _ in spec.mirrored_columns
    ]
    feed_cols = [_payload_col(c, t, spec.key) for c, t in spec.mirrored_columns]
    bound = f" AND _lsn <= {upto}" if upto else ""
    return (
        f"SELECT {', '.join(snap_cols)}, CAST({L0} AS BIGINT) AS _version, FALSE AS _is_deleted "
        f"FROM src_{table} UNION ALL "
        f"SELECT {', '.join(feed_cols)}, _lsn AS _version, _op = 'D' AS _is_deleted "
        f"FROM (SELECT DISTINCT _lsn, _op, payload FROM change_feed "
        f"WHERE _table = 'public.{table}' AND _lsn > {L0}{bound})"
    )


def latest_sql(table: str, upto: str | None = None) -> str:
    """Latest version per key, tombstones included."""
    key = TABLES[table].key
    log = version_log_sql(table, upto)
    return (
        f"SELECT v.* FROM ({log}) v JOIN (SELECT {key}, max(_version) AS _version "
        f"FROM ({log}) GROUP BY {key}) m USING ({key}, _version)"
    )


def current_sql(table: str, upto: str | None = None) -> str:
    """Current rows: latest version per key, deletes dropped."""
    cols = ", ".join(c for c, _ in TABLES[table].mirrored_columns)
    return f"SELECT {cols}, _version FROM ({latest_sql(table, upto)}) WHERE NOT _is_deleted"


def with_current(*tables: str, upto: str | None = None) -> str:
    """A WITH clause naming ``cur_<table>`` for each table's current rows."""
    parts = [f"cur_{t} AS ({current_sql(t, upto)})" for t in tables]
    return "WITH " + ", ".join(parts)
