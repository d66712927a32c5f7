"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType


def duck_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{root}/{name}')")
    return con.sql(sql).df()


def spark_frame(df: DataFrame) -> pd.DataFrame:
    """Collect a small result with timestamps as UTC microseconds (zone-free)."""
    ts = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampType)]
    out = df.select([F.unix_micros(c).alias(c) if c in ts else F.col(c) for c in df.columns]).toPandas()
    for c in ts:
        out[c] = pd.to_datetime(out[c], unit="us")
    return out


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
        elif pd.api.types.is_float_dtype(s) and s.dropna().apply(float.is_integer).all():
            df[c] = s.astype("Int64")
        elif s.dtype == object and s.dropna().map(lambda v: isinstance(v, datetime.date)).all():
            df[c] = pd.to_datetime(s).astype("datetime64[us]")
    df = df.astype(object)
    return df.where(df.notna(), None).astype(str)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Equal as multisets of rows, with identical column names and order."""
    assert list(actual.columns) == list(expected.columns)
    a = _norm(actual).sort_values(list(actual.columns)).reset_index(drop=True)
    e = _norm(expected).sort_values(list(expected.columns)).reset_index(drop=True)
    if not a.equals(e):
        merged = a.merge(e, how="outer", indicator=True)
        diff = merged[merged["_merge"] != "both"]
        raise AssertionError(f"{len(a)} vs {len(e)} rows; differing:\n{diff.head(10).to_string()}")
