"""Atomic publishing of results as generations, and exact text rendering.

A published table lives under its own root as numbered generations
(``gen=000001``, ``gen=000002``, ...).  A generation is written completely
before it becomes visible: readers take the newest generation whose commit
marker (``_SUCCESS``) exists, so they see a whole result or the previous one.
Old generations stay for readers that are still running; a failed write
leaves the last good generation in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

GENERATION_PREFIX = "gen="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def generations(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    """All generations under ``root`` as (number, complete), oldest first."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(GENERATION_PREFIX):
            number = int(name[len(GENERATION_PREFIX):])
            done = fs.exists(status.getPath().suffix("/_SUCCESS"))
            out.append((number, done))
    return sorted(out)


def latest_generation(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete generation, or None."""
    complete = [n for n, done in generations(spark, root) if done]
    return f"{root.rstrip('/')}/{GENERATION_PREFIX}{complete[-1]:06d}" if complete else None


def publish(
    df: DataFrame,
    root: str,
    order_by: Sequence[str | Column],
    partitions: int | None = None,
) -> str:
    """Write ``df`` as a new generation stored sorted by ``order_by``; return its path.

    Range partitioning on the sort key gives sorted, non-overlapping files
    whose Parquet statistics let readers skip row groups.  The generation is
    visible only after Spark's commit writes its marker.
    """
    spark = df.sparkSession
    existing = [n for n, _ in generations(spark, root)]
    number = (existing[-1] + 1) if existing else 1
    path = f"{root.rstrip('/')}/{GENERATION_PREFIX}{number:06d}"
    ordered = df.repartitionByRange(partitions, *order_by) if partitions else df.repartitionByRange(
        *order_by
    )
    ordered.sortWithinPartitions(*order_by).write.mode("errorifexists").parquet(path)
    return path


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete generation of a published table."""
    path = latest_generation(spark, root)
    if path is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.parquet(path)


def _escape(text: Column) -> Column:
    # Backslash first, so the escapes added next are not escaped again.
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit("\t"), F.lit("\\t"))
    return F.replace(out, F.lit("\n"), F.lit("\\n"))


def _pad(value: Column, width: int) -> Column:
    return F.lpad(value.cast("string"), width, "0")


def utc_text(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS.ffffff`` of an instant in UTC, from its microseconds.

    Pure arithmetic on the epoch value, so no session time zone is involved.
    """
    micros = F.unix_micros(ts)
    day_us = F.lit(86_400_000_000)
    days = F.floor(micros / day_us).cast("long")
    rem = micros - days * day_us
    hours = F.call_function("div", rem, F.lit(3_600_000_000))
    minutes = F.call_function("div", rem, F.lit(60_000_000)) % 60
    seconds = F.call_function("div", rem, F.lit(1_000_000)) % 60
    return F.concat(
        F.date_from_unix_date(days.cast("int")).cast("string"),
        F.lit(" "),
        _pad(hours, 2),
        F.lit(":"),
        _pad(minutes, 2),
        F.lit(":"),
        _pad(seconds, 2),
        F.lit("."),
        _pad(rem % 1_000_000, 6),
    )


def _render(df: DataFrame, name: str) -> Column:
    field = df.schema[name]
    c = F.col(name)
    if isinstance(field.dataType, TimestampType):
        text = utc_text(c)
    elif field.dataType.simpleString() == "string":
        text = _escape(c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("\\N"))


def canonical_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One tab-separated line per row, sorted by UTF-8 bytes, repeats kept.

    Integers print in decimal, timestamps as ``YYYY-MM-DD HH:MM:SS.ffffff`` in
    UTC, NULL as ``\\N``; strings are kept as stored except that tab, newline
    and backslash are escaped.  Spark compares strings by their UTF-8 bytes,
    so a plain sort gives byte order.
    """
    cols = list(columns) if columns is not None else df.columns
    line = F.concat_ws("\t", *[_render(df, c) for c in cols]).alias("line")
    return df.select(line).orderBy("line")


def write_lines(lines: DataFrame, path: str) -> str:
    """Write sorted lines as one text data set under ``path``.

    The global sort range-partitions the lines, so the part files, read in
    name order, are the byte-ordered text; no single task holds all lines.
    """
    lines.write.mode("errorifexists").text(path)
    return path
