"""Quarantine: mapped change rows that cannot be applied, with the first failed check.

A bad row is set aside instead of failing the stream or writing a bad
version.  Each table's rows are checked by their own small expression (a
union over the mapped tables), which keeps every check inside generated
code; the payload is parsed once per row as a VARIANT.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.config import MAPPED_TABLES, TableSpec

# An ISO-8601 instant: date, time, optional fraction, and a zone.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _fits(v: Column, name: str, data_type: str, nullable: bool) -> Column:
    """Whether the payload field ``name`` is absent or holds a value of the column's type."""
    value = F.try_variant_get(v, f"$.{name}", "variant")
    kind = F.schema_of_variant(value)
    if data_type == "bigint":
        ok = kind == F.lit("BIGINT")
    elif data_type == "int":
        ok = (kind == F.lit("BIGINT")) & F.try_variant_get(value, "$", "bigint").between(INT_MIN, INT_MAX)
    elif data_type == "string":
        ok = kind == F.lit("STRING")
    elif data_type == "timestamp":
        text = F.try_variant_get(value, "$", "string")
        ok = (kind == F.lit("STRING")) & text.rlike(ISO_INSTANT) & text.try_cast("timestamp").isNotNull()
    else:
        ok = F.lit(True)
    # An absent key keeps the column's zero value; JSON null only where nullable.
    return (
        F.when(value.isNull(), F.lit(True))
        .when(F.is_variant_null(value), F.lit(nullable))
        .otherwise(F.coalesce(ok, F.lit(False)))
    )


def usual_shapes(spec: TableSpec) -> list[str]:
    """What ``schema_of_variant`` says of payloads that have every column, or only the key.

    They are the same text only for the same keys and types, so one comparison stands for
    a look at each column.
    """
    kinds = {"string": ("STRING",), "timestamp": ("STRING",), "bigint": ("BIGINT",), "int": ("BIGINT",)}
    shapes = [f"OBJECT<{spec.key}: BIGINT>"]
    for columns in {spec.columns, spec.mirrored_columns}:
        each = [[f"{c}: {k}" for k in (*kinds[t.simpleString()], *(("VOID",) if c in spec.nullable else ()))] for c, t in sorted(columns, key=lambda x: x[0])]
        shapes += [f"OBJECT<{', '.join(fields)}>" for fields in product(*each)]
    return sorted(shapes)


def _in_range(v: Column, spec: TableSpec) -> Column:
    """Whether the values of a payload of usual shape are instants and integers of their columns' size."""
    ok = F.lit(True)
    for name, data_type in spec.columns:
        if data_type.simpleString() == "int":
            ok = ok & F.coalesce(F.try_variant_get(v, f"$.{name}", "bigint").between(INT_MIN, INT_MAX), F.lit(True))
        elif data_type.simpleString() == "timestamp":
            text = F.try_variant_get(v, f"$.{name}", "string")
            ok = ok & (text.isNull() | (text.rlike(ISO_INSTANT) & text.try_cast("timestamp").isNotNull()))
    return ok


def bad_change_reason(spec: TableSpec) -> Column:
    """The first failed check of one table's feed row, or NULL for a good row.

    Checks in order: the payload is a JSON object (``not_object``); it holds
    the table's primary key as a non-NULL integer (``no_key``); ``_op`` is I,
    U or D (``bad_op``); every payload key that is a source column holds a
    value of the column's type, NULL only where the column is nullable
    (``bad_value``).  Unknown keys are new columns, not errors.

    Most payloads have exactly the declared columns.  Their types are checked all at once,
    and only other payloads are looked at column by column.
    """
    v = F.col("_v")
    bad_op = ~F.col("_op").isin("I", "U", "D")
    usual = F.when(bad_op, F.lit("bad_op")).when(~_in_range(v, spec), F.lit("bad_value"))
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))
    key = F.try_variant_get(v, f"$.{spec.key}", "variant")
    key_ok = F.coalesce(F.schema_of_variant(key) == F.lit("BIGINT"), F.lit(False))
    checks = [
        _fits(v, column, data_type.simpleString(), column in spec.nullable)
        for column, data_type in spec.columns
        if column != spec.key
    ]
    values_ok = checks[0]
    for c in checks[1:]:
        values_ok = values_ok & c
    other = (
        F.when(~is_object, F.lit("not_object"))
        .when(~key_ok, F.lit("no_key"))
        .when(bad_op, F.lit("bad_op"))
        .when(~values_ok, F.lit("bad_value"))
    )
    return F.when(F.schema_of_variant(v).isin(usual_shapes(spec)), usual).otherwise(other)


def with_reason(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """One table's feed rows with a ``reason`` column (NULL for a good row).

    The parsed payload comes out of a one-element array.  Spark moves a filter on the reason
    below a plain column, and would then parse the payload again for each check.
    """
    parsed = rows.withColumn("_v", F.explode(F.array(F.try_parse_json(F.col("payload")))))
    return parsed.withColumn("reason", bad_change_reason(spec)).drop("_v")


def quarantine(feed: DataFrame, specs: dict[str, TableSpec]) -> DataFrame:
    """Mapped feed rows that cannot be applied, with the reason; repeats included."""
    parts = []
    for source, name in MAPPED_TABLES.items():
        rows = feed.where(F.col("_table") == F.lit(source))
        checked = with_reason(rows, specs[name])
        parts.append(checked.where(F.col("reason").isNotNull()).select("_table", "_lsn", "batch_id", "reason"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
