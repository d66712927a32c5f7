"""Column expressions whose exact semantics the business rules depend on.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, LongType, StringType, TimestampType

_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def utc_hour(ts: str | Column) -> Column:
    """The instant truncated to its UTC hour (hours are zone-independent)."""
    micros = F.unix_micros(_col(ts))
    hour = F.floor(micros / F.lit(3_600_000_000)) * F.lit(3_600_000_000)
    return F.timestamp_micros(hour.cast("long"))


def millis_between(start: str | Column, end: str | Column) -> Column:
    """Whole milliseconds from ``start`` to ``end``, truncated toward zero."""
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return _truncating_div(diff, 1000)


def whole_hours_between(start: str | Column, end: str | Column) -> Column:
    """Whole hours from ``start`` to ``end``, truncated toward zero."""
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return _truncating_div(diff, 3_600_000_000)


def _truncating_div(value: Column, divisor: int | Column) -> Column:
    # Spark's integral ``div`` truncates toward zero, like SQL integer division.
    d = F.lit(divisor) if isinstance(divisor, int) else divisor
    return F.call_function("div", value.cast("long"), d.cast("long"))


def int_div_or_zero(numerator: str | Column, denominator: str | Column) -> Column:
    """Integer quotient truncated toward zero; 0 when the divisor is 0 or NULL."""
    d = F.nullif(_col(denominator).cast("long"), F.lit(0).cast("long"))
    return F.coalesce(_truncating_div(_col(numerator), d), F.lit(0).cast("long"))


def line_cents(quantity: str | Column, unit_price: str | Column) -> Column:
    """Exact 64-bit value of a line; widen before multiplying."""
    return _col(quantity).cast("long") * _col(unit_price).cast("long")


def sum_or_zero(value: Column) -> Column:
    """SUM that yields 0 instead of NULL when no row matches."""
    return F.coalesce(F.sum(value), F.lit(0)).cast("long")


def sum_if(cond: Column, value: Column) -> Column:
    """Conditional sum, 0 when no row satisfies ``cond``."""
    return sum_or_zero(F.when(cond, value))


def left_text(s: str | Column, n: int) -> Column:
    """The first ``n`` characters (code points) of a string."""
    return F.substring(_col(s), 1, n)


def zero_value(data_type: DataType) -> Column:
    """The value a column takes when a row version does not carry it."""
    if isinstance(data_type, StringType):
        return F.lit("")
    if isinstance(data_type, (IntegerType, LongType)):
        return F.lit(0).cast(data_type)
    if isinstance(data_type, TimestampType):
        return F.timestamp_micros(F.lit(0))
    return F.lit(None).cast(data_type)
