"""Scalar column helpers shared by the operators."""

from tidemark.functions.scalar import (
    int_div_or_zero,
    left_text,
    line_cents,
    millis_between,
    sum_if,
    sum_or_zero,
    utc_date,
    utc_hour,
    utc_month,
    whole_hours_between,
    zero_value,
)

__all__ = [
    "int_div_or_zero",
    "left_text",
    "line_cents",
    "millis_between",
    "sum_if",
    "sum_or_zero",
    "utc_date",
    "utc_hour",
    "utc_month",
    "whole_hours_between",
    "zero_value",
]
