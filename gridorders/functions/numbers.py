"""Numeric expressions for handling missing readings and parsing manually entered numbers."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    length,
    lit,
    nanvl,
    regexp_extract,
    repeat,
    rtrim,
    when,
)

# Captures the sign, integer part, fractional part and exponent of an ASCII decimal number.
_DECIMAL_NUMBER = r"\A\s*([+-]?)(?=\.?\d)(\d*)(?:\.(\d*))?(?:[eE]([+-]?\d+))?\s*\z"


def nan_to_null(value: Column | str) -> Column:
    """Convert NaN to null, since the sources use NaN for missing values."""
    return nanvl(value, lit(None))


def is_finite(value: Column | str) -> Column:
    """Return true for a finite number, false for NaN or infinity, and null for null."""
    return F.abs(value) < math.inf


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 for a group with no non-null values."""
    return coalesce(F.sum(value), lit(0))


def number_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal, possibly nested, without the per-element JVM calls of `lit`."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def odometer_distance(start: Column, end: Column) -> Column:
    """Return `end` minus `start`: null if either reading is missing, negative if swapped."""
    return nan_to_null(end - start)


def to_nullable_long(value: Column) -> Column:
    """Parse '007', '12.0' or '1e3' as a bigint; null for non-integers, invalid input or overflow.

    The exponent is applied with string operations, so IDs never lose precision in a double cast.
    """
    text = value.cast("string")
    sign, integer_part, fractional_part, exponent = (
        regexp_extract(text, _DECIMAL_NUMBER, group) for group in range(1, 5)
    )
    digits = concat(integer_part, fractional_part)
    significand = rtrim(digits, lit("0"))
    shift = when(exponent == "", 0.0).otherwise(exponent.try_cast("double"))
    num_zeros = length(integer_part) + shift - length(significand)
    integer_text = concat(
        sign, significand, repeat(lit("0"), num_zeros.try_cast("int"))
    )
    return when(significand == "", when(digits != "", 0)).when(
        num_zeros.between(0, 18), integer_text.try_cast("long")
    )
