"""Arithmetic expressions that never raise or return NaN, regardless of the session's ANSI mode."""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, from_json, lit, nanvl, try_divide, when


def divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning signed infinity for a non-zero value over 0 and null for 0/0."""
    quotient = when(denominator == 0, numerator * math.inf).otherwise(
        try_divide(numerator, denominator)
    )
    return nanvl(quotient, lit(None))


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide and round down to an integer, so -1 // 30 is -1."""
    return floor(value / divisor).cast("int")


def clip(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clip the value to ``[lower, upper]``, preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def is_finite(value: Column) -> Column:
    """Return whether the value is neither infinite nor NaN, preserving nulls."""
    return F.abs(value) < math.inf


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal from one JSON string, avoiding the JVM call per element that ``lit`` makes."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
