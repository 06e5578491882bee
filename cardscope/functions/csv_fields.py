"""Strict parsing of CSV records stored in a string column.

Spark's ``from_csv`` tolerates malformed quotes and accepts numbers such as ``1d`` or ``NaN``. These
expressions reject malformed input so that it can be quarantined instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    TimestampNTZType,
)

from cardscope.functions.arithmetic import is_finite

# Possessive quantifiers keep matching linear in time and avoid stack overflows on very long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_TYPE_PATTERNS = {
    IntegerType(): r"[+-]?[0-9]++",
    DoubleType(): r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    TimestampNTZType(): r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def split_record(line: Column) -> Column:
    """Split a CSV record into string fields, or return null if a quote is unclosed or misplaced.

    Most lines contain no quotes and take the fast path of a plain split.
    """
    has_valid_quotes = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quotes, transform(fields, _unquote)
    )


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse a string as ``data_type``, returning null if it is invalid."""
    if data_type == StringType():
        return text
    value = text.try_cast(data_type)
    is_valid = text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z")
    return when(
        is_valid & is_finite(value) if data_type == DoubleType() else is_valid, value
    )
