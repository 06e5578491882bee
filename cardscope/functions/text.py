"""String expressions and SQL identifier quoting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    when,
)

NULL_TEXT = "nan"
_TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so names such as ``month_lag&-2&installments`` are safe to use."""
    return "`" + name.replace("`", "``") + "`"


def as_text(column: str | Column) -> Column:
    """Cast a column to string, replacing nulls with ``nan``."""
    value = col(column) if isinstance(column, str) else column
    return coalesce(value.cast("string"), lit(NULL_TEXT))


def concat_categories(*columns: str) -> Column:
    """Concatenate categorical columns into a composite key, such as ``2017-06&3`` or ``nan&1``."""
    return concat_ws("&", *map(as_text, columns))


def tokenize(text: Column) -> Column:
    """Extract lowercase tokens of two or more letters, digits or underscores."""
    return regexp_extract_all(lower(text), lit(_TOKEN_PATTERN), 0)


def integer_token(value: Column) -> Column:
    """Return the token that ``tokenize(as_text(value))`` produces for an integer, or null for a single digit."""
    magnitude = F.abs(value.cast("bigint"))
    return when(value.isNull() | (magnitude >= 10), as_text(magnitude))
