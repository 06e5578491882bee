"""Column expressions shared by the corpus operators. All of them run in the JVM."""

import json
import string
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    explode,
    from_json,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    sequence,
    struct,
    transform,
    translate,
    xxhash64,
)
from pyspark.sql.types import StructType

# Runs of anything but ASCII whitespace, in Java regex syntax.
WHITESPACE_WORD_PATTERN = r"\S+"
# Runs of ASCII letters, digits and non-ASCII characters. Java tests ranges in order, so the most common comes first.
ALNUM_WORD_PATTERN = r"[a-z\x{80}-\x{10FFFF}A-Z0-9]+"


def text_or_empty(column: str | Column = "text") -> Column:
    return coalesce(column, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so that results do not depend on the Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def count_matched_chars(text: Column, pattern: str) -> Column:
    """Count the characters covered by matches of the pattern."""
    return length(text) - length(regexp_replace(text, pattern, ""))


def safe_ratio(count: Column, total: Column) -> Column:
    """Divide a count by its total, returning 0 when both are 0."""
    return count / greatest(total, lit(1))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Array functions would otherwise re-evaluate it per element."""
    return transform(F.array(value), lambda x: body(x))[0]


def get_ngram_words(words: Column, start: Column, n: int) -> list[Column]:
    """Return ``n`` words from index ``start``, with nulls past the end. Unlike a slice, this allocates no array."""
    return [get(words, start + offset if offset else start) for offset in range(n)]


def prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array in log2(n) passes, doubling the stride each pass."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            sums, lambda x, index: x + coalesce(get(sums, index - stride), lit(0))
        )

    def get_stride_exponents(array: Column) -> Column:
        return sequence(lit(0), log2(array_size(array) + 1).cast("int"))

    return let(
        values, lambda array: aggregate(get_stride_exponents(array), array, add_shifted)
    )


def count_covered_words(starts: Column, width: Column) -> Column:
    """Count the words covered by at least one window of ``width`` words. ``starts`` must be in ascending order."""
    increments = transform(
        starts, lambda start, index: least(start - get(starts, index - 1), width)
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)


def document_key(*extra_columns: str) -> Column:
    """Build a join key for a document row. Unlike ``doc_id``, it also works when ids are null or duplicated."""
    return struct(
        col("doc_id").alias("doc_id"), xxhash64("text", *extra_columns).alias("content")
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns of the same name.

    The struct passes through a generator so that pushdown of later filters cannot make Spark evaluate it twice.
    """
    temp_col = unique_column_name(df, "record")
    staged_df = df.withColumn(temp_col, explode(F.array(struct_col)))
    return staged_df.withColumns(
        {
            name: col(temp_col)[name]
            for name in staged_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def literal_table(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame of constant rows from a single SQL expression."""
    names = StructType.fromDDL(schema).names
    records_json = json.dumps([dict(zip(names, record)) for record in records])
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(records_json), f"array<struct<{schema}>>"))
    )
