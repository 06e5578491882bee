"""CSV readers and writers that preserve nulls, empty strings, infinities and full numeric precision."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    left,
    length,
    lit,
    lpad,
    octet_length,
    replace,
    row_number,
    when,
)
from pyspark.sql.types import StructType

from cardscope.functions.text import quoted
from cardscope.runtime.settings import SHUFFLE_PARTITIONS

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark replaces an unquoted empty field with `nullValue` and then parses that value as null. Using
# a sentinel that never occurs in the data stops quoted empty strings from becoming null as well.
_NULL_SENTINEL = "\ufdd0null\ufdd0"

_MAX_BYTES_PER_PART = 128 << 20


def write_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write a directory of CSV files with headers; ``mode`` is Spark's save mode.

    Nulls are written as empty fields, empty strings as ``""``, and infinities as ``inf`` and ``-inf``.
    """
    columns = []
    for name, data_type in df.dtypes:
        string_col = col(quoted(name)).cast("string")
        if data_type in ("float", "double"):
            string_col = replace(string_col, lit("Infinity"), lit("inf"))
        columns.append(string_col.alias(name))
    df.select(columns).write.options(**_CSV_OPTIONS).csv(path, mode=mode, lineSep="\n")


def write_blocks_as_csv(blocks: DataFrame, columns: Sequence[str], path: str) -> None:
    """Reassemble CSV files delivered as blocks of complete lines into a directory that ``read_csv`` can load.

    Each block has a ``file_name``, its ``content``, and a unique ``block_no`` that orders it within the file. Each range
    of block numbers is written as a separate part with ``columns`` as its header, so no task holds an entire file.
    Sorting the parts by path preserves file and line order.
    """
    non_empty = blocks.where(col("content") != "")
    header = ",".join(columns)
    num_blocks, total_bytes = non_empty.agg(
        count("*"), F.sum(octet_length("content"))
    ).first()
    num_parts = max(
        SHUFFLE_PARTITIONS.of(blocks.sparkSession),
        (total_bytes or 0) / _MAX_BYTES_PER_PART,
    )
    # Flip the sign bit so that the hex strings sort in numeric order.
    part_id = expr(f"block_no DIV {math.ceil(num_blocks / num_parts) or 1}").bitwiseXOR(
        lit(-(2**63))
    )
    with_part = non_empty.withColumn("part", lpad(F.hex(part_id), 16, "0"))

    is_first_block = (
        row_number().over(Window.partitionBy("file_name", "part").orderBy("block_no"))
        == 1
    )
    header_prefix = when(
        is_first_block & ~col("content").startswith(header), f"{header}\n"
    ).otherwise("")
    # Strip each block's trailing newline, since the text writer appends its own.
    lines = concat(header_prefix, left("content", length("content") - 1))
    sorted_blocks = with_part.withColumn("lines", lines).sortWithinPartitions(
        "file_name", "part", "block_no"
    )
    sorted_blocks.select("file_name", "part", "lines").write.partitionBy(
        "file_name", "part"
    ).text(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    line_breaks: bool = True,
    keep_empty_text: bool = True,
) -> DataFrame:
    """Read CSV files recursively, failing if a header or value does not match ``schema``.

    Set ``line_breaks=False`` if there are no multiline fields, so Spark can split large files across tasks.
    With ``keep_empty_text=False``, both quoted and unquoted empty fields are read as null.
    """
    multiline_options = {"multiLine": True, "lineSep": "\n"} if line_breaks else {}
    return spark.read.options(**_CSV_OPTIONS, **multiline_options).csv(
        path,
        schema=schema,
        enforceSchema=False,
        mode="FAILFAST",
        recursiveFileLookup=True,
        nullValue=_NULL_SENTINEL if keep_empty_text else "",
        positiveInf="inf",
        negativeInf="-inf",
    )
