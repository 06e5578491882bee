"""Helpers for small tables: size-limited collects and DataFrames built from local Python records."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_COLUMNS = 20_000


def collect_if_small(rows: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect all rows to the driver, or return None if there are more than ``max_rows``."""
    table = rows.limit(max_rows + 1).toArrow()
    return (
        [Row(**record) for record in table.to_pylist()]
        if table.num_rows <= max_rows
        else None
    )


def localize_if_small(rows: DataFrame, max_rows: int) -> DataFrame | None:
    """Return the rows as a local relation that is safe to broadcast, or None if there are more than ``max_rows``."""
    table = rows.limit(max_rows + 1).toArrow()
    return (
        rows.sparkSession.createDataFrame(table, rows.schema)
        if table.num_rows <= max_rows
        else None
    )


def collect_pivot_levels(levels: DataFrame, description: str) -> list[Row]:
    """Collect the sorted distinct rows of ``levels`` for use as pivot columns, raising if they exceed ``MAX_COLUMNS``."""
    distinct_levels = collect_if_small(levels.distinct(), MAX_COLUMNS)
    if distinct_levels is None:
        raise ValueError(
            f"{description} would need over {MAX_COLUMNS} columns; use the long form instead"
        )
    return sorted(distinct_levels)


def create_local_table(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from ``records``, so Spark knows its size and can read it without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, record)) for record in records],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)
