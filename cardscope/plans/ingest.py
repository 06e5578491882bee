"""Jobs that ingest raw CSV data into typed tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    expr,
    get,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    when,
)
from pyspark.sql.types import StructType

from cardscope.functions.csv_fields import parse_value, split_record
from cardscope.operators.bounded import create_local_table
from cardscope.operators.hot_keys import HotKeys, lookup
from cardscope.operators.ordering import with_offsets
from cardscope.operators.relational import alias_columns, union_all
from cardscope.runtime import files
from cardscope.runtime.concurrency import map_concurrently
from cardscope.runtime.scratch import materialize, new_scratch_path
from cardscope.sources.csv_tables import read_csv
from cardscope.sources.schemas import (
    ROW_POSITION_COLUMNS,
    PURCHASE_SCHEMA,
    REQUIRED_PURCHASE_COLUMNS,
    TABLE_SCHEMAS,
)
from cardscope.sources.tables import read_table, table_path
from cardscope.sources.workspace import Workspace

# Alternative CSV file names accepted for some tables.
SOURCE_FILE_ALIASES = {
    "train_cards": "train",
    "test_cards": "test",
    "new_transactions": "new_merchant_transactions",
    "score_template": "sample_submission",
}


def parse_purchase_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` into ``status`` and the typed purchase columns, skipping empty lines and headers.

    The status is the first match among ``malformed``, ``bad_value``, ``missing`` and ``ok``.
    Only ``ok`` rows have parsed values; only rejected rows keep their ``raw_line``.
    """
    raw_columns = {name: col(f"_text_{name}") for name in PURCHASE_SCHEMA.names}
    field_exprs = {
        f"_text_{name}": nullif(get("_fields", index), lit(""))
        for index, name in enumerate(raw_columns)
    }
    parsed = (
        lines.where(~col("raw_line").isin("", ",".join(PURCHASE_SCHEMA.names)))
        .withColumn("_fields", split_record(col("raw_line")))
        .withColumns(field_exprs)
        .withColumns(
            {
                field.name: parse_value(raw_columns[field.name], field.dataType)
                for field in PURCHASE_SCHEMA
            }
        )
    )
    is_malformed = ~array_size("_fields").eqNullSafe(len(PURCHASE_SCHEMA))
    has_bad_value = greatest(
        *(
            raw_column.isNotNull() & isnull(name)
            for name, raw_column in raw_columns.items()
        )
    )
    is_missing_required = greatest(*map(isnull, REQUIRED_PURCHASE_COLUMNS))
    status = (
        when(is_malformed, "malformed")
        .when(has_bad_value, "bad_value")
        .when(is_missing_required, "missing")
    )
    is_ok = col("status") == "ok"
    return parsed.withColumn("status", status.otherwise("ok")).select(
        *lines.drop("raw_line").columns,
        "status",
        *alias_columns(
            {name: when(is_ok, col(name)) for name in PURCHASE_SCHEMA.names}
        ),
        when(~is_ok, col("raw_line")).alias("raw_line"),
    )


def ingest_purchase_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the purchase feed, writing valid rows to ``accepted_purchases`` and invalid rows to ``quarantine``.

    A rerun overwrites both tables. Returns every written row with its status and parsed values.
    """
    workspace = Workspace(spark, output_dir)
    # Materialize first; otherwise predicate pushdown of the status filters would repeat the parsing for each field.
    parsed = materialize(
        parse_purchase_lines(read_table(spark, data_dir, "purchase_feed"))
    )
    is_ok = col("status") == "ok"
    accepted = workspace.write(
        "accepted_purchases", parsed.where(is_ok).drop("raw_line")
    )
    rejected = workspace.write(
        "quarantine", parsed.where(~is_ok).drop(*PURCHASE_SCHEMA.names)
    )
    return union_all([accepted, rejected.drop("raw_line")])


def _find_csv_tables(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Return the CSV path of each table found in ``data_dir``; the canonical name takes precedence over an alias."""
    candidates = [
        *SOURCE_FILE_ALIASES.items(),
        *((table, table) for table in TABLE_SCHEMAS),
    ]
    paths = ((table, files.join(data_dir, f"{name}.csv")) for table, name in candidates)
    return {table: path for table, path in paths if files.exists(spark, path)}


def _read_in_file_order(
    spark: SparkSession, path: str, schema: StructType, line_breaks: bool
) -> DataFrame:
    """Read a CSV table with ``schema``. A leading row position column is generated in file order rather than read."""
    read = partial(
        read_csv, spark, path, line_breaks=line_breaks, keep_empty_text=False
    )
    first_field, *data_fields = schema.fields
    if first_field.name not in ROW_POSITION_COLUMNS:
        return read(schema)
    # Each file block is read sequentially by a single task, so the IDs within a block are consecutive.
    block_keys = ["file_path", "file_block_start"]
    metadata_columns = [
        *(col("_metadata")[name].alias(name) for name in block_keys),
        monotonically_increasing_id().alias("id"),
    ]
    df = materialize(read(StructType(data_fields)).select("*", *metadata_columns))
    block_offsets = with_offsets(
        df.groupBy(block_keys).agg(
            count("*").alias("count"), F.min("id").alias("first_id")
        ),
        block_keys,
    )
    joined = lookup(
        df,
        block_offsets,
        HotKeys.from_counts(block_offsets, block_keys, col("count")),
        ["id"],
    )
    return joined.withColumn(first_field.name, expr("offset + id - first_id")).select(
        schema.names
    )


def import_csv_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    line_breaks: bool = False,
) -> DataFrame:
    """Convert each ``<table>.csv`` file or directory into a Parquet input table for the other jobs.

    CSV files have no row keys, so ``txn_id`` and ``row_order`` are generated in file order, starting at 0.
    ``line_breaks`` allows multiline quoted fields, but each file is then read by a single task.
    Empty fields are read as null, quoted or not. Existing tables are never overwritten. Returns the path and
    row count of each imported table.
    """
    target_dir = output_dir or new_scratch_path(spark, "imported")
    source_paths = _find_csv_tables(spark, data_dir)

    def convert_table(table: str) -> tuple[str, str, int]:
        _read_in_file_order(
            spark, source_paths[table], TABLE_SCHEMAS[table], line_breaks
        ).write.parquet(table_path(target_dir, table))
        return (
            table,
            table_path(target_dir, table),
            read_table(spark, target_dir, table).count(),
        )

    imported = map_concurrently(spark, convert_table, source_paths)
    return create_local_table(
        spark, imported, "table_name string, path string, row_count bigint"
    )
