"""Write tables for downstream stages: as lossless CSV, with downcast types, or sorted by card and time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from cardscope.operators.bounded import create_local_table
from cardscope.operators.cleaning import cast_columns, fit_narrow_types
from cardscope.operators.groups import Groups
from cardscope.operators.ordering import with_offsets
from cardscope.plans.purchases import key_by_card
from cardscope.runtime.concurrency import map_concurrently
from cardscope.sources.csv_tables import read_csv, write_csv
from cardscope.sources.schemas import PURCHASE_TABLES, TABLE_SCHEMAS
from cardscope.sources.tables import read_table
from cardscope.sources.workspace import Workspace


def csv_stage_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the merchants as CSV and read them back, preserving nulls, infinities and full precision."""
    path = Workspace(spark, output_dir).path("exports", "merchants")
    write_csv(read_table(spark, data_dir, "merchants"), path, mode="overwrite")
    return read_csv(spark, path, TABLE_SCHEMAS["merchants"])


def narrow_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the purchase and merchant tables with the narrowest safe numeric types, and return the chosen types.

    Integers are downcast losslessly. Doubles become floats whenever their range allows, losing precision.
    """
    workspace = Workspace(spark, output_dir)

    def write_downcast_table(table_name: str) -> list[tuple]:
        df = read_table(spark, data_dir, table_name)
        columns = fit_narrow_types(df)
        target_types = {column.column_name: column.narrow_type for column in columns}
        workspace.write(f"narrow_{table_name}", cast_columns(df, target_types))
        return [(table_name, *column) for column in columns]

    rows_per_table = map_concurrently(
        spark, write_downcast_table, [*PURCHASE_TABLES.values(), "merchants"]
    )
    schema = "table_name string, column_name string, minimum double, maximum double, narrow_type string"
    return create_local_table(
        spark, [row for rows in rows_per_table for row in rows], schema
    )


def sort_purchase_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write historical purchases sorted by card and time, with 1-based global and per-card row numbers."""
    history = key_by_card(read_table(spark, data_dir, PURCHASE_TABLES["historical"]))
    card_offsets = with_offsets(history.rows.groupBy("card_id").count(), ["card_id"])

    def with_row_numbers(purchases: Groups) -> DataFrame:
        df = (
            purchases.join(card_offsets)
            .with_running_totals(["purchase_date", "txn_id"], card_position=lit(1))
            .rows
        )
        return df.selectExpr(
            *history.rows.columns,
            "offset + card_position AS log_position",
            "card_position",
        )

    # Partitioning by row number gives evenly sized files and avoids a global sort's extra pass to sample range bounds.
    rows_per_file = history.hot.piece_rows
    partition_id = expr(f"int((log_position - 1) DIV {rows_per_file})")
    partitioned = history.per_part(with_row_numbers).repartitionById(
        history.rows.count() // rows_per_file + 1, partition_id
    )
    sorted_history = Workspace(spark, output_dir).write(
        "sorted_history", partitioned.sortWithinPartitions("log_position")
    )
    return sorted_history.select(
        "txn_id", "card_id", "purchase_date", "log_position", "card_position"
    )
