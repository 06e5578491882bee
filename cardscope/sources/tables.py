"""Readers for the input directory, which contains one ``<table>.parquet`` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from cardscope.operators.relational import union_with_label
from cardscope.runtime import files
from cardscope.sources.schemas import PURCHASE_TABLES, SPLIT_TABLES, TABLE_SCHEMAS


def table_path(data_dir: str, table: str) -> str:
    return files.join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Read an input table with the schema inferred from its files, for jobs that inspect the actual columns."""
    return spark.read.parquet(table_path(data_dir, table))


def read_cards(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    """Read the cards in the given splits (default: both), labeled by ``split``. Test cards have a null ``target``."""
    return union_with_label(
        "split",
        {
            split: read_table(spark, data_dir, SPLIT_TABLES[split])
            for split in splits or SPLIT_TABLES
        },
    )


def read_purchases(spark: SparkSession, data_dir: str, *sources: str) -> DataFrame:
    """Read the given purchase tables (default: both), labeled by ``source``."""
    return union_with_label(
        "source",
        {
            source: read_table(spark, data_dir, PURCHASE_TABLES[source])
            for source in sources or PURCHASE_TABLES
        },
    )


def read_submission_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the card IDs that a submission file must contain."""
    return read_table(spark, data_dir, "score_template").select("card_id")
