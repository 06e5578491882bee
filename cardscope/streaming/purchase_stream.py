"""Helpers for reading purchase tables as streams and writing streams to output tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from cardscope.runtime import files
from cardscope.sources.keyed_table import KeyedTable
from cardscope.sources.schemas import PURCHASE_TABLES, TABLE_SCHEMAS
from cardscope.sources.workspace import Workspace


@dataclass(frozen=True)
class Pace:
    """Micro-batch size limit and trigger settings.

    Set ``poll_interval`` (e.g. ``"5 minutes"``) to keep polling for files; otherwise the job stops once caught up.
    """

    max_bytes_per_batch: int = 256 * 2**30
    poll_interval: str | None = None


def stream_purchases(
    spark: SparkSession, data_dir: str, source: str, options: Pace
) -> DataFrame:
    """Read a purchase table as a file stream with its declared schema, picking up new files as they arrive."""
    table = PURCHASE_TABLES[source]
    # The file source requires a directory or a glob. The braces form a glob that also matches a single file.
    pattern = files.join(data_dir, f"{{{table}.parquet}}")
    # By default Spark ignores files over a week older than the newest one, which could drop late-arriving files.
    reader = spark.readStream.options(
        maxBytesPerTrigger=options.max_bytes_per_batch, maxFileAge="36500d"
    )
    return reader.schema(TABLE_SCHEMAS[table]).parquet(pattern)


def run_stream(
    stream: DataFrame,
    workspace: Workspace,
    name: str,
    options: Pace,
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``write_batch`` with each micro-batch and its batch ID, resuming from the checkpoint.

    On restart Spark replays the incomplete batch with the same ID, so processing is exactly-once
    as long as ``write_batch`` is idempotent: it must skip or overwrite batches it has already written.
    """
    trigger = (
        {"processingTime": options.poll_interval}
        if options.poll_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(write_batch)
    )
    query = writer.start(checkpointLocation=workspace.path("streams", name))
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    stream: DataFrame,
    workspace: Workspace,
    name: str,
    keys: Sequence[str],
    options: Pace,
    merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    partition: Column | None = None,
) -> DataFrame:
    """Upsert a stream into table ``name`` and return the table, with one current row per key.

    Each batch is upserted directly or, if ``merge`` is given, the result of ``merge(stored, batch_df)`` is upserted.
    If ``partition`` is set, ``merge`` receives only the stored rows in the partitions affected by the batch.
    """
    table = KeyedTable(
        workspace.spark,
        workspace.path("tables", name),
        keys,
        stream.schema,
        partition=partition,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(
            f"batch {batch_id}",
            merge(table.read(near=batch_df), batch_df) if merge else batch_df,
        ):
            # The batch is already committed, but it must still be evaluated for the streaming state store to advance.
            batch_df.write.format("noop").mode("overwrite").save()

    run_stream(stream, workspace, name, options, upsert_batch)
    return table.read()
