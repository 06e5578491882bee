"""Test that streams and incremental merges match a full recomputation regardless of batching and failures."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from cardscope.plans import refresh_sql
from cardscope.plans.refresh import CardTotals, refresh_card_totals
from cardscope.runtime import files
from cardscope.sources.schemas import PURCHASE_TABLES
from cardscope.sources.tables import read_purchases
from cardscope.sources.workspace import Workspace
from cardscope.streaming import (
    card_activity,
    card_activity_sql,
    enrichment,
    enrichment_sql,
)
from cardscope.streaming.purchase_stream import Pace
from tests.support import odd_tables
from tests.support.tables import (
    to_arrow_table,
    assert_matches_sql,
    make_purchase,
    collect_records,
)

ONE_FILE_PER_BATCH = Pace(max_bytes_per_batch=1)

STREAMS = {
    card_activity.stream_card_totals: ("historical", card_activity_sql.CARD_TOTALS),
    card_activity.stream_decayed_spend: ("historical", card_activity_sql.DECAYED_SPEND),
    card_activity.stream_monthly_activity: (
        "historical",
        card_activity_sql.MONTHLY_ACTIVITY,
    ),
    enrichment.stream_enrich_purchases: ("new", enrichment_sql.ENRICHED_NEW_PURCHASES),
}


class IncrementalSource:
    """Edge-case tables where one purchase table is a directory that receives three files, out of event-time order."""

    def __init__(self, data_dir, source):
        tables = odd_tables.build()
        self._table = PURCHASE_TABLES[source]
        self._rows = tables.pop(self._table)
        self._folder = Path(data_dir, f"{self._table}.parquet")
        self._folder.mkdir(parents=True)
        for table, rows in tables.items():
            pq.write_table(
                to_arrow_table(table, rows), Path(data_dir, f"{table}.parquet")
            )

    def deliver(self, file_index):
        path = self._folder / f"{file_index}.parquet"
        pq.write_table(to_arrow_table(self._table, self._rows[file_index::3]), path)
        return path


def fail_after_second_batch(patch):
    """Make streams fail after the second micro-batch is written but before Spark commits it to the checkpoint."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped by the test")

        return original_foreach_batch(writer, write_then_fail)

    patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


def fail_before_commit(patch, table):
    """Make upserts into the named table fail after their rows are written but before they are committed."""
    publish_text = files.publish_text

    def publish_or_fail(spark, path, text):
        if f"/{table}/" in path:
            raise RuntimeError("stopped by the test")
        publish_text(spark, path, text)

    patch.setattr(files, "publish_text", publish_or_fail)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, setting, monkeypatch, tmp_path, job
):
    setting("spark.sql.shuffle.partitions", "2")
    source, sql = STREAMS[job]
    data_dir = tmp_path / "tables"
    output_dir = tmp_path / "out"
    file_source = IncrementalSource(data_dir, source)
    assert job(spark, data_dir, output_dir).count() == 0

    file_source.deliver(0)
    file_source.deliver(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        fail_after_second_batch(patch)
        job(spark, data_dir, output_dir, ONE_FILE_PER_BATCH)

    # Simulate a years-old file copied in with its modification time preserved.
    os.utime(file_source.deliver(2), (10**9, 10**9))
    assert_matches_sql(
        job(spark, data_dir, output_dir, ONE_FILE_PER_BATCH), sql, data_dir
    )


def test_monthly_activity_recovers_from_failure_between_table_commits(
    spark, monkeypatch, tmp_path
):
    data_dir = tmp_path / "tables"
    output_dir = tmp_path / "out"
    file_source = IncrementalSource(data_dir, "historical")
    file_source.deliver(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        fail_before_commit(patch, "monthly_visits")
        card_activity.stream_monthly_activity(spark, data_dir, output_dir)

    file_source.deliver(1)
    monthly_df = card_activity.stream_monthly_activity(spark, data_dir, output_dir)
    assert_matches_sql(monthly_df, card_activity_sql.MONTHLY_ACTIVITY, data_dir)


def test_failed_merge_preserves_previous_totals(spark, odd_dir, monkeypatch, tmp_path):
    totals = CardTotals(Workspace(spark, tmp_path))
    totals.merge("history", read_purchases(spark, odd_dir, "historical"))
    previous_totals = collect_records(totals.read(), "card_id")
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        fail_before_commit(patch, "delivered_card_totals")
        totals.merge("march", read_purchases(spark, odd_dir, "new"))

    reopened = CardTotals(Workspace(spark, tmp_path))
    assert collect_records(reopened.read(), "card_id") == previous_totals
    reopened.merge("march", read_purchases(spark, odd_dir, "new"))
    reopened.merge("march", read_purchases(spark, odd_dir, "new"))
    assert_matches_sql(reopened.read(), refresh_sql.CARD_TOTALS, odd_dir)


def test_incremental_refresh_matches_full_recomputation(spark, tmp_path):
    data_dir = tmp_path / "tables"
    output_dir = tmp_path / "out"
    paths = list(map(IncrementalSource(data_dir, "new").deliver, range(3)))
    renamed_copy = tmp_path / "again.parquet"
    renamed_copy.write_bytes(paths[0].read_bytes())
    for path in [*paths, renamed_copy]:
        totals_df = refresh_card_totals(spark, data_dir, output_dir, path)
    assert_matches_sql(
        totals_df.drop("status"),
        f"SELECT * EXCLUDE (status) FROM ({refresh_sql.CARD_TOTALS})",
        data_dir,
    )


def test_refresh_rejects_delivery_that_grew_after_merge(spark, tmp_path):
    data_dir = tmp_path / "tables"
    output_dir = tmp_path / "out"
    file_source = IncrementalSource(data_dir, "new")
    file_source.deliver(0)
    refresh_card_totals(spark, data_dir, output_dir)
    file_source.deliver(1)
    with pytest.raises(ValueError, match="merged with other purchases"):
        refresh_card_totals(spark, data_dir, output_dir)


@pytest.mark.parametrize(
    "job", [card_activity.stream_decayed_spend, card_activity.stream_monthly_activity]
)
def test_batch_reads_only_affected_partitions(spark, tmp_path, job):
    source_dir = tmp_path / "historical_transactions.parquet"
    output_dir = tmp_path / "out"
    source_dir.mkdir()

    def append_and_run(file_index, row):
        pq.write_table(
            to_arrow_table("historical_transactions", [row]),
            source_dir / f"{file_index}.parquet",
        )
        return job(spark, tmp_path, output_dir)

    append_and_run(1, make_purchase(1, "a", "2017-03-01 10:00:00"))
    original_files = {
        path: path.read_bytes()
        for path in output_dir.glob("tables/*/changes/*/*/*.parquet")
    }
    assert original_files
    # Deliberately corrupt the files so that reading any of them would fail the batch.
    for path, content in original_files.items():
        path.write_bytes(bytes(len(content)))
    result_df = append_and_run(2, make_purchase(2, "b", "2018-01-01 10:00:00"))
    for path, content in original_files.items():
        path.write_bytes(content)
    assert sorted(collect_records(result_df, "card_id")) == ["a", "b"]


def test_decayed_spend_keeps_initial_bucket_count(spark, tmp_path):
    data_dir = tmp_path / "tables"
    output_dir = tmp_path / "out"
    file_source = IncrementalSource(data_dir, "historical")
    for file_index, num_buckets in enumerate([3, 1000]):
        file_source.deliver(file_index)
        spend_df = card_activity.stream_decayed_spend(
            spark, data_dir, output_dir, buckets=num_buckets
        )
    assert_matches_sql(spend_df, card_activity_sql.DECAYED_SPEND, data_dir)
    assert {path.name for path in output_dir.glob("tables/*/changes/*/part=*")} <= {
        "part=0",
        "part=1",
        "part=2",
    }
