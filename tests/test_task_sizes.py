"""Tests that task sizes stay bounded as tables grow, for any shuffle partition count, without changing results."""

import uuid
from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from cardscope.operators.aggregates import summarize
from cardscope.operators.hot_keys import HotKeys, lookup
from cardscope.operators.keyed import KeyedRows
from cardscope.operators.matrix import FeatureBlock
from cardscope.plans import (
    audit,
    combinatorial,
)
from cardscope.runtime.settings import TASK_ROWS
from tests.support.tables import (
    assert_same_table,
    make_purchase,
    collect_records,
    write_tables,
)


@pytest.fixture
def small_tasks(setting, split_hot_keys):
    """Lower the task size so a few thousand rows need more tasks than the session has shuffle partitions."""
    setting(TASK_ROWS.name, "800")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def most_tasks(spark):
    """Yield a function that returns the maximum task count of any stage the test has run so far."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex

    def get_max_stage_tasks():
        tracker = sc.statusTracker()
        stage_ids = [
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        ]
        return max(
            info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
        )

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield get_max_stage_tasks
    sc.setLocalProperty("spark.jobGroup.id", None)


def max_partition_rows(df):
    return max(
        Counter(
            df.withColumn("partition", spark_partition_id()).toArrow()["partition"]
        ).values()
    )


@pytest.mark.parametrize("rows", [4000, 12_000])
def test_partition_size_is_bounded_for_regular_and_hot_keys(
    spark, small_tasks, setting, rows
):
    setting("spark.sql.shuffle.partitions", "2")
    df = spark.range(rows).withColumn("key", expr("IF(id % 2 = 0, -1, id)"))
    keyed = KeyedRows.of(df, ["key"], fan_out=2)
    assert (
        max_partition_rows(
            keyed.per_part(
                lambda part: part.with_running_totals(["id"], place=lit(1)).rows
            )
        )
        < 600
    )


@pytest.mark.parametrize(
    "key", ["id % 5000", "IF(id % 14 = 0, 0, id % 5000)"], ids=["even", "hot"]
)
def test_lookup_join_partition_size_is_bounded(spark, small_tasks, key):
    fact_df = spark.range(20_000).withColumn("key", expr(key))
    dimension_df = spark.range(5000).toDF("key")
    joined_df = lookup(
        fact_df, dimension_df, HotKeys.find(fact_df, ["key"]), ["id"], "inner"
    )
    assert joined_df.count() == 20_000
    assert max_partition_rows(joined_df) < 2400


def test_summarize_combines_aggregations_without_extra_shuffle(spark, capsys):
    df = spark.range(300).selectExpr(
        "id % 10 AS key", "id % 3 AS side", "IF(id % 3 = 0, NULL, id % 7) AS x"
    )
    keys = ["side", "key"]
    spec = {"x": ["sum", "nunique", "median"]}
    summary_df = summarize(df.repartition("key"), keys, spec, partition_key="key")
    summary_df.explain()
    assert "ENSURE_REQUIREMENTS" not in capsys.readouterr().out
    assert_same_table(summary_df.toArrow(), summarize(df, keys, spec).toArrow())


def test_wide_feature_blocks_have_fewer_keys_per_partition(spark, small_tasks):
    df = spark.range(4000).selectExpr("id", *(f"id + {i} AS x{i}" for i in range(64)))
    assert (
        max_partition_rows(
            FeatureBlock.from_table(df, "id").gathered(spark.range(4000))
        )
        < 250
    )


def test_feature_sparsity_aggregates_before_joining_train_cards(
    spark, tiny_dir, capsys
):
    combinatorial.feature_sparsity(spark, tiny_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("Join") == 1
    assert plan.index("Join") < plan.index("partial_count") < plan.index("Generate")


def test_cached_partition_count_is_not_capped_by_shuffle_partitions(spark, small_tasks):
    with KeyedRows.of(spark.range(12_000), ["id"], fan_out=2).cached() as cached:
        assert max_partition_rows(cached.rows) < 600


def test_duplicate_purchase_check_is_distributed_across_tasks(
    spark, small_tasks, most_tasks, tmp_path
):
    history = [make_purchase(i % 9990, f"card_{i % 9990}") for i in range(10_000)]
    data_dir = write_tables(tmp_path, historical_transactions=history)
    duplicate_check = collect_records(
        audit.audit_inputs(spark, data_dir), "check_name"
    )["historical_no_repeats"]
    assert (duplicate_check["checked"], duplicate_check["failed"]) == (10_000, 10)
    assert most_tasks() >= 50
