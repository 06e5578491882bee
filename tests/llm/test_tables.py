from collections import Counter

import pytest
from pyspark.sql.functions import col, explode, least, lit, sequence, spark_partition_id

from cardscope.llm.tables import LookupTable, sample_by_key_hash


@pytest.mark.parametrize("limit", [20, 100, 500])
def test_sampling_is_unaffected_by_duplicate_keys(spark, limit):
    unique_df = spark.range(100)
    duplicated_df = unique_df.withColumn("copy", explode(sequence(lit(1), lit(50))))
    unique_sample, duplicated_sample = (
        sorted(sample_by_key_hash(df, "id", limit).select("id").collect())
        for df in (unique_df, duplicated_df)
    )
    assert duplicated_sample == unique_sample
    assert len(unique_sample) == min(limit, 100)


def test_empty_input_returns_empty_sample(spark):
    assert sample_by_key_hash(spark.range(0), "id", 10).collect() == []


def test_join_spreads_hot_key_duplicates_across_partitions(
    spark, setting, nothing_broadcast
):
    setting("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(0, 3200, 1, 32).select(least("id", lit(7)).alias("doc_id"))
    squares_lookup = LookupTable(
        spark.range(10).withColumn("square", col("id") * col("id")), "id"
    )
    joined_df = squares_lookup.attach(skewed_df, col("doc_id"), "found", ["doc_id"])
    results = joined_df.select(
        "doc_id", "found.square", spark_partition_id().alias("task")
    ).collect()
    assert Counter(row.square for row in results) == {
        key * key: 1 for key in range(7)
    } | {49: 3193}
    assert max(Counter(row.task for row in results).values()) < len(results) / 2
