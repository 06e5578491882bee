import pytest
from pyspark.sql.functions import col

from cardscope.runtime.concurrency import map_concurrently
from cardscope.runtime.scratch import materialize, scratch_scope, apply_stages


def doubled(rows):
    return materialize(rows).withColumn("id", 2 * col("id"))


def test_apply_stages_keeps_only_input_and_final_result(spark, new_scratch_tables):
    input_df = materialize(spark.range(3))
    initial_tables = new_scratch_tables()
    result_df = apply_stages(input_df, [doubled] * 3)
    assert sorted(row.id for row in result_df.collect()) == [0, 8, 16]
    assert initial_tables < new_scratch_tables() and len(new_scratch_tables()) == 2


def test_apply_stages_cleans_up_scratch_tables_on_failure(spark, new_scratch_tables):
    with pytest.raises(ZeroDivisionError):
        apply_stages(spark.range(3), [doubled, lambda rows: doubled(rows).count() / 0])
    assert not new_scratch_tables()


def test_scratch_scope_deletes_only_tables_from_its_threads_and_stages(
    spark, new_scratch_tables
):
    input_df = materialize(spark.range(3))
    initial_tables = new_scratch_tables()
    with scratch_scope(spark):
        map_concurrently(spark, doubled, [input_df] * 2)
        apply_stages(input_df, [doubled])
        assert len(new_scratch_tables() - initial_tables) == 3
    assert new_scratch_tables() == initial_tables
