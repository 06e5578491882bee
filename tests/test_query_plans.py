"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from cardscope.plans import (
    audit,
    purchases,
)
from cardscope.sources.tables import read_purchases


@pytest.fixture
def plan_of(capsys, setting):
    """Return a function that captures a DataFrame's physical plan with automatic broadcast joins disabled."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.maxMetadataStringLength", "10000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def parametrize_jobs(*jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


def test_hot_key_filter_is_pushed_down(spark, odd_dir, plan_of, split_hot_keys):
    _, hot_part = purchases.key_by_card(
        read_purchases(spark, odd_dir, "historical")
    ).parts
    assert re.search(
        r"PushedFilters: \[IsNotNull\(card_id\), (In|EqualTo)\(card_id",
        plan_of(hot_part.rows),
    )


def test_card_lookup_filter_is_pushed_down_to_both_scans(spark, tiny_dir, plan_of):
    assert (
        plan_of(audit.lookup_card_history(spark, tiny_dir, "C_1")).count(
            "EqualTo(card_id,C_1)"
        )
        == 2
    )
