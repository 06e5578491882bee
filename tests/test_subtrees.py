"""Deep trees whose lower levels grow in the task that has a node's rows. All rows are made up."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.linalg import Vectors

from cardscope.learning import layout
from tests.support.plain_boosting import staged_margins
from tests.test_boosting_levels import SETUP_STAGE_COUNT, count_exact_fit_stages
from tests.test_cached_fits import LABELS, LEARNER, FEATURES, make_fold_targets

pytestmark = pytest.mark.training

DEEP_LEARNER = replace(LEARNER, max_depth=9, rounds=2)


@pytest.fixture(scope="module")
def data(spark):
    rows = [
        (at, Vectors.dense(row), float(label))
        for at, (row, label) in enumerate(zip(FEATURES, LABELS))
    ]
    return DEEP_LEARNER.binned(
        spark.createDataFrame(rows, ["card_id", "features", "label"]).coalesce(1)
    )


@pytest.fixture
def spread(data, monkeypatch):
    monkeypatch.setattr(layout, "_MOST_CELLS", 8000)
    return replace(data, rows=layout.checkpoint_sorted(data.rows, 3), partitions=3)


def test_narrow_rows_take_no_stage_for_each_lower_level(spread, monkeypatch):
    for name, value in {
        "_MOST_CELLS": 10**6,
        "_LEAST_CELLS": 1,
        "_CELLS_PER_START": 1,
    }.items():
        monkeypatch.setattr(layout, name, value)
    learner = replace(DEEP_LEARNER, max_depth=6)
    assert (
        count_exact_fit_stages(learner, spread)
        <= SETUP_STAGE_COUNT + learner.rounds * 3
    )


def test_every_shuffle_is_released_before_the_next(spread, monkeypatch):
    calls = []

    def noting(method):
        return lambda *arguments: calls.append(method.__name__) or method(*arguments)

    for method in RDD.groupByKey, RDD.cleanShuffleDependencies:
        monkeypatch.setattr(RDD, method.__name__, noting(method))
    count_exact_fit_stages(DEEP_LEARNER, spread)
    assert calls == ["groupByKey", "cleanShuffleDependencies"] * DEEP_LEARNER.rounds


@pytest.mark.parametrize("label", ["label", "double(label > 12)"])
def test_sampled_subtrees_equal_those_grown_level_by_level(data, spread, label):
    learner = replace(
        DEEP_LEARNER, row_fraction=0.8, feature_fraction=0.5, classify=label != "label"
    )
    for own, other in zip(
        *(
            sorted(learner.fit_targets(rows, make_fold_targets(label)))
            for rows in (spread, data)
        ),
        strict=True,
    ):
        assert min(map(len, own.model.trees)) > 31
        assert staged_margins(own.model, FEATURES) == pytest.approx(
            staged_margins(other.model, FEATURES)
        )


def test_subtrees_and_their_tasks_stay_bounded_however_large_the_table():
    assert (
        layout.max_subtree_rows(10**9, 5 * 10**9, row_cells=500, tasks=12) * 500
        <= 32_000_000
    )
    assert 10**12 / layout.estimate_subtree_tasks(10**12, cores=12) <= 32_000_000
