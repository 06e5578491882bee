"""Test the number of Spark stages per boosted tree level, and that it does not affect the fitted trees. All data is synthetic."""

import uuid
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from cardscope.learning import layout
from tests.support.plain_boosting import fit_reference_boosting, staged_margins
from tests.test_cached_fits import (
    FOLD_IDS,
    LABELS,
    LEARNER,
    FEATURES,
    make_fold_targets,
)

pytestmark = pytest.mark.training

# The label means and the cell count take three stages each, and the initial errors take one.
SETUP_STAGE_COUNT = 7


@pytest.fixture(scope="module")
def data(spark):
    rows = [
        (card_id, Vectors.dense(row), float(label))
        for card_id, (row, label) in enumerate(zip(FEATURES, LABELS))
    ]
    return LEARNER.binned(
        spark.createDataFrame(rows, ["card_id", "features", "label"]).coalesce(1)
    )


@pytest.fixture
def spread(data, monkeypatch):
    monkeypatch.setattr(layout, "_MOST_CELLS", 5000)
    return replace(data, rows=layout.checkpoint_sorted(data.rows, 3), partitions=3)


def count_exact_fit_stages(learner, data):
    sc = data.rows.sparkSession.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        fits = list(learner.fit_targets(data, make_fold_targets()))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(fits) == 3
    for fold, model, _ in fits:
        expected, _ = fit_reference_boosting(
            FEATURES[FOLD_IDS != fold], LABELS[FOLD_IDS != fold], learner
        )
        assert staged_margins(model, FEATURES[FOLD_IDS != fold]) == pytest.approx(
            expected, abs=1e-9
        )
    tracker = sc.statusTracker()
    return sum(
        len(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup(job_group)
    )


def test_boosting_round_takes_one_stage_per_tree_level(spread):
    assert (
        count_exact_fit_stages(LEARNER, spread)
        <= SETUP_STAGE_COUNT + LEARNER.rounds * LEARNER.max_depth
    )


def test_single_partition_fits_rounds_within_early_stopping_patience_in_one_stage(data):
    assert count_exact_fit_stages(LEARNER, data) <= SETUP_STAGE_COUNT + 1


def test_partition_count_scales_with_total_cells_and_bounds_partition_size():
    def estimate_partitions(num_cells, num_fits):
        return layout.estimate_packed_partitions(
            stored=2400, cells=num_cells, bins=1000, fits=num_fits, cores=12
        )

    assert [estimate_partitions(40_000_000, num_fits) for num_fits in (1, 2, 5)] == [
        4,
        8,
        12,
    ]
    assert 3_000_000_000 / estimate_partitions(3_000_000_000, 1) <= 32_000_000
