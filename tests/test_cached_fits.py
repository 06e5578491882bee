"""Test boosting on cached rows, the code path for large tables, against MLlib. All data is synthetic."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, expr
from cardscope.learning.boosting import GradientBoosting, TrainingTarget
from tests.support.plain_boosting import staged_margins

pytestmark = pytest.mark.training

MLLIB_ROWS_KEY = "spark.cardscope.mllibBoostingRows"
LEARNER = GradientBoosting(learning_rate=0.3, max_depth=4, min_leaf=15, rounds=3)
RNG = np.random.default_rng(5)
# Each distinct value gets its own bin. The last three features are sparse (mostly 0).
FEATURES = (
    RNG.integers(-2, 4, (6000, 6)) * (RNG.random((6000, 6)) < [1, 1, 1, 0.3, 0.2, 0.1])
).astype(float)
LABELS = (
    FEATURES @ [1, 0, 0, 2, -3, 3]
    + FEATURES[:, 1] * FEATURES[:, 2]
    + RNG.normal(10, 1, len(FEATURES))
)
FOLD_IDS = np.arange(len(FEATURES)) % 3


def make_fold_targets(label_expr="label"):
    return [
        TrainingTarget(expr(label_expr), col("card_id") % 3 == fold)
        for fold in range(3)
    ]


@pytest.fixture(scope="module")
def data(spark):
    rows = [
        (card_id, Vectors.dense(row), float(label))
        for card_id, (row, label) in enumerate(zip(FEATURES, LABELS))
    ]
    return LEARNER.binned(
        spark.createDataFrame(rows, ["card_id", "features", "label"]).coalesce(1)
    )


def test_margins_and_validation_curves_match_mllib(data, setting):
    cached_fits = sorted(LEARNER.fit_targets(data, make_fold_targets()))
    setting(MLLIB_ROWS_KEY, str(len(FEATURES)))
    for cached_fit, mllib_fit in zip(
        cached_fits, sorted(LEARNER.fit_targets(data, make_fold_targets())), strict=True
    ):
        assert staged_margins(cached_fit.model, FEATURES) == pytest.approx(
            staged_margins(mllib_fit.model, FEATURES), abs=1e-8
        )
        assert np.array(cached_fit.curve) == pytest.approx(np.array(mllib_fit.curve))
