"""Test learners, cross-validation and model selection on small synthetic datasets."""

import math
import random
from dataclasses import dataclass
from itertools import product

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import avg, col, lit
from cardscope.learning.boosting import GradientBoosting, TrainingTarget
from cardscope.learning.learners import ConstantModel, RandomForestLearner, load_model
from cardscope.learning.validation import Folds
from cardscope.learning.vectors import to_mllib_vectors
from cardscope.operators.bounded import create_local_table
from cardscope.operators.matrix import FeatureMatrix
from tests.support.plain_boosting import staged_margins
from tests.support.scores import column, log_loss, rmse
from tests.support.tables import collect_records

pytestmark = pytest.mark.training

LABELS = {None: 0.0, -math.inf: 10.0, 0.0: 20.0, math.inf: 30.0}


@pytest.fixture(scope="module")
def folds(spark):
    """Five folds where the label depends on whether the second feature is null, infinite or 0. The first is noise."""
    rng = random.Random(10)
    values = rng.choices(list(LABELS), k=203)
    rows = [
        (f"card_{i}", LABELS[x] + rng.random(), rng.random(), x)
        for i, x in enumerate(values)
    ]
    df = create_local_table(
        spark, rows, "card_id string, label double, noise double, x double"
    )
    return Folds.of(
        to_mllib_vectors(FeatureMatrix.from_table(df, ["card_id", "label"])), 5, seed=1
    )


@dataclass(frozen=True)
class MeanLearner:
    """Predicts the mean label, so tests can verify which rows were used for training."""

    def fit_each(self, df, holdout_masks):
        return [
            ConstantModel(df.where(~mask).agg(avg("label")).first()[0])
            for mask in holdout_masks
        ]


def test_train_predictions_are_out_of_fold_and_test_predictions_are_averaged(folds):
    test_df = folds.rows.limit(1).select(lit("test").alias("card_id"), "features")
    rows = collect_records(folds.cross_validate(MeanLearner(), test_df), "card_id")
    test_row = rows.pop("test")
    means = [
        np.mean([row["label"] for row in rows.values() if row["fold"] != fold])
        for fold in range(5)
    ]
    assert folds.sizes == (41, 41, 41, 40, 40)
    assert column(rows.values(), "prediction") == pytest.approx(
        [means[row["fold"]] for row in rows.values()]
    )
    assert test_row["prediction"] == pytest.approx(np.mean(means))


def test_folds_without_labels_fall_back_to_constant_model(folds):
    assert (
        folds.relabelled(lit(None).cast("double")).fit(
            GradientBoosting(), without_rows=7.0
        )
        == [ConstantModel(7.0)] * 5
    )


def test_trees_distinguish_nulls_and_infinities(folds):
    model = GradientBoosting(learning_rate=1.0, max_depth=2, rounds=1).fit(folds.rows)
    rows = collect_records(model.predict(folds.rows, "prediction").drop("features"))
    assert rmse(column(rows, "label"), column(rows, "prediction")) < 0.5
    assert model.split_counts() == {1: 3}


def rmse_by_round(model, df):
    """Recompute the RMSE after each boosting round from the fitted model."""
    vectors, labels = zip(*df.select("features", "label").collect())
    return np.sqrt(
        np.mean(
            (staged_margins(model, [vector.toArray() for vector in vectors]) - labels)
            ** 2,
            axis=1,
        )
    )


def test_boosting_stops_early_and_keeps_best_round(folds):
    learner = GradientBoosting(learning_rate=1.0, max_depth=4, min_leaf=1, patience=4)
    ((_, model, curve),) = learner.fit_targets(
        learner.binned(folds.rows), [folds.target(0)]
    )
    assert len(curve.held_out) == curve.best_round + 4 < 10
    assert rmse_by_round(model, folds.held_out(0)) == pytest.approx(curve.held_out[:-4])
    assert rmse_by_round(model, folds.rows.where("fold != 0")) == pytest.approx(
        curve.train[:-4]
    )


@pytest.mark.parametrize(
    "errors, last",
    [
        ([], 3),
        ([9, 10, 8], 5),
        ([9, 9, 9, 1], 3),
        ([9, 8.9999, 8.9998], 5),
        ([4, 3, 2, 1], 5),
    ],
)
def test_patience_counts_from_last_improving_round(errors, last):
    assert GradientBoosting(patience=2, rounds=5).last_round(errors) == last


def test_boosting_continues_after_non_improving_round(spark):
    # The second strongest feature has the opposite effect on the held-out rows.
    rows = [
        (
            Vectors.dense(a, b, c),
            8.0 * a + (-0.5 if held_out else 2) * b + (9 if held_out else 1) * c,
            held_out,
        )
        for a, b, c, held_out in product([-1, 1], [-1, 1], [-1, 1], [False, True])
    ]
    rows_with_ids = [(card_id, *row) for card_id, row in enumerate(rows)]
    df = spark.createDataFrame(
        rows_with_ids, ["card_id", "features", "label", "held_out"]
    ).coalesce(1)
    learner = GradientBoosting(learning_rate=1.0, max_depth=1, min_leaf=1, patience=2)
    ((_, _, curve),) = learner.fit_targets(
        learner.binned(df), [TrainingTarget(col("label"), col("held_out"))]
    )
    assert curve.held_out[1] > curve.held_out[0] > curve.held_out[2]
    assert curve.best_round == 3


def test_classifier_with_low_learning_rate_starts_from_class_prior(folds):
    imbalanced_df = folds.relabelled((col("label") > 30.5).cast("double")).rows
    model = GradientBoosting(learning_rate=0.01, rounds=25, classify=True).fit(
        imbalanced_df
    )
    labels, probabilities = np.array(
        model.predict(imbalanced_df, "chance").select("label", "chance").collect()
    ).T
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.01)
    assert log_loss(labels, probabilities) < 0.9 * log_loss(labels, labels.mean())


def test_save_and_load_preserve_predictions(folds, tmp_path):
    for name, model in {
        "trees": GradientBoosting(rounds=2).fit(folds.rows),
        "constant": ConstantModel(0.1),
    }.items():
        model.save(str(tmp_path / name))
        loaded = load_model(str(tmp_path / name))
        assert (
            loaded.predict(folds.rows, "score").collect()
            == model.predict(folds.rows, "score").collect()
        )


def test_truncated_forest_averages_first_n_trees(folds):
    model = RandomForestLearner(trees=4, min_leaf=5, max_depth=3, max_features="1").fit(
        folds.rows
    )
    for row in model.predict_with_first(folds.rows.limit(3), [2, 4], "of_{}").collect():
        tree_predictions = [tree.predict(row.features) for tree in model.fitted.trees]
        assert [row.of_2, row.of_4] == pytest.approx(
            [np.mean(tree_predictions[:2]), np.mean(tree_predictions)]
        )


def test_boosting_learns_sparse_feature_among_thousands_of_candidates(spark):
    rng, rare_index = random.Random(2), 9000

    def make_example(card_id):
        value = card_id % 8 if card_id % 8 < 3 else 0
        entries = dict.fromkeys(rng.sample(range(5000), 2500), 1.0) | (
            {rare_index: float(value)} if value else {}
        )
        return card_id, Vectors.sparse(10_000, entries), 10.0 * (value == 2)

    df = spark.createDataFrame(
        list(map(make_example, range(120))), ["card_id", "features", "label"]
    )
    train_df = df.coalesce(1).cache()
    learner = GradientBoosting(learning_rate=1.0, max_depth=1, min_leaf=10, rounds=1)
    assert len(learner.binned(train_df).bins.slots) == 5001
    model = learner.fit(train_df)
    assert all(
        row.found == pytest.approx(row.label)
        for row in model.predict(train_df, "found").drop("features").collect()
    )
