"""Cross-validate multiple gradient boosting learners and tasks on a shared copy of the binned features.

Each model is saved as soon as its fit finishes, and its trees are journalled during training. An interrupted run, or a
rerun with a higher round limit, resumes each fit from its last recorded round.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cardscope.learning.binning import BinnedRows
from cardscope.learning.boosting import GradientBoosting, TrainingTarget
from cardscope.learning.journal import Journal
from cardscope.learning.learners import ConstantModel, Model, load_model
from cardscope.learning.tasks import ALL, NORMAL, task_label
from cardscope.learning.validation import Folds, get_test_rows, get_train_rows
from cardscope.learning.vectors import LABEL
from cardscope.operators.ordering import assign_balanced_folds
from cardscope.operators.relational import union_all
from cardscope.runtime.concurrency import map_concurrently
from cardscope.runtime.scratch import materialize
from cardscope.sources.prediction_store import PredictionStore
from cardscope.sources.workspace import Workspace

log = logging.getLogger(__name__)

NUM_FOLDS = 5


class TrainingSpec(NamedTuple):
    """A learner and the task to train it on. ``features`` holds any feature dependencies besides the input tables."""

    model: str
    task: str
    learner: GradientBoosting
    features: object

    @property
    def step(self) -> str:
        return f"train_{self.model}_{self.task}"

    @property
    def fold_column(self) -> str:
        """Name of the fold assignment column, shared by specs with the same training cards and seed."""
        return f"fold_{NORMAL if self.task == NORMAL else ALL}_{self.learner.seed}"

    def folds(self, cards: DataFrame) -> Folds:
        labelled = cards.withColumns(
            {LABEL: task_label(lit(self.task)), "fold": col(self.fold_column)}
        )
        return Folds.dealt(labelled.dropna(subset=LABEL), NUM_FOLDS)


class _FoldFit(NamedTuple):
    training: TrainingSpec
    fold: int

    @property
    def name(self) -> str:
        return f"fit_{self.training.model}_{self.training.task}_{self.fold}"

    @property
    def target(self) -> TrainingTarget:
        return TrainingTarget(
            task_label(lit(self.training.task)),
            col(self.training.fold_column) == self.fold,
        )


class _BinningConfig(NamedTuple):
    max_bins: int
    least_leaf: int
    features: object

    def applied_to(self, cards: DataFrame, workspace: Workspace) -> BinnedRows:
        return BinnedRows.of(
            cards,
            self.max_bins,
            self.least_leaf,
            workspace.journal_folder("bins", self),
        )


def _train_cards_with_folds(
    vectors: DataFrame, specs: Sequence[TrainingSpec]
) -> DataFrame:
    def assign_folds(spec: TrainingSpec) -> DataFrame:
        folds = assign_balanced_folds(
            get_train_rows(vectors, spec.task), "card_id", NUM_FOLDS, spec.learner.seed
        )
        return folds.withColumnRenamed("fold", spec.fold_column)

    spec_by_fold_column = {spec.fold_column: spec for spec in specs}
    assignments = union_all(
        map_concurrently(
            vectors.sparkSession, assign_folds, spec_by_fold_column.values()
        )
    )
    card_folds = assignments.groupBy("card_id").agg(
        *(F.max(column).alias(column) for column in spec_by_fold_column)
    )
    return materialize(
        get_train_rows(vectors).join(card_folds.hint("merge"), "card_id", "left")
    )


def _fit_or_load_models(
    workspace: Workspace,
    binning: _BinningConfig,
    data: BinnedRows,
    fits: Sequence[_FoldFit],
) -> dict[_FoldFit, Model]:
    """Load saved models and train the missing ones together. All ``fits`` must share the same learner."""
    models = {
        fit: load_model(workspace.path("models", fit.name))
        for fit in fits
        if workspace.is_done(fit.name, fit)
    }
    if missing := [fit for fit in fits if fit not in models]:
        learner = missing[0].training.learner
        journal_dir = workspace.journal_folder(
            "trees", (binning, replace(learner, rounds=0))
        )
        journal = Journal(workspace.spark, journal_dir, [fit.name for fit in missing])
        for index, model, curve in learner.fit_targets(
            data, [fit.target for fit in missing], journal
        ):
            fit = missing[index]
            if curve.best_round == learner.rounds:
                log.info(
                    "%s was still improving at its limit of %d rounds",
                    fit.name,
                    learner.rounds,
                )
            workspace.run_once(
                fit.name, lambda: model.save(workspace.path("models", fit.name)), fit
            )
            models[fit] = model
    return models


def cross_validate_all(
    workspace: Workspace, vectors: DataFrame, specs: Sequence[TrainingSpec]
) -> None:
    """Cross-validate each pending spec on the materialized ``vectors`` and save out-of-fold and test predictions."""
    min_leaf = min(spec.learner.min_leaf for spec in specs)
    pending = [spec for spec in specs if not workspace.is_done(spec.step, spec)]
    cards = _train_cards_with_folds(vectors, pending)
    binnings = {
        spec.learner: _BinningConfig(spec.learner.max_bins, min_leaf, spec.features)
        for spec in pending
    }
    binned_data = {
        binning: binning.applied_to(cards, workspace)
        for binning in set(binnings.values())
    }
    # Start the longest-running learners first: classifiers (one round per request), then lower learning rates.
    learners = sorted(
        binnings, key=lambda learner: (not learner.classify, learner.learning_rate)
    )

    def train(learner: GradientBoosting) -> None:
        folds_by_spec = {
            spec: spec.folds(cards) for spec in pending if spec.learner == learner
        }
        fits = [
            _FoldFit(spec, fold)
            for spec, folds in folds_by_spec.items()
            for fold in folds.trainable
        ]
        models = _fit_or_load_models(
            workspace, binnings[learner], binned_data[binnings[learner]], fits
        )

        def save_predictions(spec: TrainingSpec) -> None:
            fold_models = [
                models.get(_FoldFit(spec, fold), ConstantModel(0.0))
                for fold in range(NUM_FOLDS)
            ]
            predictions = folds_by_spec[spec].predictions(
                fold_models, get_test_rows(vectors)
            )
            PredictionStore(workspace).save(spec.model, spec.task, predictions)

        for spec in folds_by_spec:
            workspace.run_once(spec.step, lambda: save_predictions(spec), spec)

    map_concurrently(workspace.spark, train, learners)
