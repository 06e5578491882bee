"""Gradient boosting with early stopping.

MLlib's booster stops at the first tree that does not improve the validation error and cannot be resumed. This module
instead initialises each fit with the label mean and adds trees fitted to the residuals until early stopping triggers.
Fits with the same hyperparameters, such as cross-validation folds, train together and can resume from their trees alone.

Small datasets are trained with MLlib, several trees per call. Large datasets are trained on cached rows.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    element_at,
    expr,
    lit,
    posexplode,
    sqrt,
    struct,
    when,
)

from cardscope.functions.arithmetic import constant_array
from cardscope.functions.statistics import cross_entropy, logistic, squared_error
from cardscope.learning.binning import BinnedRows
from cardscope.learning.cached_fits import CachedFits
from cardscope.learning.journal import Journal, Progress
from cardscope.learning.tree_batches import (
    FIT,
    WEIGHT,
    Residuals,
    TreeSettings,
    next_rounds,
)
from cardscope.learning.trees import BoostedTrees, latest_margins
from cardscope.learning.vectors import FEATURES, LABEL
from cardscope.runtime.settings import MLLIB_BOOSTING_MIN_ROWS

# Safety limit only: early stopping normally ends training much sooner.
DEFAULT_ROUNDS = 1000


class TrainingTarget(NamedTuple):
    """The ``label`` and ``held_out`` validation condition for one fit. Rows with a null label are excluded."""

    label: Column
    held_out: Column


class LearningCurve(NamedTuple):
    """Training and validation error per round: RMSE, or log loss for a classifier. NaN for an empty split."""

    train: list[float]
    held_out: list[float]

    @property
    def best_round(self) -> int:
        """The first round (1-based) with the lowest validation error, or the last round without validation data."""
        return (
            len(self.train)
            if math.isnan(self.held_out[0])
            else int(np.argmin(self.held_out)) + 1
        )


class FitResult(NamedTuple):
    """The model truncated to its best round and the full learning curve, for the target at index ``number``."""

    number: int
    model: BoostedTrees
    curve: LearningCurve


@dataclass
class _FitState(Progress):
    """State of an in-progress fit. ``target`` is a struct of the label and the held-out flag."""

    target: Column

    def ended_at(self, stop_round: int, data: BinnedRows) -> FitResult:
        curve = LearningCurve(*self.errors[1 : stop_round + 1].T.tolist())
        trees = [
            data.bins.on_raw_values(tree)
            for tree in self.model.trees[: curve.best_round]
        ]
        return FitResult(self.number, replace(self.model, trees=trees), curve)


@dataclass(frozen=True)
class GradientBoosting:
    """Gradient-boosted trees, each fitted to the current residuals and scaled by ``learning_rate``.

    Training stops after ``patience`` consecutive rounds without a new lowest validation error, or after
    ``rounds`` rounds in total. Early stopping is disabled for fits without validation rows.
    """

    learning_rate: float = 0.1
    max_depth: int = 3
    min_leaf: int = 20
    row_fraction: float = 1.0
    feature_fraction: float = 1.0
    rounds: int = DEFAULT_ROUNDS
    patience: int = 10
    max_bins: int = 32
    seed: int = 0
    classify: bool = False

    def binned(self, df: DataFrame) -> BinnedRows:
        return BinnedRows.of(df, self.max_bins, self.min_leaf)

    def fit(self, df: DataFrame) -> BoostedTrees:
        """Fit a model on all rows, without early stopping."""
        return self.fit_each(df, [lit(False)])[0]

    def fit_each(
        self, df: DataFrame, holdout_masks: Sequence[Column]
    ) -> list[BoostedTrees]:
        """Fit one model per holdout mask, training on the rows that are not held out."""
        results = self.fit_targets(
            self.binned(df),
            [TrainingTarget(col(LABEL), mask) for mask in holdout_masks],
        )
        return [result.model for result in sorted(results)]

    def mean_curve(
        self,
        data: BinnedRows,
        targets: Sequence[TrainingTarget],
        journal: Journal | None = None,
    ) -> LearningCurve:
        """Return the mean learning curve across targets, with early stopping on the mean validation error."""
        results = self.fit_targets(data, targets, journal, on_mean=True)
        return LearningCurve(
            *np.mean([result.curve for result in results], axis=0).tolist()
        )

    def last_round(self, validation_errors: Sequence[float]) -> int:
        """Return the round at which training stops if the validation error does not improve further."""
        best_round, best_error = 1, math.inf
        for round_number, error in enumerate(validation_errors, 1):
            if error < best_error and round_number <= best_round + self.patience:
                best_round, best_error = round_number, error
        return min(best_round + self.patience, self.rounds)

    def fit_targets(
        self,
        data: BinnedRows,
        targets: Sequence[TrainingTarget],
        journal: Journal | None = None,
        on_mean: bool = False,
    ) -> Iterator[FitResult]:
        """Fit one model per target, yielding each result as it finishes. Every target must have training rows.

        If a ``journal`` is given, fits resume from its recorded rounds and append new rounds to it.
        """
        states = self._start(data.rows, targets)
        states_by_round = {}
        if journal:
            journal.restore(states)
        for state in states:
            states_by_round.setdefault(state.rounds, []).append(state)
        train_fn = (
            self._advance_cached
            if data.count > MLLIB_BOOSTING_MIN_ROWS.of(data.rows.sparkSession)
            else self._advance
        )
        for group in states_by_round.values():
            yield from train_fn(data, group, journal, on_mean)

    def _advance_cached(
        self,
        data: BinnedRows,
        states: list[_FitState],
        journal: Journal | None,
        on_mean: bool,
    ) -> Iterator[FitResult]:
        targets, current_round = {
            state.number: state.target for state in states
        }, states[0].rounds
        with CachedFits(
            data, targets, [state.model for state in states], self._tree_settings
        ) as cached_fits:
            for state, errors in zip(states, cached_fits.errors):
                state.set_latest_errors(errors[None])
            while states:
                stop_rounds = [
                    self._end(states if on_mean else [state]) for state in states
                ]
                yield from (
                    state.ended_at(stop, data)
                    for state, stop in zip(states, stop_rounds)
                    if stop <= current_round
                )
                active_indices = [
                    i for i, stop in enumerate(stop_rounds) if stop > current_round
                ]
                if states := [states[i] for i in active_indices]:
                    new_rounds = cached_fits.grow(
                        active_indices,
                        min(stop_rounds[i] for i in active_indices) - current_round,
                    )
                    for trees, errors in new_rounds:
                        for state, tree, fit_errors in zip(states, trees, errors):
                            state.add_trees([tree])
                            state.set_latest_errors(fit_errors[None])
                    current_round += len(new_rounds)
                    if journal:
                        journal.record(states, len(new_rounds))

    def _advance(
        self,
        data: BinnedRows,
        states: list[_FitState],
        journal: Journal | None,
        on_mean: bool,
    ) -> Iterator[FitResult]:
        current_round, rounds_added = states[0].rounds, 0
        while states:
            scored_df = data.rows.withColumn(
                "margins",
                latest_margins([state.model for state in states], rounds_added or 1),
            )
            exploded_df = scored_df.select(
                "*",
                posexplode(array(*(state.target for state in states))).alias(
                    FIT, "own"
                ),
            )
            labelled_df = exploded_df.select(
                FEATURES, FIT, "own.*", expr(f"margins[{FIT}] AS margins")
            ).dropna(subset=LABEL)
            errors, totals = self._measure(labelled_df, len(states))
            for state, fit_errors in zip(states, errors):
                state.set_latest_errors(fit_errors)
            if journal and rounds_added:
                journal.record(states, rounds_added)
            stop_rounds = np.array(
                [self._end(states if on_mean else [state]) for state in states]
            )
            yield from (
                state.ended_at(stop, data)
                for state, stop in zip(states, stop_rounds)
                if stop <= current_round
            )
            active_indices = np.flatnonzero(stop_rounds > current_round)
            if states := [states[i] for i in active_indices]:
                residuals = Residuals(
                    self._residuals(labelled_df, active_indices.tolist()),
                    *totals[active_indices].T,
                )
                rounds_added = self._grow(
                    states, data, residuals, int(stop_rounds[active_indices].min())
                )
                current_round += rounds_added

    def _start(
        self, df: DataFrame, targets: Sequence[TrainingTarget]
    ) -> list[_FitState]:
        train_labels = [when(~held_out, label) for label, held_out in targets]
        label_stats = df.agg(
            *(struct(F.sum(label), F.count(label)) for label in train_labels)
        ).first()
        if not all(count for _, count in label_stats):
            raise ValueError("a fit has no labelled rows to train on")
        states = []
        for index, ((label, held_out), (total, count)) in enumerate(
            zip(targets, label_stats)
        ):
            base_margin = (
                math.log((total + 0.5) / (count - total + 0.5))
                if self.classify
                else total / count
            )
            target = struct(label.alias(LABEL), held_out.alias("held_out"))
            states.append(
                _FitState(
                    index,
                    BoostedTrees(base_margin, [], self.classify),
                    np.empty((0, 2)),
                    target,
                )
            )
        return states

    def _end(self, states: Sequence[_FitState]) -> int:
        validation_errors = np.mean([state.errors[:, 1] for state in states], axis=0)
        return (
            self.rounds
            if math.isnan(validation_errors[0])
            else self.last_round(validation_errors[1:])
        )

    def _residual_and_weight(self, margin: Column) -> tuple[Column, Column]:
        if not self.classify:
            return col(LABEL) - margin, lit(1.0)
        # Hessian weights make each leaf mean a Newton step on the log loss. The damping term prevents overshooting.
        probability = logistic(margin)
        weight = probability * (1 - probability) + 0.5 / self.min_leaf
        return (col(LABEL) - probability) / weight, weight

    def _measure(self, df: DataFrame, num_fits: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each fit's training and validation errors per new round, and its last-round ``Residuals`` totals."""
        label = col(LABEL)
        margin = col("margin")
        held_out = col("held_out")
        loss = (
            cross_entropy(label, logistic(margin))
            if self.classify
            else squared_error(label, margin)
        )
        mean_losses = [avg(when(mask, loss)) for mask in (~held_out, held_out)]
        residual, weight = (
            when(~held_out, value) for value in self._residual_and_weight(margin)
        )
        totals = [
            F.count(weight),
            F.sum(weight),
            sqrt(F.sum(weight * residual * residual) / F.sum(weight)),
        ]
        per_round_df = df.select(
            FIT, LABEL, held_out, posexplode("margins").alias("round", "margin")
        )
        metrics_df = per_round_df.groupBy(FIT, "round").agg(
            *(mean_losses if self.classify else map(sqrt, mean_losses)), *totals
        )
        metrics = np.array(sorted(metrics_df.collect()), float).reshape(
            num_fits, -1, len(metrics_df.columns)
        )
        return metrics[:, :, 2:4], metrics[:, -1, 4:]

    def _residuals(self, df: DataFrame, fit_indices: Sequence[int]) -> DataFrame:
        """Return residuals and weights for the training rows of the given fits, reindexing the fits from 0."""
        residual, weight = self._residual_and_weight(element_at("margins", -1))
        new_index = (
            array_position(constant_array(fit_indices, "int"), col(FIT)).cast("int") - 1
        )
        train_df = df.where(~col("held_out") & (new_index >= 0))
        return train_df.select(
            FEATURES, new_index.alias(FIT), residual.alias(LABEL), weight.alias(WEIGHT)
        )

    def _tree_settings(self, current_round: int) -> TreeSettings:
        tree_params = (
            self.learning_rate,
            self.max_depth,
            self.min_leaf,
            self.row_fraction,
            self.feature_fraction,
        )
        return TreeSettings(*tree_params, seed=hash((self.seed, current_round)))

    def _grow(
        self,
        states: Sequence[_FitState],
        data: BinnedRows,
        residuals: Residuals,
        min_stop_round: int,
    ) -> int:
        """Train a batch of boosting rounds for all fits and return the number of rounds added."""
        current_round = states[0].rounds
        # Each MLlib call costs as much as several trees, so train past the earliest stop. Extra trees are discarded.
        batch_size = (
            min(min_stop_round + math.ceil(1 / self.learning_rate), self.rounds)
            - current_round
        )
        # Within one call, MLlib updates least-squares residuals between trees, but not log-loss residuals.
        new_rounds = next_rounds(
            data,
            residuals,
            self._tree_settings(current_round),
            1 if self.classify else batch_size,
        )
        for state, trees in zip(states, zip(*new_rounds)):
            state.add_trees(trees)
        return len(new_rounds)
