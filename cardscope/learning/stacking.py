"""Bayesian ridge stacking that fits all tasks, repeats and folds from a single aggregation.

A linear fit needs only the means and covariances of its rows. Spark computes them per fold, and
each leave-one-fold-out fit pools the statistics of the other folds, so the size of the system
solved on the driver depends only on the number of models.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, count, covar_pop, lit

from cardscope.learning.tasks import TASKS
from cardscope.operators.bounded import create_local_table
from cardscope.operators.ordering import hashed_fold
from cardscope.operators.relational import explode_records

# Shape and rate of the gamma priors on the noise and weight precisions.
_PRIOR = 1e-6
_TOLERANCE = 1e-6
_MAX_ITERATIONS = 300


def bayesian_ridge_weights(num_rows: int, scatter: np.ndarray) -> np.ndarray:
    """Return the ridge weights whose penalty maximises the evidence (MacKay, "Bayesian Interpolation", 1992).

    ``scatter`` is the scatter matrix (centred cross products) of ``num_rows`` rows, with the label last.
    """
    eigvals, eigvecs = np.linalg.eigh(scatter[:-1, :-1])
    eigvals = eigvals.clip(min=0)
    rotated_xty = eigvecs.T @ scatter[:-1, -1]
    label_scatter = scatter[-1, -1]
    noise_precision = num_rows / label_scatter
    weight_precision = 1.0
    weights = np.full(len(eigvals), np.inf)
    for _ in range(_MAX_ITERATIONS):
        regularized_eigvals = eigvals + weight_precision / noise_precision
        rotated_weights = rotated_xty / regularized_eigvals
        weights, prev_weights = eigvecs @ rotated_weights, weights
        if np.abs(weights - prev_weights).sum() < _TOLERANCE:
            break
        effective_dof = (eigvals / regularized_eigvals).sum()
        rss = max(
            label_scatter
            - rotated_weights @ (2 * rotated_xty - eigvals * rotated_weights),
            0.0,
        )
        weight_precision = (effective_dof + 2 * _PRIOR) / (
            rotated_weights @ rotated_weights + 2 * _PRIOR
        )
        noise_precision = (num_rows - effective_dof + 2 * _PRIOR) / (rss + 2 * _PRIOR)
    return weights


class LinearFit(NamedTuple):
    """Coefficients for one task, repeat and held-out fold. ``cards`` is the number of training rows."""

    task: str
    repeat_no: int
    fold: int
    cards: int
    intercept: float | None
    weights: list[float]


def _fit_pooled(
    fold_stats: Sequence[Row], num_models: int
) -> tuple[int, float | None, list[float]]:
    """Fit on the pooled moments of several folds and return the row count, intercept and weights."""
    if not fold_stats:
        return 0, None, [0.0] * num_models
    num_rows = sum(stats.cards for stats in fold_stats)
    mean = sum(stats.cards * np.array(stats.means) for stats in fold_stats) / num_rows
    within_scatter = sum(
        stats.cards * np.array(stats.covariances) for stats in fold_stats
    )
    scatter = within_scatter + sum(
        stats.cards * np.outer(stats.means - mean, stats.means - mean)
        for stats in fold_stats
    )
    label_varies = min(stats.least for stats in fold_stats) < max(
        stats.greatest for stats in fold_stats
    )
    weights = (
        bayesian_ridge_weights(num_rows, scatter)
        if label_varies
        else np.zeros(num_models)
    )
    return num_rows, float(mean[-1] - weights @ mean[:-1]), weights.tolist()


@dataclass(frozen=True)
class StackingModel:
    """A repeated k-fold stacking ensemble. Its input has one row per ``task`` and card, and one column per model."""

    models: tuple[str, ...]
    fits: list[LinearFit]
    seed: int
    folds: int
    repeats: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        models: Sequence[str],
        seed: int = 2020,
        folds: int = 5,
        repeats: int = 2,
    ) -> Self:
        """Fit on the rows that have a ``label`` and a prediction from every model."""
        columns = [*models, "label"]
        splits = [
            {"repeat_no": repeat, "fold": hashed_fold("card_id", folds, seed, repeat)}
            for repeat in range(repeats)
        ]
        moments = (
            df.where(col("task").isin(*TASKS))
            .dropna(subset=columns)
            .select("task", *columns, explode_records(splits))
            .groupBy("task", "repeat_no", "fold")
            .agg(
                count("*").alias("cards"),
                F.min("label").alias("least"),
                F.max("label").alias("greatest"),
                array(*map(avg, columns)).alias("means"),
                array(
                    *(array(*(covar_pop(a, b) for b in columns)) for a in columns)
                ).alias("covariances"),
            )
            .collect()
        )
        fits = []
        for task, repeat, fold in product(TASKS, range(repeats), range(folds)):
            train_stats = [
                row
                for row in moments
                if (row.task, row.repeat_no) == (task, repeat) and row.fold != fold
            ]
            fits.append(
                LinearFit(task, repeat, fold, *_fit_pooled(train_stats, len(models)))
            )
        return cls(tuple(models), fits, seed, folds, repeats)

    def out_of_fold(self, df: DataFrame) -> DataFrame:
        """Add an out-of-fold ``prediction``, using the last repeat's fit that held out the card's fold."""
        last_repeat = self.repeats - 1
        fits = [
            (fit.task, fit.fold, fit.intercept, fit.weights)
            for fit in self.fits
            if fit.repeat_no == last_repeat
        ]
        return self._apply(
            df, fits, hashed_fold("card_id", self.folds, self.seed, last_repeat)
        )

    def averaged(self, df: DataFrame) -> DataFrame:
        """Add the mean ``prediction`` of all of the task's fits. They are linear, so their coefficients are averaged."""
        mean_fits = []
        for task in TASKS:
            if coefficients := [
                [fit.intercept, *fit.weights]
                for fit in self.fits
                if fit.task == task and fit.cards
            ]:
                intercept, *weights = np.mean(coefficients, axis=0).tolist()
                mean_fits.append((task, 0, intercept, weights))
        return self._apply(df, mean_fits, lit(0))

    def _apply(self, df: DataFrame, fits: Sequence[tuple], fit_id: Column) -> DataFrame:
        """Score each row with the entry of ``fits`` that matches its task and ``fit_id``."""
        schema = "task string, _fit int, _intercept double, _weights array<double>"
        fits_df = create_local_table(df.sparkSession, fits, schema)
        terms = (col("_weights")[i] * col(model) for i, model in enumerate(self.models))
        joined_df = df.withColumn("_fit", fit_id).join(
            broadcast(fits_df), ["task", "_fit"], "left"
        )
        return joined_df.select(
            *df.columns, sum(terms, col("_intercept")).alias("prediction")
        )
