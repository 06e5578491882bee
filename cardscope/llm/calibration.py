"""Calibration of raw classifier scores to probabilities."""

from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, greatest, least, lit

# Scores are binned, so fitting collects only a few thousand rows regardless of input size.
_DECIMALS = 2
_MAX_SCORE = 50.0
_MAX_NEWTON_STEPS = 100


class PlattCalibrator(NamedTuple):
    """Platt scaling: a logistic function of the raw score (Platt, 1999)."""

    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, df: DataFrame, score: Column, label: Column, prior: float = 0.5
    ) -> Self:
        """Fit on a score and a boolean label. With no labelled scores, the calibrator always predicts ``prior``."""
        clipped = least(greatest(score, lit(-_MAX_SCORE)), lit(_MAX_SCORE))
        labelled_df = df.where(score.isNotNull() & label.isNotNull())
        bins = sorted(
            labelled_df.groupBy(F.round(clipped, _DECIMALS), label.cast("int"))
            .count()
            .collect()
        )
        if not bins:
            return cls(0.0, float(np.log(prior / (1 - prior))))
        scores, labels, counts = np.array(bins, float).T
        positives = counts @ labels
        negatives = counts @ (1 - labels)
        # Label smoothing keeps the slope finite when the classes are perfectly separable.
        targets = np.where(
            labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        inputs = np.column_stack([scores, np.ones_like(scores)])
        ridge = np.diag([1e-3, 1e-9])

        def loss(coefs: np.ndarray) -> float:
            return (
                counts @ (np.logaddexp(0, inputs @ coefs) - targets * (inputs @ coefs))
                + coefs @ ridge @ coefs / 2
            )

        coefs = np.zeros(2)
        for _ in range(_MAX_NEWTON_STEPS):
            probs = np.exp(-np.logaddexp(0, -inputs @ coefs))
            hessian = inputs.T * (counts * probs * (1 - probs)) @ inputs + ridge
            step = np.linalg.solve(
                hessian, inputs.T @ (counts * (probs - targets)) + ridge @ coefs
            )
            coefs = min((coefs - step / 4**exponent for exponent in range(6)), key=loss)
        return cls(*coefs.tolist())

    def chance(self, score: Column) -> Column:
        return 1 / (1 + exp(-(self.slope * score + self.intercept)))
