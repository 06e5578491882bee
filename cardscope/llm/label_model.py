"""Aggregation of votes from noisy labellers without ground-truth labels (Dawid and Skene, 1979).

A labeller votes 1 (good), -1 (bad) or 0 (abstain). Expectation-maximisation estimates each labeller's vote distribution
on good and bad documents from the overlap between labellers. It needs only the count of each vote pattern.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit

from cardscope.functions.arithmetic import constant_array

# Caps the number of vote patterns at 3^12, regardless of the number of documents.
MAX_LABELLERS = 12

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9
# Pseudocounts of (bad, abstain, good) votes on bad and on good documents. They assume labellers are better than
# random, which prevents label switching and keeps every probability above 0.
_PRIOR_VOTES = np.array([[4.0, 2.0, 1.0], [1.0, 2.0, 4.0]])


@dataclass(frozen=True)
class LabelModel:
    """The class prior ``good`` and vote probabilities ``behaviour[class, labeller, vote + 1]``. Class 1 is good."""

    good: float
    behaviour: np.ndarray

    @classmethod
    def fit(cls, votes_df: DataFrame, num_labellers: int) -> Self:
        """Fit the model on the ``votes`` array column of all rows."""
        if not 1 <= num_labellers <= MAX_LABELLERS:
            raise ValueError(
                f"there must be 1 to {MAX_LABELLERS} labellers, not {num_labellers}"
            )
        patterns = sorted(votes_df.groupBy("votes").count().collect())
        votes = np.array([votes for votes, _ in patterns], int).reshape(
            -1, num_labellers
        )
        counts = np.array([count for _, count in patterns], float)
        one_hot_votes = np.eye(3)[votes + 1]
        # Low-quality documents rarely fail every check, so any bad vote lowers the initial posterior.
        posterior = 0.3 ** (votes < 0).sum(axis=1)
        for _ in range(_MAX_ITERATIONS):
            weights = np.stack([1 - posterior, posterior]) * counts
            vote_counts = (
                np.einsum("cp,plv->clv", weights, one_hot_votes) + _PRIOR_VOTES[:, None]
            )
            model = cls(
                (weights[1].sum() + 1) / (counts.sum() + 2),
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
            )
            log_odds = model._prior_log_odds + np.einsum(
                "plv,lv->p", one_hot_votes, model._vote_log_odds
            )
            prev_posterior = posterior
            posterior = np.exp(-np.logaddexp(0, -log_odds))
            if np.abs(posterior - prev_posterior).max(initial=0) < _TOLERANCE:
                break
        return model

    @property
    def _prior_log_odds(self) -> float:
        return float(np.log(self.good / (1 - self.good)))

    @property
    def _vote_log_odds(self) -> np.ndarray:
        return np.log(self.behaviour[1] / self.behaviour[0])

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labeller, excluding abstentions."""
        joint_bad = (1 - self.good) * self.behaviour[0]
        joint_good = self.good * self.behaviour[1]
        correct = joint_bad[:, 0] + joint_good[:, 2]
        incorrect = joint_bad[:, 2] + joint_good[:, 0]
        return correct / (correct + incorrect)

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its votes."""
        by_labeller = enumerate(self._vote_log_odds.tolist())
        log_odds_terms = (
            constant_array(log_odds, "double")[votes[labeller] + 1]
            for labeller, log_odds in by_labeller
        )
        return 1 / (1 + exp(-sum(log_odds_terms, lit(self._prior_log_odds))))
