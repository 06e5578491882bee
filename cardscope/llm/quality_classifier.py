"""A document quality classifier trained with weak supervision, without any manual labels.

Cheap, overlapping heuristics vote on every document, and ``LabelModel`` estimates the reliability of each. Its
posteriors are used as soft labels for a logistic regression on hashed words and word shapes. That model also scores
documents on which the heuristics abstain or disagree.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit, struct, when

from cardscope.llm import text_features
from cardscope.llm.columns import WHITESPACE_WORD_PATTERN, with_struct_fields
from cardscope.llm.label_model import LabelModel
from cardscope.llm.tables import sample_by_key_hash
from cardscope.operators.relational import explode_records
from cardscope.runtime.scratch import new_scratch_path
from cardscope.sources.vector_store import VECTOR_COLUMN, read_vectors, sparse_vector

Labeller = Callable[[Column], Column]

_MIN_WORDS = 10
_TRAINING_TASKS = 8


def _vote(is_bad: Column, is_good: Column) -> Column:
    return when(is_bad, -1).when(is_good, 1).otherwise(0)


# Each labelling function votes on the struct returned by `text_features.measures`.
LABELLERS: Mapping[str, Labeller] = {
    "letters": lambda stats: _vote(stats["letters"] < 0.86, stats["letters"] > 0.92),
    "symbols": lambda stats: _vote(stats["symbols"] > 0.15, stats["symbols"] < 0.02),
    "capitals": lambda stats: _vote(
        (stats["capitals"] > 0.25) & (stats["words"] > 2),
        stats["capitals"].between(0.005, 0.1),
    ),
    "plain_words": lambda stats: _vote(
        stats["plain_words"] < 0.6, stats["plain_words"] > 0.9
    ),
    "stutter": lambda stats: _vote(stats["stutter"] > 0.2, stats["stutter"] < 0.05),
    "variety": lambda stats: _vote(
        stats["distinct_pairs"] < 0.3, stats["distinct_pairs"] > 0.7
    ),
    "stop_words": lambda stats: _vote(
        (stats["stop_words"] < 0.03) & (stats["words"] > 3 * _MIN_WORDS),
        stats["stop_words"] > 0.1,
    ),
    "length": lambda stats: _vote(stats["words"] == 0, stats["words"] >= _MIN_WORDS),
}


def _with_votes(docs: DataFrame, labellers: Mapping[str, Labeller]) -> DataFrame:
    text_stats = docs.select(
        "text", text_features.measures(col("text")).alias("measures")
    )
    votes = array(*(labeller(col("measures")) for labeller in labellers.values()))
    return with_struct_fields(text_stats, struct(votes.alias("votes")))


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted ``label_model`` and the linear model trained on its labels: ``weights`` per hash bucket and a ``bias``."""

    label_model: LabelModel
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labellers: Mapping[str, Labeller] = LABELLERS,
        max_examples: int = 20_000,
        buckets: int = 1 << 16,
    ) -> Self:
        """Fit the label model on all documents, then train the linear model on at most ``max_examples`` of them."""
        spark = docs.sparkSession
        texts = docs.select("doc_id", "text")
        label_model = LabelModel.fit(_with_votes(texts, labellers), len(labellers))

        sample = sample_by_key_hash(texts, "doc_id", max_examples).repartition(
            _TRAINING_TASKS
        )
        features = _with_votes(sample, labellers).withColumn(
            "terms", text_features.term_shares(col("text"), buckets)
        )
        vector = sparse_vector(lit(buckets), col("terms.buckets"), col("terms.shares"))
        path = new_scratch_path(spark, "examples")
        features.select(
            vector, label_model.posterior(col("votes")).alias("posterior")
        ).write.parquet(path)
        examples = read_vectors(spark, path)
        if examples.isEmpty():
            return cls(label_model, np.zeros(buckets), 0.0)

        # Represent soft labels by emitting each example once per class, weighted by the class probability.
        class_probs = {1.0: col("posterior"), 0.0: 1 - col("posterior")}
        weighted_examples = examples.select(
            VECTOR_COLUMN,
            explode_records(
                {"label": label, "weight": class_probs[label]} for label in class_probs
            ),
        )
        # The L1 penalty zeroes out the weights of the many words that occur in a few bad documents by chance.
        estimator = LogisticRegression(
            featuresCol=VECTOR_COLUMN,
            weightCol="weight",
            regParam=0.005,
            elasticNetParam=0.9,
            maxIter=40,
            tol=1e-4,
        )
        model = estimator.fit(weighted_examples)
        return cls(label_model, model.coefficients.toArray(), model.intercept)

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score``, the probability that ``text`` is high quality, and a ``kept`` flag for ``score >= threshold``.

        Null texts and texts without words score 0. If the model was fitted on no documents, all others score 0.5.
        Duplicate rows get the same score, empty input returns no rows, and both columns overwrite any of the same name.
        The score is based on a mean over all words in a text, so very long texts are neither truncated nor favoured.
        """
        log_odds = text_features.weighted_terms(col("text"), self.weights) + self.bias
        probability = when(
            col("text").rlike(WHITESPACE_WORD_PATTERN), 1 / (1 + exp(-log_odds))
        ).otherwise(0.0)
        return with_struct_fields(docs, struct(probability.alias("score"))).withColumn(
            "kept", col("score") >= threshold
        )
