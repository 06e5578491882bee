import math
import random
import re
import zlib
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from cardscope.llm import text_features
from cardscope.llm.label_model import LabelModel
from cardscope.llm.quality_classifier import QualityClassifier
from cardscope.llm.queries import quality_scores
from cardscope.operators.bounded import create_local_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    with_conflicting_columns,
    words,
)

# Each generator produces one kind of synthetic low-quality text.
LOW_QUALITY_GENERATORS = (
    lambda seed: " | ".join(words(seed, 60)),
    lambda seed: "!! ".join(words(seed, 60)).upper(),
    lambda seed: "### ".join(words(seed, 60)),
    lambda seed: " ".join(word for word in words(seed, 4) for _ in range(20)),
)


def make_corpus(seeds):
    return [
        (
            seed,
            (
                make_prose(seed)
                if seed % 5
                else LOW_QUALITY_GENERATORS[seed // 5 % len(LOW_QUALITY_GENERATORS)](
                    seed
                )
            ),
        )
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [*make_corpus(range(400)), (None, None), (1, make_prose(1)), (1000, "")]
    return QualityClassifier.fit(
        with_conflicting_columns(documents(spark, rows)),
        max_examples=300,
        buckets=1 << 14,
    )


def test_label_model_recovers_accuracies_and_outperforms_majority_vote(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.6, 0.6, 0.55])
    true_labels = np.where(rng.random((30_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((len(true_labels), 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((len(true_labels), 5)) < 0.7)
    votes_df = create_local_table(
        spark,
        zip(votes.tolist(), (true_labels[:, 0] > 0).tolist()),
        "votes array<int>, good boolean",
    )
    model = LabelModel.fit(votes_df, 5)
    assert model.good == pytest.approx(0.7, abs=0.03)
    assert model.accuracies == pytest.approx(accuracies, abs=0.03)
    is_correct = (model.posterior(col("votes")) > 0.5) == col("good")
    majority_accuracy = np.mean((votes.sum(axis=1) >= 0) == (true_labels[:, 0] > 0))
    assert (
        votes_df.agg(avg(is_correct.cast("int"))).first()[0] > majority_accuracy + 0.03
    )


def reference_em_posteriors(votes):
    """Compute posteriors by per-document expectation-maximisation, using the same pseudocounts as ``LabelModel``."""
    posteriors = [0.3 ** row.count(-1) for row in votes]
    for _ in range(300):
        joint = []
        for weights, prior in (
            [1 - prob for prob in posteriors],
            {-1: 4, 0: 2, 1: 1},
        ), (posteriors, {-1: 1, 0: 2, 1: 4}):
            vote_counts, total = [dict(prior) for _ in votes[0]], sum(weights)
            for row, weight in zip(votes, weights):
                for counts, vote in zip(vote_counts, row):
                    counts[vote] += weight
            likelihoods = (
                [counts[vote] / (total + 7) for counts, vote in zip(vote_counts, row)]
                for row in votes
            )
            joint.append(
                [
                    (total + 1) * math.prod(doc_likelihoods)
                    for doc_likelihoods in likelihoods
                ]
            )
        posteriors = [
            joint_good / (joint_good + joint_bad)
            for joint_bad, joint_good in zip(*joint)
        ]
    return posteriors


def test_posteriors_match_reference_em(spark):
    rng = random.Random(0)
    votes = [
        rng.choices([true_label, 0, -true_label], [6, 3, 1], k=4)
        for true_label in [1] * 140 + [-1] * 60
    ]
    votes_df = create_local_table(spark, zip(votes), "votes array<int>")
    results = votes_df.select(
        LabelModel.fit(votes_df, 4).posterior(col("votes"))
    ).collect()
    assert [prob for (prob,) in results] == pytest.approx(
        reference_em_posteriors(votes), abs=1e-6
    )


def test_features_and_scores_match_python_reference(spark, classifier):
    scored_df = classifier.score(documents(spark, make_corpus(range(25))))
    for row in scored_df.withColumn(
        "measures", text_features.measures(col("text"))
    ).collect():
        doc_words = row.text.split()
        characters, bigrams = "".join(doc_words), list(pairwise([None, *doc_words]))
        non_repeated_words = [word for prev_word, word in bigrams if word != prev_word]
        assert row.measures.asDict() == pytest.approx(
            {
                "words": len(doc_words),
                "letters": sum(map(str.isalpha, characters)) / len(characters),
                "capitals": sum(map(str.isupper, characters)) / len(characters),
                "symbols": sum(character in "#|!" for character in characters)
                / len(doc_words),
                "plain_words": sum(
                    bool(re.fullmatch(r"[A-Za-z][a-z]*[.!]?", word))
                    for word in non_repeated_words
                )
                / len(doc_words),
                "stutter": 1 - len(non_repeated_words) / len(doc_words),
                "distinct_pairs": len(set(bigrams)) / len(doc_words),
                "stop_words": sum(
                    word in text_features.STOP_WORDS for word in non_repeated_words
                )
                / len(doc_words),
            }
        )
        shapes = [
            re.sub("[A-Z]+", "A", re.sub("[a-z]+", "a", word))
            for word in non_repeated_words
        ]
        hashes = [zlib.crc32(word.encode()) for word in doc_words] + [
            zlib.crc32(shape.encode(), 1) for shape in shapes
        ]
        buckets = np.array(
            hashes + [0] * (len(doc_words) - len(non_repeated_words))
        ) % len(classifier.weights)
        log_odds = classifier.bias + classifier.weights[buckets].sum() / len(doc_words)
        assert row.score == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_classifies_unseen_documents_without_training_labels(spark, classifier):
    scored_rows = classifier.score(
        documents(spark, make_corpus(range(2000, 2200)))
    ).collect()
    assert [row.kept for row in scored_rows] == [
        row.doc_id % 5 > 0 for row in scored_rows
    ]


def test_scores_every_edge_case_and_duplicate_row(spark, classifier):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS] * 2)
    )
    scored_rows = classifier.score(docs_df).collect()
    scores = [row.score for row in scored_rows]
    assert scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    assert [row.kept for row in scored_rows[-2:]] == [False, True]
    assert {row.features for row in scored_rows} == {"mine"}


def test_classifier_fitted_on_empty_input_returns_neutral_score(spark):
    model = QualityClassifier.fit(documents(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    assert model.score(documents(spark, [(1, make_prose(1))])).first().score == 0.5


def test_sample_dataset_predictions_agree_with_held_out_labels(spark, small_dir):
    labelled_df = quality_scores(spark, small_dir).join(
        spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id"
    )
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.1
