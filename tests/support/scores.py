"""Reference implementations of the evaluation metrics, and shared assertions for cross-validated predictions."""

import csv
import json
import math
from collections import Counter
from pathlib import Path

import numpy as np


def log_loss(labels, probabilities):
    return -np.mean(
        np.log(np.where(labels, probabilities, 1 - np.asarray(probabilities)))
    )


def rmse(labels, predictions):
    return math.sqrt(np.mean((np.array(labels) - np.array(predictions)) ** 2))


def roc_auc(labels, probabilities):
    """Compute ROC AUC as the probability that a positive example ranks above a negative one."""
    labels = np.array(labels)
    probabilities = np.array(probabilities)
    differences = probabilities[labels == 1, None] - probabilities[labels == 0]
    return (np.sign(differences).mean() + 1) / 2


def column(rows, name):
    return [row[name] for row in rows]


def halves_baseline_error(labels, predictions):
    """Return whether the RMSE is less than half that of a baseline that always predicts the mean."""
    return rmse(labels, predictions) < np.std(labels) / 2


def assert_cross_validated(rows, train_ids, test_ids):
    """Assert that each card has one finite prediction, train cards form five balanced folds, and test cards have no fold."""
    assert sorted(column(rows, "card_id")) == sorted([*train_ids, *test_ids])
    assert all(math.isfinite(row["prediction"]) for row in rows)
    assert {row["card_id"] for row in rows if row["fold"] is None} == set(test_ids)
    fold_sizes = Counter(row["fold"] for row in rows if row["fold"] is not None)
    assert set(fold_sizes) == set(range(5))
    assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1


def read_score_file(output_dir, name):
    """Read the CSV part files of a score output into a dict from card ID to score."""
    scores = {}
    for part_file in Path(output_dir, "scores", name).glob("*.csv"):
        header, *rows = csv.reader(part_file.read_text().splitlines())
        assert header == ["card_id", "target"]
        scores |= {card_id: float(score) if score else None for card_id, score in rows}
    return scores


def read_report(output_dir, name):
    return json.loads(Path(output_dir, "reports", f"{name}.json").read_text())
