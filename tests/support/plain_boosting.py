"""Reference gradient boosting with exhaustive split search on a small dense matrix, used to verify the library's models."""

import numpy as np


def find_leaf_indices(tree, features):
    """Return the leaf index of each row, traversing the tree one row at a time."""

    def find_leaf(row):
        node = 0
        while tree["left_node"][node] != node:
            node = tree[
                (
                    "left_node"
                    if row[tree["slot"][node]] <= tree["threshold"][node]
                    else "right_node"
                )
            ][node]
        return node

    return np.array([find_leaf(row) for row in features])


def _find_best_split(features, residuals, weights, min_leaf):
    def score_node(mask):
        return (weights[mask] @ residuals[mask]) ** 2 / weights[mask].sum()

    candidates = [
        (score_node(left_mask) + score_node(~left_mask), feature_index, left_mask)
        for feature_index, values in enumerate(features.T)
        for left_mask in (values <= threshold for threshold in np.unique(values))
        if min(left_mask.sum(), (~left_mask).sum()) >= min_leaf
    ]
    return (
        max(candidates, key=lambda candidate: candidate[0])[1:] if candidates else None
    )


def fit_reference_tree(features, residuals, weights, depth, min_leaf):
    """Fit a greedy least-squares tree and return each row's leaf mean and the feature index of each split."""
    split = _find_best_split(features, residuals, weights, min_leaf) if depth else None
    if split is None:
        return np.full(len(features), np.average(residuals, weights=weights)), []
    leaf_means, (feature_index, left_mask) = np.empty(len(features)), split
    split_features = [feature_index]
    for mask in left_mask, ~left_mask:
        leaf_means[mask], child_split_features = fit_reference_tree(
            features[mask], residuals[mask], weights[mask], depth - 1, min_leaf
        )
        split_features += child_split_features
    return leaf_means, split_features


def fit_reference_boosting(features, labels, learner):
    """Fit boosted trees and return the margins of all rows after each round and the feature index of each split."""
    base_score = (
        np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))
        if learner.classify
        else labels.mean()
    )
    margins = [np.full(len(labels), base_score)]
    split_features = []
    for _ in range(learner.rounds):
        predictions = (
            1 / (1 + np.exp(-margins[-1])) if learner.classify else margins[-1]
        )
        weights = (
            predictions * (1 - predictions) + 0.5 / learner.min_leaf
            if learner.classify
            else np.ones(len(labels))
        )
        leaf_means, tree_split_features = fit_reference_tree(
            features,
            (labels - predictions) / weights,
            weights,
            learner.max_depth,
            learner.min_leaf,
        )
        margins.append(margins[-1] + learner.learning_rate * leaf_means)
        split_features += tree_split_features
    return np.array(margins[1:]), split_features


def staged_margins(model, features):
    """Return a fitted model's margins for all rows after each boosting round."""
    tree_outputs = [
        tree["leaf_value"][find_leaf_indices(tree, features)] for tree in model.trees
    ]
    return model.base_score + np.cumsum(tree_outputs, axis=0)
