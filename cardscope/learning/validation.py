"""Cross-validation that keeps its out-of-fold predictions, which MLlib's ``CrossValidator`` discards."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from cardscope.learning.boosting import TrainingTarget
from cardscope.learning.layout import (
    max_forest_partitions,
    estimate_partitions,
    checkpoint_sorted,
)
from cardscope.learning.learners import (
    ConstantModel,
    RandomForestLearner,
    Learner,
    Model,
)
from cardscope.learning.tasks import ALL, task_label
from cardscope.learning.vectors import (
    FEATURES,
    LABEL,
    estimate_stored_width,
    get_vector_width,
)
from cardscope.operators.ordering import assign_balanced_folds
from cardscope.operators.relational import union_all, union_with_label


def get_train_rows(vectors_df: DataFrame, task: str = ALL) -> DataFrame:
    """Return the feature vectors and labels of the training cards that have a label for ``task``."""
    return vectors_df.select(
        "card_id", "target", task_label(lit(task)).alias(LABEL), FEATURES
    ).dropna(subset=LABEL)


def get_test_rows(vectors_df: DataFrame) -> DataFrame:
    """Return the feature vectors of the test cards."""
    return vectors_df.where(col("split") == "test").select("card_id", FEATURES)


def mean_prediction(models: Sequence[Model], df: DataFrame) -> DataFrame:
    """Return ``(card_id, prediction)`` with the prediction averaged over all models."""
    model_cols = [f"_model_{i}" for i in range(len(models))]
    for col_name, model in zip(model_cols, models):
        df = model.predict(df, col_name)
    return df.select(
        "card_id", (sum(map(col, model_cols)) / len(model_cols)).alias("prediction")
    )


@dataclass(frozen=True)
class Folds:
    """Labelled rows with a ``fold`` column, and the row count of each fold."""

    rows: DataFrame
    sizes: tuple[int, ...]

    @classmethod
    def of(
        cls, df: DataFrame, num_folds: int, seed: int, forest_trees: int = 0
    ) -> Self:
        """Randomly assign the rows to ``num_folds`` equal-sized folds, then partition and checkpoint them for training.

        Folds for random forests of up to ``forest_trees`` trees are stored in fewer, larger partitions.
        """
        folds_df = df.join(
            assign_balanced_folds(df, "card_id", num_folds, seed).hint("merge"),
            "card_id",
        )
        num_rows, width = df.count(), get_vector_width(df)
        num_partitions = estimate_partitions(
            num_rows,
            width if forest_trees else estimate_stored_width(df, width),
            width * RandomForestLearner.max_bins,
        )
        if forest_trees:
            num_partitions = min(
                num_partitions, max_forest_partitions(num_rows, width, forest_trees)
            )
        return cls.dealt(checkpoint_sorted(folds_df, num_partitions), num_folds)

    @classmethod
    def dealt(cls, df: DataFrame, num_folds: int) -> Self:
        """Create folds from materialised rows that already have a ``fold`` column."""
        sizes = dict(df.groupBy("fold").count().collect())
        return cls(df, tuple(sizes.get(fold, 0) for fold in range(num_folds)))

    def relabelled(self, label: Column) -> Self:
        """Return the same folds with a new label, dropping the rows where it is null."""
        return self.dealt(
            self.rows.withColumn(LABEL, label).dropna(subset=LABEL), len(self.sizes)
        )

    def held_out(self, fold: int) -> DataFrame:
        return self.rows.where(col("fold") == fold)

    def target(self, fold: int) -> TrainingTarget:
        return TrainingTarget(col(LABEL), col("fold") == fold)

    @property
    def trainable(self) -> list[int]:
        """The folds that leave a non-empty training set when held out."""
        return [fold for fold, size in enumerate(self.sizes) if size < sum(self.sizes)]

    def fit(self, learner: Learner, without_rows: float = 0.0) -> list[Model]:
        """Fit one model per fold on the other folds. A model with no training rows predicts ``without_rows``.

        Boosting uses the held-out fold for early stopping, so scores on that fold are slightly optimistic.
        """
        holdout_filters = [col("fold") == fold for fold in self.trainable]
        models_by_fold = (
            dict(zip(self.trainable, learner.fit_each(self.rows, holdout_filters)))
            if holdout_filters
            else {}
        )
        return [
            models_by_fold.get(fold, ConstantModel(without_rows))
            for fold in range(len(self.sizes))
        ]

    def out_of_fold(self, models: Sequence[Model]) -> DataFrame:
        """Return each row's ``prediction`` from the model that held out its fold."""
        scored_dfs = (
            model.predict(self.held_out(fold), "prediction")
            for fold, model in enumerate(models)
        )
        return union_all(
            df.select("card_id", "fold", LABEL, "prediction") for df in scored_dfs
        )

    def predictions(self, models: Sequence[Model], test_df: DataFrame) -> DataFrame:
        """Return ``(card_id, split, fold, label, prediction)``.

        Training rows get their out-of-fold prediction, and ``test_df`` rows get the mean over all models.
        """
        combined_df = union_with_label(
            "split",
            {
                "train": self.out_of_fold(models),
                "test": mean_prediction(models, test_df),
            },
        )
        return combined_df.select("card_id", "split", "fold", LABEL, "prediction")

    def cross_validate(self, learner: Learner, test_df: DataFrame) -> DataFrame:
        """Fit one model per fold and return their ``predictions``."""
        return self.predictions(self.fit(learner), test_df)
