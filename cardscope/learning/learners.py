"""Common learner interface and random forests on Spark MLlib."""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cardscope.learning.trees import BoostedTrees
from cardscope.runtime import files
from cardscope.runtime.concurrency import map_concurrently

_PREDICTION_COL = "_prediction"
_CONSTANT_MODEL_FILE = "constant"


def depth_for_leaves(num_leaves: int) -> int:
    """Convert a leaf count to the nearest full-tree depth, since MLlib limits depth rather than leaves."""
    return round(math.log2(num_leaves))


@dataclass(frozen=True)
class ConstantModel:
    """Fallback model that predicts a constant when there is no training data."""

    value: float

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.withColumn(output_col, lit(self.value))

    def save(self, path: str) -> None:
        files.write_text(
            SparkSession.active(),
            files.join(path, _CONSTANT_MODEL_FILE),
            repr(self.value),
        )

    def split_counts(self) -> Counter[int]:
        return Counter()


@dataclass(frozen=True)
class ForestModel:
    fitted: RandomForestRegressionModel

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        return self.fitted.transform(df).withColumnRenamed(_PREDICTION_COL, output_col)

    def save(self, path: str) -> None:
        """Save the model in MLlib's native format."""
        self.fitted.write().overwrite().save(path)

    def predict_with_first(
        self, df: DataFrame, sizes: Sequence[int], name_template: str
    ) -> DataFrame:
        """Add one prediction column for each N in ``sizes``, using only the first N trees."""
        trees = self.fitted.trees
        scored_df = self.predict(df, "_all")
        prediction_sum = col("_all") * len(trees)
        predictions = {len(trees): col("_all")}
        for size in reversed(range(min(sizes), len(trees))):
            scored_df = (
                trees[size].setPredictionCol(f"_tree_{size}").transform(scored_df)
            )
            prediction_sum -= col(f"_tree_{size}")
            predictions[size] = prediction_sum / size
        return scored_df.select(
            *df.columns,
            *(predictions[size].alias(name_template.format(size)) for size in sizes),
        )


Model = BoostedTrees | ForestModel | ConstantModel


def load_model(path: str) -> Model:
    """Load a saved boosted model or its constant fallback."""
    spark = SparkSession.active()
    constant_path = files.join(path, _CONSTANT_MODEL_FILE)
    if files.exists(spark, constant_path):
        return ConstantModel(float(files.read_text(spark, constant_path)))
    return BoostedTrees.from_node_table(spark.read.parquet(path))


class Learner(Protocol):
    def fit(self, df: DataFrame) -> Model:
        """Fit a model on all rows."""

    def fit_each(self, df: DataFrame, holdout_masks: Sequence[Column]) -> list[Model]:
        """Fit one model per holdout mask, training on the rows that are not held out."""


@dataclass(frozen=True)
class RandomForestLearner:
    """Random forest regressor. ``max_features`` is ``"all"``, ``"onethird"`` or the number of features per split."""

    trees: int = 81
    min_leaf: int = 31
    max_depth: int = 10
    max_features: str = "80"
    max_bins: int = 32
    seed: int = 22

    def fit(self, df: DataFrame) -> ForestModel:
        estimator = RandomForestRegressor(
            predictionCol=_PREDICTION_COL,
            numTrees=self.trees,
            minInstancesPerNode=self.min_leaf,
            maxDepth=self.max_depth,
            featureSubsetStrategy=self.max_features,
            maxBins=self.max_bins,
            seed=self.seed,
        )
        return ForestModel(estimator.fit(df))

    def fit_each(
        self, df: DataFrame, holdout_masks: Sequence[Column]
    ) -> list[ForestModel]:
        return map_concurrently(
            df.sparkSession, lambda mask: self.fit(df.where(~mask)), holdout_masks
        )
