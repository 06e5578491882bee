"""A random forest trained with MLlib and evaluated as a column expression, so that it can score array elements."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, lit, when

from cardscope.functions.arithmetic import constant_array
from cardscope.llm.columns import let
from cardscope.runtime import files
from cardscope.runtime.scratch import new_scratch_path

_NODE_SCHEMA = "struct<feature int, threshold double, low int, high int, chance double>"


@dataclass(frozen=True)
class Forest:
    """The flattened ``nodes`` of all trees, with each tree's root index in ``roots``. Leaves point to themselves."""

    nodes: tuple[dict, ...]
    roots: tuple[int, ...]
    depth: int

    @classmethod
    def fit(
        cls, examples_df: DataFrame, num_trees: int, max_depth: int, seed: int
    ) -> Self:
        """Train on a ``features`` column (array of doubles) and a boolean ``label`` column."""
        spark = examples_df.sparkSession
        train_df = examples_df.select(
            array_to_vector("features").alias("features"), col("label").cast("double")
        )
        classifier = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="0.5",
            seed=seed,
        )
        # Save the model and read back its node table, which is how MLlib publicly exposes the trees.
        model_path = new_scratch_path(spark, "forest")
        classifier.fit(train_df).save(model_path)
        saved_nodes = sorted(
            (row.treeID, row.nodeData)
            for row in spark.read.parquet(files.join(model_path, "data")).collect()
        )
        node_indices = {
            (tree_id, node.id): index
            for index, (tree_id, node) in enumerate(saved_nodes)
        }
        nodes = [
            {
                "feature": max(node.split.featureIndex, 0),
                "threshold": next(iter(node.split.leftCategoriesOrThreshold), 0.0),
                "low": node_indices.get((tree_id, node.leftChild), index),
                "high": node_indices.get((tree_id, node.rightChild), index),
                "chance": sum(node.impurityStats[1:]) / max(sum(node.impurityStats), 1),
            }
            for index, (tree_id, node) in enumerate(saved_nodes)
        ]
        return cls(
            tuple(nodes),
            tuple(node_indices[tree_id, 0] for tree_id in range(num_trees)),
            max_depth,
        )

    def chance(self, features: Column) -> Column:
        """Predict the positive-class probability: the positive rate of the leaf reached, averaged over all trees."""
        nodes = constant_array(self.nodes, _NODE_SCHEMA)

        def average_predictions(values: Column) -> Column:
            def select_child(node_index: Column, _level: Column) -> Column:
                node = nodes[node_index]
                return when(
                    values[node["feature"]] <= node["threshold"], node["low"]
                ).otherwise(node["high"])

            def add_prediction(acc: Column, root: Column) -> Column:
                return (
                    acc
                    + nodes[
                        aggregate(
                            constant_array(range(self.depth), "int"), root, select_child
                        )
                    ]["chance"]
                )

            return aggregate(
                constant_array(self.roots, "int"), lit(0.0), add_prediction
            ) / len(self.roots)

        return let(features, average_predictions)
