"""Prune a fitted decision tree to smaller depths without refitting.

Trees are grown top-down and no split depends on the maximum depth, so truncating a deep tree gives
the same result as fitting with a lower limit. This does not hold for random forests, whose feature
sampling depends on the limit.
"""

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get

from songlab.functions.lists import array_literal


class PrunedTree(Model):
    """A tree that maps each original leaf to the class of the node it was collapsed into."""

    def __init__(self, tree: DecisionTreeClassificationModel, classes: Sequence[int]):
        super().__init__()
        self.tree = tree
        self.classes = classes

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prediction = get(array_literal(self.classes, "int"), "leaf").cast("double")
        return (
            _with_leaf_index(self.tree, dataset)
            .withColumn("prediction", prediction)
            .drop("leaf")
        )


def prune_to_depths(
    tree: DecisionTreeClassificationModel, train_df: DataFrame, depths: Iterable[int]
) -> dict[int, Model]:
    """Return a model for each maximum depth, given the deepest tree and its training data."""
    trees = dict.fromkeys(depths, tree)
    if shallower_depths := [depth for depth in trees if depth < tree.depth]:
        counts_df = (
            _with_leaf_index(tree, train_df)
            .groupBy("leaf", col("label").cast("int"))
            .count()
        )
        leaves, labels, counts = (
            column.to_numpy() for column in counts_df.toArrow().columns
        )
        paths = _leaf_paths(tree)
        for depth in shallower_depths:
            nodes, leaf_to_node = np.unique(
                paths >> (tree.depth - depth), return_inverse=True
            )
            class_counts = np.zeros((len(nodes), tree.numClasses), dtype=np.int64)
            np.add.at(class_counts, (leaf_to_node[leaves], labels), counts)
            trees[depth] = PrunedTree(
                tree, class_counts.argmax(axis=1)[leaf_to_node].tolist()
            )
    return trees


def _with_leaf_index(tree: DecisionTreeClassificationModel, df: DataFrame) -> DataFrame:
    """Add each row's leaf index, with leaves numbered from left to right."""
    predictions_df = tree.transform(df, {tree.leafCol: "leaf"})
    return predictions_df.select(*df.columns, col("leaf").cast("int"))


def _leaf_paths(tree: DecisionTreeClassificationModel) -> np.ndarray:
    """Encode each root-to-leaf path as bits (1 for right), padded to the tree's depth.

    PySpark exposes the tree structure only in the debug string, which indents nodes by depth.
    """
    lines = tree.toDebugString.splitlines()
    indents = np.array([line.index("Predict:") for line in lines if "Predict:" in line])
    widths = 1 << (indents.max() - indents)
    return widths.cumsum() - widths
