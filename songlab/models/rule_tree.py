"""An interpretable decision tree that supports categorical features of any cardinality.

Spark ML stores a bin for every category of every node in one array, which does not scale to
artists and releases. Here each level takes a few aggregations. Numeric features are binned by
quantile. Categories are rebinned at each node by their most overrepresented genre relative to the
node's distribution. Only the per-bin genre counts are collected to the driver to choose splits;
the category values stay in DataFrames.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from songlab.functions.lists import array_literal
from songlab.operators.joins import Lookup
from songlab.operators.ranking import exact_quantiles
from songlab.operators.statistics import unpivot_finite_values
from songlab.sources.storage import checkpoint
from songlab.sources.tables import create_local_df, stage_table

NUMERIC_BINS = 32

_NODES_SCHEMA = "node int, feature string, threshold double, n_tracks long, genre string, n_genre long"
_SPLITS_SCHEMA = "node int, feature string, left_bins array<int>"

# Smaller impurity decreases are treated as rounding error.
_MIN_GAIN = 1e-12


@dataclass(frozen=True)
class Split:
    """A split on one feature: the bins assigned to the left child and their genre counts."""

    feature: str
    left_bins: list[int]
    left_counts: np.ndarray


def fit_rule_tree(
    tracks: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    max_depth: int = 10,
    min_leaf_rows: int = 25,
) -> DataFrame:
    """Fit a Gini tree for ``genre`` on tracks without missing values; return one row per node.

    The root is node 1, and the children of n are 2n and 2n + 1. Numeric values up to ``threshold``
    and categories in ``left_values`` go to the left child, 2n. ``genre`` is the node's most
    frequent genre, with ties broken by sort order.
    """
    spark = tracks.sparkSession
    genre_counts = dict(sorted(tracks.groupBy("genre").count().collect()))
    genres = list(genre_counts)
    edges = _bin_edges(tracks, numeric_cols)
    assigned_df = tracks.select(
        lit(1).alias("node"),
        (array_position(array_literal(genres, "string"), col("genre")) - 1).alias(
            "label"
        ),
        *[_bin_index(name, edges.get(name, [])) for name in numeric_cols],
        *categorical_cols,
    )
    counts_by_node = {1: np.array(list(genre_counts.values()))} if genre_counts else {}
    splits, active_nodes = {}, list(counts_by_node)
    left_value_dfs = [create_local_df(spark, [], "node int, value string")]
    for _ in range(max_depth):
        active_nodes = [
            node
            for node in active_nodes
            if counts_by_node[node].sum() >= 2 * min_leaf_rows
        ]
        if not active_nodes:
            break
        assigned_df = stage_table(assigned_df.where(col("node").isin(active_nodes)))
        category_bins_df = _bin_categorical_values(
            assigned_df,
            categorical_cols,
            {node: counts_by_node[node] for node in active_nodes},
        )
        bin_counts = _bin_counts(assigned_df, numeric_cols, category_bins_df)
        best_splits = dict(
            _find_best_splits(
                bin_counts, counts_by_node, categorical_cols, min_leaf_rows
            )
        )
        for node, split in best_splits.items():
            counts_by_node[2 * node] = split.left_counts
            counts_by_node[2 * node + 1] = counts_by_node[node] - split.left_counts
        assigned_df, left_values_df = _apply_splits(
            assigned_df, category_bins_df, best_splits, numeric_cols, categorical_cols
        )
        splits.update(best_splits)
        left_value_dfs.append(left_values_df)
        active_nodes = [2 * node + side for node in best_splits for side in (0, 1)]

    def build_node_row(node: int) -> tuple:
        split = splits.get(node)
        counts = counts_by_node[node]
        feature = split and split.feature
        threshold = (
            edges[feature][max(split.left_bins)] if feature in numeric_cols else None
        )
        return (
            node,
            feature,
            threshold,
            counts.sum(),
            genres[counts.argmax()],
            counts.max(),
        )

    left_values = sort_array(collect_list("value")).alias("left_values")
    node_values_df = (
        reduce(DataFrame.union, left_value_dfs).groupBy("node").agg(left_values)
    )
    return (
        create_local_df(spark, map(build_node_row, counts_by_node), _NODES_SCHEMA)
        .join(node_values_df, "node", "left")
        .select(
            "node",
            "feature",
            "threshold",
            "left_values",
            "n_tracks",
            "genre",
            "n_genre",
        )
    )


def _bin_edges(
    tracks: DataFrame, numeric_cols: Sequence[str]
) -> dict[str, list[float]]:
    value_counts_df = (
        unpivot_finite_values(tracks, numeric_cols).groupBy("measure", "value").count()
    )
    probabilities = {f"edge_{n}": n / NUMERIC_BINS for n in range(1, NUMERIC_BINS)}
    quantiles_df = exact_quantiles(
        value_counts_df, ["measure"], "value", "count", probabilities
    )
    return {name: sorted(set(edges)) for name, *edges in quantiles_df.collect()}


def _bin_index(name: str, edges: Sequence[float]) -> Column:
    lower_edges = F.filter(
        array_literal(edges, "double"), lambda edge: edge < col(name)
    )
    return size(lower_edges).alias(name)


def _bin_categorical_values(
    assigned_df: DataFrame,
    categorical_cols: Sequence[str],
    counts_by_node: dict[int, np.ndarray],
) -> DataFrame:
    """Return genre counts and bin (most overrepresented genre) per node, feature and category."""
    rows = [
        (node, (counts / counts.sum()).tolist())
        for node, counts in counts_by_node.items()
    ]
    priors_df = create_local_df(
        assigned_df.sparkSession, rows, "node int, shares array<double>"
    )

    def expected_minus_observed(entry: Column) -> Column:
        return struct(
            col("total") * col("shares")[entry.label] - entry["count"], entry.label
        )

    label_counts = collect_list(struct("label", "count")).alias("cells")
    return checkpoint(
        assigned_df.unpivot(
            ["node", "label"], list(categorical_cols), "feature", "value"
        )
        .groupBy("node", "feature", "value", col("label").cast("int").alias("label"))
        .count()
        .groupBy("node", "feature", "value")
        .agg(label_counts, F.sum("count").alias("total"))
        .join(broadcast(priors_df), "node")
        .withColumn("bin", array_min(transform("cells", expected_minus_observed)).label)
        .drop("shares", "total")
    )


def _bin_counts(
    assigned_df: DataFrame, numeric_cols: Sequence[str], category_bins_df: DataFrame
) -> pd.DataFrame:
    """Collect counts by node, feature, bin and label. Result size does not grow with track count."""
    keys = ["node", "feature", "bin", "label"]
    numeric_bins_df = assigned_df.unpivot(
        ["node", "label"], list(numeric_cols), "feature", "bin"
    )
    bins_df = category_bins_df.select(*keys[:3], inline("cells")).union(
        numeric_bins_df.select(*keys, lit(1))
    )
    return bins_df.groupBy(*keys).agg(F.sum("count").alias("n")).toArrow().to_pandas()


def _find_best_splits(
    bin_counts: pd.DataFrame,
    counts_by_node: dict[int, np.ndarray],
    categorical_cols: Sequence[str],
    min_leaf_rows: int,
) -> Iterator[tuple[int, Split]]:
    for node, node_bins in bin_counts.groupby("node"):
        parent_counts = counts_by_node[node]
        best_split = None
        best_purity = _purity(parent_counts) * (1 + _MIN_GAIN)
        for feature, feature_bins in node_bins.groupby("feature"):
            bin_ids, row_indices = np.unique(feature_bins["bin"], return_inverse=True)
            histogram = np.zeros((len(bin_ids), len(parent_counts)), np.int64)
            histogram[row_indices, feature_bins["label"]] = feature_bins["n"]
            order = (
                _order_by_principal_component(histogram)
                if feature in categorical_cols
                else np.arange(len(bin_ids))
            )
            left_counts = histogram[order].cumsum(axis=0)
            is_valid = (
                np.minimum(
                    left_counts.sum(axis=1), (parent_counts - left_counts).sum(axis=1)
                )
                >= min_leaf_rows
            )
            purities = np.where(
                is_valid, _purity(left_counts) + _purity(parent_counts - left_counts), 0
            )
            if purities[split_index := purities.argmax()] > best_purity:
                best_purity = purities[split_index]
                best_split = Split(
                    feature,
                    bin_ids[order[: split_index + 1]].tolist(),
                    left_counts[split_index],
                )
        if best_split:
            yield int(node), best_split


def _purity(counts: np.ndarray) -> np.ndarray:
    """Return track count * (1 - Gini impurity). The best split maximises the sum over children."""
    return np.square(counts, dtype=float).sum(axis=-1) / np.maximum(
        counts.sum(axis=-1), 1
    )


def _order_by_principal_component(histogram: np.ndarray) -> np.ndarray:
    """Order bins by the first principal component of their genre distributions.

    This is the method of Coppersmith, Hong and Hosking.
    """
    bin_sizes = histogram.sum(axis=1, keepdims=True)
    deviations = histogram / bin_sizes - histogram.sum(axis=0) / bin_sizes.sum()
    component = np.linalg.svd(deviations * np.sqrt(bin_sizes), full_matrices=False).Vh[
        0
    ]
    return np.argsort(deviations @ component, kind="stable")


def _apply_splits(
    assigned_df: DataFrame,
    category_bins_df: DataFrame,
    splits: dict[int, Split],
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Assign tracks in split nodes to child nodes. Also return each left child's categories."""
    rows = [(node, split.feature, split.left_bins) for node, split in splits.items()]
    splits_df = broadcast(
        create_local_df(assigned_df.sparkSession, rows, _SPLITS_SCHEMA)
    )
    left_values_df = category_bins_df.join(splits_df, ["node", "feature"]).where(
        "array_contains(left_bins, bin)"
    )
    left_bin_lookup = Lookup.measure(
        left_values_df.select(struct("node", "value").alias("text"), "bin"), "text"
    )

    def get_split_value(columns: Sequence[str]) -> Column:
        return coalesce(*[when(col("feature") == name, col(name)) for name in columns])

    join_key = struct("node", get_split_value(categorical_cols).alias("value"))
    keyed_df = assigned_df.join(splits_df, "node").withColumn("text", join_key)
    goes_left = array_contains(
        "left_bins", coalesce("bin", get_split_value(numeric_cols))
    )
    child_node = 2 * col("node") + when(goes_left, 0).otherwise(1)
    reassigned_df = left_bin_lookup.attach(keyed_df).withColumn("node", child_node)
    return reassigned_df.select(assigned_df.columns), left_values_df.select(
        "node", "value"
    )
