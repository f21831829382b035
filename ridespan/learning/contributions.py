"""Decompose predictions into per-feature contributions (Saabas, 2014).

A node's value is the mean output of its tree for the training rows that reached it. Each split on
a row's decision path changes that value, and the change is attributed to the split's feature. The
path depends only on the leaf, so contributions are precomputed per leaf and looked up for each row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
)

from ridespan.learning.boosting import Ensemble
from ridespan.learning.model import PREDICTION, DurationModel, get_feature_columns
from ridespan.learning.trees import Tree, assign_nodes, to_bins
from ridespan.operators.columns import named, require_columns
from ridespan.operators.encoding import encoded_name
from ridespan.operators.ranking import top_n_rows

BASE_VALUE = "base_value"
CONTRIBUTIONS = "contributions"


def _node_values(tree: Tree) -> Iterator[np.ndarray]:
    """Yield node values by depth, root first. Empty internal nodes inherit their parent's value."""
    values = np.zeros(1)
    for depth in range(len(tree.levels)):
        counts = tree.counts.reshape(2**depth, -1).sum(axis=1)
        sums = (tree.counts * tree.leaves).reshape(2**depth, -1).sum(axis=1)
        values = np.where(
            counts, sums / np.maximum(counts, 1), values[np.arange(2**depth) // 2]
        )
        yield values
    yield tree.leaves


def _leaf_contributions(tree: Tree, n_features: int) -> np.ndarray:
    """Compute the per-feature contributions along the decision path to each leaf."""
    contributions, (parent_values, *level_values) = np.zeros(
        (1, n_features)
    ), _node_values(tree)
    for (features, _), values in zip(tree.levels, level_values):
        children = np.arange(len(values))
        split_features = np.resize(
            np.frombuffer(features, np.uint8), len(parent_values)
        )
        contributions = contributions[children // 2]
        contributions[children, split_features[children // 2]] += (
            values - parent_values[children // 2]
        )
        parent_values = values
    return contributions


def _contributions_column(ensemble: Ensemble, features: list[str]) -> Column:
    borders = ensemble.borders
    base = ensemble.base
    trees = ensemble.trees

    @arrow_udf(f"{PREDICTION} double, {CONTRIBUTIONS} array<double>")
    def explain_batch(*columns: pa.Array) -> pa.Array:
        bins = to_bins(
            [column.to_numpy(zero_copy_only=False) for column in columns], borders
        )
        outputs = np.zeros(bins.shape[1])
        contributions = np.zeros(bins.shape[::-1])
        for tree in trees:
            leaves = assign_nodes(bins, tree.levels)
            outputs += tree.leaves.take(leaves)
            contributions += _leaf_contributions(tree, len(bins)).take(leaves, axis=0)
        row_contributions = pa.ListArray.from_arrays(
            np.arange(len(outputs) + 1) * len(bins), contributions.ravel()
        )
        return pa.StructArray.from_arrays(
            [base + outputs, row_contributions], [PREDICTION, CONTRIBUTIONS]
        )

    return explain_batch(*(named(feature).cast("double") for feature in features))


def explain(model: DurationModel, prepared_trips: DataFrame) -> DataFrame:
    """Add ``prediction``, and the ``base_value`` and ``contributions`` that sum to it.

    The base value is the mean prediction over the training rows as encoded during fitting.
    Contributions follow the model's feature order. This is a row-wise transformation, so it also
    works on streaming DataFrames.
    """
    ensemble, recipe = model.ensemble, model.recipe
    if any(tree.counts is None for tree in ensemble.trees):
        raise ValueError(
            "This model was exported without its leaves' row counts; train it again"
        )
    base_value = ensemble.base + sum(
        next(_node_values(tree)).item() for tree in ensemble.trees
    )
    encoded_df = model.encoder.transform(
        require_columns(prepared_trips, recipe.features)
    )
    output_cols = {
        PREDICTION: col(f"_explanation.{PREDICTION}"),
        BASE_VALUE: lit(base_value),
        CONTRIBUTIONS: col(f"_explanation.{CONTRIBUTIONS}"),
    }
    explained_df = encoded_df.withColumn(
        "_explanation", _contributions_column(ensemble, get_feature_columns(recipe))
    )
    return explained_df.withColumns(output_cols).drop(
        "_explanation", *map(encoded_name, recipe.categorical)
    )


def summarise_contributions(model: DurationModel, explained_df: DataFrame) -> DataFrame:
    """Return each feature's mean signed and absolute contribution; ``place`` 1 has most impact."""
    features = list(model.recipe.features)
    feature_contributions = explode(
        map_from_arrays(lit(features), CONTRIBUTIONS)
    ).alias("feature", "part")
    means_df = (
        explained_df.select(feature_contributions)
        .groupBy("feature")
        .agg(
            avg("part").alias("mean_contribution"),
            avg(F.abs("part")).alias("mean_absolute"),
        )
    )
    return top_n_rows(means_df, [desc("mean_absolute"), "feature"], len(features))
