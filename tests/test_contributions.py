from dataclasses import replace

import numpy as np
import pytest
from ridespan.learning.contributions import _leaf_contributions, explain
from ridespan.learning.model import train
from ridespan.learning.settings import DEPTHWISE, SYMMETRIC, Settings
from ridespan.learning.trees import Tree, assign_nodes, predict, to_bins
from ridespan.plans.data_folder import trip_path
from ridespan.preparation import MINUTES_CATEGORIES, prepare
from tests.helpers import get_final_plan, trip


@pytest.mark.parametrize("policy", [SYMMETRIC, DEPTHWISE])
def test_contributions_match_row_by_row_tree_traversal(spark, tiny_dir, policy):
    prepared = prepare(spark, trip_path(tiny_dir, "2021-01")).without(
        MINUTES_CATEGORIES
    )
    model = train(prepared, Settings(iterations=6, depth=4, grow_policy=policy)).model
    ensemble = model.ensemble
    explained_df = explain(model, prepared.trips)
    assert get_final_plan(explained_df).count("ArrowEvalPython") == 1
    pdf = explained_df.toPandas()
    bins = to_bins(
        [pdf[name].to_numpy() for name in model.recipe.features], ensemble.borders
    )
    is_training = ~pdf.is_val.to_numpy()
    expected = np.zeros(bins.shape[::-1])

    for tree in ensemble.trees:
        outputs = predict(bins, [tree])
        node_ids = [assign_nodes(bins, tree.levels[:depth]) for depth in range(5)]
        for i in range(len(pdf)):
            parent_value = outputs[is_training].mean()
            for depth, (features, _) in enumerate(tree.levels, start=1):
                node_outputs = outputs[
                    is_training & (node_ids[depth] == node_ids[depth][i])
                ]
                child_value = (
                    outputs[i]
                    if depth == 4
                    else node_outputs.mean() if len(node_outputs) else parent_value
                )
                expected[i, features[node_ids[depth - 1][i] % len(features)]] += (
                    child_value - parent_value
                )
                parent_value = child_value
    np.testing.assert_allclose(np.stack(pdf.contributions), expected, atol=1e-9)
    np.testing.assert_allclose(pdf.base_value, pdf.prediction[is_training].mean())
    np.testing.assert_allclose(pdf.base_value + expected.sum(axis=1), pdf.prediction)


def test_node_without_training_rows_inherits_parent_value():
    levels = (b"\0", b"\1"), (b"\1\2", b"\1")
    tree = Tree(levels, np.array([1.0, 5.0, 0.0, 9.0]), np.array([3, 1, 0, 0]))
    assert _leaf_contributions(tree, 3).tolist() == [
        [0, -1, 0],
        [0, 3, 0],
        [0, 0, -2],
        [0, 0, 7],
    ]
