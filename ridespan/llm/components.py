"""Distributed connected components for graphs too large for a single machine.

Each task first contracts its local edges into stars. The large-star and small-star steps of Kiveris
et al. ("Connected Components in MapReduce and Beyond", 2014) then alternate until every component
is one star. Both need only a per-node minimum, so a giant component is never collected in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    posexplode,
    when,
)

from ridespan.llm.arrays import coalesce_arrays
from ridespan.llm.batches import Batches
from ridespan.operators.joins import join_lookup
from ridespan.session import make_rolling_stager

_BUFFER_EDGES = 2**20
_EDGE_BYTES = 48


def _local_stars(batches: Batches) -> Batches:
    """Replace each buffer's edges with one edge per node to its smallest locally reachable node."""
    edges = ([column.to_numpy() for column in batch.columns] for batch in batches)
    for endpoints in coalesce_arrays(edges, _BUFFER_EDGES):
        nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        left, right = node_indices.reshape(2, -1)
        roots = np.arange(len(nodes))
        while len(left):
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(roots, grandparents := roots[roots]):
                roots = grandparents
            roots_differ = roots[left] != roots[right]
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
        is_leaf = nodes != nodes[roots]
        yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _min_neighbours(edges_df: DataFrame, key_alias: str) -> DataFrame:
    return edges_df.groupBy(col("node").alias(key_alias)).agg(
        F.min("root").alias("least")
    )


def _contract_stars(edges_df: DataFrame, n_nodes: int) -> DataFrame:
    """Run one large-star and one small-star step on edges from ``node`` to a smaller ``root``."""
    n_bytes = n_nodes * _EDGE_BYTES
    large_star_df = join_lookup(
        edges_df, _min_neighbours(edges_df, "root"), ["root"], n_bytes=n_bytes
    )
    large_star_df = large_star_df.select(
        "node", coalesce("least", "root").alias("root")
    )
    joined_df = join_lookup(
        large_star_df, _min_neighbours(large_star_df, "node"), ["node"], n_bytes=n_bytes
    )
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined_df.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _convergence_counts(edges_df: DataFrame) -> tuple[int, int]:
    """Count all nodes, and the nodes that are neither the centre nor a leaf of a star."""
    endpoints_df = edges_df.select(
        posexplode(array("root", "node")).alias("is_leaf", "end")
    )
    nodes_df = endpoints_df.groupBy("end").agg(
        ((F.max("is_leaf") == 1) & (count("*") > 1)).alias("open")
    )
    return tuple(nodes_df.agg(count("*"), count_if("open")).first())


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    The input is an edge list with two long columns; self-loops and duplicate edges are allowed.
    Roots have no output row of their own. Only the final result remains in the shared staging
    directory, regardless of the number of iterations.
    """
    stage = make_rolling_stager(edges_df.sparkSession)
    while True:
        edges_df = stage(edges_df.mapInArrow(_local_stars, "node bigint, root bigint"))
        n_nodes, n_unconverged = _convergence_counts(edges_df)
        if not n_unconverged:
            return edges_df
        edges_df = stage(_contract_stars(edges_df, n_nodes))
