"""Compute joint moments for many column pairs in a single scan.

In SQL this requires either one row per pair per input row, or an aggregate too wide to compile.
Instead, each task reduces its Arrow batches with dot products and emits one row per pair.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from ridespan.operators.columns import quoted

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MOMENT_FIELDS = (
    "null_both n_pairs mean_x mean_y sxx syy sxy min_x min_y max_x max_y".split()
)
_N, _MEANS, _PRODUCTS, _MINIMA, _MAXIMA = map(slice, (1, 2, 4, 7, 9), (2, 4, 7, 9, 11))


def _compute_moments(
    x: np.ndarray, y: np.ndarray, has_x: np.ndarray, has_y: np.ndarray
) -> list[float]:
    has_both = has_x & has_y
    null_both = len(x) - np.count_nonzero(has_x | has_y)
    x, y = x[has_both], y[has_both]
    if not len(x):
        return [null_both, 0, 0, 0, 0, 0, 0, np.inf, np.inf, -np.inf, -np.inf]
    means = (x.mean(), y.mean())
    extrema = (x.min(), y.min(), x.max(), y.max())
    x, y = x - means[0], y - means[1]
    return [null_both, len(x), *means, x @ x, y @ y, x @ y, *extrema]


def _merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    merged = first + second
    weight = second[_N] / np.maximum(merged[_N], 1)
    dx, dy = deltas = second[_MEANS] - first[_MEANS]
    merged[_MEANS] = first[_MEANS] + deltas * weight
    merged[_PRODUCTS] += np.array([dx * dx, dy * dy, dx * dy]) * first[_N] * weight
    merged[_MINIMA] = np.minimum(first[_MINIMA], second[_MINIMA])
    merged[_MAXIMA] = np.maximum(first[_MAXIMA], second[_MAXIMA])
    return merged


def _compute_partition_moments(
    pairs: Sequence[tuple[int, int]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def compute_batch_moments(columns: Sequence[np.ndarray]) -> np.ndarray:
        valid = [~np.isnan(column) for column in columns]
        return np.array(
            [
                _compute_moments(columns[a], columns[b], valid[a], valid[b])
                for a, b in pairs
            ]
        ).T

    if pairs:
        batch_arrays = (
            [column.to_numpy(False) for column in batch.columns] for batch in batches
        )
        empty_moments = compute_batch_moments([np.zeros(0)] * 2 * len(pairs))
        moments = reduce(
            _merge, map(compute_batch_moments, batch_arrays), empty_moments
        )
        yield pa.record_batch(
            [np.arange(len(pairs)), *moments], ["pair", *_MOMENT_FIELDS]
        )


def compute_pair_moments(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute each column pair's moments over the ``n_pairs`` rows where both values are present.

    ``pair`` is the index into ``pairs``. ``sxx``, ``syy`` and ``sxy`` are mean-centred sums of
    products. ``min_x``, ``min_y``, ``max_x`` and ``max_y`` give each column's range, and
    ``null_both`` counts the rows where both values are missing.
    """
    names = list(dict.fromkeys(name for pair in pairs for name in pair))
    index_pairs = [(names.index(a), names.index(b)) for a, b in pairs]
    values = df.selectExpr(
        *(f"double({quoted(name)}) AS x{i}" for i, name in enumerate(names))
    )
    schema = ", ".join(["pair bigint", *(f"{name} double" for name in _MOMENT_FIELDS)])
    partial_moments = values.mapInArrow(
        partial(_compute_partition_moments, index_pairs), schema
    )

    pair_window = Window.partitionBy("pair")
    for axis in "xy":
        total = expr(f"sum(n_pairs * mean_{axis})").over(pair_window)
        mean = try_divide(total, F.sum("n_pairs").over(pair_window))
        partial_moments = partial_moments.withColumn(
            f"d{axis}", col(f"mean_{axis}") - mean
        )
    return partial_moments.groupBy("pair").agg(
        *(F.sum(name).cast("bigint").alias(name) for name in ("null_both", "n_pairs")),
        expr("sum(sxx + n_pairs * dx * dx) AS sxx"),
        expr("sum(syy + n_pairs * dy * dy) AS syy"),
        expr("sum(sxy + n_pairs * dx * dy) AS sxy"),
        *(F.min(name).alias(name) for name in _MOMENT_FIELDS[_MINIMA]),
        *(F.max(name).alias(name) for name in _MOMENT_FIELDS[_MAXIMA]),
    )
