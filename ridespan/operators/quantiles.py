"""Exact and approximate quantiles that never collect a group's values in a single task.

Spark's ``percentile`` holds all distinct values of a group in one task. This module computes value
counts first, then sums them into narrow cells of a logarithmic grid. A cumulative count over the
cells identifies the few that contain the target ranks, and only those are refined.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    floor,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    when,
)

from ridespan.operators.columns import melt, named
from ridespan.operators.joins import join_null_safe
from ridespan.operators.literals import create_literal_table
from ridespan.operators.ranking import group_window

# A grid is a series of resolutions: at resolution b, the values in a cell differ by a factor of at
# most 1 + 2**-b. At resolution 32, a cell holds at most two million distinct doubles for any input.
DEFAULT_GRID = (12, 32)
# Durations are whole microseconds, so even near one day a cell at resolution 20 holds under
# 100,000 distinct values.
DURATION_GRID = (8, 20)
# Bin borders for tree models fall between cells of this resolution.
_BORDER_RESOLUTION = 16

# Offset that makes the logarithm of the smallest positive double positive.
_LOG_OFFSET = 750
_PARTITIONS_PER_LOT = 1024
# The rank error of a KLL sketch of size k has a standard deviation of about 1.15 / k.
_SKETCH_MARGIN = 8
_MAX_SKETCH_SIZE = 2**16 - 1


def _cell_index(resolution: int) -> Column:
    """Return the index of the cell containing ``value``, which is non-decreasing in ``value``."""
    index = f"floor((ln(abs(double(value))) + {_LOG_OFFSET}) * {2**resolution})"
    return expr(
        f"CASE WHEN value > 0 THEN {index} WHEN value < 0 THEN -{index} ELSE 0 END"
    )


def _rows_before(partition_keys: Sequence[str], order: str) -> Column:
    window = group_window(partition_keys, order).orderBy(order)
    return F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, 0)) - col("n")


def _contains_rank_sql(rank: str) -> str:
    return f"({rank} >= below AND {rank} < below + n)"


def value_counts(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences (``n``) of each non-null ``value`` of a column per group."""
    values = df.select(*keys, named(column).alias("value"))
    # Filtering on the count keeps Spark from evaluating a derived column twice per row.
    return values.groupBy(*keys, "value").agg(count("value").alias("n")).filter("n > 0")


def values_at_ranks(
    counts: DataFrame,
    ranks: Sequence[str],
    keys: Sequence[str] = (),
    grid: Sequence[int] = DEFAULT_GRID,
) -> DataFrame:
    """Return the rows of a value-count table that contain the given ranks within their group.

    Each rank is a zero-based SQL expression in terms of ``total``, the group size. The result
    adds ``total`` and ``below``, the number of smaller values.
    """
    rank_filter = " OR ".join(map(_contains_rank_sql, ranks))
    candidates = (
        counts.groupBy(*keys, _cell_index(grid[0]).alias("cell"))
        .agg(F.sum("n").alias("n"))
        .select(
            "*",
            _rows_before(keys, "cell").alias("below"),
            F.sum("n").over(group_window(keys, "cell")).alias("total"),
        )
        .filter(rank_filter)
    )
    for resolution, next_resolution in zip(grid, [*grid[1:], None]):
        parents = candidates.select(
            *keys, col("cell").alias("parent"), "below", "total"
        )
        children = join_null_safe(
            counts.withColumn("parent", _cell_index(resolution)),
            # Without grouping keys there is at most one cell per rank, so broadcasting is safe.
            parents if keys else broadcast(parents),
            [*keys, "parent"],
        )
        if next_resolution:
            cells = children.groupBy(
                *keys,
                "parent",
                "below",
                "total",
                _cell_index(next_resolution).alias("cell"),
            )
            children = cells.agg(F.sum("n").alias("n"))
        n_below = col("below") + _rows_before(
            [*keys, "parent"], "cell" if next_resolution else "value"
        )
        candidates = children.withColumn("below", n_below).filter(rank_filter)
    return candidates.drop("parent")


def quantiles_from_counts(
    counts: DataFrame,
    quantiles: Mapping[str, float],
    keys: Sequence[str] = (),
    grid: Sequence[int] = DEFAULT_GRID,
) -> DataFrame:
    """Compute :func:`exact_quantiles` from the output of :func:`value_counts`."""
    ranks, agg_exprs = [], []
    for name, quantile in quantiles.items():
        if not 0 <= quantile <= 1:
            raise ValueError(
                f"Quantile {name} must lie between 0 and 1, not {quantile}"
            )
        # Use integer arithmetic: floating-point error can shift a position off an exact rank.
        numerator, denominator = (
            Fraction(quantile).limit_denominator(10**6).as_integer_ratio()
        )
        position = f"(total - 1) * {numerator}"
        lower_rank, upper_rank = (
            f"{position} div {denominator}",
            f"({position} + {denominator - 1}) div {denominator}",
        )
        low, high = (
            f"max(if({_contains_rank_sql(rank)}, double(value), NULL))"
            for rank in (lower_rank, upper_rank)
        )
        weight = f"max({position} % {denominator}) / {denominator}"
        ranks += [lower_rank, upper_rank]
        agg_exprs.append(expr(f"{low} + ({high} - {low}) * ({weight})").alias(name))
    return values_at_ranks(counts, ranks, keys, grid).groupBy(*keys).agg(*agg_exprs)


def exact_quantiles(
    df: DataFrame,
    column: str,
    quantiles: Mapping[str, float],
    keys: Sequence[str] = (),
    grid: Sequence[int] = DEFAULT_GRID,
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of a column's non-null values in one scan.

    ``quantiles`` maps output names to probabilities. Returns one row per group with a non-null
    value. Without ``keys``, always returns one row, which is all null if the column is empty.
    """
    return quantiles_from_counts(value_counts(df, column, keys), quantiles, keys, grid)


def approx_quantiles(
    df: DataFrame,
    column: str,
    quantiles: Sequence[float],
    rank_error: float,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the exact ``n_present`` and an array of sketch-based quantile ``estimates`` per group.

    Each estimate is an input value, cast to double, whose rank is off by at most ``rank_error``
    times ``n_present``. This bound is seven standard deviations of Spark's KLL sketch, which is
    randomised, so reruns may differ within it. Sketches are first merged per batch of partitions
    so that no single task has to merge them all.
    """
    sketch_size = math.ceil(_SKETCH_MARGIN / rank_error)
    if sketch_size > _MAX_SKETCH_SIZE:
        raise ValueError(
            f"No sketch keeps a rank error of {rank_error}; take exact quantiles"
        )
    batch_id = floor(spark_partition_id() / _PARTITIONS_PER_LOT).alias("lot")
    values = df.select(*keys, batch_id, named(column).cast("double").alias("value"))
    sketches = values.groupBy(*keys, "lot").agg(
        kll_sketch_agg_double("value", sketch_size).alias("sketch")
    )
    merged = sketches.groupBy(*keys).agg(
        kll_merge_agg_double("sketch", sketch_size).alias("sketch")
    )
    estimates = kll_sketch_get_quantile_double(
        "sketch", lit(list(map(float, quantiles)))
    )
    with_counts = merged.withColumn("n_present", kll_sketch_get_n_double("sketch"))
    return with_counts.withColumn(
        "estimates", when(col("n_present") > 0, estimates)
    ).drop("sketch")


def _bucket_counts(df: DataFrame, borders: Mapping[str, Sequence[float]]) -> DataFrame:
    """Count values per ``feature`` and ``bucket`` (the number of distinct borders below a value)."""
    # Bucketizer assigns a value equal to a split to the upper bucket, and needs at least one split.
    splits = [
        [
            -math.inf,
            *(math.nextafter(edge, math.inf) for edge in edges or [0.0]),
            math.inf,
        ]
        for edges in borders.values()
    ]
    bucket_columns = [f"_bucket_{name}" for name in borders]
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=list(borders), outputCols=bucket_columns
    )
    bucketed = bucketizer.transform(df).select(bucket_columns).toDF(*borders)
    return (
        bucketed.unpivot([], None, "feature", "bucket")
        .groupBy("feature", "bucket")
        .count()
    )


def approx_borders(
    df: DataFrame, columns: Sequence[str], n_borders: int, rank_error: float
) -> DataFrame:
    """Estimate exactly ``n_borders`` bin borders per ``feature`` and count values at or below each.

    One scan finds the borders and a second computes counts. Repeated values can duplicate borders.
    """
    quantiles = [border_no / (n_borders + 1) for border_no in range(1, n_borders + 1)]
    estimates_df = approx_quantiles(
        melt(df, columns), "value", quantiles, rank_error, ["column_name"]
    )
    # Safe to collect: one row per requested column.
    estimates = {
        name: (n_present, borders)
        for name, n_present, borders in estimates_df.collect()
    }
    rows = []
    distinct_borders = {name: [] for name in columns}
    for name in columns:
        n_present, borders = estimates.get(name, (0, None))
        for border_no, border in enumerate(borders or [None] * n_borders, start=1):
            rows.append(
                dict(
                    feature=name,
                    border_no=border_no,
                    n_present=n_present,
                    border=border,
                )
            )
            if border is not None and border not in distinct_borders[name]:
                rows[-1]["bucket"] = len(distinct_borders[name])
                distinct_borders[name].append(border)

    schema = (
        "feature string, border_no int, n_present bigint, border double, bucket double"
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("feature").orderBy("border_no")
    )
    return (
        create_literal_table(df.sparkSession, rows, schema)
        .join(_bucket_counts(df, distinct_borders), ["feature", "bucket"], "left")
        .withColumn("n_at_or_below", coalesce(cumulative_count, lit(0)))
        .drop("bucket", "count")
    )


def equal_frequency_borders(
    df: DataFrame, columns: Sequence[str], n_borders: int
) -> DataFrame:
    """Return up to ``n_borders`` equal-frequency borders per column as ``(column_name, border)``.

    A low-cardinality column is split between all of its distinct values. Borders come from exact
    cell counts, so unlike sketch estimates they do not depend on how the rows are partitioned.
    """
    cells = (
        melt(df, columns)
        .filter("value IS NOT NULL")
        .groupBy("column_name", _cell_index(_BORDER_RESOLUTION).alias("cell"))
        .agg(count("*").alias("n"), F.max("value").alias("border"))
    )
    column_window = Window.partitionBy("column_name")
    ranked = cells.select(
        "*",
        _rows_before(["column_name"], "cell").alias("below"),
        F.sum("n").over(column_window).alias("total"),
        count("*").over(column_window).alias("n_cells"),
    )
    n_bins = n_borders + 1
    is_bin_end = f"below * {n_bins} div total < (below + n) * {n_bins} div total"
    border_cells = ranked.filter(
        f"below + n < total AND (n_cells <= {n_bins} OR {is_bin_end})"
    )
    return border_cells.select("column_name", "border")
