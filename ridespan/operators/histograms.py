"""Equal-width histograms. Empty bins are kept, and the last bin includes its upper edge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit, posexplode

from ridespan.operators.joins import join_lookup

DEFAULT_BINS = 50


def integer_histogram(
    counts: DataFrame, unit: int, n_bins: int = DEFAULT_BINS
) -> DataFrame:
    """Build an exact histogram from integer value counts, with ``bin``, its edges and ``n``.

    Edges are expressed in multiples of ``unit``. If all values are equal, the range is widened by
    half a unit on each side. Empty input produces no bins.
    """
    low, high = counts.agg(F.min("value"), F.max("value")).first()
    bins_df = counts.sparkSession.range(
        0 if low is None else n_bins, numPartitions=1
    ).toDF("bin")
    if low == high:
        low = (low or 0) - unit // 2
        high = low + unit
    span = high - low
    bin_sql = f"(CAST(value AS DECIMAL(20)) - ({low})) * {n_bins} div {span}"
    grouped_by_bin = counts.groupBy(
        expr(f"least({bin_sql}, {n_bins - 1})").alias("bin")
    )
    return bins_df.join(
        grouped_by_bin.agg(F.sum("n").alias("n")), "bin", "left"
    ).selectExpr(
        "int(bin) AS bin",
        f"({low}D + bin * {span}D / {n_bins}) / {unit} AS lower_edge",
        f"({low}D + (bin + 1) * {span}D / {n_bins}) / {unit} AS upper_edge",
        "coalesce(n, 0) AS n",
    )


def shared_bin_histograms(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    n_bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Count the finite values of several columns in shared bins, so they are comparable.

    Each group has its own range, widened by 0.5 on each side if all its values are equal. The
    result has ``bin``, ``lower_edge`` and ``n_<column>`` for each column.
    """
    values_df = df.select(*keys, posexplode(array(*columns)).alias("series", "value"))
    margin_sql = "if(min(value) = max(value), 0.5D, 0D)"
    ranges_df = values_df.groupBy(*keys).agg(
        expr(f"min(value) - {margin_sql}").alias("low"),
        expr(f"max(value) + {margin_sql}").alias("high"),
    )
    if keys:
        values_df = join_lookup(values_df, ranges_df, keys, "inner")
    else:
        edges = ranges_df.first().asDict()
        values_df = values_df.withColumns(
            {name: lit(edges[name]).cast("double") for name in edges}
        )

    bin_sql = (
        f"int(least(floor((value - low) / (high - low) * {n_bins}), {n_bins - 1}))"
    )
    bin_counts = (
        values_df.filter("value IS NOT NULL")
        .groupBy(
            *keys, "low", "high", expr(f"series * {n_bins} + {bin_sql}").alias("slot")
        )
        .count()
        .groupBy(*keys, "low", "high")
        # A group has at most one entry per bin and column.
        .agg(expr("map_from_entries(collect_list((slot, count)))").alias("counts"))
    )
    return bin_counts.selectExpr(
        "*", f"explode(sequence(0, {n_bins - 1})) AS bin"
    ).selectExpr(
        *keys,
        "bin",
        f"low + bin * (high - low) / {n_bins} AS lower_edge",
        *(
            f"coalesce(counts[{series * n_bins} + bin], 0) AS n_{column}"
            for series, column in enumerate(columns)
        ),
    )
