"""Column profiles: missing values, modes, moments and correlations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    max_by,
    posexplode,
    signum,
    stddev_samp,
    struct,
    var_pop,
    when,
)

from ridespan.operators.columns import melt, numeric_columns, quoted
from ridespan.operators.encoding import melt_categories
from ridespan.operators.joins import join_null_safe
from ridespan.operators.literals import add_missing_groups, create_literal_table
from ridespan.operators.pair_moments import compute_pair_moments
from ridespan.operators.quantiles import (
    DEFAULT_GRID,
    quantiles_from_counts,
    value_counts,
)
from ridespan.operators.ranking import top_n_rows, group_window
from ridespan.session import checkpoint_table

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
# Correlations equal to this many decimals are tied, so summation order does not affect ranking.
_TIE_DECIMALS = 9


def count_missing(df: DataFrame) -> DataFrame:
    """Return ``n_rows`` and ``n_missing`` per ``column_name``. NaNs must already be set to null."""
    count_exprs = ", ".join(f"count({quoted(name)})" for name in df.columns)
    counts = df.selectExpr("count(*) AS n_rows", f"array({count_exprs}) AS present")
    counts_by_name = map_from_arrays(lit(df.columns), "present")
    exploded = counts.select(
        explode(counts_by_name).alias("column_name", "n_present"), "n_rows"
    )
    return exploded.selectExpr(
        "column_name", "n_rows", "n_rows - n_present AS n_missing"
    )


def count_missing_patterns(df: DataFrame) -> DataFrame:
    """Return ``n_rows`` for each combination of null columns, given as a sorted list of names."""
    names = sorted(df.columns)
    null_flags = [
        expr(f"{quoted(name)} IS NULL").alias(f"_{i}") for i, name in enumerate(names)
    ]
    missing_names = array(*(when(col(f"_{i}"), name) for i, name in enumerate(names)))
    patterns = df.groupBy(*null_flags).agg(count("*").alias("n_rows"))
    return patterns.select(
        array_compact(missing_names).alias("missing_columns"), "n_rows"
    )


def modes(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Return the most frequent non-null value per group, breaking ties by smallest value.

    The result has ``mode_value``, its ``frequency``, the number of values with that frequency
    (``n_tied``) and ``n_present``. Unlike ``F.mode``, no task holds all distinct values of a group.
    """
    return modes_from_counts(value_counts(df, column, keys), keys)


def modes_from_counts(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`modes` from a value-count table."""
    frequency_groups = counts.groupBy(*keys, "n").agg(
        F.min("value").alias("smallest"), count("*").alias("n_values")
    )
    return frequency_groups.groupBy(*keys).agg(
        max_by("smallest", "n").alias("mode_value"),
        F.max("n").alias("frequency"),
        max_by("n_values", "n").alias("n_tied"),
        expr("sum(n * n_values)").alias("n_present"),
    )


def mode_hit_rates(
    df: DataFrame, column: str, groupings: Sequence[str], holdout_column: str
) -> DataFrame:
    """Compute how often a held-out value equals its group's mode, for each ``grouping`` column.

    Modes are fitted on the remaining rows. ``n_guessed`` counts held-out rows whose group has one.
    """
    is_holdout = col(holdout_column)
    non_null_df = df.filter(col(column).isNotNull())
    melted = melt_categories(non_null_df, groupings, [column, holdout_column])
    counts = melted.groupBy("feature", "category", column).agg(
        count_if(~is_holdout).alias("n_known"), count_if(is_holdout).alias("n_held")
    )
    mode_sort_key = struct((-col("n_known")).alias("rarity"), column, "n_held")
    group_modes = counts.groupBy("feature", "category").agg(
        F.min(when(col("n_known") > 0, mode_sort_key)).alias("mode"),
        F.sum("n_held").alias("n_held"),
    )
    return group_modes.groupBy(col("feature").alias("grouping")).agg(
        F.sum("n_held").alias("n_held_out"),
        expr("sum(if(mode IS NULL, 0, n_held))").alias("n_guessed"),
        expr("try_divide(sum(coalesce(mode.n_held, 0)), sum(n_held))").alias(
            "hit_rate"
        ),
    )


def moments(column: str) -> list[Column]:
    """Build aggregates for a column's ``count``, ``mean``, sample ``std``, ``min`` and ``max``."""
    return [
        count(column).alias("count"),
        avg(column).alias("mean"),
        stddev_samp(column).alias("std"),
        F.min(column).alias("min"),
        F.max(column).alias("max"),
    ]


def moments_from_counts(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`moments` from a value-count table.

    Spark has no weighted variance, and raw sums of squares lose precision. Values with the same
    frequency have equal weight, so the built-in variance is computed per frequency and combined.
    """
    frequency_groups = counts.groupBy(*keys, "n").agg(
        F.sum("n").alias("weight"),
        avg("value").alias("centre"),
        var_pop("value").alias("variance"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    window = group_window(keys, "n")
    mean = expr("sum(weight * centre)").over(window) / F.sum("weight").over(window)
    sum_of_squares = "sum(weight * (variance + pow(centre - mean, 2)))"
    return (
        frequency_groups.withColumn("mean", mean)
        .groupBy(*keys)
        .agg(
            expr("coalesce(sum(weight), 0)").alias("count"),
            F.max("mean").alias("mean"),
            expr(f"sqrt(try_divide({sum_of_squares}, sum(weight) - 1))").alias("std"),
            F.min("min").alias("min"),
            F.max("max").alias("max"),
        )
    )


def describe(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
    grid: Sequence[int] = DEFAULT_GRID,
) -> DataFrame:
    """Compute :func:`moments` and exact quantiles per group in one scan, skipping all-null groups."""
    counts = value_counts(df, column, keys)
    quantiles_df = quantiles_from_counts(counts, quantiles, keys, grid)
    return join_null_safe(moments_from_counts(counts, keys), quantiles_df, keys)


def mean_by_group(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return the ``mean`` and ``count`` of a column's non-null values for each non-null key."""
    groups = df.filter(col(key).isNotNull()).groupBy(key)
    return groups.agg(avg(column).alias("mean"), count(column).alias("count"))


def _correlation_columns(*count_columns: str) -> list[Column]:
    """Build count and correlation columns from a pair's moments, which are null for empty input.

    The correlation is null if either column is constant; ``F.corr`` would fail or return noise.
    """
    has_variance = "min_x < max_x AND min_y < max_y"
    corr = expr(f"if({has_variance}, try_divide(sxy, sqrt(sxx) * sqrt(syy)), NULL)")
    return [
        *(
            coalesce(name, lit(0)).alias(name)
            for name in (*count_columns, "null_both", "n_pairs")
        ),
        when(F.abs(corr) > 1, signum(corr)).otherwise(corr).alias("correlation"),
    ]


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute the Pearson correlation of each ``(column_a, column_b)`` pair in a single scan.

    ``correlation`` uses the ``n_pairs`` rows that have both values; ``null_both`` counts the rows
    that have neither. Use this when each column appears in many pairs, as in a correlation matrix.
    """
    rows = ({"pair": i, "column_a": a, "column_b": b} for i, (a, b) in enumerate(pairs))
    pairs_df = create_literal_table(
        df.sparkSession, rows, "pair long, column_a string, column_b string"
    )
    moments_df = pairs_df.join(compute_pair_moments(df, pairs), "pair", "left")
    return moments_df.select("column_a", "column_b", *_correlation_columns())


def profile_against_anchor(
    df: DataFrame, anchor: str, columns: Sequence[str]
) -> DataFrame:
    """Compute ``n_missing`` and :func:`correlations` with ``anchor`` for each ``column_name``.

    All columns share one narrow aggregate of built-in co-moments, so the scan runs in generated
    code without Python workers. Non-numeric columns get counts only.
    """
    numeric_names = numeric_columns(df)

    def to_double_sql(name: str) -> str:
        template = (
            "nanvl(double({}), NULL)" if name in numeric_names else "nvl2({}, 0D, NULL)"
        )
        return template.format(quoted(name))

    values = [
        f"{to_double_sql(name)} AS `{i}`" for i, name in enumerate(columns or [anchor])
    ]
    pairs = df.selectExpr(f"{to_double_sql(anchor)} AS b", *values).unpivot(
        "b", None, "pair", "a"
    )
    pairs = pairs.selectExpr("*", "nvl2(b, a, NULL) AS x", "nvl2(a, b, NULL) AS y")
    agg_exprs = [
        "count_if(a IS NULL) AS n_missing",
        "count_if(a IS NULL AND b IS NULL) AS null_both",
        "count(x) AS n_pairs",
        *(f"regr_{name}(y, x) AS {name}" for name in ("sxx", "syy", "sxy")),
        *(
            f"{func}({axis}) AS {func}_{axis}"
            for func in ("min", "max")
            for axis in "xy"
        ),
    ]
    moments_df = pairs.groupBy("pair").agg(
        expr(f"struct({', '.join(agg_exprs)}) AS moments")
    )
    # Aggregate the small result into a single-row map so every column is listed even for empty input.
    lookup_df = moments_df.coalesce(1).selectExpr(
        "map_from_entries(collect_list(struct(*))) AS found"
    )
    names = posexplode(lit(list(columns)).cast("array<string>")).alias(
        "pair", "column_name"
    )
    profile = lookup_df.select("found", names).withColumn(
        "moments", expr("found[string(pair)]")
    )
    return profile.select("*", "moments.*").select(
        "column_name", *_correlation_columns("n_missing")
    )


def rank_correlations(df: DataFrame, anchor: str) -> DataFrame:
    """Rank other numeric columns by absolute correlation with ``anchor``; ``place`` 1 is highest."""
    other_columns = numeric_columns(df, without=[anchor])
    profile = profile_against_anchor(df, anchor, other_columns).drop("n_missing")
    abs_corr = F.round(F.abs("correlation"), _TIE_DECIMALS)
    return top_n_rows(
        profile, [abs_corr.desc_nulls_last(), "column_name"], len(other_columns)
    )


def compare_to_baseline(
    df: DataFrame,
    baseline: DataFrame,
    columns: Sequence[str],
    groups: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Compare the null rate and mean of each ``feature`` in each group against the baseline.

    ``groups`` maps key columns to their values. ``n_outside`` counts the group's values outside
    the baseline's min-max range.
    """
    null_rate = expr("avg(int(value IS NULL))")
    expected = melt(baseline, columns, name="feature").groupBy("feature")
    # Safe to broadcast: one row per requested column, regardless of the baseline's size.
    expected = broadcast(
        checkpoint_table(
            expected.agg(null_rate.alias("train_missing_share"), *moments("value"))
        )
    )
    observed = (
        melt(df, columns, list(groups), "feature")
        .join(expected, "feature", "left")
        .groupBy(*groups, "feature")
        .agg(
            null_rate.alias("missing_share"),
            avg("value").alias("mean_value"),
            expr("count_if(value < min OR value > max)").alias("n_outside"),
        )
    )
    observed = add_missing_groups(
        observed, {**groups, "feature": columns}, ["n_outside"]
    )
    return observed.join(expected, "feature", "left").selectExpr(
        *groups,
        "feature",
        "missing_share",
        "mean_value",
        "train_missing_share",
        "mean AS train_mean",
        "std AS train_std",
        "n_outside",
    )
