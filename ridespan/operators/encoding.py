"""Target encoding: represent each category by the smoothed mean label of its training rows.

The encoding is ``(sum + m * prior) / (count + m)``, where the prior is the mean label of all rows
(Micci-Barreca, SIGKDD Explorations 2001). Categories unseen in training fall back to the prior.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    try_divide,
    when,
)

from ridespan.functions.categories import to_category_string
from ridespan.operators.columns import named
from ridespan.operators.joins import join_lookup, estimate_row_bytes
from ridespan.session import checkpoint_table

SMOOTHING = 10
N_FOLDS = 5
FOLD = "fold"


def encoded_name(feature: str) -> str:
    """Return the name of a feature's encoded column."""
    return f"{feature}_enc"


def melt_categories(
    df: DataFrame, features: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and ``feature``, with its ``category`` as a string."""
    if not features:
        return df.select(
            *id_columns, lit("").alias("feature"), lit("").alias("category")
        ).limit(0)
    category_columns = [
        to_category_string(named(feature)).alias(feature) for feature in features
    ]
    return df.select(*id_columns, *category_columns).unpivot(
        list(id_columns), None, "feature", "category"
    )


def _smoothed_mean(sum_sql: str, count_sql: str, prior: float | None) -> Column:
    return (expr(sum_sql) + SMOOTHING * lit(prior).cast("double")) / (
        expr(count_sql) + SMOOTHING
    )


def _out_of_fold_sum_sql(column: str, fold: int, n_folds: int) -> str:
    """Return SQL that sums a per-fold column over all folds except ``fold``."""
    return " + ".join(f"{column}_{other}" for other in range(n_folds) if other != fold)


@dataclass(frozen=True)
class TargetEncoder:
    """Fitted target encodings, kept in a DataFrame because feature cardinality is unbounded."""

    table: DataFrame
    """One row per ``feature`` and ``category``, with ``n``, ``mean`` and ``encoding``."""
    prior: float | None
    table_bytes: Mapping[str, int]
    """The estimated size of each feature's rows, which determines whether they are broadcast."""
    fold_priors: tuple[float | None, ...] = ()

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], label: str, n_folds: int = 0
    ) -> TargetEncoder:
        """Fit the encodings of all features in one scan of the labelled rows.

        Setting ``n_folds`` enables out-of-fold encoding and requires a ``fold`` column.
        """
        folds = range(n_folds)
        agg_exprs = {"n": f"count({label})", "total": f"sum({label})"}
        for fold in folds:
            agg_exprs[f"n_{fold}"] = f"count(if({FOLD} = {fold}, {label}, NULL))"
            agg_exprs[f"total_{fold}"] = f"sum(if({FOLD} = {fold}, {label}, 0))"
        stats_df = checkpoint_table(
            melt_categories(df, features, [label, FOLD] if n_folds else [label])
            .groupBy("feature", "category")
            .agg(*(expr(sql).alias(name) for name, sql in agg_exprs.items()))
        )

        encoding_inputs = {"encoding": ("total", "n")}
        for fold in folds:
            encoding_inputs[f"encoding_{fold}"] = tuple(
                _out_of_fold_sum_sql(c, fold, n_folds) for c in ("total", "n")
            )
        priors_sql = ", ".join(
            f"try_divide(sum({total}), sum({n}))"
            for total, n in encoding_inputs.values()
        )
        summary_df = stats_df.groupBy("feature").agg(
            F.sum(estimate_row_bytes(stats_df)).alias("n_bytes"),
            expr(f"array({priors_sql})").alias("priors"),
        )
        # One row per feature. Each feature covers all rows, so any of them gives the priors.
        feature_stats = sorted(summary_df.collect())
        priors = (
            feature_stats[0].priors if feature_stats else [None] * len(encoding_inputs)
        )
        encodings = [
            _smoothed_mean(*sum_and_count, prior).alias(name)
            for (name, sum_and_count), prior in zip(encoding_inputs.items(), priors)
        ]
        mean = try_divide("total", "n").alias("mean")
        return cls(
            stats_df.select("feature", "category", "n", mean, *encodings),
            priors[0],
            dict.fromkeys(features, 0)
            | {row.feature: row.n_bytes for row in feature_stats},
            tuple(priors[1:]),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<feature>_enc`` for each feature, using encodings fitted on all training rows."""
        return self._look_up(df, col("encoding"), coalesce("_found", lit(self.prior)))

    def transform_out_of_fold(self, df: DataFrame) -> DataFrame:
        """Encode each training row using only the other folds, to prevent target leakage.

        Rows with a null fold, such as validation rows, are encoded using all folds.
        """
        if not self.fold_priors:
            raise ValueError("This encoder was fitted without folds")
        fold_columns = [f"encoding_{fold}" for fold in range(len(self.fold_priors))]
        fold = col(FOLD)
        indexed_df = df.withColumn(
            "_place",
            when(fold.isNull(), len(fold_columns))
            .when(fold < len(fold_columns), fold)
            .cast("int"),
        )
        # A branch per fold and feature would make the generated code too large for the JVM to compile.
        priors = lit([*self.fold_priors, self.prior]).cast("array<double>")
        encoding = get(coalesce("_found", priors), "_place")
        return self._look_up(
            indexed_df, array(*fold_columns, "encoding"), encoding
        ).drop("_place")

    def _look_up(
        self, df: DataFrame, lookup_value: Column, encoding: Column
    ) -> DataFrame:
        encodings_df = self.table.select(
            col("feature").alias("_feature"),
            # With neither side nullable, the join key needs no null flag.
            to_category_string(col("category")).alias("_category"),
            lookup_value.alias("_found"),
        )
        for feature, n_bytes in self.table_bytes.items():
            lookup_df = encodings_df.filter(col("_feature") == feature).drop("_feature")
            keyed_df = df.withColumn("_category", to_category_string(named(feature)))
            df = (
                join_lookup(keyed_df, lookup_df, ["_category"], n_bytes=n_bytes)
                .withColumn(encoded_name(feature), encoding)
                .drop("_category", "_found")
            )
        return df


def count_unseen_categories(
    df: DataFrame, train_df: DataFrame, features: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Count the categories missing from ``train_df``, and their rows, per group and feature.

    Both sides are aggregated by category before the join to avoid hot keys.
    """
    seen_df = (
        melt_categories(train_df, features).distinct().withColumn("seen", lit(True))
    )
    counts = (
        melt_categories(df, features, keys)
        .groupBy(*keys, "feature", "category")
        .count()
    )
    joined_df = counts.join(seen_df, ["feature", "category"], "left")
    return joined_df.groupBy(*keys, "feature").agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_categories"),
        expr("count_if(seen IS NULL)").alias("n_unseen_categories"),
        expr("sum(if(seen IS NULL, count, 0))").alias("n_unseen_rows"),
    )
