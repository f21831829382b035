"""Prepare raw trips for modeling: derive features, impute passenger counts, trim and split."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    lit,
    when,
)

from ridespan.functions.numbers import DEFAULT_SEED, strictly_between
from ridespan.functions.trips import (
    calendar_fields,
    minutes_between,
    route_key,
    seconds_between,
)
from ridespan.operators.columns import (
    SchemaError,
    drop_columns,
    melt,
    numeric_columns,
    require_columns,
    select_columns,
    union_by_name,
)
from ridespan.operators.profile import modes, modes_from_counts
from ridespan.operators.quantiles import (
    DURATION_GRID,
    exact_quantiles,
    quantiles_from_counts,
)
from ridespan.operators.split import DRAW, IS_VAL, is_validation, with_draws
from ridespan.session import checkpoint_table, run_in_parallel
from ridespan.sources.files import HadoopFolder
from ridespan.sources.trips import (
    DROPOFF,
    DROPOFF_ZONE,
    SOURCE_MONTH,
    PASSENGER_COUNT,
    PICKUP,
    PICKUP_ZONE,
    VENDOR_ID,
    TripFiles,
    read_trips_by_month,
    read_trips,
)

DURATION = "duration"
DURATION_SEC = "duration_sec"
ROUTE = "pu_do"

# Keep trips whose duration in minutes is strictly between this minimum and this global quantile.
MIN_DURATION = 0.0001
TRIM_QUANTILE = 0.99

# Input columns excluded from all models. Every other input column is a feature.
UNUSED_COLUMNS = (
    PICKUP,
    DROPOFF,
    "ratecodeid",
    "store_and_fwd_flag",
    "payment_type",
    "congestion_surcharge",
    "airport_fee",
)
ZONES = (PICKUP_ZONE, DROPOFF_ZONE)
# Unordered categorical features for each model.
SECONDS_CATEGORIES = (VENDOR_ID, *ZONES)
MINUTES_CATEGORIES = (VENDOR_ID, "hour", "dayofweek", "is_weekend", ROUTE)
# Features that are only available after a trip ends.
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
)

# Duplicates and refunds share this key with the original trip, so they land in the same split.
TRIP_IDENTITY = (PICKUP, DROPOFF, *ZONES)


def with_duration(trips: DataFrame) -> DataFrame:
    """Add ``duration``, the wall-clock minutes from pickup to dropoff."""
    return trips.withColumn(DURATION, minutes_between(PICKUP, DROPOFF))


def with_duration_sec(trips: DataFrame) -> DataFrame:
    """Add ``duration_sec``, the wall-clock seconds from pickup to dropoff."""
    return trips.withColumn(DURATION_SEC, seconds_between(PICKUP, DROPOFF))


def with_features(trips: DataFrame) -> DataFrame:
    """Add the calendar and route features, none of which needs the dropoff time."""
    return trips.withColumns({**calendar_fields(PICKUP), ROUTE: route_key(*ZONES)})


def compute_passenger_fill_value(trips: DataFrame) -> float:
    """Return the most frequent passenger count, choosing the smallest on ties."""
    return _require_fill_value(modes(trips, PASSENGER_COUNT).first().mode_value)


def _require_fill_value(value: float | None) -> float:
    if value is None:
        raise ValueError(
            f"Cannot fill {PASSENGER_COUNT}: the column has no value at all"
        )
    return value


def fill_passengers(trips: DataFrame, value: float) -> DataFrame:
    """Replace null passenger counts with ``value``. Zeros are left unchanged."""
    return trips.withColumn(PASSENGER_COUNT, coalesce(PASSENGER_COUNT, lit(value)))


def duration_limit(trips: DataFrame) -> float | None:
    """Return the exact trim quantile of all durations, valid or not, or None if there are none."""
    quantile = {"limit": TRIM_QUANTILE}
    return (
        exact_quantiles(with_duration(trips), DURATION, quantile, grid=DURATION_GRID)
        .first()
        .limit
    )


def in_range(limit: float | Column | None) -> Column:
    """Return a predicate for durations strictly between ``MIN_DURATION`` and ``limit``."""
    return strictly_between(col(DURATION), MIN_DURATION, limit)


def trim_reason(limit: float | Column | None) -> Column:
    """Return the reason trimming at ``limit`` drops a trip, or null if the trip is kept."""
    duration = col(DURATION)
    return (
        when(duration.isNull(), "no_duration")
        .when(duration <= MIN_DURATION, "too_short")
        .when(duration >= limit, "too_long")
    )


def trim_outliers(trips: DataFrame) -> DataFrame:
    """Add the duration and derived features, then filter out duration outliers."""
    return with_features(with_duration(trips)).filter(in_range(duration_limit(trips)))


def trim_counts(counts: DataFrame) -> DataFrame:
    """Filter duration value counts to the values within the trim bounds."""
    limit = (
        quantiles_from_counts(counts, {"limit": TRIM_QUANTILE}, grid=DURATION_GRID)
        .first()
        .limit
    )
    return counts.filter(strictly_between(col("value"), MIN_DURATION, limit))


def count_by_month(trips: DataFrame) -> DataFrame:
    """Compute the value counts needed to clean any set of months, in a single scan.

    Returns the count ``n`` per month, ``column_name`` (duration or passenger count) and ``value``,
    including nulls.
    """
    values = melt(with_duration(trips), [DURATION, PASSENGER_COUNT], [SOURCE_MONTH])
    return values.groupBy(SOURCE_MONTH, "column_name", "value").agg(
        count("*").alias("n")
    )


def _get_column_counts(counts: DataFrame, column: str, *keys: str) -> DataFrame:
    column_counts = counts.filter(
        (col("column_name") == column) & col("value").isNotNull()
    )
    return column_counts.groupBy(*keys, "value").agg(F.sum("n").alias("n"))


def compute_cleaning_params(counts: DataFrame, key: str) -> DataFrame:
    """Compute ``fill_value`` and ``limit`` per ``key`` from :func:`count_by_month` output."""
    passengers, durations = (
        _get_column_counts(counts, column, key)
        for column in (PASSENGER_COUNT, DURATION)
    )
    fill_values = modes_from_counts(passengers, [key]).selectExpr(
        key, "mode_value fill_value"
    )
    limits = quantiles_from_counts(
        durations, {"limit": TRIM_QUANTILE}, [key], DURATION_GRID
    )
    return fill_values.join(limits, key, "full")


def with_split(
    trips: DataFrame, seed: int = DEFAULT_SEED, stored_draws: DataFrame | None = None
) -> DataFrame:
    """Add a random draw and ``is_val``, which flags a 20% validation split, to raw trips."""
    trips_with_draws = with_draws(
        trips, TRIP_IDENTITY, seed, [SOURCE_MONTH], stored_draws
    )
    return trips_with_draws.withColumn(IS_VAL, is_validation())


def trim_and_split(trips: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Trim like :func:`trim_outliers`, adding the same draw and ``is_val`` as full preparation."""
    limit, split_df = run_in_parallel(
        trips.sparkSession,
        lambda: duration_limit(trips),
        lambda: with_split(trips, seed),
    )
    return with_features(with_duration(split_df)).filter(in_range(limit))


@dataclass(frozen=True)
class Recipe:
    """Preprocessing parameters fitted on the training months, for reuse on new trips."""

    label: str
    features: tuple[str, ...]
    categorical: tuple[str, ...]
    fill_value: float
    duration_limit: float | None

    def apply(self, trips: DataFrame) -> DataFrame:
        """Derive and impute features row by row. Also supports streaming DataFrames.

        No rows are dropped. The label is added only if there is a dropoff column.
        """
        trips = with_features(require_columns(trips, [PICKUP, PASSENGER_COUNT, *ZONES]))
        if DROPOFF in trips.columns:
            trips = (
                with_duration(trips)
                if self.label == DURATION
                else with_duration_sec(trips)
            )
        return require_columns(fill_passengers(trips, self.fill_value), self.features)

    def without(self, excluded: Sequence[str]) -> Recipe:
        """Return a copy of the recipe without the ``excluded`` features."""
        unknown = [name for name in excluded if name not in self.features]
        if unknown:
            raise SchemaError(
                f"Cannot exclude {unknown}; the features are {list(self.features)}"
            )
        features = tuple(name for name in self.features if name not in excluded)
        categorical = tuple(name for name in self.categorical if name in features)
        return replace(self, features=features, categorical=categorical)

    def to_dict(self) -> dict[str, Any]:
        """Return the recipe as a JSON-serializable dict."""
        return asdict(self)

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> Recipe:
        """Build a recipe from the output of :meth:`to_dict`."""
        tuple_fields = {name: tuple(data[name]) for name in ("features", "categorical")}
        return cls(**{**data, **tuple_fields})

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the recipe to a directory that does not already contain one."""
        HadoopFolder(spark, path).create_text(
            "recipe.json", json.dumps(self.to_dict(), indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Recipe:
        """Load a recipe from a directory."""
        return cls.from_dict(
            json.loads(HadoopFolder(spark, path).read_text("recipe.json"))
        )


@dataclass(frozen=True)
class PreparedTrips:
    """Prepared trips together with the recipe that produced them."""

    trips: DataFrame
    """The input columns, features, label, draw and ``is_val``."""
    recipe: Recipe

    def table(self, *leading_columns: str) -> DataFrame:
        """Select ``leading_columns``, followed by the features, the label and ``is_val``."""
        columns = [*leading_columns, *self.recipe.features, self.recipe.label, IS_VAL]
        return select_columns(self.trips, columns)

    def training(self) -> DataFrame:
        """Return the training split."""
        return self.trips.filter(~col(IS_VAL))

    def validation(self) -> DataFrame:
        """Return the validation split."""
        return self.trips.filter(col(IS_VAL))

    def recombined(self) -> PreparedTrips:
        """Combine both splits into one training set for a final fit."""
        return replace(self, trips=self.trips.withColumn(IS_VAL, lit(False)))

    def without(self, excluded: Sequence[str]) -> PreparedTrips:
        """Return the same trips and split with ``excluded`` features removed from the recipe."""
        return replace(self, recipe=self.recipe.without(excluded))


def _build_recipe(
    features: DataFrame,
    label: str,
    categorical: Sequence[str],
    fill_value: float,
    limit: float | None,
) -> Recipe:
    """Build a recipe from ``features``, also treating non-numeric columns as categorical."""
    names = tuple(features.drop(SOURCE_MONTH, label).columns)
    numeric = numeric_columns(features, without=categorical)
    return Recipe(
        label,
        names,
        tuple(name for name in names if name not in numeric),
        fill_value,
        limit,
    )


def _build_minutes_recipe(
    trips: DataFrame, fill_value: float, limit: float | None
) -> Recipe:
    features = drop_columns(with_features(trips), [*UNUSED_COLUMNS, *ZONES])
    return _build_recipe(features, DURATION, MINUTES_CATEGORIES, fill_value, limit)


def fit_recipe(trips: DataFrame) -> Recipe:
    """Compute the fill value, trim limit and feature list for the minutes model from raw trips."""
    fill_value, limit = run_in_parallel(
        trips.sparkSession,
        lambda: compute_passenger_fill_value(trips),
        lambda: duration_limit(trips),
    )
    return _build_minutes_recipe(trips, fill_value, limit)


def prepare_table(trips: DataFrame, seed: int = DEFAULT_SEED) -> PreparedTrips:
    """Prepare raw trips for the minutes model: add calendar and route features, trim outliers.

    Three concurrent, column-pruned scans find the fill value, the trim limit and any large groups
    of duplicate trips. The result is a filter and a projection of the input, with no shuffle.
    """
    recipe, split_df = run_in_parallel(
        trips.sparkSession, lambda: fit_recipe(trips), lambda: with_split(trips, seed)
    )
    return PreparedTrips(
        recipe.apply(split_df).filter(in_range(recipe.duration_limit)), recipe
    )


def prepare_from_counts(
    trips: DataFrame, counts: DataFrame, draws: DataFrame
) -> PreparedTrips:
    """Prepare trips like :func:`prepare_table`, using precomputed data instead of scanning them.

    ``counts`` is the output of :func:`count_by_month`; ``draws`` holds each trip's identity draw.
    """
    passenger_mode = modes_from_counts(_get_column_counts(counts, PASSENGER_COUNT))
    limit = quantiles_from_counts(
        _get_column_counts(counts, DURATION), {"at": TRIM_QUANTILE}, grid=DURATION_GRID
    )
    passenger_mode, limit, split_df = run_in_parallel(
        trips.sparkSession,
        passenger_mode.first,
        limit.first,
        lambda: with_split(trips, stored_draws=draws),
    )
    recipe = _build_minutes_recipe(
        trips, _require_fill_value(passenger_mode.mode_value), limit.at
    )
    return PreparedTrips(
        recipe.apply(split_df).filter(in_range(recipe.duration_limit)), recipe
    )


def prepare(
    spark: SparkSession, files: TripFiles, seed: int = DEFAULT_SEED
) -> PreparedTrips:
    """Read monthly files and prepare them together for the minutes model."""
    return prepare_table(read_trips(spark, files, strict=True), seed)


def prepare_month_sets(
    spark: SparkSession, files: TripFiles, month_sets: Sequence[Sequence[str]]
) -> list[PreparedTrips]:
    """Prepare several sets of months, each with its own fill value and trim limit.

    Value counts are computed once per month, even if the month appears in multiple sets.
    """
    tables = read_trips_by_month(spark, files, strict=True)
    trips = union_by_name(table for _, table in tables)
    set_indices = array(
        [
            when(col(SOURCE_MONTH).isin(*months), i)
            for i, months in enumerate(month_sets)
        ]
    )

    def collect_cleaning_params() -> dict[int, list]:
        counts = checkpoint_table(count_by_month(trips))
        counts = counts.withColumn("at", explode(array_compact(set_indices)))
        # Collects only one row per month set.
        return {
            i: params for i, *params in compute_cleaning_params(counts, "at").collect()
        }

    params_by_set, split_df = run_in_parallel(
        spark, collect_cleaning_params, lambda: with_split(trips)
    )
    prepared = []
    for i, months in enumerate(month_sets):
        subset_df = union_by_name(table for month, table in tables if month in months)
        fill_value, limit = params_by_set.get(i, (None, None))
        recipe = _build_minutes_recipe(
            subset_df, _require_fill_value(fill_value), limit
        )
        df = select_columns(
            split_df.filter(col(SOURCE_MONTH).isin(*months)),
            [*subset_df.columns, DRAW, IS_VAL],
        )
        prepared.append(PreparedTrips(recipe.apply(df).filter(in_range(limit)), recipe))
    return prepared


def prepare_seconds(
    spark: SparkSession, files: TripFiles, seed: int = DEFAULT_SEED
) -> PreparedTrips:
    """Prepare monthly files for the seconds model, with both zones categorical and no trimming."""
    trips = read_trips(spark, files, strict=True)
    fill_value, split_df = run_in_parallel(
        spark,
        lambda: compute_passenger_fill_value(trips),
        lambda: with_split(trips, seed),
    )
    features = drop_columns(trips, UNUSED_COLUMNS)
    recipe = _build_recipe(features, DURATION_SEC, SECONDS_CATEGORIES, fill_value, None)
    imputed_df = recipe.apply(split_df)
    # Checking schema nullability rules out nulls without scanning the data.
    if imputed_df.schema[PASSENGER_COUNT].nullable:
        raise SchemaError(f"{PASSENGER_COUNT} can still be missing after filling")
    return PreparedTrips(imputed_df, recipe)
