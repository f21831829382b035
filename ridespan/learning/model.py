"""The duration model: a preparation recipe, category encodings and boosted trees."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ridespan.learning.boosting import BoostingResult, Ensemble, bin_rows, fit_ensembles
from ridespan.learning.settings import Settings
from ridespan.operators.columns import require_columns
from ridespan.operators.encoding import FOLD, N_FOLDS, TargetEncoder, encoded_name
from ridespan.operators.literals import create_literal_table
from ridespan.operators.metrics import compute_regression_metrics
from ridespan.operators.split import IS_VAL, fold_number
from ridespan.preparation import PreparedTrips, Recipe

PREDICTION = "prediction"


def get_feature_columns(recipe: Recipe) -> list[str]:
    """Return the numeric column name for each feature after categorical encoding."""
    return [
        encoded_name(name) if name in recipe.categorical else name
        for name in recipe.features
    ]


@dataclass(frozen=True)
class DurationModel:
    """A fitted trip-duration model, including its preprocessing."""

    recipe: Recipe
    settings: Settings
    encoder: TargetEncoder
    ensemble: Ensemble

    def prediction(self) -> Column:
        """Build the prediction column for rows already transformed by the encoder."""
        return self.ensemble.prediction(get_feature_columns(self.recipe))

    def score(self, prepared_trips: DataFrame) -> DataFrame:
        """Add ``prediction`` to trips that already have their feature columns."""
        encoded_df = self.encoder.transform(
            require_columns(prepared_trips, self.recipe.features)
        )
        scored_df = encoded_df.withColumn(PREDICTION, self.prediction())
        return scored_df.drop(*map(encoded_name, self.recipe.categorical))

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add features and ``prediction`` to a batch or streaming DataFrame of raw trips.

        Missing passenger counts are imputed with the training fill value. No dropoff time is needed.
        """
        return self.score(self.recipe.apply(trips))

    def evaluate(self, prepared_trips: DataFrame) -> DataFrame:
        """Return a single row of regression metrics for the prepared trips."""
        return compute_regression_metrics(self.score(prepared_trips), self.recipe.label)


@dataclass(frozen=True)
class TrainingResult:
    """A model truncated to its best iteration, with its training history."""

    model: DurationModel
    history: BoostingResult
    n_train: int
    n_val: int
    train_variance: float
    val_variance: float | None

    @property
    def train_rmse(self) -> float:
        """The training RMSE at the best iteration, as measured during fitting."""
        return self.history.train_curve[self.history.best_iteration]

    @property
    def train_std(self) -> float | None:
        """The sample standard deviation of the training labels."""
        n = self.n_train
        return math.sqrt(self.train_variance * n / (n - 1)) if n > 1 else None

    @property
    def train_r2(self) -> float:
        """The training R-squared at the best iteration."""
        return (
            1 - self.train_rmse**2 / self.train_variance if self.train_variance else 1.0
        )

    def validation_errors(self) -> dict[str, float]:
        """Return ``val_rmse``, ``val_mae`` and ``val_r2`` at the best iteration."""
        if not self.n_val:
            raise ValueError("There are no validation rows to measure the model on")
        best_iteration = self.history.best_iteration
        rmse = self.history.val_curve[best_iteration]
        r2 = 1 - rmse**2 / self.val_variance if self.val_variance else float(rmse == 0)
        return {
            "val_rmse": rmse,
            "val_mae": self.history.val_mae_curve[best_iteration],
            "val_r2": r2,
        }

    def curve(self, spark: SparkSession) -> DataFrame:
        """Return the training and validation RMSE per iteration, flagging the best iteration."""
        history = self.history
        best_iteration = history.best_iteration
        val_curve = history.val_curve
        points = (
            {
                "iteration": iteration,
                "train_rmse": train_rmse,
                "val_rmse": val_curve[iteration] if val_curve else None,
                "is_best": iteration == best_iteration,
            }
            for iteration, train_rmse in enumerate(history.train_curve)
        )
        schema = "iteration int, train_rmse double, val_rmse double, is_best boolean"
        return create_literal_table(spark, points, schema)


class Trainer:
    """Encodes and bins prepared trips once, then fits any number of models on them.

    Target encodings and bin borders are computed from the training split only. Training rows are
    encoded out of fold to prevent target leakage: a rare route's encoding would reveal its label.
    """

    def __init__(self, prepared: PreparedTrips, border_count: int) -> None:
        self._prepared = prepared
        recipe = prepared.recipe
        labelled_df = prepared.trips.filter(col(recipe.label).isNotNull())
        df_with_folds = labelled_df.withColumn(
            FOLD, when(~col(IS_VAL), fold_number(N_FOLDS))
        )
        train_df = df_with_folds.filter(~col(IS_VAL))
        self._encoder = TargetEncoder.fit(
            train_df, recipe.categorical, recipe.label, N_FOLDS
        )
        encoded_df = self._encoder.transform_out_of_fold(df_with_folds)
        self._rows = bin_rows(
            encoded_df, get_feature_columns(recipe), recipe.label, border_count
        )

    def fit(
        self,
        candidates: Sequence[Settings],
        on_finish: Callable[[int, TrainingResult], None] | None = None,
    ) -> list[TrainingResult]:
        """Fit one model per candidate in shared passes, calling ``on_finish`` as each completes."""
        dataset = self._rows
        recipe = self._prepared.recipe
        results = {}

        def record_result(index: int, history: BoostingResult) -> None:
            settings = candidates[index]
            ensemble = history.best_ensemble()
            model = DurationModel(recipe, settings, self._encoder, ensemble)
            results[index] = TrainingResult(
                model,
                history,
                dataset.n_train,
                dataset.n_val,
                dataset.train_variance,
                dataset.val_variance,
            )
            if on_finish:
                on_finish(index, results[index])

        fit_ensembles(dataset, candidates, record_result)
        return [results[index] for index in range(len(candidates))]


def train(prepared: PreparedTrips, settings: Settings) -> TrainingResult:
    """Fit one model on the training split and truncate it at the lowest validation error."""
    return Trainer(prepared, settings.border_count).fit([settings])[0]
