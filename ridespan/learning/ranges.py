"""Prediction intervals calibrated on held-out trips.

Long trips have larger absolute errors, while short trips have larger relative errors. Validation
trips are therefore bucketed into bands by prediction, and exact quantiles of the ratio of actual to
predicted duration are computed per band. This is group-conditional split conformal prediction
(Vovk, 2012): nominal coverage holds in every band, provided new trips resemble the held-out ones.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, greatest, lit

from ridespan.learning.model import PREDICTION, DurationModel
from ridespan.learning.store import export_model, load_model, validate_export_path
from ridespan.operators.quantiles import equal_frequency_borders, exact_quantiles
from ridespan.session import staged_briefly
from ridespan.sources.files import HadoopFolder

QUANTILE_LEVELS = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
MAX_BANDS = 32
MIN_BAND_ROWS = 200

_SPREAD_FILE = "spread.json"
# Floor for the ratio's denominator as a fraction of the mean label; predictions can be near zero.
_MIN_SCALE = 0.05


def _prediction_band(borders: Sequence[float]) -> Column:
    return sum(((col(PREDICTION) > border).cast("int") for border in borders), lit(0))


@dataclass(frozen=True)
class Spread:
    """Quantiles of the label-to-prediction ratio for each prediction band."""

    least_scale: float
    borders: Sequence[float]
    """Band boundaries on the predicted value, in ascending order."""
    ratios: Mapping[str, Sequence[float]]
    """Per-band ratios keyed by quantile name, in ascending quantile order."""

    @classmethod
    def learn(
        cls,
        model: DurationModel,
        held_out: DataFrame,
        levels: Mapping[str, float] = QUANTILE_LEVELS,
    ) -> Spread:
        """Calibrate on all labeled prepared trips, which must not overlap the training data."""
        label = model.recipe.label
        min_scale = _MIN_SCALE * abs(model.ensemble.base) or 1.0
        ratio = col(label) / greatest(PREDICTION, lit(min_scale))
        scored_df = model.score(held_out.dropna(subset=[label]))
        with staged_briefly(
            scored_df.select(PREDICTION, ratio.alias("ratio"))
        ) as ratios_df:
            if not (n_rows := ratios_df.count()):
                raise ValueError("There are no held-out trips to learn the ranges from")
            n_bands = min(max(n_rows // MIN_BAND_ROWS, 1), MAX_BANDS)
            borders_df = equal_frequency_borders(ratios_df, [PREDICTION], n_bands - 1)
            borders = sorted(row.border for row in borders_df.collect())
            banded_df = ratios_df.withColumn("band", _prediction_band(borders))
            bands = sorted(
                exact_quantiles(banded_df, "ratio", levels, ["band"]).collect()
            )
        names = sorted(levels, key=levels.get)
        ratios = {name: [max(band[name], 0.0) for band in bands] for name in names}
        return cls(min_scale, borders, ratios)

    def quantiles(self) -> dict[str, Column]:
        """Return quantile columns for scored rows. Estimates are monotonic and non-negative."""
        scale = greatest(PREDICTION, lit(self.least_scale))
        band = _prediction_band(self.borders)
        return {
            name: scale * lit(list(ratios))[band]
            for name, ratios in self.ratios.items()
        }


@dataclass(frozen=True)
class PredictionIntervalModel:
    """A duration model with calibrated prediction intervals."""

    model: DurationModel
    spread: Spread

    def score(self, prepared_trips: DataFrame) -> DataFrame:
        """Add ``prediction`` and the quantile columns to prepared trips, without a shuffle."""
        return self.model.score(prepared_trips).withColumns(self.spread.quantiles())

    def coverage(self, scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Return each group's fraction of ``n_known`` labels below, inside and above the interval.

        The interval spans the lowest to the highest quantile. Fractions are null without labels.
        """
        names = list(self.spread.ratios)
        label = self.model.recipe.label
        lower, upper = col(names[0]), col(names[-1])
        actual = col(label) if label in scored_df.columns else lit(None).cast("double")
        conditions = {
            "below": actual < lower,
            "inside": actual.between(lower, upper),
            "above": actual > upper,
        }
        return scored_df.groupBy(*keys).agg(
            count("*").alias("n_trips"),
            count(actual).alias("n_known"),
            *(
                avg(condition.cast("int")).alias(f"share_{side}")
                for side, condition in conditions.items()
            ),
            avg(upper - lower).alias("mean_width"),
        )

    def export(self, spark: SparkSession, path: str) -> None:
        """Export the model and its calibration. The directory also loads as a plain model."""
        validate_export_path(spark, path)
        HadoopFolder(spark, path).write_text(
            _SPREAD_FILE, json.dumps(asdict(self.spread), indent=2)
        )
        export_model(spark, self.model, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PredictionIntervalModel:
        """Load a model saved by :meth:`export`."""
        model = load_model(spark, path)
        return cls(
            model,
            Spread(**json.loads(HadoopFolder(spark, path).read_text(_SPREAD_FILE))),
        )
