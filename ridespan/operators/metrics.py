"""Regression evaluation metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from ridespan.functions.numbers import is_finite


def compute_regression_metrics(
    df: DataFrame, label: str, prediction: str = "prediction", keys: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's regression metrics in one aggregation; Spark prunes unselected ones.

    ``n_rows`` counts all rows, and ``n_scored`` those with a non-null label and a finite
    prediction. Only scored rows contribute to ``label_mean``, ``label_std`` (sample),
    ``label_variance`` (population), ``prediction_mean``, ``mse``, ``rmse``, ``mae`` and ``r2``.
    ``r2`` is null for fewer than two scored rows; for a constant label it is 1 if the predictions
    are perfect and 0 otherwise.
    """
    is_scored = col(label).isNotNull() & is_finite(col(prediction))
    pairs_df = df.select(
        *keys,
        when(is_scored, col(label)).cast("double").alias("y"),
        when(is_scored, col(prediction)).cast("double").alias("p"),
    )
    mse = "avg((y - p) * (y - p))"
    metric_exprs = {
        "n_rows": "count(*)",
        "n_scored": "count(y)",
        "label_mean": "avg(y)",
        # Rounding error from merging partial moments can give a constant column non-zero variance.
        "label_std": "stddev_samp(y) * int(min(y) < max(y))",
        "label_variance": "var_pop(y) * int(min(y) < max(y))",
        "prediction_mean": "avg(p)",
        "mse": mse,
        "rmse": f"sqrt({mse})",
        "mae": "avg(abs(y - p))",
        "r2": f"""CASE WHEN count(y) < 2 THEN NULL
                       WHEN min(y) < max(y) THEN 1 - try_divide({mse}, var_pop(y))
                       ELSE double({mse} = 0) END""",
    }
    return pairs_df.groupBy(*keys).agg(
        *(expr(sql).alias(name) for name, sql in metric_exprs.items())
    )
