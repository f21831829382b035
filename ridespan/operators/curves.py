"""Analyse loss curves: tables with one ``loss`` per curve and ``step``. Steps may have gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, max_by, struct, when

# Steps per window partition; longer curves are processed in chunks.
_STEPS_PER_CHUNK = 4096


def find_curve_minima(points: DataFrame, key: str) -> DataFrame:
    """Return each curve's minimum-loss point (the earliest on ties) and its last point."""
    min_point = F.min(struct("loss", "step"))
    return points.groupBy(key).agg(
        count("*").alias("n_points"),
        min_point["step"].alias("best_step"),
        min_point["loss"].alias("best_loss"),
        F.max("step").alias("last_step"),
        max_by("loss", "step").alias("last_loss"),
    )


def _with_running_best(points: DataFrame, key: str) -> DataFrame:
    """Add ``best``, the running minimum of ``(loss, step)`` within each curve."""
    min_point = F.min(struct("loss", "step"))
    points = points.withColumn("stretch", expr(f"step div {_STEPS_PER_CHUNK}"))
    # The join implies this filter. Making it explicit keeps both sides alike, so they share a scan.
    points = points.filter(f"{key} IS NOT NULL AND stretch IS NOT NULL")
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_best_df = (
        points.groupBy(key, "stretch")
        .agg(min_point.alias("lowest"))
        .select(key, "stretch", F.min("lowest").over(preceding_window).alias("carried"))
    )
    chunk_window = Window.partitionBy(key, "stretch").orderBy("step")
    best = least(
        "carried",
        min_point.over(chunk_window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    return points.join(preceding_best_df, [key, "stretch"]).withColumn("best", best)


def simulate_early_stopping(points: DataFrame, key: str, patience: int) -> DataFrame:
    """Simulate stopping at the first point at least ``patience`` steps past the running best.

    ``stop_step`` is the last step if ``stopped`` is false. ``best_step`` and ``best_loss`` give the
    best point up to ``stop_step``, and ``full_best_loss`` is the minimum over the whole curve.
    """
    if patience < 1:
        raise ValueError(f"Patience must be at least 1, not {patience}")
    state = struct("step", "best")
    should_stop = col("step") - col("best.step") >= patience
    end_states_df = (
        _with_running_best(points, key)
        .groupBy(key)
        .agg(F.min(when(should_stop, state)).alias("stop"), F.max(state).alias("last"))
    )
    return end_states_df.selectExpr(
        key,
        "stop IS NOT NULL AS stopped",
        "coalesce(stop, last).step AS stop_step",
        "coalesce(stop, last).best.step AS best_step",
        "coalesce(stop, last).best.loss AS best_loss",
        "last.best.loss AS full_best_loss",
    )
