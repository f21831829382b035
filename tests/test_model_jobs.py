"""Test model jobs at full settings for exact counts, consistent metrics and holdout accuracy."""

import logging

import numpy as np
import pytest

from ridespan.plans import models, sql, streams
from ridespan.plans.data_folder import ALL_MONTHS, SEARCH_MONTHS, TRAINING_MONTHS
from tests.helpers import assert_same_rows, assert_sample_fraction, run_sql

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def trips(tiny_dir):
    return run_sql(tiny_dir, "WITH {trips} FROM trips").to_pandas()


def kept(trips, *months):
    durations = trips.duration[trips.source_month.isin(months)].dropna()
    return durations[(durations > 0.0001) & (durations < durations.quantile(0.99))]


def assert_label_stats_match(report, labels, count_col="n_rows"):
    actual = (report[count_col], report.label_mean, report.label_std)
    assert actual == pytest.approx((len(labels), labels.mean(), labels.std()))


def assert_accurate(report):
    assert report.mae <= report.rmse
    assert 0.5 < report.r2 <= 1


def assert_predicts_ordinary_trips(pdf):
    assert np.isfinite(pdf.prediction).all()
    inliers = pdf[pdf.duration.between(1, 50)]
    rmse = np.sqrt(np.mean((inliers.duration - inliers.prediction) ** 2))
    assert rmse < 0.7 * inliers.duration.std()


def test_seconds_model(spark, tiny_dir, trips, caplog):
    with caplog.at_level(logging.INFO, "ridespan"):
        (report,) = models.train_seconds_model(spark, tiny_dir).collect()
    assert_label_stats_match(
        report, trips.duration_sec[trips.source_month == "2024-01"].dropna()
    )
    assert_sample_fraction(report.n_val, report.n_rows)
    assert report.mae <= report.rmse and report.r2 <= 1 and report.train_r2 > 0
    logged_iterations = [
        record.args[0] for record in caplog.records if "validation RMSE" in record.msg
    ]
    assert logged_iterations == [0, 100, 200, 300, 400, 499]


def test_minutes_model(spark, tiny_dir, trips):
    (report,) = models.train_minutes_model(spark, tiny_dir).collect()
    assert_label_stats_match(report, kept(trips, "2021-01"))
    assert_sample_fraction(report.n_val, report.n_rows)
    assert_accurate(report)
    assert report.rmse**2 == pytest.approx(report.mse)
    assert 0 <= report.best_iteration < 500


def test_exported_model(spark, tiny_dir, trips):
    (report,) = models.train_and_export_model(spark, tiny_dir).collect()
    assert_label_stats_match(report, kept(trips, *TRAINING_MONTHS))
    assert_accurate(report)
    prepared = run_sql(tiny_dir, sql.load_statement("prepared_training_rows"))
    assert report.feature_names == prepared.column_names[:14]
    assert report.categorical_indices == [0, 10, 11, 12, 13]


def test_evaluate_exported_model(spark, tiny_dir, trips):
    (report,) = models.evaluate_exported_model(spark, tiny_dir).collect()
    assert_label_stats_match(report, kept(trips, "2022-01"))
    assert_sample_fraction(report.n_scored, report.n_rows, 0.8)
    assert_accurate(report)


def test_evaluate_registered_model(spark, tiny_dir, trips):
    (report,) = models.evaluate_registered_model(spark, tiny_dir).collect()
    labels = kept(trips, "2023-03")
    assert (report.model_name, report.model_version) == ("duration_tuned", 1)
    assert_label_stats_match(report, labels, "n_scored")
    assert_accurate(report)
    assert report.r2 == pytest.approx(1 - report.rmse**2 / labels.var(ddof=0))


def test_validation_curve(spark, tiny_dir, trips):
    curve = (
        models.validation_curve(spark, tiny_dir)
        .toPandas()
        .set_index("iteration")
        .sort_index()
    )
    labels = kept(trips, "2024-01")
    assert list(curve.index) == list(range(300))
    assert set(curve.n_rows) == {len(labels)}
    assert curve.train_rmse.diff().max() <= 1e-12
    assert list(curve.index[curve.is_best]) == [curve.val_rmse.idxmin()]
    assert curve.val_rmse.min() < 0.7 * labels.std()


def test_validation_distributions(spark, tiny_dir, trips):
    bins = (
        models.validation_distributions(spark, tiny_dir).toPandas().sort_values("bin")
    )
    assert list(bins.bin) == list(range(50))
    assert bins.n_actual.sum() == bins.n_predicted.sum()
    assert_sample_fraction(bins.n_actual.sum(), len(kept(trips, "2021-01")))
    max_cumulative_diff = (bins.n_actual - bins.n_predicted).cumsum().abs().max()
    assert max_cumulative_diff < 0.2 * bins.n_actual.sum()


def test_early_stopping(spark, tiny_dir, trips):
    (report,) = models.train_with_early_stopping(spark, tiny_dir).collect()
    assert report.n_rows == len(kept(trips, *SEARCH_MONTHS))
    assert report.stop_iteration == min(599, report.best_iteration + 50)
    assert report.stop_iteration == len(report.val_curve) - 1
    assert report.best_iteration == np.argmin(report.val_curve)
    assert report.val_rmse == pytest.approx(min(report.val_curve), rel=1e-12)
    assert report.val_r2 > 0.5


def test_train_without_fare_features(spark, tiny_dir, trips):
    full, reduced = sorted(
        models.train_without_fare_features(spark, tiny_dir).collect()
    )
    assert full[:3] == ("all", 14, len(kept(trips, "2024-01")))
    assert reduced[:4] == ("no_charges", 7, full.n_rows, full.n_val)
    assert_accurate(full)
    assert_accurate(reduced)
    assert (full.rmse < reduced.rmse) == (full.r2 > reduced.r2)


def test_backtest(spark, tiny_dir, trips):
    reports = sorted(models.backtest_by_month(spark, tiny_dir).collect())
    assert tuple(report.source_month for report in reports) == ALL_MONTHS[1:]
    for month_idx, report in enumerate(reports, start=1):
        y_train = kept(trips, *ALL_MONTHS[:month_idx])
        y_test = kept(trips, report.source_month)
        assert (report.n_train, report.n_scored) == (len(y_train), len(y_test))
        assert report.baseline_rmse**2 == pytest.approx(
            np.mean((y_test - y_train.mean()) ** 2)
        )
        assert report.mae <= report.rmse < report.baseline_rmse


def test_hyperparameter_search(spark, tiny_dir, trips):
    trials = (
        models.tune_track_and_refit(spark, tiny_dir)
        .toPandas()
        .set_index("trial")
        .sort_index()
    )
    assert list(trials.index) == list(range(30))
    assert (
        trials.learning_rate.between(0.03, 0.2).all() and trials.learning_rate.is_unique
    )
    assert set(trials.depth) == {4, 5, 6}
    assert set(trials.iterations) <= set(range(300, 601, 50))
    assert set(trials.min_data_in_leaf) <= set(range(100, 2001, 100))
    assert (trials.best_iteration < trials.iterations).all()
    assert (trials.val_mae <= trials.val_rmse).all()
    assert trials.sort_values("val_rmse").val_r2.is_monotonic_decreasing
    assert list(trials.index[trials.is_best]) == [trials.val_rmse.idxmin()]
    assert trials.val_r2.max() > 0.5
    assert trials.val_rmse[20:].median() < trials.val_rmse[:20].median()
    assert set(trials.refit_rows) == {len(kept(trips, *SEARCH_MONTHS))}


def test_batch_predictions(spark, tiny_dir):
    result = models.predict_batch(spark, tiny_dir).toArrow()
    expected = run_sql(tiny_dir, sql.load_statement("prepare_with_training_stats"))
    assert_same_rows(
        result.drop_columns("prediction"), expected.drop_columns("in_range")
    )
    pdf = result.to_pandas()
    assert_predicts_ordinary_trips(pdf)
    assert (
        pdf.groupby(result.column_names[:14], dropna=False).prediction.nunique().max()
        == 1
    )


def test_duration_prediction_intervals(spark, small_dir):
    result = models.predict_duration_ranges(spark, small_dir).toArrow()
    expected = run_sql(small_dir, sql.load_statement("prepare_with_training_stats"))
    assert_same_rows(
        result.drop_columns(["p10", "p50", "p90"]), expected.drop_columns("in_range")
    )
    pdf = result.to_pandas()
    assert pdf.eval("0 <= p10 <= p50 <= p90 < 1e9").all()

    pdf = pdf[pdf.duration.between(1, 50)]
    for name, quantile in {"p10": 0.1, "p50": 0.5, "p90": 0.9}.items():
        assert (pdf.duration <= pdf[name]).mean() == pytest.approx(quantile, abs=0.05)
    maes = [
        (pdf.duration - y_pred).abs().mean()
        for y_pred in (pdf.p50, pdf.duration.median())
    ]
    assert maes[0] < 0.6 * maes[1]
    widths = (pdf.p90 - pdf.p10).groupby(pdf.p50 > pdf.p50.median()).mean()
    assert widths[True] > 1.3 * widths[False]


def test_explained_predictions(spark, tiny_dir, trips):
    result = models.explain_predictions(spark, tiny_dir).toArrow()
    expected = run_sql(tiny_dir, sql.load_statement("prepare_with_training_stats"))
    assert_same_rows(result.select(range(15)), expected.drop_columns("in_range"))
    pdf = result.to_pandas()
    assert_predicts_ordinary_trips(pdf)
    contributions, (base_value,) = np.stack(pdf.contributions), set(pdf.base_value)
    np.testing.assert_allclose(base_value + contributions.sum(axis=1), pdf.prediction)
    assert base_value == pytest.approx(kept(trips, *TRAINING_MONTHS).mean(), rel=0.05)
    top_feature = result.column_names[np.abs(contributions).mean(axis=0).argmax()]
    assert top_feature in ("fare_amount", "trip_distance", "total_amount")


def test_streaming_predictions(spark, awkward_dir):
    result = streams.stream_score_trips(spark, awkward_dir).toArrow()
    expected = run_sql(
        awkward_dir, "WITH {trips} FROM trips WHERE source_month = '2025-01'"
    )
    assert_same_rows(
        result.drop_columns("prediction"), expected.select(result.column_names[:-1])
    )
    assert_predicts_ordinary_trips(result.to_pandas())


def test_reloaded_model_versions(spark, tiny_dir, trips):
    pdf = models.reload_model_predictions(spark, tiny_dir).toPandas()
    labels = kept(trips, "2023-03")
    assert np.isfinite(pdf.before_save).all()
    assert pdf.before_save.equals(pdf.after_load)
    rmses = set()
    for _, version_pdf in pdf.groupby("model_version"):
        assert sorted(version_pdf.duration) == sorted(labels)
        rmses.add(
            np.sqrt(np.mean((version_pdf.duration - version_pdf.after_load) ** 2))
        )
    assert len(rmses) == 2 and max(rmses) < labels.std()


def test_feature_importance(spark, tiny_dir, trips):
    ranked = models.feature_importance(spark, tiny_dir).toPandas().sort_values("place")
    features = run_sql(
        tiny_dir, sql.load_statement("prepared_training_rows")
    ).column_names[:14]
    assert sorted(ranked.feature) == sorted(features) and list(ranked.place) == list(
        range(1, 15)
    )
    assert ranked.importance.is_monotonic_decreasing
    top_row = ranked.iloc[0]
    assert top_row.n_rows == len(kept(trips, *TRAINING_MONTHS))
    assert_sample_fraction(top_row.n_val, top_row.n_rows)
    assert top_row.feature in ("fare_amount", "trip_distance", "total_amount")
    assert (
        top_row.importance
        == top_row.shuffled_rmse - top_row.base_rmse
        > top_row.base_rmse / 4
    )


def test_model_retrained_on_more_months_is_promoted(spark, tiny_dir, trips):
    champion, challenger = sorted(models.retrain_and_promote(spark, tiny_dir).collect())
    assert champion[:2] == (1, len(kept(trips, "2021-01")))
    assert challenger[:2] == (2, len(kept(trips, *TRAINING_MONTHS)))
    for report in (champion, challenger):
        assert_label_stats_match(report, kept(trips, "2025-01"), "n_scored")
    assert challenger.mae <= challenger.rmse < champion.rmse
    assert (challenger.accepted, challenger.is_serving, champion.is_serving) == (
        True,
        True,
        False,
    )
