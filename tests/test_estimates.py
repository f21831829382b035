"""Check that approximate quantile reports meet their rank error bounds and have exact counts."""

import pytest

from ridespan.plans import cleaning, durations, profiling
from ridespan.sources.tables import StoredTable
from ridespan.trimming import trim_files, read_trim_report
from tests.helpers import (
    assert_within_rank_error,
    run_sql,
    trip,
    collect_sorted_rows,
    write_rows,
)


@pytest.fixture(scope="module")
def trips(data_dir):
    return run_sql(data_dir, "WITH {trips} FROM trips").to_pandas()


def test_column_quantiles(spark, data_dir, trips):
    report = profiling.approx_column_quantiles(spark, data_dir).toPandas()
    assert len(report) == 36
    for name, rows in report.sort_values("per_mille").groupby("column_name"):
        values = trips[name].dropna()
        assert set(rows.n_present) == {len(values)}
        assert rows.estimate.is_monotonic_increasing
        for row in rows.itertuples():
            assert_within_rank_error(row.estimate, values, row.per_mille / 1000, 0.0005)


def test_feature_borders(spark, data_dir):
    trimmed_pdf = run_sql(data_dir, "WITH {kept} FROM kept").to_pandas()
    report = profiling.approx_feature_borders(spark, data_dir).toPandas()
    assert report.feature.nunique() == 5
    for name, rows in report.sort_values("border_no").groupby("feature"):
        values = trimmed_pdf[name].dropna()
        assert list(rows.border_no) == list(range(1, 33))
        assert rows.border.is_monotonic_increasing
        for row in rows.itertuples():
            assert_within_rank_error(row.border, values, row.border_no / 33, 0.002)
            assert (row.n_present, row.n_at_or_below) == (
                len(values),
                (values <= row.border).sum(),
            )


def test_trim_outliers_with_approximate_cutoff(spark, data_dir, trips):
    report = cleaning.approx_trim_outliers(spark, data_dir).collect()
    (cutoff,) = {row.cutoff for row in report}
    assert_within_rank_error(cutoff, trips.duration.dropna(), 0.99, 0.0005)
    assert len(report) == 6
    for row in report:
        month_durations = trips.duration[trips.source_month == row.source_month]
        positive = month_durations[month_durations > 0.0001]
        trimmed = positive[positive < cutoff]
        assert (row.n_rows, row.n_positive, row.n_kept) == (
            len(month_durations),
            len(positive),
            len(trimmed),
        )
        assert row.mean_duration == pytest.approx(trimmed.mean())


def test_trim_report_includes_multi_file_empty_and_null_duration_months(
    spark, tmp_path
):
    first_path = write_rows(
        tmp_path / "2024-01/a", [trip(minutes) for minutes in (None, -1, 2, 90)]
    )
    second_path = write_rows(tmp_path / "2024-01/b", [trip(4, New_Fee=1.0)])
    empty_path = tmp_path / "2024-02"
    null_duration_path = tmp_path / "2024-03"
    spark.read.parquet(first_path).limit(0).write.parquet(str(empty_path))
    spark.read.parquet(first_path).where("tpep_dropoff_datetime IS NULL").write.parquet(
        str(null_duration_path)
    )

    trim_files(spark, [first_path, second_path, empty_path], tmp_path / "kept")
    expected = [("2024-01", 5, 3, 2, 90.0, 3.0), ("2024-02", 0, 0, 0, 90.0, None)]
    assert collect_sorted_rows(read_trim_report(spark, tmp_path / "kept")) == expected
    trimmed_df = StoredTable(spark, tmp_path / "kept").read_newest()
    assert collect_sorted_rows(trimmed_df.select("duration")) == [(2.0,), (4.0,)]
    report = trim_files(spark, null_duration_path, tmp_path / "none")
    assert collect_sorted_rows(report) == [("2024-03", 1, 0, 0, None, None)]


def test_zone_quantiles(spark, data_dir, trips):
    durations_by_zone = dict(
        list(trips[trips.duration > 0.0001].groupby("pulocationid").duration)
    )
    report = durations.approx_zone_quantiles(spark, data_dir).collect()
    assert sorted(row.pulocationid for row in report) == sorted(durations_by_zone)
    for zone, n_trips, *estimates in report:
        assert n_trips == len(durations_by_zone[zone])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert_within_rank_error(estimate, durations_by_zone[zone], quantile, 0.002)
