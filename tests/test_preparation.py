import math
from datetime import timedelta

import pytest

from ridespan.operators.columns import SchemaError
from ridespan.plans import cleaning, durations, sql
from ridespan.plans.data_folder import TRAINING_MONTHS, trip_paths
from ridespan.preparation import (
    Recipe,
    prepare,
    prepare_month_sets,
    prepare_seconds,
    trim_and_split,
)
from ridespan.session import session_settings
from ridespan.sources.files import HadoopFolder
from ridespan.sources.trips import read_trips
from ridespan.training_set import TrainingSet
from tests.helpers import (
    MONDAY,
    NAN,
    assert_same_rows,
    assert_sample_fraction,
    get_final_plan,
    capture_plans,
    run_sql,
    trip,
    collect_sorted_rows,
    write_rows,
)


@pytest.mark.parametrize(
    "job, statement",
    [
        (cleaning.prepare_trips, "prepared_training_rows"),
        (cleaning.prepare_trips_seconds, "prepared_seconds_rows"),
    ],
)
def test_prepared_rows_match_reference_sql(spark, data_dir, job, statement):
    result = job(spark, data_dir).toArrow()
    assert_same_rows(
        result.drop_columns("is_val"), run_sql(data_dir, sql.load_statement(statement))
    )
    assert_sample_fraction(sum(result["is_val"].to_pylist()), result.num_rows)


def test_target_stats_match_stored_split(spark, data_dir):
    stats = durations.target_stats(spark, data_dir).toArrow()
    expected = run_sql(data_dir, sql.load_statement("kept_label_statistics"))
    assert_same_rows(stats.select(expected.column_names), expected)

    labels_by_split = (
        cleaning.prepare_trips(spark, data_dir).toPandas().groupby("is_val").duration
    )
    actual = [stats[name][0].as_py() for name in ("n_val", "train_mean", "val_mean")]
    assert actual == pytest.approx(
        [labels_by_split.count()[True], *labels_by_split.mean()]
    )


def test_fill_value_check_matches_pandas_mode_imputation(spark, data_dir):
    trimmed_pdf = trim_and_split(
        read_trips(spark, trip_paths(data_dir, *TRAINING_MONTHS))
    ).toPandas()
    trimmed_pdf = (
        trimmed_pdf.dropna(subset="passenger_count")
        .fillna({"vendorid": -1})
        .assign(nothing=0)
    )
    train_pdf = trimmed_pdf[~trimmed_pdf.is_val]
    val_pdf = trimmed_pdf[trimmed_pdf.is_val]
    report = cleaning.fill_value_check(spark, data_dir).collect()
    assert len(report) == 6
    for group_col, *actual in report:
        modes = train_pdf.groupby(group_col).passenger_count.agg(
            lambda counts: counts.mode().min()
        )
        imputed = val_pdf[group_col].map(modes)
        is_correct = imputed == val_pdf.passenger_count
        assert actual == pytest.approx(
            [len(val_pdf), imputed.count(), is_correct.mean()]
        )


def test_exact_split_is_uniform_across_hours_and_dates(spark, data_dir):
    result = cleaning.train_val_split(spark, data_dir).toArrow()
    expected = run_sql(
        data_dir, "WITH {stacked} FROM stacked WHERE source_month = '2024-01'"
    )
    assert_same_rows(
        result.drop_columns("is_val"), expected.select(result.column_names[:-1])
    )

    pdf = result.to_pandas()
    assert pdf.is_val.sum() == math.ceil(len(pdf) / 5)
    for period in (pdf.tpep_pickup_datetime.dt.hour, pdf.tpep_pickup_datetime.dt.date):
        for _, flags in pdf.is_val.groupby(period):
            assert_sample_fraction(flags.sum(), len(flags))


def test_prepare_is_independent_of_file_order_and_time_zone(spark, awkward_dir):
    files = trip_paths(awkward_dir, *TRAINING_MONTHS)
    expected = collect_sorted_rows(prepare(spark, files).table())
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert collect_sorted_rows(prepare(spark, files[::-1]).table()) == expected


def test_prepare_avoids_shuffle_for_typical_trips(spark, small_dir):
    plan = get_final_plan(
        prepare(spark, trip_paths(small_dir, *TRAINING_MONTHS)).table()
    )
    assert "Exchange" not in plan
    assert "store_and_fwd_flag" not in plan


@pytest.mark.parametrize(
    "minutes, kept",
    [
        ([None, -5, 0, 0.0001, 0.0002, 3, 10], [0.0002, 3]),
        ([1, 2, 9, 9], [1, 2]),
        ([7, 7, 7], []),
    ],
)
def test_trim_bounds_are_exclusive(spark, tmp_path, minutes, kept):
    file = write_rows(tmp_path / "trips", [trip(duration) for duration in minutes])
    actual = sorted(row.duration for row in prepare(spark, file).table().collect())
    assert actual == pytest.approx(kept)


def test_imputation_uses_pre_trim_mode_and_preserves_zeros(spark, tmp_path):
    durations_and_counts = [
        (-1, 4.0),
        (99, 4.0),
        (1, 0.0),
        (2, None),
        (3, NAN),
        (4, NAN),
        (5, NAN),
    ]
    rows = [
        trip(duration, passenger_count=count)
        for duration, count in durations_and_counts
    ]
    prepared = prepare(spark, write_rows(tmp_path / "trips", rows))
    assert (
        collect_sorted_rows(prepared.table().select("passenger_count"))
        == [(0.0,)] + [(4.0,)] * 4
    )


def test_unknown_columns_become_features(spark, tmp_path):
    rows = [
        trip(duration, **{"Rain mm.": 1.5, "Fleet": "north"}) for duration in (1, 2)
    ]
    prepared = prepare(spark, write_rows(tmp_path / "trips", rows))
    assert prepared.table().first()[4:6] == (1.5, "north")
    assert prepared.recipe.features[4:6] == ("rain_mm.", "fleet")
    assert "fleet" in prepared.recipe.categorical


@pytest.mark.parametrize("preparer", [prepare, prepare_seconds])
def test_invalid_files_raise_descriptive_errors(spark, tmp_path, preparer):
    valid_path = write_rows(tmp_path / "good", [trip()])
    with pytest.raises(SchemaError, match="lacking lacks.*ratecodeid"):
        preparer(
            spark,
            [valid_path, write_rows(tmp_path / "lacking", [trip()], ["RatecodeID"])],
        )
    with pytest.raises(SchemaError, match="collide"):
        preparer(spark, write_rows(tmp_path / "twice", [trip(**{"Total Amount": 1.0})]))
    with pytest.raises(ValueError, match="no value at all"):
        preparer(spark, write_rows(tmp_path / "blank", [trip(passenger_count=NAN)]))


def test_saved_recipe_requires_features_but_not_dropoff_time(spark, tmp_path):
    recipe = prepare(
        spark, write_rows(tmp_path / "old", [trip(passenger_count=3.0)])
    ).recipe
    recipe.save(spark, tmp_path)
    assert Recipe.load(spark, tmp_path) == recipe

    trips = read_trips(spark, write_rows(tmp_path / "new", [trip(passenger_count=NAN)]))
    assert (
        recipe.apply(trips.drop("tpep_dropoff_datetime")).first().passenger_count == 3
    )
    with pytest.raises(SchemaError, match="trip_distance"):
        recipe.apply(trips.drop("trip_distance"))
    with pytest.raises(SchemaError, match="Cannot exclude"):
        recipe.without(["distance"])


def test_training_set_recovers_from_interrupted_refresh(spark, tmp_path, monkeypatch):
    def write_month(name, trip_durations):
        rows = [
            trip(duration, MONDAY + timedelta(hours=duration))
            for duration in trip_durations
        ]
        return write_rows(tmp_path / name, rows)

    def interrupt_write(*_):
        raise InterruptedError

    jan_path = write_month("2024-01", range(1, 11))
    feb_path = write_month("2024-02", range(20, 30))
    training_set = TrainingSet(spark, tmp_path / "set")
    training_set.add_months(jan_path)
    rows_before = collect_sorted_rows(training_set.read())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopFolder, "create_text", interrupt_write)
        training_set.add_months(feb_path)
    assert collect_sorted_rows(training_set.read()) == rows_before

    training_set.add_months(feb_path)
    written_files = training_set.read().inputFiles()
    training_set.add_months([feb_path, jan_path])
    assert training_set.read().inputFiles() == written_files
    training_set.add_months(write_month("resent/2024-02", range(20, 30)), replace=True)
    assert len(rows_before) == 9
    assert (
        dict(training_set.summary().select("source_month", "n_kept").collect())[
            "2024-01"
        ]
        == 10
    )
    full_rebuild = prepare(spark, [jan_path, feb_path])
    assert collect_sorted_rows(
        training_set.read().drop("source_month")
    ) == collect_sorted_rows(full_rebuild.table())
    assert training_set.recipe() == full_rebuild.recipe
    assert len(list((tmp_path / "set").glob("00000[02]-*"))) == 1


def test_incremental_refresh_counts_only_new_month_and_matches_full_rebuild(
    spark, tmp_path, monkeypatch
):
    def write_month(name, trip_durations, passenger_count):
        # Each month has three copies of one trip. The duplicate group is only large enough to
        # need special handling once both months are combined.
        rows = [
            trip(duration, MONDAY + timedelta(hours=duration))
            for duration in (*trip_durations, 5, 5, 5)
        ]
        rows = [row | {"passenger_count": passenger_count} for row in rows]
        return write_rows(tmp_path / name, [*rows, trip(3, passenger_count=None)])

    old_path = write_month("2024-01", range(10, 20), 1.0)
    new_path = write_month("2024-02", range(20, 60), 4.0)
    TrainingSet(spark, tmp_path / "set").add_months(old_path)
    training_set = TrainingSet(spark, tmp_path / "set")
    plans = capture_plans(spark, monkeypatch)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        training_set.add_months(new_path)
    old_month_plans = [plan for plan in plans if old_path in plan]
    # One scan fetches the rows of the duplicate group, and one writes the training set.
    assert len(old_month_plans) == 2 and not any(
        "column_name" in plan for plan in old_month_plans
    )

    full_rebuild = prepare(spark, [old_path, new_path])
    assert (
        training_set.recipe() == full_rebuild.recipe
        and full_rebuild.recipe.fill_value == 4
    )
    assert collect_sorted_rows(
        training_set.read().drop("source_month")
    ) == collect_sorted_rows(full_rebuild.table())


def test_inferred_month_never_overwrites_existing_training_data(spark, tmp_path):
    def write_file(name):
        return write_rows(tmp_path / name, [trip(1), trip(2), trip(99)])

    training_set = TrainingSet(spark, tmp_path / "set")
    training_set.add_months(
        [write_file("2021_01/trips.parquet"), write_file("north/trips.parquet")]
    )
    training_set.add_months(
        [write_file("2022_01/trips.parquet"), write_file("south/trips.parquet")]
    )
    with pytest.raises(ValueError, match="holds .'2022-01'. from other files"):
        training_set.add_months(write_file("2022_01/more.parquet"))
    counts_by_month = dict(
        training_set.summary().select("source_month", "n_kept").collect()
    )
    assert {"2021-01", "2022-01"} < set(counts_by_month) and list(
        counts_by_month.values()
    ) == [2] * 4


def test_prepare_month_sets_matches_preparing_each_set_separately(spark, tiny_dir):
    month_sets = [["2021-01"], ["2021-01", "2025-01"]]
    prepared_sets = prepare_month_sets(
        spark, trip_paths(tiny_dir, "2021-01", "2022-01", "2025-01"), month_sets
    )
    for months, prepared in zip(month_sets, prepared_sets):
        expected = prepare(spark, trip_paths(tiny_dir, *months))
        assert prepared.recipe == expected.recipe
        assert collect_sorted_rows(prepared.table()) == collect_sorted_rows(
            expected.table()
        )
