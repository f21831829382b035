from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from ridespan.operators.columns import SchemaError
from ridespan.session import CHECKPOINT_SETTING, new_temp_path, get_shared_dir
from ridespan.sources.files import HadoopFolder
from ridespan.sources.monthly_table import MonthlyTable
from ridespan.sources.schemas import read_schemas
from ridespan.sources.tables import StoredTable
from ridespan.sources.trips import (
    extract_month,
    resolve_month_paths,
    read_trips_with_month,
    read_trips,
)
from tests.helpers import get_final_plan, trip, collect_sorted_rows, write_rows


def test_resolve_month_paths_accepts_single_path_list_or_month_path_pairs():
    path = "/2019-12/cab_2024-01.parquet"
    assert resolve_month_paths(Path(path)) == [("2024-01", path)]
    assert resolve_month_paths(["a/t_2021_03/", "b/late", ("2020-02", "c")]) == [
        ("2021-03", "a/t_2021_03/"),
        ("b/late", "b/late"),
        ("2020-02", "c"),
    ]
    assert extract_month("/2020-05/2021_01/part-00012-34.parquet") == "2021-01"
    with pytest.raises(ValueError, match="At least one"):
        resolve_month_paths([])


def test_files_with_same_schema_share_one_scan(spark, tmp_path):
    old_paths = [
        write_rows(tmp_path / f"old{i}", [trip(passenger_count=1.0 + i)])
        for i in range(2)
    ]
    new_path = write_rows(
        tmp_path / "new", [trip(passenger_count=5, **{"Extra Col": 0.5})]
    )
    trips = read_trips(spark, [old_paths[0], new_path, old_paths[1], new_path])
    trips = trips.select("passenger_count", "extra_col")
    assert collect_sorted_rows(trips) == [
        (1.0, None),
        (2.0, None),
        (5.0, 0.5),
        (5.0, 0.5),
    ]
    assert get_final_plan(trips).count("FileScan") == 2


def test_month_filter_prunes_other_files(spark, tmp_path):
    files = [write_rows(tmp_path / month, [trip()]) for month in ("2024-01", "2024-02")]
    february_trips = read_trips_with_month(spark, files).filter(
        "source_month = '2024-02'"
    )
    plan = get_final_plan(february_trips.select("vendorid"))
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<VendorID:bigint>" in plan


def test_files_share_one_scan_per_month_and_schema(spark, tmp_path):
    daily_files = [
        write_rows(tmp_path / "2024-01" / f"day{day}", [trip()]) for day in range(5)
    ]
    daily_files.append(write_rows(tmp_path / "2024-01" / "late", [trip(New_Fee=1.5)]))
    daily_files.append(write_rows(tmp_path / "2024-02" / "day0", [trip()]))
    trips = read_trips_with_month(spark, daily_files).select("source_month", "new_fee")
    assert collect_sorted_rows(trips) == [
        *[("2024-01", None)] * 5,
        ("2024-01", 1.5),
        ("2024-02", None),
    ]
    assert get_final_plan(trips).count("FileScan") == 3


@pytest.mark.parametrize("n_files", [10, 200])
def test_schema_inference_job_count_is_independent_of_file_count(
    spark, tmp_path, n_files
):
    schema_variants = [trip(), trip(passenger_count=1), trip(New_Fee=1.5)]
    files = [
        write_rows(tmp_path / f"day {i}", [schema_variants[i % 3]])
        for i in range(n_files)
    ]
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", str(tmp_path))
    schemas = read_schemas(spark, files)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert (
        schemas
        == ([spark.read.parquet(file).schema for file in files[:3]] * n_files)[:n_files]
    )
    assert len(sc.statusTracker().getJobIdsForGroup(str(tmp_path))) == 1 + len(
        schema_variants
    )


def test_read_schemas_falls_back_to_spark_when_executors_cannot_find_footers(
    spark, tmp_path
):
    for name in (*(f"folder{i}/part" for i in range(9)), "nested/day=1/part"):
        write_rows(tmp_path / name, [trip()])
    paths = [*map(str, tmp_path.iterdir()), f"{tmp_path}/folder[12]"]
    assert read_schemas(spark, paths) == [
        spark.read.parquet(path).schema for path in paths
    ]
    with pytest.raises(PySparkException, match="does not exist"):
        read_schemas(spark, [*paths, f"{tmp_path}/absent"])


def test_temp_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_temp_path(spark, "x").startswith(spark.conf.get(CHECKPOINT_SETTING))
    assert new_temp_path(spark, "x") != new_temp_path(spark, "x")


def test_shared_dir_must_be_configured_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=cluster_context, conf={}))


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = HadoopFolder(spark, tmp_path)
    folder.create_text("note", "süd")
    with pytest.raises(FileExistsError):
        folder.create_text("note", "nord")
    assert (folder.names(), folder.read_text("note")) == (["note"], "süd")


def test_failed_write_preserves_committed_versions(spark, tmp_path):
    versioned_table = StoredTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        versioned_table.read_newest()
    versioned_table.write(spark.range(2))
    with pytest.raises(PySparkException):
        versioned_table.write(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('stop')) AS id")
        )
    assert collect_sorted_rows(versioned_table.read_all()) == [(0,), (1,)]

    versioned_table.write(spark.range(5, 6))
    assert collect_sorted_rows(versioned_table.read_newest()) == [(5,)]
    assert collect_sorted_rows(versioned_table.read_all()) == [(0,), (1,), (5,)]


def test_next_version_follows_latest_commit_marker(spark, tmp_path):
    for version in range(40):
        assert StoredTable(spark, tmp_path).next_number() == version
        HadoopFolder(spark, tmp_path / "_receipts").create_text(f"{version:06d}", "")


def test_concurrent_write_fails_on_version_conflict(spark, tmp_path):
    versioned_table = StoredTable(spark, tmp_path)
    version = versioned_table.next_number()
    StoredTable(spark, tmp_path).write(spark.range(1))
    with pytest.raises(FileExistsError):
        versioned_table.write(spark.range(9), number=version)
    assert versioned_table.read_all().count() == 1


def test_writer_cleans_up_only_its_own_versions(spark, tmp_path):
    StoredTable(spark, tmp_path).replace(spark.range(1))
    second_writer = StoredTable(spark, tmp_path)
    for _ in range(3):
        second_writer.replace(spark.range(1))
    assert sorted(int(folder.name[:6]) for folder in tmp_path.glob("0*")) == [0, 2, 3]


def test_reloading_month_replaces_only_that_partition(spark, tmp_path):
    monthly_table = MonthlyTable(spark, tmp_path / "table")
    monthly_table.load(write_rows(tmp_path / "a", [trip(), trip()]), "2024-01")
    january_files = monthly_table.read(["2024-01"]).inputFiles()
    monthly_table.load(write_rows(tmp_path / "b", [trip()] * 3), "2024-02")
    monthly_table.load(write_rows(tmp_path / "c", [trip(New_Fee=1.5)]), "2024-02")

    assert monthly_table.read(["2024-01"]).inputFiles() == january_files
    rows = collect_sorted_rows(monthly_table.read().select("source_month", "new_fee"))
    assert rows == [("2024-01", None), ("2024-01", None), ("2024-02", 1.5)]
    assert spark.read.parquet(*monthly_table.superseded_folders()).count() == 3


def test_load_with_invalid_schema_or_month_writes_nothing(spark, tmp_path):
    monthly_table = MonthlyTable(spark, tmp_path / "table")
    with pytest.raises(SchemaError, match="payment_type"):
        monthly_table.load(
            write_rows(tmp_path / "a", [trip()], without=["payment_type"]), "2024-01"
        )
    with pytest.raises(ValueError, match="written like"):
        monthly_table.load(write_rows(tmp_path / "b", [trip()]), "../2024-01")
    assert not (tmp_path / "table").exists()
