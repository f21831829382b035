from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from ridespan.session import session_settings
from ridespan.sources import buckets
from ridespan.sources.buckets import BucketedTable
from ridespan.sources.files import HadoopFolder
from tests.helpers import get_final_plan, table, collect_sorted_rows

SCHEMA = "id bigint, v string"


def opened(spark, path, **options):
    return BucketedTable(spark, path, SCHEMA, ["id"], **{"bucket_by": "id", **options})


def make_rows(spark, start, end, version=0):
    return spark.range(start, end, numPartitions=2).selectExpr(
        "id", f"sha1(id || {version}) AS v"
    )


def get_parquet_size_bytes(directory):
    return sum(file.stat().st_size for file in Path(directory).rglob("*.parquet"))


def test_upsert_overwrites_existing_rows_and_insert_preserves_them(spark, tmp_path):
    upsert_table = opened(spark, tmp_path / "newest")
    insert_table = opened(spark, tmp_path / "oldest")
    assert upsert_table.read().isEmpty()
    latest_values, earliest_values = {}, {}
    for changes in (
        {},
        {1: "a", 2: "b"},
        {2: None, None: "c"},
        {},
        {1: "d", None: "a", 3: "e"},
    ):
        upsert_table.upsert(table(spark, "id int, v string", [*changes.items()] * 2))
        insert_table.insert(table(spark, SCHEMA, changes.items()))
        latest_values, earliest_values = (
            latest_values | changes,
            changes | earliest_values,
        )
        assert (
            collect_sorted_rows(upsert_table.read()),
            collect_sorted_rows(insert_table.read()),
        ) == tuple(
            collect_sorted_rows(table(spark, SCHEMA, expected.items()))
            for expected in (latest_values, earliest_values)
        )


def test_upsert_rewrites_only_affected_buckets_and_read_avoids_shuffle(spark, tmp_path):
    opened(spark, tmp_path).upsert(make_rows(spark, 0, 1000))
    reopened_table = opened(spark, tmp_path, n_buckets=3)
    files_before = set(reopened_table.read().inputFiles())
    reopened_table.upsert(make_rows(spark, 5, 6, version=1))
    files_after = set(reopened_table.read().inputFiles())
    assert (len(files_after), len(files_after - files_before)) == (8, 1)
    assert (
        set(reopened_table.read(around=make_rows(spark, 5, 6)).inputFiles())
        == files_after - files_before
    )
    assert spark.read.parquet(
        *reopened_table.superseded_folders()
    ).inputFiles() == list(files_before - files_after)
    assert "Exchange" not in get_final_plan(reopened_table.read())


def test_cleanup_bounds_storage_and_preserves_files_from_earlier_jobs(spark, tmp_path):
    opened(spark, tmp_path, n_buckets=2).upsert(make_rows(spark, 0, 5000))
    earlier_job_files = set(tmp_path.rglob("*.parquet"))
    initial_size_bytes = get_parquet_size_bytes(tmp_path)
    reopened_table = opened(spark, tmp_path)
    for version in range(8):
        snapshot_df = reopened_table.read()
        reopened_table.upsert(make_rows(spark, 0, 1 + 9 * (version % 2), version))
        assert snapshot_df.count() == 5000
    assert earlier_job_files < set(tmp_path.rglob("*.parquet"))
    assert (
        get_parquet_size_bytes(tmp_path) < 3.1 * initial_size_bytes
        and len(list(tmp_path.glob("0*"))) <= 4
    )


def test_bucket_count_increases_as_table_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "MAX_BUCKET_BYTES", 50_000)
    bucketed_table = opened(spark, tmp_path, n_buckets=1)
    for start in (0, 1000, 2000):
        bucketed_table.insert(make_rows(spark, start, start + 1000))
    assert len(bucketed_table.read().inputFiles()) == 8
    bucketed_table.upsert(make_rows(spark, 0, 3, version=1))
    assert collect_sorted_rows(bucketed_table.read()) == collect_sorted_rows(
        make_rows(spark, 0, 3, 1).union(make_rows(spark, 3, 3000))
    )


def test_skewed_bucket_is_written_by_multiple_tasks(spark, tmp_path):
    skewed_table = opened(spark, tmp_path, bucket_by="0")
    small_partition_conf = dict.fromkeys(
        [
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize",
        ],
        "20k",
    )
    with session_settings(spark, small_partition_conf):
        skewed_table.insert(make_rows(spark, 0, 5000))
    assert (
        len(skewed_table.read().inputFiles()) > 1
        and skewed_table.read().count() == 5000
    )


def test_failed_upsert_preserves_previous_state(spark, tmp_path, monkeypatch):
    def interrupt_commit(*_):
        raise InterruptedError

    bucketed_table = opened(spark, tmp_path)
    bucketed_table.upsert(make_rows(spark, 0, 20))
    with pytest.raises(PySparkException):
        bucketed_table.upsert(
            spark.range(30).selectExpr("id", "if(id < 29, '', raise_error('stop')) v")
        )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopFolder, "create_text", interrupt_commit)
        bucketed_table.upsert(make_rows(spark, 0, 30, version=1))
    assert collect_sorted_rows(bucketed_table.read()) == collect_sorted_rows(
        make_rows(spark, 0, 20)
    )
    bucketed_table.upsert(make_rows(spark, 0, 30, version=1))
    assert collect_sorted_rows(bucketed_table.read()) == collect_sorted_rows(
        make_rows(spark, 0, 30, version=1)
    )


def test_concurrent_write_conflict_raises_and_preserves_first_commit(
    spark, tmp_path, monkeypatch
):
    original_create_text = HadoopFolder.create_text

    def commit_after_concurrent_write(*args):
        monkeypatch.undo()
        opened(spark, tmp_path).upsert(make_rows(spark, 0, 2))
        original_create_text(*args)

    monkeypatch.setattr(HadoopFolder, "create_text", commit_after_concurrent_write)
    with pytest.raises(FileExistsError):
        opened(spark, tmp_path).upsert(make_rows(spark, 1, 9, version=1))
    assert collect_sorted_rows(opened(spark, tmp_path).read()) == collect_sorted_rows(
        make_rows(spark, 0, 2)
    )
