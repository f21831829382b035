"""Test that streaming output is independent of arrival order, batch size and restarts."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ridespan.learning.model import train
from ridespan.learning.settings import Settings
from ridespan.plans import sql
from ridespan.plans.data_folder import TRAINING_MONTHS, trip_path, load_trips
from ridespan.preparation import fit_recipe, prepare
from ridespan.sources.trips import RAW_SCHEMAS
from ridespan.streaming import jobs
from ridespan.streaming.files import read_parquet_stream
from tests.helpers import assert_same_rows, run_sql

FINISHED_TRIALS_SQL = (
    "SELECT run_id, trial FROM search_trials WHERE outcome.status IN ('ok', 'fail')"
)


def run_stream_with_crash(spark, source_path, schema, build_sink, work_dir):
    """Stream a table's chunks in reverse order, simulating a crash before a micro-batch commit."""
    source_table = pq.read_table(source_path)
    landing_dir = Path(work_dir, "landing")
    chunk_size = source_table.num_rows // 3
    landing_dir.mkdir()

    def process_available_files():
        return build_sink(
            read_parquet_stream(spark, landing_dir, schema, 1), f"{work_dir}/out"
        ).catch_up()

    assert process_available_files().isEmpty()
    pq.write_table(source_table[2 * chunk_size :], landing_dir / "a.parquet")
    pq.write_table(source_table[chunk_size : 2 * chunk_size], landing_dir / "b.parquet")
    assert not process_available_files().isEmpty()

    # The second micro-batch is already written; delete its checkpoint commit so Spark replays it.
    for name in ("1", ".1.crc"):
        Path(work_dir, "out", "progress", "commits", name).unlink()
    pq.write_table(source_table[:chunk_size], landing_dir / "late.parquet")
    os.utime(landing_dir / "late.parquet", (1e9, 1e9))
    process_available_files()
    return process_available_files().toArrow()


def test_prepared_trips_are_appended_exactly_once(spark, awkward_dir, tmp_path):
    recipe = fit_recipe(load_trips(spark, awkward_dir, *TRAINING_MONTHS))
    result = run_stream_with_crash(
        spark,
        trip_path(awkward_dir, "2023-03"),
        RAW_SCHEMAS["newer"],
        lambda trips, path: jobs.build_prepared_trips_sink(trips, recipe, path),
        tmp_path,
    )
    assert_same_rows(
        result, run_sql(awkward_dir, sql.load_statement("stream_prepare_trips"))
    )


def test_streaming_predictions_match_batch_predictions(spark, awkward_dir, tmp_path):
    prepared = prepare(spark, trip_path(awkward_dir, "2024-01"))
    model = train(prepared, Settings(iterations=10, depth=3)).model
    result = run_stream_with_crash(
        spark,
        trip_path(awkward_dir, "2023-03"),
        RAW_SCHEMAS["newer"],
        lambda trips, path: jobs.build_scored_trips_sink(trips, model, path),
        tmp_path,
    )
    assert_same_rows(
        result, model.predict(load_trips(spark, awkward_dir, "2023-03")).toArrow()
    )
