import json

import numpy as np
import pytest
from ridespan.learning.model import train
from ridespan.learning.settings import Settings
from ridespan.learning.store import DamagedModelError, export_model, load_model
from ridespan.preparation import prepare
from ridespan.sources.files import HadoopFolder
from ridespan.sources.trips import read_trips
from tests.helpers import (
    NAN,
    make_linear_trips,
    table,
    trip,
    collect_sorted_rows,
    write_rows,
)

SETTINGS = Settings(iterations=20, depth=3, learning_rate=0.3)
EDGE_CASE_TRIPS = [
    trip(trip_distance=1.0),
    trip(trip_distance=9.0),
    trip(
        pickup=None,
        VendorID=None,
        PULocationID=None,
        trip_distance=NAN,
        passenger_count=None,
    ),
    trip(VendorID=77, DOLocationID=999, trip_distance=1e9, total_amount=-1e9),
]


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    file = write_rows(tmp_path_factory.mktemp("steady") / "trips", make_linear_trips())
    return train(prepare(spark, file), SETTINGS).model


def test_moved_export_gives_same_predictions_in_new_session(spark, model, tmp_path):
    export_model(spark, model, tmp_path / "here")
    (tmp_path / "here").rename(tmp_path / "there")
    file = write_rows(tmp_path / "new", EDGE_CASE_TRIPS)
    new_session = spark.newSession()
    loaded = load_model(new_session, tmp_path / "there")
    assert (loaded.recipe, loaded.settings) == (model.recipe, SETTINGS)
    expected = collect_sorted_rows(model.predict(read_trips(spark, file)))
    assert (
        collect_sorted_rows(loaded.predict(read_trips(new_session, file))) == expected
    )

    manifest = json.loads((tmp_path / "there" / "manifest.json").read_text())
    assert manifest["categorical_indices"] == [0, 4, 5, 6, 7]
    assert manifest["metadata"]["spark_version"] == spark.version


def test_interrupted_export_fails_to_load_and_can_be_retried(
    spark, model, tmp_path, monkeypatch
):
    create_text = HadoopFolder.create_text

    def fail_on_manifest_write(folder, name, text):
        if name == "manifest.json":
            raise InterruptedError
        create_text(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopFolder, "create_text", fail_on_manifest_write)
        export_model(spark, model, tmp_path)
    with pytest.raises(FileNotFoundError, match="no finished model export"):
        load_model(spark, tmp_path)
    export_model(spark, model, tmp_path)
    assert load_model(spark, tmp_path).settings == SETTINGS


@pytest.mark.parametrize("victim", ["manifest.json", "trees.json", "part-*.parquet"])
def test_load_model_rejects_corrupt_export(spark, model, tmp_path, victim):
    export_model(spark, model, tmp_path)
    for file in tmp_path.rglob(victim):
        # Simulate corruption by truncating the file.
        file.write_bytes(b"" if file.suffix == ".parquet" else file.read_bytes()[:100])
    with pytest.raises(DamagedModelError):
        load_model(spark, tmp_path)
