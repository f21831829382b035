"""Export models to shared storage and look them up by name and version.

An export contains ``manifest.json`` and a payload directory with the trees as JSON and the
encodings as Parquet. The manifest is written last, so an interrupted export can never be loaded.
"""

from __future__ import annotations

import hashlib
import json
import logging
import re
import uuid
from collections.abc import Mapping
from dataclasses import asdict, fields
from datetime import datetime, timezone
from typing import Any

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, get_json_object, split, url_decode

from ridespan import __version__
from ridespan.learning.boosting import Ensemble
from ridespan.learning.model import DurationModel
from ridespan.learning.settings import Settings
from ridespan.learning.trees import Tree
from ridespan.operators.encoding import TargetEncoder
from ridespan.operators.literals import create_literal_table
from ridespan.preparation import Recipe
from ridespan.session import run_in_parallel
from ridespan.sources.files import HadoopFolder
from ridespan.sources.tables import StoredTable

log = logging.getLogger(__name__)

MANIFEST = "manifest.json"
MODEL_TYPE = "BoostedTrees"
_ENCODINGS_SCHEMA = "feature string, category string, encoding double"
_CATALOG_SCHEMA = (
    "model_name string, model_version bigint, run_id string, created_at timestamp_ntz, "
    "manifest string"
)
_MODEL_NAME = re.compile(r"[^\W_][\w.-]*")


class DamagedModelError(RuntimeError):
    """Raised when an export is unreadable or fails its integrity checks."""


def _ensemble_to_json(ensemble: Ensemble) -> str:
    trees = [
        {
            "levels": [list(map(list, level)) for level in levels],
            "leaves": leaves.tolist(),
            "counts": None if counts is None else counts.tolist(),
        }
        for levels, leaves, counts in ensemble.trees
    ]
    return json.dumps(
        {"borders": ensemble.borders, "base": ensemble.base, "trees": trees}
    )


def _ensemble_from_json(text: str) -> Ensemble:
    parsed = json.loads(text)
    trees = [
        Tree(
            tuple(tuple(map(bytes, level)) for level in tree["levels"]),
            np.array(tree["leaves"]),
            np.array(tree["counts"]) if tree.get("counts") else None,
        )
        for tree in parsed["trees"]
    ]
    return Ensemble(parsed["borders"], parsed["base"], trees)


def _text_checksum(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _table_checksum(df: DataFrame) -> list[int]:
    return list(df.selectExpr("count(*)", "bit_xor(xxhash64(*))").first())


def model_exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a completed export."""
    return HadoopFolder(spark, path).has(MANIFEST)


def validate_export_path(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` already contains a model. Call before a long training run to fail fast."""
    if model_exists(spark, path):
        raise FileExistsError(f"{path} already holds a model")


def export_model(
    spark: SparkSession,
    model: DurationModel,
    path: str,
    run_id: str | None = None,
    origin: Mapping[str, Any] | None = None,
) -> None:
    """Write all artifacts needed to score in another session. Never overwrites an existing model.

    ``origin`` is training data lineage to record in the manifest.
    """
    validate_export_path(spark, path)
    folder = HadoopFolder(spark, path)
    payload_dir = f"payload-{uuid.uuid4().hex}"
    trees_json = _ensemble_to_json(model.ensemble)
    encodings_df = model.encoder.table.select("feature", "category", "encoding")
    encodings_checksum, *_ = run_in_parallel(
        spark,
        lambda: _table_checksum(encodings_df),
        lambda: encodings_df.write.parquet(f"{folder.path}/{payload_dir}/encodings"),
        lambda: folder.create_text(f"{payload_dir}/trees.json", trees_json),
    )

    features = model.recipe.features
    categorical = model.recipe.categorical
    manifest = {
        "model_type": MODEL_TYPE,
        "parameters": asdict(model.settings),
        "feature_names": features,
        "categorical_indices": [features.index(name) for name in categorical],
        "recipe": model.recipe.to_dict(),
        "payload": {
            "folder": payload_dir,
            "trees_checksum": _text_checksum(trees_json),
            "encodings_checksum": encodings_checksum,
            "encoding_prior": model.encoder.prior,
            "encoding_bytes": model.encoder.table_bytes,
        },
        "metadata": {
            "save_timestamp": datetime.now(timezone.utc).isoformat(),
            "library_version": __version__,
            "spark_version": spark.version,
            "run_id": run_id,
            "origin": dict(origin or {}),
        },
    }
    folder.create_text(MANIFEST, json.dumps(manifest, indent=2))
    log.info(
        "Exported a model of %d trees to %s", len(model.ensemble.trees), folder.path
    )


def read_manifest(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read and parse an export's manifest."""
    folder = HadoopFolder(spark, path)
    if not folder.has(MANIFEST):
        raise FileNotFoundError(f"There is no finished model export at {folder.path}")
    try:
        return json.loads(folder.read_text(MANIFEST))
    except (ValueError, Py4JJavaError) as error:
        raise DamagedModelError(
            f"The manifest at {folder.path} is unreadable"
        ) from error


def load_model(spark: SparkSession, path: str) -> DurationModel:
    """Load a model from a self-contained export and verify the manifest's checksums."""
    manifest = read_manifest(spark, path)
    try:
        payload = manifest["payload"]
        folder = HadoopFolder(spark, f"{path}/{payload['folder']}")
        trees_json = folder.read_text("trees.json")
        encodings_df = spark.read.schema(_ENCODINGS_SCHEMA).parquet(
            f"{folder.path}/encodings"
        )
        if _text_checksum(trees_json) != payload["trees_checksum"]:
            raise ValueError("The trees have changed since they were saved")
        if _table_checksum(encodings_df) != payload["encodings_checksum"]:
            raise ValueError("The encodings have changed since they were saved")
        # Older exports may contain settings that have since been removed; scoring needs none of them.
        setting_names = {field.name for field in fields(Settings)} & manifest[
            "parameters"
        ].keys()
        model = DurationModel(
            Recipe.from_dict(manifest["recipe"]),
            Settings(**{name: manifest["parameters"][name] for name in setting_names}),
            TargetEncoder(
                encodings_df, payload["encoding_prior"], payload["encoding_bytes"]
            ),
            _ensemble_from_json(trees_json),
        )
    except (
        OSError,
        KeyError,
        TypeError,
        ValueError,
        PySparkException,
        Py4JJavaError,
    ) as error:
        raise DamagedModelError(f"The model export at {path} is damaged") from error
    log.info("Loaded the model at %s with parameters %s", path, manifest["parameters"])
    return model


class ModelRegistry:
    """Registry of exports under ``<path>/<name>/<version>`` that tracks the serving version.

    Versions are immutable. Every promotion decision is recorded with its reasons.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = str(path).rstrip("/")

    def versions(self, name: str) -> list[int]:
        """List a model's fully exported versions in ascending order."""
        folder = self._folder(name)
        version_dirs = filter(str.isdigit, folder.names())
        return sorted(
            int(entry) for entry in version_dirs if folder.has(f"{entry}/{MANIFEST}")
        )

    def catalog(self) -> DataFrame:
        """Return one row per fully exported version, with its run ID, save time and manifest."""
        if not HadoopFolder(self._spark, self._path).has_match(f"*/*/{MANIFEST}"):
            return create_literal_table(self._spark, [], _CATALOG_SCHEMA)
        manifests_df = self._spark.read.text(
            f"{self._path}/*/*/{MANIFEST}", wholetext=True
        )
        path_parts = split(col("_metadata.file_path"), "/")
        saved_at = get_json_object("value", "$.metadata.save_timestamp")
        return manifests_df.select(
            url_decode(element_at(path_parts, -3)).alias("model_name"),
            element_at(path_parts, -2).try_cast("bigint").alias("model_version"),
            get_json_object("value", "$.metadata.run_id").alias("run_id"),
            saved_at.try_cast("timestamp_ntz").alias("created_at"),
            col("value").alias("manifest"),
        ).dropna(subset=["model_version"])

    def register(
        self,
        model: DurationModel,
        name: str,
        version: int | None = None,
        run_id: str | None = None,
        origin: Mapping[str, Any] | None = None,
    ) -> int:
        """Register a model under ``version`` (by default the next one) and return the version."""
        if version is None:
            version = max(self.versions(name), default=0) + 1
        export_model(
            self._spark, model, f"{self._folder(name).path}/{version:d}", run_id, origin
        )
        return version

    def origin(self, name: str, version: int) -> dict[str, Any]:
        """Return the lineage metadata that a version was registered with."""
        manifest = read_manifest(self._spark, f"{self._folder(name).path}/{version}")
        return manifest["metadata"].get("origin", {})

    def serving_version(self, name: str) -> int | None:
        """Return the current serving version, or ``None`` if none has been promoted."""
        decision = self._decisions(name).newest()
        return decision.notes["serving"] if decision else None

    def serve(
        self,
        name: str,
        version: int,
        reasons_df: DataFrame,
        expected_version: int | None,
    ) -> None:
        """Atomically promote a version and record ``reasons_df``, keyed by ``model_version``.

        Raises if a concurrent job has changed the serving version from ``expected_version``.
        """
        if version not in self.versions(name):
            raise LookupError(f"Model {name!r} has no version {version}")
        decision_number = self._decisions(name).next_number()
        if self.serving_version(name) != expected_version:
            raise FileExistsError(
                f"Another job has changed which version of {name!r} serves"
            )
        self._decisions(name).write(
            reasons_df, {"serving": version}, number=decision_number
        )

    def last_decision(self, name: str) -> DataFrame:
        """Return the latest decision's reasons, with ``is_serving`` flagging the chosen version."""
        decision = self._decisions(name).required_newest()
        is_serving = col("model_version") == decision.notes["serving"]
        return (
            self._decisions(name)
            .read_delivery(decision)
            .withColumn("is_serving", is_serving)
        )

    def load_serving(self, name: str) -> DurationModel:
        """Load the serving version of a model."""
        version = self.serving_version(name)
        if version is None:
            raise LookupError(f"No version of {name!r} serves in {self._path}")
        return self.load(name, version)

    def load(self, name: str, version: int | None = None) -> DurationModel:
        """Load the given version of a model, defaulting to the latest."""
        versions = self.versions(name)
        if not versions:
            raise LookupError(f"No model named {name!r} is registered in {self._path}")
        if version is None:
            version = versions[-1]
        if version not in versions:
            raise LookupError(
                f"Model {name!r} has no version {version}, only {versions}"
            )
        return load_model(self._spark, f"{self._folder(name).path}/{version}")

    def _decisions(self, name: str) -> StoredTable:
        return StoredTable(self._spark, f"{self._folder(name).path}/decisions")

    def _folder(self, name: str) -> HadoopFolder:
        if not _MODEL_NAME.fullmatch(name):
            raise ValueError(f"{name!r} cannot serve as the folder name of a model")
        return HadoopFolder(self._spark, f"{self._path}/{name}")
