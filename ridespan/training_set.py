"""A persisted training set that is refreshed as months are added.

The fill value, trim limit and groups of duplicate trips depend on all months. Each month's value
counts and split hashes are therefore stored at ingestion, and a refresh computes all three from
those narrow tables. Existing months are scanned only once, when they are rewritten.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from ridespan.operators.columns import union_by_name
from ridespan.operators.split import IS_VAL, identity_draw
from ridespan.preparation import (
    TRIP_IDENTITY,
    Recipe,
    count_by_month,
    prepare_from_counts,
)
from ridespan.session import run_in_parallel
from ridespan.sources.tables import StoredTable
from ridespan.sources.trips import (
    SOURCE_MONTH,
    TripFiles,
    resolve_month_paths,
    read_trips_with_month,
)


class TrainingSet:
    """Prepared trips partitioned by split, stored with their recipe and source file list."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._stored = StoredTable(spark, path)
        self._summaries = [
            StoredTable(spark, f"{path}/{name}") for name in ("counts", "draws")
        ]

    def add_months(self, files: TripFiles, replace: bool = False) -> None:
        """Add months to the training set. Adding already ingested files is a no-op.

        New files for an existing month are rejected unless ``replace`` is set, in which case the
        given files replace that entire month. The result is the same as preparing all months at
        once. Readers see the previous version until the refresh commits.
        """
        latest = self._stored.newest()
        existing = (
            [tuple(source) for source in latest.notes["sources"]] if latest else []
        )
        incoming = resolve_month_paths(files)
        conflicting_months = sorted(
            dict(set(incoming) - set(existing)).keys() & dict(existing)
        )
        if conflicting_months and not replace:
            raise ValueError(
                f"The set holds {conflicting_months} from other files; ask to replace them"
            )
        retained = [
            source
            for source in existing
            if not (replace and source[0] in dict(incoming))
        ]
        sources = sorted({*retained, *incoming})
        if sources != existing:
            trips = read_trips_with_month(self._spark, sources, strict=True)
            changed_months = dict(set(sources) ^ set(existing))
            summary_versions = self._summarise(
                trips.filter(col(SOURCE_MONTH).isin(*changed_months))
            )
            versions_by_month = (
                latest.notes["counted"] if latest else {}
            ) | dict.fromkeys(changed_months, summary_versions)
            prepared = prepare_from_counts(
                trips, *self._read_summaries(versions_by_month)
            )
            metadata = {
                "sources": sources,
                "counted": versions_by_month,
                "recipe": prepared.recipe.to_dict(),
            }
            # Optimistic concurrency: commit the version after the one read, so a concurrent refresh fails.
            next_version = latest.number + 1 if latest else 0
            prepared_df = prepared.table(SOURCE_MONTH)
            self._stored.replace(
                prepared_df, notes=metadata, partition_by=[IS_VAL], number=next_version
            )

    def recipe(self) -> Recipe:
        """Return the fill value, trim limit and feature list of the current version."""
        return Recipe.from_dict(self._stored.required_newest().notes["recipe"])

    def read(self) -> DataFrame:
        """Read the current version: ``source_month``, features, label and ``is_val``."""
        return self._stored.read_newest()

    def summary(self) -> DataFrame:
        """Return the retained trip count, mean duration, trim limit and fill value per month."""
        recipe = self.recipe()
        return (
            self.read()
            .groupBy(SOURCE_MONTH)
            .agg(
                count("*").alias("n_kept"),
                avg(recipe.label).alias("mean_duration"),
                lit(recipe.duration_limit).cast("double").alias("p99"),
                lit(recipe.fill_value).alias("fill_value"),
            )
        )

    def _summarise(self, trips: DataFrame) -> list[int]:
        """Write the value counts and split hashes of new months, and return both table versions."""
        counts_table, hashes_table = self._summaries
        return run_in_parallel(
            self._spark,
            lambda: counts_table.deliver(count_by_month(trips)).number,
            lambda: hashes_table.deliver(
                trips.select(SOURCE_MONTH, identity_draw(TRIP_IDENTITY))
            ).number,
        )

    def _read_summaries(
        self, versions_by_month: Mapping[str, list[int]]
    ) -> list[DataFrame]:
        """Read the value counts and split hashes of all months, using each month's latest version."""
        months_by_versions = defaultdict(list)
        for month, versions in versions_by_month.items():
            months_by_versions[tuple(versions)].append(month)
        return [
            union_by_name(
                table.read_delivery(table.receipt(versions[i])).filter(
                    col(SOURCE_MONTH).isin(*months)
                )
                for versions, months in months_by_versions.items()
            )
            for i, table in enumerate(self._summaries)
        ]
