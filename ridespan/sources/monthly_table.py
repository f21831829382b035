"""A persistent trip table, loaded incrementally by month."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ridespan.sources.files import HadoopFolder
from ridespan.sources.tables import StoredTable, read_parquet_commits
from ridespan.sources.trips import read_trips_with_month

_MONTH_FORMAT = re.compile(r"\d{4}-(0[1-9]|1[0-2])")


class MonthlyTable:
    """Trips partitioned by month, so each month can be read or overwritten independently."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = HadoopFolder(spark, path)
        self._months: dict[str, StoredTable] = {}

    def load(self, file: str, month: str) -> None:
        """Load a file into the ``month`` partition, replacing any previous version.

        The commit happens after all rows are written, so an interrupted load is safe to retry.
        """
        partition = self._month(month)
        trips = read_trips_with_month(self._spark, [(month, str(file))], strict=True)
        partition.replace(trips, notes={"file": str(file)})

    def read(self, months: Sequence[str] | None = None) -> DataFrame:
        """Read the given months, or all by default. Columns missing from a month are null."""
        if months is None:
            commits = list(
                filter(None, (month.newest() for month in self._all_months()))
            )
        else:
            commits = [self._month(month).required_newest() for month in months]
        if not commits:
            raise FileNotFoundError(
                f"No month has been loaded into {self._folder.path}"
            )
        return read_parquet_commits(self._spark, commits)

    def superseded_folders(self) -> list[str]:
        """List the directories of superseded partition versions, which reads no longer need."""
        return [
            path for month in self._all_months() for path in month.superseded_folders()
        ]

    def _all_months(self) -> list[StoredTable]:
        return [
            self._month(name)
            for name in filter(_MONTH_FORMAT.fullmatch, self._folder.names())
        ]

    def _month(self, month: str) -> StoredTable:
        if not _MONTH_FORMAT.fullmatch(month):
            raise ValueError(f"A month is written like 2024-01, not {month!r}")
        if month not in self._months:
            self._months[month] = StoredTable(
                self._spark, f"{self._folder.path}/{month}"
            )
        return self._months[month]
