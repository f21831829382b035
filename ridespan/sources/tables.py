"""Versioned tables with atomic commits.

Spark writes each batch to a new directory, then a small numbered commit record is created that
points to it. Readers only follow commit records, so an interrupted job exposes no partial data
and the previous version stays readable.

A writer deletes its own superseded directories one commit later, so in-flight reads can finish.
Directories left by earlier jobs are only listed, for a cleanup job. Commit records must be kept.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridespan.operators.columns import select_columns, union_by_name
from ridespan.sources.files import HadoopFolder, resolve_hadoop_path

CommitMetadata = Mapping[str, Any]


@dataclass(frozen=True)
class CommitRecord:
    """A record marking a data directory as fully written."""

    number: int
    path: str
    schema: StructType
    notes: CommitMetadata

    @property
    def folder(self) -> str:
        """The data directory name, relative to the table root."""
        return self.path.rpartition("/")[2]


def read_parquet_commits(
    spark: SparkSession, commits: Iterable[CommitRecord]
) -> DataFrame:
    """Union the commits' Parquet data by column name, with one scan per distinct schema."""
    paths = defaultdict(list)
    for commit in commits:
        paths[commit.schema.toNullable().toDDL()].append(commit.path)
    return union_by_name(
        spark.read.schema(schema).parquet(*paths[schema]) for schema in paths
    )


class StoredTable:
    """A sequence of commits, read either as successive snapshots or as an append-only log."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._folder = HadoopFolder(spark, self.path)
        self._receipts = HadoopFolder(spark, f"{self.path}/_receipts")
        self._known: dict[int, CommitRecord] = {}
        self._own_folders: dict[int, str] = {}

    def receipt(self, number: int) -> CommitRecord:
        """Return the record for a commit number. Records are immutable, so they are cached."""
        if number not in self._known:
            entry = json.loads(self._receipts.read_text(f"{number:06d}"))
            path = f"{self.path}/{entry['folder']}"
            schema = StructType.fromJson(entry["schema"])
            self._known[number] = CommitRecord(number, path, schema, entry["notes"])
        return self._known[number]

    def receipts(self) -> Iterator[CommitRecord]:
        """Iterate over all commit records, latest first."""
        return map(self.receipt, reversed(range(self.next_number())))

    def newest(self) -> CommitRecord | None:
        """Return the latest commit record, or None if there are no commits."""
        return next(self.receipts(), None)

    def next_number(self) -> int:
        """Return the next commit number.

        Numbers are contiguous, so exponential search needs few probes even for long-running streams.
        """

        def is_unused(number: int) -> bool:
            return not self._receipts.has(f"{number:06d}")

        upper_bound = next(filter(is_unused, (2**power - 1 for power in count())))
        return bisect_left(
            range(upper_bound), True, lo=(upper_bound + 1) // 2, key=is_unused
        )

    def superseded_folders(self) -> list[str]:
        """List the committed data directories that still exist, excluding the latest."""
        older_commits = list(self.receipts())[1:]
        existing_dirs = set(self._folder.names())
        return [
            commit.path for commit in older_commits if commit.folder in existing_dirs
        ]

    def deliver(
        self,
        df: DataFrame,
        notes: CommitMetadata | Callable[[str], CommitMetadata] | None = None,
        partition_by: Sequence[str] = (),
        number: int | None = None,
    ) -> CommitRecord:
        """Write ``df`` and commit it atomically with the JSON metadata in ``notes``.

        ``notes`` may be a callable that takes the written directory's name. If two writers race
        for a commit number, the second fails with ``FileExistsError``, subject to the file system
        caveats in :meth:`HadoopFolder.create_text`.
        """
        number = self.next_number() if number is None else number
        dir_name = f"{number:06d}-{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(f"{self.path}/{dir_name}")
        notes = notes(dir_name) if callable(notes) else notes or {}
        entry = {"folder": dir_name, "schema": df.schema.jsonValue(), "notes": notes}
        self._receipts.create_text(f"{number:06d}", json.dumps(entry))
        self._own_folders[number] = f"{self.path}/{dir_name}"
        return CommitRecord(number, self._own_folders[number], df.schema, notes)

    def write(
        self, df: DataFrame, notes: CommitMetadata | None = None, **options: Any
    ) -> DataFrame:
        """Commit ``df`` with :meth:`deliver` and read it back."""
        return self.read_delivery(self.deliver(df, notes, **options))

    def replace(self, df: DataFrame, **options: Any) -> None:
        """Commit a new version and delete this writer's versions older than the previous one."""
        self.deliver(df, **options)
        previous_number = max(self._own_folders) - 1
        for number in [
            number for number in self._own_folders if number < previous_number
        ]:
            file_system, stale_dir = resolve_hadoop_path(
                self.spark, self._own_folders.pop(number)
            )
            file_system.delete(stale_dir, True)

    def read_delivery(self, commit: CommitRecord) -> DataFrame:
        """Read the rows of one commit with the schema they were written with."""
        df = self.spark.read.schema(commit.schema).parquet(commit.path)
        return select_columns(df, commit.schema.names)

    def read_newest(self) -> DataFrame:
        """Read the latest commit as a snapshot that supersedes all earlier ones."""
        return self.read_delivery(self.required_newest())

    def read_all(self) -> DataFrame:
        """Read the union of all commits of an unpartitioned table."""
        self.required_newest()
        return read_parquet_commits(self.spark, self.receipts())

    def required_newest(self) -> CommitRecord:
        """Return the latest commit record, raising ``FileNotFoundError`` if there is none."""
        latest_commit = self.newest()
        if latest_commit is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return latest_commit
