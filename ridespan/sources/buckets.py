"""Hash-bucketed Parquet tables with one row per key.

Each merge is one copy-on-write Spark job: it reads the affected buckets, deduplicates by key and
rewrites them. Other buckets are neither read nor written. The commit record lists the directory
of every bucket, so a read is a plain Parquet scan with no merge or shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Sequence
from contextlib import nullcontext
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from ridespan.operators.columns import named
from ridespan.operators.literals import create_literal_table
from ridespan.session import staged_briefly
from ridespan.sources.files import HadoopFolder, resolve_hadoop_path
from ridespan.sources.tables import CommitRecord, StoredTable

BUCKET = "bucket"
# Rebucket when the mean bucket size exceeds this, to limit write amplification on small merges.
MAX_BUCKET_BYTES = 2**26
MAX_BUCKETS = 2**14


class _BucketLayout(NamedTuple):
    n_buckets: int
    buckets: list[tuple[int, str, int]]
    """The ID, directory and size in bytes of each non-empty bucket."""


class BucketedTable:
    """A table with atomic writes that are safe to retry after a failure.

    ``bucket_by`` is a SQL expression over ``keys``; rows updated together should share its value.
    ``n_buckets`` applies only to a new table. A read stays valid through one subsequent commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        bucket_by: str,
        n_buckets: int = 8,
    ) -> None:
        self._spark = spark
        self._stored = StoredTable(spark, path)
        self._schema = StructType.fromDDL(schema).toNullable()
        self._keys = list(keys)
        self._bucket_by = bucket_by
        self._first_layout = _BucketLayout(n_buckets, [])
        self._own_folders: set[str] = set()

    def n_changes(self) -> int:
        """Return the number of commits."""
        return self._stored.next_number()

    def read(self, around: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only the buckets that the rows of ``around`` hash to."""
        layout = self._layout(self._stored.newest())
        should_prune = around is not None and layout.buckets
        return self._scan(
            layout, self._buckets_of(around, layout) if should_prune else None
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. For duplicate input keys, keep the maximum row."""
        self._merge(df, F.max)

    def insert(self, df: DataFrame) -> None:
        """Insert only rows with new keys. For duplicate input keys, keep the minimum row."""
        self._merge(df, F.min)

    def rebucket(self, n_buckets: int) -> None:
        """Rewrite the entire table into ``n_buckets`` buckets."""
        latest_commit = self._stored.newest()
        self._replace(
            latest_commit,
            self._scan(self._layout(latest_commit)),
            _BucketLayout(n_buckets, []),
        )

    def superseded_folders(self) -> list[str]:
        """List superseded bucket directories that still exist, for a cleanup job."""
        current_dirs = self._folders(self._layout(self._stored.newest()))
        commit_dirs = (
            HadoopFolder(self._spark, path)
            for path in self._stored.superseded_folders()
        )
        existing_dirs = (
            f"{parent.path}/{name}"
            for parent in commit_dirs
            for name in parent.names(f"{BUCKET}=*")
        )
        return sorted(set(existing_dirs) - current_dirs)

    def _layout(self, commit: CommitRecord | None) -> _BucketLayout:
        return _BucketLayout(**commit.notes) if commit else self._first_layout

    def _bucket(self, layout: _BucketLayout) -> Column:
        return pmod(xxhash64(expr(self._bucket_by)), lit(layout.n_buckets))

    def _buckets_of(self, df: DataFrame, layout: _BucketLayout) -> set[int]:
        return {
            bucket_id
            for (bucket_id,) in df.select(self._bucket(layout)).distinct().collect()
        }

    def _folders(
        self, layout: _BucketLayout, bucket_ids: Collection[int] | None = None
    ) -> set[str]:
        dir_names = (
            name
            for bucket_id, name, _ in layout.buckets
            if bucket_ids is None or bucket_id in bucket_ids
        )
        return {f"{self._stored.path}/{name}" for name in dir_names}

    def _scan(
        self, layout: _BucketLayout, bucket_ids: Collection[int] | None = None
    ) -> DataFrame:
        if bucket_dirs := self._folders(layout, bucket_ids):
            return self._spark.read.schema(self._schema).parquet(*sorted(bucket_dirs))
        return create_literal_table(self._spark, [], self._schema.toDDL())

    def _merge(self, df: DataFrame, agg_fn: Callable[[Column], Column]) -> None:
        latest_commit = self._stored.newest()
        layout = self._layout(latest_commit)
        df = df.select(
            [named(f.name).cast(f.dataType).alias(f.name) for f in self._schema]
        )
        # Stage the input so it is computed once and both passes see the same rows.
        with staged_briefly(df) if layout.buckets else nullcontext(df) as updates_df:
            affected_ids = (
                self._buckets_of(updates_df, layout) if layout.buckets else set()
            )
            if layout.buckets and not affected_ids:
                return
            merged_df = self._one_per_key(
                self._scan(layout, affected_ids), updates_df, agg_fn
            )
            unchanged = [
                bucket for bucket in layout.buckets if bucket[0] not in affected_ids
            ]
            layout = self._replace(
                latest_commit, merged_df, layout._replace(buckets=unchanged)
            )
        min_buckets = math.ceil(
            sum(n_bytes for *_, n_bytes in layout.buckets) / MAX_BUCKET_BYTES
        )
        if layout.n_buckets < min(min_buckets, MAX_BUCKETS):
            self.rebucket(min(4 * min_buckets, MAX_BUCKETS))

    def _one_per_key(
        self,
        existing_df: DataFrame,
        updates_df: DataFrame,
        agg_fn: Callable[[Column], Column],
    ) -> DataFrame:
        combined_df = existing_df.selectExpr("false AS _is_new", "*").union(
            updates_df.selectExpr("true", "*")
        )
        value_columns = [
            named(name) for name in self._schema.names if name not in self._keys
        ]
        selected_row = agg_fn(struct("_is_new", *value_columns)).alias("_chosen")
        deduped_df = (
            combined_df.groupBy(*self._keys)
            .agg(selected_row)
            .select(*self._keys, "_chosen.*")
        )
        return deduped_df.select(*map(named, self._schema.names))

    def _replace(
        self, latest_commit: CommitRecord | None, df: DataFrame, kept: _BucketLayout
    ) -> _BucketLayout:
        """Commit ``df`` and the ``kept`` buckets as the version after ``latest_commit``."""

        def build_metadata(dir_name: str) -> dict[str, Any]:
            commit_dir = HadoopFolder(self._spark, f"{self._stored.path}/{dir_name}")
            names = {
                int(name.partition("=")[2]): name
                for name in commit_dir.names(f"{BUCKET}=*")
            }
            self._own_folders.update(
                f"{commit_dir.path}/{name}" for name in names.values()
            )
            new_buckets = [
                (i, f"{dir_name}/{name}", commit_dir.size_of(name))
                for i, name in names.items()
            ]
            return kept._replace(buckets=kept.buckets + new_buckets)._asdict()

        # Rebalancing writes one file per small bucket and splits large buckets across tasks.
        bucketed_df = df.withColumn(BUCKET, self._bucket(kept)).hint(
            "rebalance", BUCKET
        )
        version = latest_commit.number + 1 if latest_commit else 0
        layout = self._layout(
            self._stored.deliver(bucketed_df, build_metadata, [BUCKET], version)
        )
        self._discard_own(
            self._folders(layout) | self._folders(self._layout(latest_commit))
        )
        return layout

    def _discard_own(self, retained_dirs: set[str]) -> None:
        """Delete the bucket directories written by this instance, except ``retained_dirs``."""
        stale_dirs, self._own_folders = (
            self._own_folders - retained_dirs,
            self._own_folders & retained_dirs,
        )
        active_commit_dirs = {
            bucket_dir.rpartition("/")[0] for bucket_dir in self._own_folders
        }
        for stale_dir in stale_dirs:
            commit_dir = stale_dir.rpartition("/")[0]
            file_system, path = resolve_hadoop_path(
                self._spark,
                stale_dir if commit_dir in active_commit_dirs else commit_dir,
            )
            file_system.delete(path, True)
