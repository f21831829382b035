"""Helpers for document columns and for passing them through an operator."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    spark_partition_id,
    when,
)

from ridespan.operators.columns import require_columns
from ridespan.operators.literals import create_literal_table
from ridespan.session import stage_to_parquet

KeepColumns = Sequence[str] | None

_STANDARD_COLUMNS = ("doc_id", "text", "lang", "source")


def text_or_empty() -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in bytes."""
    return docs.agg(F.sum(octet_length(text_or_empty()))).first()[0] or 0


def is_held_out(n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the first of ``n_folds`` folds. Null ids always do."""
    id_text = coalesce(col("doc_id").cast("string"), lit(""))
    return crc32(id_text.cast("binary")) % n_folds == 0


class Carried:
    """Temporarily alias extra columns to avoid name collisions with an operator's columns.

    ``docs`` is the aliased DataFrame, and ``columns`` lists the columns to pass through. ``docs``
    also includes any ``derived`` columns, which are resolved against the original column names.
    """

    def __init__(
        self, docs: DataFrame, keep: KeepColumns = None, **derived: Column
    ) -> None:
        aliases = {
            name: name if name.lower() in _STANDARD_COLUMNS else f"_extra_{position}"
            for position, name in enumerate(docs.columns)
        }
        self._names = list(docs.columns if keep is None else keep)
        extended_df = require_columns(docs, self._names).select("*", *derived.values())
        self.docs = extended_df.toDF(*aliases.values(), *derived)
        self.columns = [aliases[name] for name in self._names]

    def result(self, df: DataFrame, added_columns: Sequence[str]) -> DataFrame:
        """Select the passthrough columns under their original names, then ``added_columns``."""
        restored_columns = [
            col(alias).alias(name)
            for name, alias in zip(self._names, self.columns)
            if name.lower() not in added_columns
        ]
        return df.select(*restored_columns, *added_columns)

    def rewritten(
        self, df: DataFrame, is_changed: Column, new_text: Column
    ) -> DataFrame:
        """Select the passthrough columns, updating ``text`` and any ``n_chars`` in changed rows."""
        updates = {"text": when(is_changed, new_text).otherwise(col("text"))}
        if n_chars_col := dict(zip(self._names, self.columns)).get("n_chars"):
            length = F.length(new_text).cast(df.schema[n_chars_col].dataType)
            updates[n_chars_col] = when(is_changed, length).otherwise(col(n_chars_col))
        return self.result(df.withColumns(updates), [])


def with_partition_offsets(
    partitioned_df: DataFrame, amount: Column, output_col: str
) -> DataFrame:
    """Increment ``output_col`` by the sum of ``amount`` over all rows with a smaller ``_part``.

    ``_part`` is a Spark partition id, so the table of offsets is small enough to broadcast.
    """
    totals = dict(sorted(partitioned_df.groupBy("_part").agg(F.sum(amount)).collect()))
    offsets = zip(totals, accumulate(totals.values(), initial=0))
    records = (
        {"_part": partition_id, "_offset": offset} for partition_id, offset in offsets
    )
    offsets_df = create_literal_table(
        partitioned_df.sparkSession, records, "_part bigint, _offset bigint"
    )
    joined_df = partitioned_df.join(broadcast(offsets_df), "_part")
    return joined_df.withColumn(output_col, col(output_col) + col("_offset")).drop(
        "_part", "_offset"
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], amount: Column, output_col: str
) -> DataFrame:
    """Add the sum of ``amount`` over all preceding rows, avoiding a single-partition window."""
    partitioned_df = stage_to_parquet(
        df.repartitionByRange(*order_by).withColumn("_part", spark_partition_id())
    )
    running_window = (
        Window.partitionBy("_part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums_df = partitioned_df.withColumn(
        output_col, F.sum(amount).over(running_window) - amount
    )
    return with_partition_offsets(local_sums_df, amount, output_col)
