"""Joins between a large, possibly skewed table and a lookup table with one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from ridespan.operators.columns import quoted
from ridespan.session import checkpoint_table, get_parallelism

MAX_BROADCAST_BYTES = 64 * 2**20
# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_SALTED_KEYS = 1000


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return a column with an upper bound on each row's in-memory size in bytes."""
    size_exprs = []
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({quoted(field.name)}), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size_exprs.append(
                f"4L * coalesce(octet_length(to_json({quoted(field.name)})), 0)"
            )
    return expr(" + ".join([f"{16 * (len(df.columns) + 1)}L", *size_exprs]))


def table_bytes(table: DataFrame) -> int:
    """Estimate a table's size with :func:`estimate_row_bytes`, returning 0 if it is empty."""
    return table.agg(F.sum(estimate_row_bytes(table))).first()[0] or 0


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe equality, keeping only the left side's join key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_salted(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run an inner or left :func:`join_null_safe`, salting hot keys to spread them across tasks.

    The salt comes from the input partition id, so it also splits identical rows and is stable
    across task retries.
    """
    n_salts = min(get_parallelism(rows.sparkSession), _MAX_SALTED_KEYS)
    key_counts = (
        rows.groupBy(*keys)
        .agg(count("*").alias("_uses"))
        .filter(col("_uses") > n_salts)
    )
    hot_keys_df = broadcast(
        checkpoint_table(key_counts.orderBy(desc("_uses")).limit(_MAX_SALTED_KEYS))
    )
    salts_per_key = when(col("_uses").isNotNull(), n_salts).otherwise(1)

    def with_salt(table: DataFrame, salt: Column) -> DataFrame:
        return (
            join_null_safe(table, hot_keys_df, keys, "left")
            .withColumn("_salt", salt)
            .drop("_uses")
        )

    salted_df = with_salt(rows, spark_partition_id() % salts_per_key)
    replicated_df = with_salt(lookup, explode(sequence(lit(0), salts_per_key - 1)))
    # Force a sort-merge join: compressed file sizes could lead Spark to broadcast either side.
    return join_null_safe(
        salted_df, replicated_df.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    n_bytes: int | None = None,
) -> DataFrame:
    """Use a broadcast join if the lookup is small enough, and :func:`join_salted` otherwise.

    Unless ``n_bytes`` gives its size, the lookup is checkpointed and measured. Key frequencies
    cannot be precomputed for a stream, so streams join a large lookup without salting.
    """
    if n_bytes is None:
        lookup = checkpoint_table(lookup)
        n_bytes = table_bytes(lookup)
    if n_bytes <= MAX_BROADCAST_BYTES:
        return join_null_safe(rows, broadcast(lookup), keys, how)
    return (join_null_safe if rows.isStreaming else join_salted)(
        rows, lookup, keys, how
    )
