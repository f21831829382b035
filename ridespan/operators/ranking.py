"""Top-N row selection, per group or across a whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ridespan.operators.columns import named


def group_window(keys: Sequence[str], any_column: str) -> WindowSpec:
    """Return a window partitioned by ``keys``, or a global one (small tables only) without keys.

    Spark logs many warnings for an unpartitioned window, regardless of its size. A partition key
    that is always zero makes the single partition explicit and avoids them.
    """
    return Window.partitionBy(*keys or [F.hash(named(any_column)) % 1])


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``place``.

    Spark applies the limit within each input partition before the shuffle, so a hot key shuffles
    at most ``n`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def top_n_rows(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows of a table, numbered from 1 in ``place``, without a full sort."""
    row_number = F.row_number().over(group_window([], df.columns[0]).orderBy(*order))
    return df.orderBy(*order).limit(n).withColumn("place", row_number)


def head_and_tail(df: DataFrame, sort_columns: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows with their zero-based position in ``row_no``.

    Rows are ordered by ``sort_columns`` and then by all remaining columns, nulls first.
    """
    columns = [named(name) for name in dict.fromkeys([*sort_columns, *df.columns])]
    head = top_n_rows(df, [column.asc() for column in columns], n)
    tail = top_n_rows(df, [column.desc() for column in columns], n)
    head = head.selectExpr("place - 1L AS row_no", "*")
    tail = tail.selectExpr(f"{df.count()}L - place AS row_no", "*").filter(
        f"row_no >= {n}"
    )
    return head.unionByName(tail).drop("place")
