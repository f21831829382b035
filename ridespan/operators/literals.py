"""Small DataFrames built from values on the driver."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import product
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_table(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from ``records``, keeping only the fields in ``schema``.

    Converting through Arrow embeds the rows in the query plan, so reading them starts no Python task.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)


def add_missing_groups(
    report_df: DataFrame,
    groups: Mapping[str, Sequence[str]],
    count_columns: Sequence[str] = (),
) -> DataFrame:
    """Ensure a report has a row for every expected group, including those with no input rows.

    ``groups`` maps each key column to its values. In added rows, the ``count_columns`` are 0 and
    all other non-key columns are null.
    """
    keys = list(groups)
    expected_df = create_literal_table(
        report_df.sparkSession,
        (dict(zip(keys, values)) for values in product(*groups.values())),
        ", ".join(f"{key} string" for key in keys),
    )
    joined_df = expected_df.join(report_df, keys, "left")
    return joined_df.fillna(0, list(count_columns)) if count_columns else joined_df
