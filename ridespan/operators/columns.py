"""Helpers for naming, validating, selecting and reshaping columns."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType, DoubleType, FloatType, NumericType


class SchemaError(ValueError):
    """Raised when a table's columns do not match what the job requires."""


def quoted(name: str) -> str:
    """Quote a column name with backticks so it is safe in SQL, even with dots or dashes."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with exactly this name; ``F.col`` would parse a dot as struct access."""
    return col(quoted(name))


def normalize_names(names: Sequence[str]) -> list[str]:
    """Lowercase names and replace spaces with underscores; raise ``SchemaError`` on collisions."""
    normalized = [name.lower().replace(" ", "_") for name in names]
    name_counts = Counter(normalized)
    colliding = [raw for raw, name in zip(names, normalized) if name_counts[name] > 1]
    if colliding:
        raise SchemaError(f"Column names collide once normalised: {colliding}")
    return normalized


def normalize(df: DataFrame, types: Mapping[str, str] | None = None) -> DataFrame:
    """Normalise column names, replace NaN with null, and cast the columns listed in ``types``.

    Spark treats NaN as larger than any number, which would corrupt means, quantiles and comparisons.
    """
    expressions = []
    for field, name in zip(df.schema, normalize_names(df.columns)):
        expr = quoted(field.name)
        if isinstance(field.dataType, (FloatType, DoubleType)):
            expr = f"nanvl({expr}, NULL)"
        if types and name in types:
            expr = f"CAST({expr} AS {types[name]})"
        expressions.append(f"{expr} AS {quoted(name)}")
    return df.selectExpr(*expressions)


def require_names(
    available: Sequence[str], required: Iterable[str], source: str
) -> None:
    """Raise ``SchemaError`` listing any ``required`` columns missing from ``available``."""
    missing = [name for name in required if name not in available]
    if missing:
        raise SchemaError(f"{source} lacks required columns: {missing}")


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise ``SchemaError`` listing any missing columns."""
    require_names(df.columns, names, "The input")
    return df


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select exactly these columns, in this order."""
    return require_columns(df, names).selectExpr(*map(quoted, names))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, a misspelt name is an error."""
    return require_columns(df, names).drop(*names)


def numeric_columns(df: DataFrame, without: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric and boolean columns, including id codes."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (NumericType, BooleanType))
        and field.name not in without
    ]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union by name, keeping duplicates, widening numeric types and null-filling missing columns."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def melt(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    name: str = "column_name",
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``id_columns``, the column's name and a double ``value``.

    Aggregating the result by name profiles any number of columns in one scan with whole-stage
    codegen, which Spark disables for a single very wide aggregate.
    """
    cast_exprs = [
        f"CAST({quoted(column)} AS DOUBLE) AS {quoted(column)}" for column in columns
    ]
    return df.selectExpr(*map(quoted, id_columns), *cast_exprs).unpivot(
        list(id_columns), None, name, "value"
    )
