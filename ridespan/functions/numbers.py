"""Numeric predicates and deterministic random numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    greatest,
    isnan,
    least,
    lit,
    shiftrightunsigned,
    xxhash64,
)

DEFAULT_SEED = 42


def is_finite(value: Column) -> Column:
    """Return false for NaN and both infinities, null for null. Spark sorts NaN above infinity."""
    return (value > float("-inf")) & (value < float("inf"))


def is_present(value: Column) -> Column:
    """Return true unless the value is null or NaN."""
    return value.isNotNull() & ~isnan(value)


def strictly_between(value: Column, low: float, high: float | Column | None) -> Column:
    """Return whether ``low < value < high``, or false if any input is null.

    Spark re-evaluates a derived column for each reference in a filter, so instead of two
    comparisons the value is clamped once and must then differ from both bounds.
    """
    bounds = lit(low).cast("double"), coalesce(lit(high), lit(low)).cast("double")
    return ~least(greatest(value, bounds[0]), bounds[1]).isin(*bounds)


def deterministic_uniform(seed: int, *key_cols: Column | str) -> Column:
    """A number strictly between 0 and 1 that depends only on the seed and the given values.

    Unlike ``rand``, it is the same after a retry, a repartition or a rerun.
    """
    top_bits = shiftrightunsigned(xxhash64(lit(seed), *key_cols), 12)
    return (top_bits + 0.5) / float(2**52)
