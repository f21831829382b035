"""String representation of categorical values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

MISSING_CATEGORY = "nan"


def to_category_string(value: Column) -> Column:
    """Cast a value to a category string, mapping nulls to ``MISSING_CATEGORY``."""
    return coalesce(value.cast("string"), lit(MISSING_CATEGORY))
