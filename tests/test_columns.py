import pytest

from ridespan.operators.columns import (
    SchemaError,
    drop_columns,
    melt,
    normalize,
    numeric_columns,
    union_by_name,
)
from tests.helpers import NAN, table, collect_sorted_rows


def test_normalize_renames_columns_nulls_nan_and_preserves_strings(spark):
    df = table(
        spark, "`Extra Fee` double, `Zone.ID` double, Flag string", [(NAN, 7.0, "N ")]
    )
    normalized_df = normalize(df, {"zone.id": "bigint"})
    assert normalized_df.dtypes == [
        ("extra_fee", "double"),
        ("zone.id", "bigint"),
        ("flag", "string"),
    ]
    assert collect_sorted_rows(normalized_df) == [(None, 7, "N ")]


def test_normalize_rejects_column_name_collisions(spark):
    with pytest.raises(SchemaError, match="Airport Fee.*airport_fee"):
        normalize(table(spark, "`Airport Fee` double, airport_fee double", []))


def test_drop_columns_rejects_unknown_column(spark):
    df = table(spark, "a int, b int", [])
    assert drop_columns(df, ["a"]).columns == ["b"]
    with pytest.raises(SchemaError, match="'c'"):
        drop_columns(df, ["a", "c"])


def test_numeric_columns_include_flags_and_ids(spark):
    df = table(
        spark, "id int, flag boolean, name string, at date, fare decimal(8, 2)", []
    )
    assert numeric_columns(df, without=["fare"]) == ["id", "flag"]


def test_union_by_name_widens_types_and_keeps_duplicates(spark):
    older_df = table(spark, "a int, b bigint", [(1, 2), (1, 2)])
    newer_df = table(spark, "c string, b double, a bigint", [("x", 0.5, 2**40)])
    union_df = union_by_name([older_df, newer_df])
    assert collect_sorted_rows(union_df) == [
        (1, 2.0, None),
        (1, 2.0, None),
        (2**40, 0.5, "x"),
    ]


def test_melt_preserves_nulls(spark):
    df = table(spark, "key string, a int, `b c` boolean", [("k", None, True)])
    assert collect_sorted_rows(melt(df, ["a", "b c"], ["key"])) == [
        ("k", "a", None),
        ("k", "b c", 1.0),
    ]
