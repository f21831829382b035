import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from ridespan.operators.split import exact_split, fold_number, is_validation, with_draws
from tests.helpers import (
    assert_sample_fraction,
    get_final_plan,
    table,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def crowded(spark):
    """Return skewed rows: a third are exact duplicates and about another tenth have a null key."""
    return spark.range(30_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 7 = 0 THEN NULL ELSE id END AS trip",
        "if(id % 3 = 0, 0, id) AS fare",
    )


def split(df, seed=42):
    draws_df = with_draws(df, ["trip"], seed)
    return draws_df.select(
        *df.columns, is_validation().alias("is_val"), fold_number(5).alias("fold")
    )


def test_skewed_keys_do_not_bias_split_fractions(crowded):
    split_pdf = split(crowded).toPandas()
    for group in (
        split_pdf,
        split_pdf[split_pdf.trip == -1],
        split_pdf[split_pdf.trip.isna()],
    ):
        assert_sample_fraction(group.is_val.sum(), len(group))
        for subset in (group[group.is_val], group[~group.is_val]):
            for fold in range(5):
                assert_sample_fraction((subset.fold == fold).sum(), len(subset))


def test_split_does_not_drop_or_duplicate_rows(crowded):
    assert collect_sorted_rows(
        split(crowded).select(crowded.columns)
    ) == collect_sorted_rows(crowded)
    assert collect_sorted_rows(
        exact_split(crowded).select(crowded.columns)
    ) == collect_sorted_rows(crowded)


@pytest.mark.parametrize("splitter", [split, exact_split])
def test_split_depends_on_seed_but_not_partitioning_or_row_order(crowded, splitter):
    baseline = collect_sorted_rows(splitter(crowded))
    assert (
        collect_sorted_rows(
            splitter(crowded.repartition(5).sortWithinPartitions(desc("fare")))
        )
        == baseline
    )
    assert collect_sorted_rows(splitter(crowded, seed=7)) != baseline


@pytest.mark.parametrize("rows_per_trip", [1, 4, 6])
def test_unrelated_rows_do_not_change_split_assignments(spark, rows_per_trip):
    base_df = spark.range(200 * rows_per_trip).selectExpr(
        "id % 200 AS trip", "id % 600 AS fare"
    )
    unrelated_df = spark.range(300_000).selectExpr(
        "greatest(id, 100000) AS trip", "0L AS fare"
    )
    assert collect_sorted_rows(
        split(base_df.union(unrelated_df)).where("trip < 200")
    ) == collect_sorted_rows(split(base_df))


def test_ignored_column_does_not_change_split_assignments(crowded):
    with_file_df = crowded.withColumn("file", spark_partition_id())
    draws_df = with_draws(with_file_df, ["trip"], ignore=["file"])
    assert collect_sorted_rows(draws_df.drop("file")) == collect_sorted_rows(
        with_draws(crowded, ["trip"])
    )


def test_duplicates_are_distributed_across_partitions(spark):
    duplicates_df = spark.range(100_000).selectExpr("1 AS trip")
    partition_sizes = (
        with_draws(duplicates_df, ["trip"]).groupBy(spark_partition_id()).count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] < 70_000


def test_small_duplicate_groups_share_split_assignment_without_shuffle(spark):
    split_df = split(spark.range(1000).selectExpr("id % 900 AS trip"))
    assert "Exchange" not in get_final_plan(split_df)
    assert split_df.distinct().count() == 900


@pytest.mark.parametrize("n_rows", [0, 1, 5, 6, 35, 1001])
def test_exact_split_validation_size_is_one_fifth_rounded_up(spark, n_rows):
    patterns = [(1, None), (None, 1), (None, None), (1, 1)]
    df = table(spark, "a int, b int", [patterns[i % 4] for i in range(n_rows)])
    flags = [row.is_val for row in exact_split(df).collect()]
    assert (len(flags), sum(flags)) == (n_rows, math.ceil(n_rows / 5))


def test_exact_split_rejects_validation_fraction_of_one(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_split(spark.range(3), share=1)
