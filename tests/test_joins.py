import pytest
from pyspark.sql.functions import spark_partition_id

from ridespan.operators.joins import join_null_safe, join_salted, table_bytes
from ridespan.session import session_settings
from tests.helpers import table, collect_sorted_rows

SHUFFLE_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_distributes_hot_keys_and_matches_unsalted_join(spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 7 ELSE id END AS k"
    skewed_df = spark.range(6000, numPartitions=8).selectExpr(key_expr)
    lookup_df = table(
        spark, "k bigint, v string", [(None, "null"), (7, "hot"), (2, "rare"), (-1, "")]
    )
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        salted_df = join_salted(skewed_df, lookup_df, ["k"], how)
        partitions_pdf = salted_df.withColumn("task", spark_partition_id()).toPandas()
    assert partitions_pdf.groupby("v").task.nunique()[["null", "hot"]].min() >= 4
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        join_null_safe(skewed_df, lookup_df, ["k"], how)
    )


def test_table_bytes_accounts_for_variable_length_values(spark):
    for value_expr in (
        "repeat('é', 500)",
        "binary(repeat('x', 1000))",
        "array_repeat(0L, 125)",
    ):
        assert table_bytes(spark.range(2).selectExpr(f"{value_expr} AS value")) >= 2000
