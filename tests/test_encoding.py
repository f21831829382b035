import re

import numpy as np

from ridespan.operators import joins
from ridespan.operators.encoding import TargetEncoder
from ridespan.operators.split import fold_number
from ridespan.plans import categories, sql
from ridespan.plans.data_folder import trip_path
from ridespan.preparation import MINUTES_CATEGORIES, prepare
from ridespan.session import session_settings
from tests.helpers import (
    assert_same_rows,
    assert_sample_fraction,
    get_final_plan,
    run_sql,
    table,
    collect_sorted_rows,
)

SCHEMA = "id int, zone int, fold int, y double"
ROWS = [(0, 1, 0, 10.0), (1, 1, 1, 20.0), (2, None, 0, 3.0), (3, 2, 1, 7.0)]


def test_encodes_null_as_category_and_unseen_category_as_prior(spark):
    encoder = TargetEncoder.fit(table(spark, SCHEMA, ROWS), ["zone"], "y")
    encoded_df = encoder.transform(table(spark, "zone int", [(1,), (None,), (99,)]))
    assert collect_sorted_rows(encoded_df) == [
        (None, 103 / 11),
        (1, 130 / 12),
        (99, 10.0),
    ]


def test_out_of_fold_encoding_prevents_target_leakage(spark):
    def compute_encodings(rows):
        df = table(spark, SCHEMA, rows)
        encoded_df = TargetEncoder.fit(
            df, ["zone"], "y", n_folds=2
        ).transform_out_of_fold(df)
        return [
            value
            for _, value in collect_sorted_rows(encoded_df.select("id", "zone_enc"))
        ]

    before = compute_encodings(ROWS)
    after = compute_encodings([(0, 1, 0, 1e17), *ROWS[1:]])
    assert before[0] == after[0] == (20 + 135) / 11
    assert before[1] != after[1]


def test_lookup_over_broadcast_limit_uses_salted_shuffle_join(spark, monkeypatch):
    df = table(spark, SCHEMA, ROWS)
    encoder = TargetEncoder.fit(df, ["zone"], "y")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        broadcast_join_df = encoder.transform(df)
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10)
        salted_join_df = encoder.transform(df)
        assert "SortMergeJoin" not in get_final_plan(broadcast_join_df)
        assert re.search(
            "SortMergeJoin .*_category.*_salt", get_final_plan(salted_join_df)
        )
    assert collect_sorted_rows(salted_join_df) == collect_sorted_rows(broadcast_join_df)


def test_out_of_fold_codegen_stays_within_jit_method_limit(spark, tiny_dir, capsys):
    trips = prepare(spark, trip_path(tiny_dir, "2024-01")).trips.withColumn(
        "fold", fold_number(5)
    )
    encoder = TargetEncoder.fit(trips, MINUTES_CATEGORIES, "duration", n_folds=5)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        encoder.transform_out_of_fold(trips).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # The JVM does not JIT-compile methods with more than 8000 bytes of bytecode.
    assert 0 < max(map(int, method_sizes)) <= 8000


def test_out_of_fold_encodings_match_pandas_reference(spark, data_dir):
    result = categories.encode_out_of_fold(spark, data_dir).toArrow()
    passthrough_cols = [*MINUTES_CATEGORIES, "duration"]
    expected = run_sql(data_dir, sql.load_statement("prepared_training_rows"))
    assert_same_rows(result.select(passthrough_cols), expected.select(passthrough_cols))

    pdf = result.to_pandas().fillna(-1)
    for fold in range(5):
        in_fold = pdf[pdf.fold == fold]
        out_of_fold = pdf[pdf.fold != fold]
        assert_sample_fraction(len(in_fold), len(pdf))
        prior = out_of_fold.duration.mean()
        for feature in MINUTES_CATEGORIES:
            groups = out_of_fold.groupby(feature).duration
            smoothed = (groups.sum() + 10 * prior) / (groups.count() + 10)
            expected_encodings = in_fold[feature].map(smoothed).fillna(prior)
            np.testing.assert_allclose(in_fold[f"{feature}_enc"], expected_encodings)
