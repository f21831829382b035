from collections import Counter

import numpy as np
import pytest

from ridespan.llm import queries
from ridespan.llm.mixing import mix_sources, plan_mix
from ridespan.operators import joins
from tests.helpers import collect_sorted_rows


@pytest.fixture(scope="module")
def docs(spark):
    """Return an even split of short and long documents, with one third from source ``a``."""
    return spark.range(0, 9000, numPartitions=2).selectExpr(
        "id AS doc_id",
        "repeat('w ', if(id % 2 = 0, 10, 300)) AS text",
        "if(id % 3 = 0, 'a', 'b') AS source",
        "'mine' AS copies",
    )


def test_sampling_rates_match_unequal_inclusion_probabilities(docs):
    plan = plan_mix(docs, {"a": 1, "b": 1}, keep=["source"]).toPandas()
    assert plan.groupby("source").inclusion.nunique().tolist() == [2, 2]
    for _, group in plan.groupby(["source", "size"]):
        sampled_copies = group.copies - np.floor(group.target / group.source_size)
        assert sampled_copies.mean() == pytest.approx(group.inclusion.mean(), abs=0.04)


def test_sample_matches_prefix_of_full_sort_by_pareto_rank(docs):
    uniform_expr = (
        "(shiftrightunsigned(xxhash64(42, doc_id, text), 12) + 0.5D) / pow(2, 52) AS u"
    )
    docs_with_uniform = docs.selectExpr("*", uniform_expr)
    plan = plan_mix(
        docs_with_uniform, {"a": 1, "b": 1}, keep=["source", "u"]
    ).toPandas()
    plan["odds"] = plan.u / (1 - plan.u) / (plan.inclusion / (1 - plan.inclusion))
    for _, source in plan.sort_values("odds").groupby("source"):
        full_copies, remaining_size = divmod(
            source.target.iloc[0], source["size"].sum()
        )
        is_sampled = source["size"].cumsum() - source["size"] / 2 <= remaining_size
        assert (
            0 < is_sampled.mean() < 1
            and (source.copies == full_copies + is_sampled).all()
        )


def test_mix_depends_on_seed_but_not_partitioning_or_join_strategy(docs, monkeypatch):
    def collect_mix(df, **options):
        mixed_df = mix_sources(df, {"a": 1}, share=0.5, **options)
        assert mixed_df.columns == docs.columns
        return collect_sorted_rows(mixed_df.select("doc_id", "source", "copies"))

    baseline = collect_mix(docs)
    assert {row[1:] for row in baseline} == {("a", "mine")}
    assert set(Counter(baseline).values()) == {1, 2}
    assert collect_mix(docs, seed=1) != baseline
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert collect_mix(docs.repartition(3)) == baseline


def test_source_with_only_duplicate_rows_meets_target_size(spark):
    docs = spark.range(0, 2000, numPartitions=2).selectExpr(
        "if(id < 1000, 0, id) AS doc_id",
        "'one two three four' AS text",
        "if(id < 1000, 'a', 'b') AS source",
        "map('any', 1) AS identity",
    )
    plan = plan_mix(docs, [5, 2], keep=["source"]).toPandas()
    assert len(plan) == 2000
    assert plan.groupby("source").taken.sum().to_dict() == {"a": 5716, "b": 2284}
    mixed_df = mix_sources(docs.repartition(3), [5, 2])
    assert mixed_df.columns == docs.columns
    assert collect_sorted_rows(mixed_df.groupBy("source").count()) == [
        ("a", 1429),
        ("b", 571),
    ]


def test_rejects_negative_weights(docs):
    with pytest.raises(ValueError, match="must not be negative"):
        plan_mix(docs, [1, -1])
