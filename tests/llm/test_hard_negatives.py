import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from ridespan.llm import hard_negatives
from ridespan.llm.hard_negatives import MiningSettings, mine_hard_negatives
from ridespan.llm.multi_index import (
    HIGHEST,
    LOWEST,
    MultiIndex,
    Points,
    ScoreWindows,
    cells_by_bound,
    fit_codebooks,
)
from tests.helpers import table, collect_sorted_rows
from tests.llm import brute_force

EMBEDDINGS_SCHEMA = "vec_id bigint, label int, embedding array<double>"


def test_cells_by_bound_yields_each_cell_once_in_descending_order():
    first = np.array([1.0, 7, 7, -2])
    second = np.array([0.5, 9, 3])
    bounds, cells = zip(*cells_by_bound(first, second))
    assert sorted(cells) == list(range(12)) and list(bounds) == sorted(
        bounds, reverse=True
    )
    assert list(bounds) == np.add.outer(first, second).ravel()[list(cells)].tolist()


def test_search_on_clustered_points_stops_early_with_exact_results():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-100, 100, (16, 20))
    vectors = centroids[np.arange(4000) % 16] + rng.integers(-5, 6, (4000, 20))
    points = Points(np.arange(4000), rng.integers(3, size=4000), vectors)
    index = MultiIndex(fit_codebooks(vectors[:300], 16), points, 1e6)
    queries = points.take([1, 2])
    windows = ScoreWindows(np.full((2, 1), LOWEST), np.full((2, 1), HIGHEST), 5)
    index.search(queries, windows, same_label=False)

    scores = np.where(
        queries.labels[:, None] != points.labels, queries.vectors @ vectors.T, 0
    )
    assert (
        windows.found[2].tolist()
        == np.argsort(-scores, kind="stable")[:, :5].ravel().tolist()
    )
    assert index.n_scored < 0.2 * scores.size


def test_triples_match_brute_force_ranking(spark, tiny_dir):
    path = f"{tiny_dir}/embeddings.parquet"
    columns = pq.read_table(path, columns=["vec_id", "label", "embedding"]).to_pydict()
    rows = list(zip(*columns.values()))
    expected = brute_force.hard_negatives(
        rows, [row[0] for row in rows if row[0] % 50 == 0]
    )
    triples_df = mine_hard_negatives(spark.read.parquet(path), col("vec_id") % 50 == 0)
    assert expected and collect_sorted_rows(triples_df) == expected


def test_triples_are_exact_with_sharding_batching_ties_and_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(hard_negatives, "TASK_COMPONENTS", 400)
    monkeypatch.setattr(hard_negatives, "_ANCHORS_AT_ONCE", 16)
    rng = np.random.default_rng(1)
    vectors = rng.integers(-2, 3, (300, 5)) / 4
    vectors[::3] = vectors[0]
    rows = [(7 * i % 300, i % 4, vector) for i, vector in enumerate(vectors.tolist())]
    settings = MiningSettings(n_codes=5, sample_size=20)
    triples_df = mine_hard_negatives(
        table(spark, EMBEDDINGS_SCHEMA, rows), col("vec_id") < 100, settings
    )
    assert collect_sorted_rows(triples_df) == brute_force.hard_negatives(
        rows, range(100)
    )


def test_scores_are_exact_beyond_double_precision_and_overflow_raises(spark):
    rows = [(i, i // 2, [2.0**29, float(i % 3 + 1)]) for i in range(6)]
    embeddings = table(spark, EMBEDDINGS_SCHEMA, rows)
    triples_df = mine_hard_negatives(embeddings, lit(True), MiningSettings(scale=1))
    assert collect_sorted_rows(triples_df) == brute_force.hard_negatives(
        rows, range(6), scale=1
    )
    with pytest.raises(ValueError, match="overflow"):
        mine_hard_negatives(embeddings, lit(True))


@pytest.mark.parametrize("rows", [[], [(1, 0, [1.0])], [(0, 0, [1.0])]])
def test_returns_no_triples_without_rows_anchors_or_positives(spark, rows):
    assert (
        mine_hard_negatives(
            table(spark, EMBEDDINGS_SCHEMA, rows), col("vec_id") == 0
        ).collect()
        == []
    )
