import random
from itertools import combinations
from pathlib import Path

import pytest

from ridespan.llm import components as star_steps
from ridespan.llm import queries, simhash
from ridespan.llm.simhash import find_near_duplicate_pairs
from ridespan.session import get_shared_dir, stage_to_parquet
from tests.helpers import table, collect_sorted_rows
from tests.llm.brute_force import find_connected_components


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize("n_segments, max_cell_size", [(2, 1024), (2, 40), (3, 1024)])
def test_near_duplicate_pairs_match_brute_force(spark, n_segments, max_cell_size):
    rng, fingerprints = random.Random(2), set()
    for base_hash, variable_bits in (
        (0, range(64)),
        (-1, range(28, 40)),
        (2**62, range(0, 32, 3)),
    ):
        for _ in range(150):
            flipped_bits = rng.sample(variable_bits, rng.randint(0, 4))
            fingerprints.add(
                ((base_hash ^ sum(2**bit for bit in flipped_bits)) + 2**63) % 2**64
                - 2**63
            )
    df = table(spark, "simhash bigint", [(value,) for value in fingerprints])
    actual = {
        frozenset(pair)
        for pair in find_near_duplicate_pairs(
            df, 3, n_segments, max_cell_size
        ).collect()
    }
    assert actual == {
        frozenset(pair)
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= 3
    }


def test_skewed_cell_is_salted_across_replicas_of_small_neighbouring_cell(
    spark, monkeypatch
):
    fetched_dfs, original_fetch = [], simhash._fetched

    def record_fetch(*args):
        fetched_dfs.append(original_fetch(*args))
        return fetched_dfs[-1]

    monkeypatch.setattr(simhash, "_fetched", record_fetch)
    # The skewed hashes share a lower segment; the neighbour's lower segment differs by one bit.
    skewed_hashes = [
        upper << 32 | 0b111 for upper in random.Random(5).sample(range(2**31), 400)
    ]
    neighbour = skewed_hashes[0] ^ (0b11 << 40 | 0b001)
    df = table(
        spark, "simhash bigint", [(value,) for value in [*skewed_hashes, neighbour]]
    )
    actual = {
        frozenset(pair)
        for pair in find_near_duplicate_pairs(df, max_cell_size=50).collect()
    }
    pairs = combinations([*skewed_hashes, neighbour], 2)
    assert actual == {frozenset(pair) for pair in pairs if hamming_distance(*pair) <= 3}
    assert frozenset([skewed_hashes[0], neighbour]) in actual
    rows_per_salt = (
        fetched_dfs[0]
        .filter("bits = 6")
        .groupBy("salt")
        .count()
        .toArrow()["count"]
        .to_pylist()
    )
    assert sum(rows_per_salt) == 401 and max(rows_per_salt) < 100


def test_salted_join_broadcasts_neither_lookups_nor_cells(spark, capsys):
    pairs_df = find_near_duplicate_pairs(
        stage_to_parquet(spark.range(2000).selectExpr("xxhash64(id) AS simhash"))
    )
    assert pairs_df.collect() == []
    pairs_df.explain()
    join_lines = [
        line for line in capsys.readouterr().out.splitlines() if "Join [mask" in line
    ]
    assert join_lines and not any(
        "Broadcast" in line for line in join_lines if "salt" in line
    )


def test_duplicate_classes_join_to_documents_with_sort_merge_join(
    spark, tiny_dir, capsys
):
    queries.near_duplicates(spark, tiny_dir).explain()
    plan = capsys.readouterr().out
    for join_key in ("simhash", "class_key"):
        assert any(
            join_key in line for line in plan.splitlines() if "SortMergeJoin" in line
        )


def test_star_contraction_alone_connects_long_chains_and_retains_only_final_output(
    spark, monkeypatch
):
    shared_dir = Path(get_shared_dir(spark))
    paths_before = set(shared_dir.iterdir())
    monkeypatch.setattr(star_steps, "_local_stars", lambda batches: batches)
    nodes = random.Random(4).sample(range(40), 40)
    edges = [
        (max(pair), min(pair))
        for i, pair in enumerate(zip(nodes, nodes[1:]))
        if i != 25
    ]
    roots = star_steps.connected_components(
        table(spark, "node bigint, root bigint", edges)
    )
    expected = [
        (node, min(component))
        for node, component in enumerate(find_connected_components(40, edges))
    ]
    assert collect_sorted_rows(roots) == [
        (node, root) for node, root in expected if node != root
    ]
    assert len(set(shared_dir.iterdir()) - paths_before) == 1
