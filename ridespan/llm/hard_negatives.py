"""Hard negative mining: find rows with a different label that score just below an anchor's positives.

Rows are hash-partitioned by id into shards, and anchors into blocks, so duplicate vectors and frequent
labels do not cause skew. Each task indexes one shard (:mod:`ridespan.llm.multi_index`) and queries
it with one block. Tasks emit only the top-k rows per shard, which Spark then merges. The first
search finds the positives, and the second finds the negatives in a score window below each positive.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from ridespan.llm.multi_index import (
    HIGHEST,
    LOWEST,
    MultiIndex,
    Points,
    ScoreWindows,
    fit_codebooks,
)
from ridespan.operators.ranking import top_n_per_group
from ridespan.session import get_parallelism, stage_to_parquet

# Maximum number of vector components per shard, and per block of anchors.
TASK_COMPONENTS = 2**22

_MIN_SHARD_ROWS = 2**12
_ANCHORS_AT_ONCE = 2**11
_MAX_SCORE = 2**62
_RESULT_COLUMNS = ["anchor_id", "window", "score", "vec_id"]


@dataclass(frozen=True)
class MiningSettings:
    """Selection criteria for positives and hard negatives, and index parameters."""

    n_positives: int = 5
    n_negatives: int = 5
    min_percent: int = 80
    """A hard negative scores from this percentage of its positive's score up to that score."""
    scale: float = 256
    """Quantization factor. Components are multiplied by this and floored, so all scores are exact."""
    n_codes: int = 16
    """Number of centroids in each vector half's codebook. Like ``sample_size``, it affects only speed."""
    sample_size: int = 2**12
    """Maximum number of rows used to fit the codebooks. All rows are still indexed."""

    def __post_init__(self) -> None:
        counts = self.n_positives, self.n_negatives, self.n_codes, self.sample_size
        if min(counts) < 1 or not 0 <= self.min_percent <= 100:
            raise ValueError(f"Mining settings out of range: {self}")


def _prepare_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: float
) -> DataFrame:
    """Return one valid row per ``vec_id`` with its ``label``, quantized ``vector`` and ``is_anchor``."""
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < math.inf)
    quantized_df = embeddings.filter(is_finite & col("label").isNotNull()).select(
        col("vec_id").cast("long").alias("vec_id"),
        col("label").cast("long").alias("label"),
        transform(components, lambda x: floor(x * scale)).alias("vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    min_record = F.min(struct("label", "vector", "is_anchor")).alias("first")
    return (
        quantized_df.filter("vec_id IS NOT NULL")
        .groupBy("vec_id")
        .agg(min_record)
        .select("vec_id", "first.*")
    )


def _to_padded_matrix(
    lists: pa.ChunkedArray, width: int, fill_value: int = 0
) -> np.ndarray:
    """Convert integer lists to a matrix, right-padding each row to ``width`` with ``fill_value``."""
    matrix = np.full((len(lists), width), fill_value)
    value_mask = np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]
    matrix[value_mask] = pc.list_flatten(lists).to_numpy()
    return matrix


def _points(table: pa.Table, width: int) -> Points:
    ids = table["vec_id"].to_numpy()
    labels = table["label"].to_numpy()
    return Points(ids, labels, _to_padded_matrix(table["vector"], width))


def _shard_and_replicate(
    table: DataFrame, bucket_col: str, n_buckets: int, replica_col: str, n_replicas: int
) -> DataFrame:
    """Hash rows by id into ``n_buckets``, replicating them for each bucket on the cogroup's other side."""
    replica_ids = explode(sequence(lit(0), lit(n_replicas - 1)))
    bucketed_df = table.withColumn(
        bucket_col, pmod(xxhash64("vec_id"), lit(n_buckets)).cast("int")
    )
    return bucketed_df.withColumn(replica_col, replica_ids).toDF(
        *bucketed_df.columns, replica_col
    )


def _build_searcher(
    vectors_df: DataFrame, settings: MiningSettings
) -> Callable[..., DataFrame]:
    """Compute input statistics and fit the codebooks once, and return a reusable search function."""
    squared_norm_expr = "aggregate(vector, 0D, (total, x) -> total + pow(x, 2))"
    stat_exprs = [
        "count(*)",
        "count_if(is_anchor)",
        "max(size(vector))",
        f"max({squared_norm_expr})",
    ]
    n_rows, n_anchors, width, max_score = (
        stat or 1 for stat in vectors_df.selectExpr(stat_exprs).first()
    )
    if max_score >= _MAX_SCORE:
        raise ValueError(
            f"Scores would overflow 64 bits; choose a scale under {settings.scale}"
        )
    sample_df = (
        vectors_df.orderBy(xxhash64("vec_id"))
        .limit(settings.sample_size)
        .select("vector")
    )
    sample = _to_padded_matrix(sample_df.toArrow()["vector"], width)
    codebooks = fit_codebooks(sample, settings.n_codes) if len(sample) else []

    n_blocks = math.ceil(n_anchors * width / TASK_COMPONENTS)
    target_parallelism = min(
        get_parallelism(vectors_df.sparkSession), n_rows // _MIN_SHARD_ROWS
    )
    n_shards = max(target_parallelism, math.ceil(n_rows * width / TASK_COMPONENTS))

    def search(anchors_df: DataFrame, same_label: bool, top_k: int) -> DataFrame:
        """Return the ``top_k`` rows per anchor and score ``window``, bounded by ``lows`` and ``highs``."""

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            results = [np.zeros((len(_RESULT_COLUMNS), 0), np.int64)]
            if len(shard) and len(block):
                index = MultiIndex(codebooks, _points(shard, width), max_score)
                n_windows = pc.max(pc.list_value_length(block["lows"])).as_py()
                for start in range(0, len(block), _ANCHORS_AT_ONCE):
                    batch = block.slice(start, _ANCHORS_AT_ONCE)
                    queries = _points(batch, width)
                    lows = _to_padded_matrix(batch["lows"], n_windows, HIGHEST)
                    windows = ScoreWindows(
                        lows, _to_padded_matrix(batch["highs"], n_windows), top_k
                    )
                    index.search(queries, windows, same_label)
                    query_indices, window_indices = np.divmod(
                        windows.found[0], n_windows
                    )
                    results.append(
                        np.stack(
                            [
                                queries.ids[query_indices],
                                window_indices,
                                *windows.found[1:],
                            ]
                        )
                    )
            return pa.table(list(np.hstack(results)), _RESULT_COLUMNS)

        shards = _shard_and_replicate(
            vectors_df, "shard", n_shards, "block", n_blocks
        ).groupBy("shard", "block")
        blocks = _shard_and_replicate(
            anchors_df, "block", n_blocks, "shard", n_shards
        ).groupBy("shard", "block")
        schema = ", ".join(f"{name} bigint" for name in _RESULT_COLUMNS)
        candidates_df = shards.cogroup(blocks).applyInArrow(search_shard, schema)
        return top_n_per_group(
            candidates_df, ["anchor_id", "window"], [desc("score"), "vec_id"], top_k
        )

    return search


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """Build training triplets from rows with an integer ``vec_id`` and ``label``, and an ``embedding``.

    Rows are scored by inner product with the anchor and ranked by descending score, then ascending
    id. An anchor's positives are the top-ranked rows with the same label, excluding itself. Each
    positive's negatives are the top-ranked rows with a different label within its score window.
    Results match a brute-force scan exactly. The output columns are ``anchor_id``, ``positive_id``,
    ``rank`` (1-based), ``negative_id``, ``positive_score`` and ``negative_score``. A positive with
    an empty window, e.g. because its score is below zero, produces no rows.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Short or
    empty vectors are zero-padded. Rows are deduplicated by id, keeping the one with the smallest
    label and vector. Other columns are ignored, and empty input produces an empty result.
    """
    vectors_df = stage_to_parquet(
        _prepare_embeddings(embeddings, is_anchor, settings.scale)
    )
    search = _build_searcher(vectors_df, settings)
    anchors_df = vectors_df.filter("is_anchor")
    unbounded_window = {"lows": lit([LOWEST]), "highs": lit([HIGHEST])}
    positives_df = stage_to_parquet(
        search(
            anchors_df.withColumns(unbounded_window), True, settings.n_positives
        ).selectExpr(
            "anchor_id",
            "place - 1L AS window",
            "vec_id AS positive_id",
            "score AS positive_score",
        )
    )

    highs = sort_array(collect_list("positive_score"), asc=False).alias("highs")
    lows = (
        f"transform(highs, high -> bigint(ceil(high * {settings.min_percent}BD / 100)))"
    )
    windows_df = positives_df.groupBy(col("anchor_id").alias("vec_id")).agg(highs)
    queries_df = anchors_df.join(windows_df.withColumn("lows", expr(lows)), "vec_id")
    negatives_df = search(queries_df, False, settings.n_negatives)
    return negatives_df.join(positives_df, ["anchor_id", "window"]).selectExpr(
        "anchor_id",
        "positive_id",
        "place AS rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
