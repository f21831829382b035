"""Mixing sources to target weights by Pareto order sampling (Rosén, 1997).

Each document is repeated by the integer part of its source's sampling rate. For the fractional
part, documents are ranked by their random odds divided by their inclusion odds, and the lowest
ranks are selected until a fixed word budget is filled.

To avoid sorting a whole source, word counts are aggregated by rank bin and only the bin containing
the cutoff is sorted. The largest sort is about the square root of a source's document count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from ridespan.llm.documents import (
    Carried,
    KeepColumns,
    text_or_empty,
    with_exclusive_prefix_sum,
)
from ridespan.operators.joins import join_lookup
from ridespan.operators.literals import create_literal_table
from ridespan.operators.split import DRAW, rehash_hot_draws
from ridespan.session import stage_to_parquet

Weights = Sequence[float] | Mapping[str | None, float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SOURCE_KEY = ["source_name"]
_OUTPUT_COLUMNS = ["size", "source_size", "target", "inclusion", "copies", "taken"]


def _measure_documents(
    passthrough: Carried, typical_words: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Add source, size, preference and a per-row draw; also return a staged copy without text.

    Recomputing these metrics is cheaper than staging the text.
    """
    metrics = {
        "source_name": col("source").cast("string"),
        "size": regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("long"),
        DRAW: xxhash64(lit(seed), "doc_id", "text"),
    }
    df = passthrough.docs.withColumns(metrics).select(*passthrough.columns, *metrics)
    size = col("size")
    # The identity hash distinguishes duplicate groups even if neither id nor text is passed through.
    df = df.withColumns(
        {"preference": size / (size + typical_words), "identity": col(DRAW)}
    )
    metrics_df = stage_to_parquet(df.drop("text"))
    df = metrics_df if metrics_df.columns == df.columns else df
    rehashed_df = rehash_hot_draws(df, metrics_df, 1, seed)
    return (
        (df, metrics_df)
        if rehashed_df is df
        else (rehashed_df, stage_to_parquet(rehashed_df.drop("text")))
    )


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        records = (
            {"source_name": name, "weight": float(value)}
            for name, value in weights.items()
        )
        weights_df = create_literal_table(
            sources_df.sparkSession, records, "source_name string, weight double"
        )
        return join_lookup(sources_df, weights_df, _SOURCE_KEY).fillna(0.0, ["weight"])
    ranked_df = with_exclusive_prefix_sum(
        sources_df, [asc_nulls_last("source_name")], lit(1), "position"
    )
    weight_array = lit([float(value) for value in weights])
    return ranked_df.withColumn(
        "weight", weight_array[(col("position") % len(weights)).cast("int")]
    )


def _with_targets(sources_df: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess from capped sources."""
    cap = col("source_size") * float(max_repeats)
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        remaining = F.sum("source_size") * share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_scale = sources_df.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources_df.withColumn("target", least(cap, weight * scale))
        scale = next_scale


def _with_pareto_rank(df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Join the source plan and add the ``inclusion`` probability, Pareto ``rank`` and ``bin``.

    Preferences adjust the probabilities around the source's sampling fraction without changing the
    expected word count. The rank is the odds ratio ``q``, mapped to ``q / (1 + q)``.
    """
    fraction = col("fraction")
    inclusion = col("inclusion")
    draw = (shiftrightunsigned(DRAW, 12) + 0.5) / 2**52
    adjustment = (col("preference") - col("mean_preference")) * least(
        fraction, 1 - fraction
    )
    numerator = draw * (1 - inclusion)
    return (
        join_lookup(df, plan_df, _SOURCE_KEY)
        .withColumn("inclusion", fraction + adjustment)
        .withColumn("rank", numerator / (numerator + inclusion * (1 - draw)))
        .withColumn("bin", floor(col("rank") * col("n_bins")))
    )


def _cumulative_words(order_col: str) -> Column:
    return F.sum("words").over(Window.partitionBy(*_SOURCE_KEY).orderBy(order_col))


def _with_cutoffs(metrics_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Add the ``last_bin`` and ``last_rank`` cutoffs that best match each sample's word budget."""
    word_count = F.sum("size").alias("words")
    budget = col("wanted")
    bins_df = (
        _with_pareto_rank(metrics_df, plan_df)
        .groupBy(*_SOURCE_KEY, "wanted", "bin")
        .agg(word_count)
    )
    bins_df = bins_df.withColumn(
        "missing", budget - _cumulative_words("bin") + col("words")
    )
    cutoff_bins_df = bins_df.filter(
        (col("missing") > 0) & (col("missing") <= col("words"))
    )
    cutoff_bins_df = cutoff_bins_df.select(
        *_SOURCE_KEY, col("bin").alias("last_bin"), "missing"
    )
    plan_df = join_lookup(plan_df, cutoff_bins_df, _SOURCE_KEY)

    boundary_df = _with_pareto_rank(metrics_df, plan_df).filter(
        col("bin") == col("last_bin")
    )
    ranks_df = boundary_df.groupBy(*_SOURCE_KEY, "missing", "rank").agg(word_count)
    ranks_df = ranks_df.withColumn(
        "middle", _cumulative_words("rank") - col("words") / 2
    )
    selected_ranks = ranks_df.filter(col("middle") <= col("missing")).groupBy(
        *_SOURCE_KEY
    )
    return join_lookup(
        plan_df, selected_ranks.agg(F.max("rank").alias("last_rank")), _SOURCE_KEY
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    typical_words: int = 200,
    seed: int = 42,
    keep: KeepColumns = None,
) -> DataFrame:
    """Compute how many ``copies`` of each document bring every source near its target word count.

    ``weights`` maps sources to weights (0 if absent), or is a sequence that is cycled over the
    sources in code point order. Targets sum to ``share`` of the total word count, subject to a cap
    of ``max_repeats`` times each source's size. Inclusion probabilities increase with
    ``size / (size + typical_words)``, so longer documents are more likely to be sampled.

    Adds ``size`` (words), ``source_size``, ``target``, ``inclusion`` (the target probability of
    one extra copy), ``copies`` and ``taken`` (words). Each source is within half a document of its
    target, and the result is independent of row order and partitioning.

    A null source is treated as a separate source and sorts last. Null or empty text has size 0 and
    is sampled normally. Rows with duplicate id and text are numbered so each gets its own draw.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or share < 0
        or max_repeats < 1
        or typical_words < 1
    ):
        raise ValueError(
            "Weights and share must not be negative, and the limits must be positive"
        )
    passthrough = Carried(docs, keep)
    size = col("size")
    df, metrics_df = _measure_documents(passthrough, typical_words, seed)
    sources_df = metrics_df.groupBy(*_SOURCE_KEY).agg(
        F.sum(size).alias("source_size"),
        (F.sum(size * col("preference")) / greatest(F.sum(size), lit(1))).alias("mean"),
        ceil(sqrt(count("*"))).alias("n_bins"),
    )
    sources_df = _with_targets(
        stage_to_parquet(_with_weights(sources_df, weights)), share, max_repeats
    )
    sampling_rate = col("target") / greatest("source_size", lit(1))
    plan_df = sources_df.select(
        *_SOURCE_KEY,
        "source_size",
        "target",
        "n_bins",
        # Round away floating-point differences caused by summation order.
        F.round("mean", 4).alias("mean_preference"),
        floor(sampling_rate).alias("certain"),
        (sampling_rate - floor(sampling_rate)).alias("fraction"),
        (col("target") - floor(sampling_rate) * col("source_size")).alias("wanted"),
    )
    is_sampled = (col("bin") < col("last_bin")) | (col("rank") <= col("last_rank"))
    mixed_df = (
        _with_pareto_rank(df, _with_cutoffs(metrics_df, plan_df))
        .withColumn("copies", col("certain") + when(is_sampled, 1).otherwise(0))
        .withColumn("taken", col("copies") * size)
    )
    return passthrough.result(mixed_df, _OUTPUT_COLUMNS)


def mix_sources(docs: DataFrame, weights: Weights, **options: float) -> DataFrame:
    """Repeat each row by its copy count from :func:`plan_mix`, leaving its columns unchanged."""
    passthrough = Carried(docs)
    planned_df = plan_mix(passthrough.docs, weights, **options)
    exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return passthrough.result(planned_df.withColumn("copy", exploded_copies), [])
