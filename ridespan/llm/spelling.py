"""Group rare spelling variants under much more frequent words at edit distance 1.

Two neighbours (words one edit apart) are identical outside a *window* around the edit. The initial
windows are the halves of a word's length and of that length minus one. Words that match outside a
window form a candidate *block*, which :mod:`ridespan.llm.edit_scan` searches. An oversized block's
window is bisected until the block is small enough; with a one-letter window, the alphabet bounds
its size. No pairs are missed, and each is counted once, in the block whose window contains its
first difference.
"""

from __future__ import annotations

import math
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    regexp_extract_all,
    translate,
    when,
    xxhash64,
)

from ridespan.llm.arrays import run_starts
from ridespan.llm.documents import text_or_empty
from ridespan.llm.edit_scan import SortedLists
from ridespan.operators.columns import union_by_name
from ridespan.operators.joins import join_lookup, table_bytes
from ridespan.session import (
    checkpoint_table,
    get_parallelism,
    stage_to_parquet,
    staged_briefly,
)

LETTERS = r"[A-Za-zÀ-ÿ]"
MAX_LIST_WORDS = 2**12

_WORDS_PER_BUCKET = 2**14
_NEIGHBOUR_COUNTS_SCHEMA = "word string, n_near bigint, form string, form_n bigint"


def count_words(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Return each ``word`` of at least ``min_length`` letters with a count ``n >= min_count``.

    A word is a maximal sequence of ``LETTERS``. Only A-Z is lowercased.
    """
    tokens = regexp_extract_all(
        text_or_empty(), lit(f"{LETTERS}{{{max(min_length, 1)},}}"), 0
    )
    word = translate("run", string.ascii_uppercase, string.ascii_lowercase).alias(
        "word"
    )
    counts = (
        docs.select(explode(tokens).alias("run"))
        .groupBy(word)
        .agg(count("*").alias("n"))
    )
    return counts.filter(col("n") >= min_count)


def _bisect_windows(entries: DataFrame) -> DataFrame:
    """Split each entry's ``[start, stop)`` window, returning one row per non-empty half."""
    midpoint = "int((start + stop) div 2)"
    halves = expr(f"stack(2, start, {midpoint}, {midpoint}, stop) AS (start, stop)")
    return entries.select("word", "n", "size", halves).filter("start < stop")


def _window_substring() -> Column:
    """Extract the window's substring, with one extra letter for words longer than ``size``."""
    return expr("substr(word, start + 1, stop - start + length(word) - size)")


def _blocking_key() -> Column:
    """Build the blocking key from ``size``, ``start`` and the letters outside the window."""
    prefix_and_suffix = (
        "substr(word, 1, start), substr(word, stop + 1 + length(word) - size)"
    )
    return expr(f"concat_ws(' ', string(size), string(start), {prefix_and_suffix})")


def _build_candidate_blocks(words: DataFrame) -> DataFrame:
    """Assign words to blocks, each covering pairs whose shorter word has ``size`` letters."""
    with_size = words.selectExpr(
        "*", "explode(array(length(word), length(word) - 1)) AS size"
    )
    entries = with_size.selectExpr("*", "0 AS start", "size AS stop")
    final_blocks = []
    while True:
        entries = _bisect_windows(entries).withColumn(
            "list_hash", xxhash64(_blocking_key())
        )
        block_sizes = entries.filter("stop - start > 1").groupBy("list_hash").count()
        oversized = checkpoint_table(block_sizes.filter(col("count") > MAX_LIST_WORDS))
        if not (n_bytes := table_bytes(oversized)):
            return union_by_name([*final_blocks, entries])
        flagged = join_lookup(entries, oversized, ["list_hash"], n_bytes=n_bytes)
        is_oversized = expr("count IS NOT NULL AND stop - start > 1")
        final_blocks.append(flagged.filter(~is_oversized).drop("count"))
        entries = checkpoint_table(flagged.filter(is_oversized))


def _count_bucket_neighbours(bucket: pa.Table) -> pa.Table:
    """Count each entry's neighbours within its block and select the most frequent one."""
    entries = bucket.sort_by([("list", "ascending"), ("inside", "ascending")])
    starts = run_starts(
        entries["list"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    blocks = SortedLists(entries["inside"].to_numpy(), starts)
    is_shorter, is_last = (
        entries[name].to_numpy() for name in ("is_shorter", "is_last")
    )
    pairs = [np.zeros((2, 0), np.intp)]
    for queries, matches, is_append in blocks.one_edit_from(np.flatnonzero(is_shorter)):
        is_new = (queries < matches) | ~is_shorter[matches]
        # An insertion at the end of a window is counted in the next window, if there is one.
        pairs.append(
            np.stack([queries, matches])[:, is_new & (~is_append | is_last[queries])]
        )
    pairs = np.hstack(pairs)

    by_frequency = pc.sort_indices(
        entries, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    best_rank = np.full(len(entries), len(entries))
    np.minimum.at(
        best_rank, pairs.ravel(), np.argsort(by_frequency)[pairs[::-1].ravel()]
    )
    matched_indices, n_near = np.unique(pairs, return_counts=True)
    forms = entries.select(["word", "n"]).take(by_frequency[best_rank[matched_indices]])
    columns = [entries["word"].take(matched_indices), n_near, *forms.columns]
    return pa.table(columns, ["word", "n_near", "form", "form_n"])


def _count_neighbours(words: DataFrame) -> DataFrame:
    """Return the count ``n_near`` and most frequent neighbour ``form`` of words with neighbours."""
    n_buckets = max(
        get_parallelism(words.sparkSession),
        math.ceil(words.count() / _WORDS_PER_BUCKET),
    )
    entries = _build_candidate_blocks(words).select(
        "word",
        "n",
        pmod("list_hash", lit(n_buckets)).alias("bucket"),
        _blocking_key().alias("list"),
        _window_substring().alias("inside"),
        expr("length(word) = size AS is_shorter"),
        expr("stop = size AS is_last"),
    )
    partial_counts = entries.groupBy("bucket").applyInArrow(
        _count_bucket_neighbours, _NEIGHBOUR_COUNTS_SCHEMA
    )
    return partial_counts.groupBy("word").agg(
        F.sum("n_near").alias("n_near"),
        expr("min(struct(-form_n, form)).form").alias("form"),
        F.max("form_n").alias("form_n"),
    )


def _resolve_root_forms(words: DataFrame, max_chain_length: int) -> DataFrame:
    """Resolve each ``form`` chain to its root, pointer doubling over intermediate forms only."""
    forms = words.selectExpr("form AS word").distinct()
    pointers = words.filter("form IS NOT NULL").join(forms, "word", "left_semi")
    pointers = checkpoint_table(pointers.selectExpr("word AS form", "form AS root"))
    for _ in range(max(max_chain_length - 2, 0).bit_length()):
        joined = join_lookup(pointers, pointers.toDF("root", "further"), ["root"])
        pointers = checkpoint_table(
            joined.selectExpr("form", "coalesce(further, root) AS root")
        )
    # Most words have no form, so fall back to the word itself to avoid skew on a null join key.
    keyed = words.withColumn("link", coalesce("form", "word"))
    resolved = join_lookup(
        keyed, pointers.toDF("link", "root"), ["link"], n_bytes=table_bytes(pointers)
    )
    return resolved.withColumn("root", coalesce("root", "link"))


def group_spellings(
    docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10
) -> DataFrame:
    """Return one row per ``word`` from :func:`count_words`, with its likely canonical spelling.

    Neighbours differ by one insertion, deletion or substitution; ``n_near`` is a word's neighbour
    count. The most frequent neighbour, with ties broken by code-point order, becomes its ``form``
    if that neighbour's count ``form_n`` is at least ``ratio`` times the word's count ``n``.
    Otherwise both are null. ``root`` is the end of the ``form`` chain, or the word itself if it
    has no form.

    Only ``text`` is read, so other columns and their nulls have no effect. Null or empty text has
    no words, and input without words returns no rows. Texts and words are never truncated, and
    duplicate rows each contribute to the counts.
    """
    if ratio <= 1:
        raise ValueError(
            "The ratio must exceed 1, or two words could be each other's form"
        )
    with staged_briefly(count_words(docs, min_length, min_count)) as words:
        meets_ratio = col("form_n") >= ratio * col("n")
        form_columns = {
            name: when(meets_ratio, col(name)) for name in ("form", "form_n")
        }
        with_neighbours = words.join(_count_neighbours(words), "word", "left").fillna(
            0, ["n_near"]
        )
        with_forms = stage_to_parquet(with_neighbours.withColumns(form_columns))
    # Counts grow by at least the ratio at each step, so chain length is logarithmic for any input.
    max_count = with_forms.agg(F.max("form_n")).first()[0] or 1
    resolved = _resolve_root_forms(with_forms, math.ceil(math.log(max_count, ratio)))
    return resolved.select("word", "form", "root", "n", "n_near", "form_n")
