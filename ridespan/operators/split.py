"""Deterministic random splits for rows without a primary key.

Each row gets a ``draw``, a hash of its contents, so a split is stable across retries and does not
depend on row order, file layout, time zone or unrelated rows. Validation flags and folds are both
derived from the draw.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, xxhash64

from ridespan.functions.numbers import DEFAULT_SEED
from ridespan.operators.columns import quoted
from ridespan.operators.joins import join_lookup, table_bytes
from ridespan.operators.quantiles import values_at_ranks
from ridespan.session import checkpoint_table, get_parallelism, staged_briefly

DRAW = "_draw"
IS_VAL = "is_val"
VALIDATION_SHARE = 0.2

# Maximum number of rows that can share a draw without noticeably skewing the split ratio.
MAX_ROWS_PER_DRAW = 4
# Large duplicate groups are split into spans, and spans into runs that a single task explodes.
_SPAN, _RUN = 2**26, 2**12


def _explode_sequence(start: str, stop: str, step: int) -> Column:
    return expr(f"explode(sequence({start}, least({stop}, _last), {step}L))")


def _row_hash(df: DataFrame, seed: int, ignore: Sequence[str] = ()) -> Column:
    dtypes = {
        quoted(name): dtype for name, dtype in sorted(df.dtypes) if name not in ignore
    }
    # Spark cannot hash map columns, so serialise them to JSON first.
    values = (
        f"to_json({name})" if "map<" in dtype else name
        for name, dtype in dtypes.items()
    )
    # xxhash64 skips nulls, so add null flags to distinguish (1, null) from (null, 1).
    hash_args = ", ".join(f"{value}, {value} IS NULL" for value in values)
    return expr(f"xxhash64({seed}, {hash_args})")


def _count_duplicates(
    df: DataFrame, seed: int, ignore: Sequence[str] = ()
) -> DataFrame:
    """Return distinct rows with their ``_hash`` and duplicate index range, ``_first`` to ``_last``.

    Rows that differ only in ignored columns share a hash and get consecutive index ranges.
    """
    names = list(map(quoted, df.columns))
    hash_columns = [name for name in df.columns if name not in ignore]
    end_index = col("_n")
    if len(hash_columns) < len(names):
        end_index = F.sum(end_index).over(
            Window.partitionBy(*map(quoted, hash_columns)).orderBy(*names)
        )
    groups = df.groupBy(*names).agg(count("*").alias("_n"))
    return groups.select(
        *names,
        _row_hash(df, seed, ignore).alias("_hash"),
        (end_index - col("_n")).alias("_first"),
        (end_index - 1).alias("_last"),
    )


def _explode_duplicates_with_draws(groups: DataFrame) -> DataFrame:
    """Explode duplicate groups into rows with unique draws, spreading large groups across tasks."""
    is_large = col("_last") >= _RUN
    runs = (
        groups.filter(is_large)
        .withColumn("_first", _explode_sequence("_first", "_last", _SPAN))
        .withColumn(
            "_first", _explode_sequence("_first", f"_first + {_SPAN - 1}", _RUN)
        )
        .repartition(get_parallelism(groups.sparkSession), "_hash", "_first")
    )
    return (
        groups.filter(~is_large)
        .unionByName(runs)
        .withColumn("_copy", _explode_sequence("_first", f"_first + {_RUN - 1}", 1))
        .withColumn(DRAW, xxhash64("_hash", "_copy"))
        .drop("_hash", "_first", "_last", "_copy")
    )


def rehash_hot_draws(
    df: DataFrame,
    draws: DataFrame,
    max_rows_per_draw: int,
    seed: int,
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Replace draws shared by too many rows with a hash of row contents and duplicate index.

    Only ``draws`` is counted, and only rows with a hot draw are regrouped. If there are no hot
    draws, ``df`` is returned unchanged.
    """
    draw_counts = draws.groupBy(DRAW).agg(count("*").alias("_size"))
    hot_draws = checkpoint_table(draw_counts.filter(col("_size") > max_rows_per_draw))
    n_bytes = table_bytes(hot_draws)
    if not n_bytes:
        return df
    joined = join_lookup(df, hot_draws, [DRAW], n_bytes=n_bytes)
    is_cold = col("_size").isNull()
    duplicates = checkpoint_table(
        _count_duplicates(joined.filter(~is_cold).drop(DRAW, "_size"), seed, ignore)
    )
    return (
        joined.filter(is_cold)
        .drop("_size")
        .unionByName(_explode_duplicates_with_draws(duplicates))
    )


def identity_draw(identity_columns: Sequence[str], seed: int = DEFAULT_SEED) -> Column:
    """Hash ``identity_columns`` into the initial draw, before any hot draws are rehashed."""
    return expr(f"xxhash64({seed}, {', '.join(map(quoted, identity_columns))})").alias(
        DRAW
    )


def with_draws(
    df: DataFrame,
    identity_columns: Sequence[str],
    seed: int = DEFAULT_SEED,
    ignore: Sequence[str] = (),
    stored_draws: DataFrame | None = None,
) -> DataFrame:
    """Add a draw computed by hashing ``identity_columns``.

    Up to ``MAX_ROWS_PER_DRAW`` rows with the same identity share a draw, so a trip and its
    duplicate land in the same split. A larger group would skew the split ratio, so each of its
    rows gets a unique draw that does not depend on the columns in ``ignore``. These groups are
    detected from ``stored_draws`` if given, which must hold the :func:`identity_draw` of every
    row, and otherwise from ``df``.
    """
    hashed_df = df.withColumn(DRAW, identity_draw(identity_columns, seed))
    draws = hashed_df if stored_draws is None else stored_draws
    return rehash_hot_draws(hashed_df, draws, MAX_ROWS_PER_DRAW, seed, ignore)


def with_unique_draws(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a unique draw to every row, including exact duplicates."""
    hashed_df = df.withColumn(DRAW, _row_hash(df, seed))
    return rehash_hot_draws(hashed_df, hashed_df, 1, seed)


def _check_share(share: float) -> None:
    if not 0 < share < 1:
        raise ValueError(f"The validation share must lie between 0 and 1, not {share}")


def is_validation(share: float = VALIDATION_SHARE) -> Column:
    """Return a predicate on the draw that is true for approximately ``share`` of the rows."""
    _check_share(share)
    return col(DRAW) < int(share * 2**64) - 2**63


def fold_number(n_folds: int) -> Column:
    """Assign a zero-based fold, independent of :func:`is_validation` and of other fold counts."""
    return pmod(xxhash64(lit(n_folds), DRAW), lit(n_folds)).cast("int")


def exact_split(
    df: DataFrame, share: float = VALIDATION_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``is_val``, true for exactly ``ceil(share * n)`` of the ``n`` rows.

    Selects the rows with the smallest draws. The cutoff is found by counting, not by sorting.
    """
    _check_share(share)
    numerator, denominator = Fraction(share).limit_denominator(10**6).as_integer_ratio()
    hashed_df = with_unique_draws(df, seed)
    cutoff_rank = f"(total * {numerator} + {denominator - 1}) div {denominator} - 1"
    with staged_briefly(hashed_df.selectExpr(f"{DRAW} AS value", "1L AS n")) as draws:
        cutoff = values_at_ranks(draws, [cutoff_rank]).first()
    is_val = col(DRAW) <= cutoff.value if cutoff else lit(False)
    return hashed_df.withColumn(IS_VAL, is_val).drop(DRAW)
