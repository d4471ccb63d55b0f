"""Reproducible random splits with exact sizes.

Rows are ranked by a seeded hash of their key. Order statistics give the hash thresholds between splits,
so split assignment is a column expression that compares each hash with those thresholds.
No rows are shuffled, and assignments are independent of row order, partitioning and task retries.
Distinct bigint keys never have a hash collision; rows with the same key go to the same split.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from flatworth.functions.sqltext import literal, quoted
from flatworth.operators.columns import integer_columns
from flatworth.operators.quantiles import QuantileBins
from flatworth.operators.selection import OrderStatistics

SEED = 42
FOLDS = 5

# Hashes are uniformly distributed, so the top ten bits give 1,024 evenly sized buckets.
_HASH_BUCKET_SQL = "shiftright(value, 54)"


def holdout(df: DataFrame, key: str, fraction: float, seed: int = SEED) -> Column:
    """Return a predicate that is true for exactly ``ceil(fraction * n)`` of the n rows in ``df``."""
    _validate_fraction(fraction)
    key_hash = _sampling_hash(df, key, seed, "holdout")
    hash_stats = _hash_order_statistics(df, key_hash, lit(0), 1)
    # Use exact arithmetic: with floats, 0.07 * 100 is 7.000000000000001, which would round up to 8 rows.
    holdout_size = math.ceil(Fraction(str(fraction)) * hash_stats.size(0))
    if holdout_size == 0:
        return lit(False)
    return (
        key_hash <= hash_stats.values_at([(0, holdout_size - 1)])[0, holdout_size - 1]
    )


def approx_holdout(
    df: DataFrame, key: str, fraction: float, seed: int = SEED
) -> Column:
    """Return a predicate that is true for approximately ``fraction`` of the rows, without scanning the data."""
    _validate_fraction(fraction)
    return _sampling_hash(df, key, seed, "approx_holdout") / 2.0**64 + 0.5 < fraction


def kfold(df: DataFrame, key: str, folds: int = FOLDS, seed: int = SEED) -> Column:
    """Return an expression that assigns the rows of ``df`` to folds whose sizes differ by at most one."""
    return _assign_folds(df, _sampling_hash(df, key, seed, "kfold"), lit(0), 1, folds)


def stratified_kfold(
    df: DataFrame,
    key: str,
    column: str,
    bins: QuantileBins,
    folds: int = FOLDS,
    seed: int = SEED,
) -> Column:
    """Assign folds like ``kfold``, with sizes also differing by at most one within each bin of ``column``.

    Rows without a bin form a separate stratum.
    """
    stratum = coalesce(bins.bin(column), lit(bins.count))
    return _assign_folds(
        df,
        _sampling_hash(df, key, seed, "stratified_kfold"),
        stratum,
        bins.count + 1,
        folds,
    )


def in_fold(fold: int, column: str = "fold") -> Column:
    """Return a predicate that is true for a fold's validation rows and false for its training rows."""
    return col(column).eqNullSafe(fold)


def split_by_fold(
    df: DataFrame, fold: int, column: str = "fold"
) -> tuple[DataFrame, DataFrame]:
    """Return the training and validation DataFrames for a fold."""
    return df.where(~in_fold(fold, column)), df.where(in_fold(fold, column))


def _assign_folds(
    df: DataFrame, key_hash: Column, stratum: Column, num_strata: int, folds: int
) -> Column:
    if folds < 2:
        raise ValueError(f"Need at least two folds, not {folds}.")
    hash_stats = _hash_order_statistics(df, key_hash, stratum, num_strata)
    start_ranks = _fold_starts([hash_stats.size(i) for i in range(num_strata)], folds)
    boundary_hashes = hash_stats.values_at(
        (i, rank)
        for i in range(num_strata)
        for rank in start_ranks[i]
        if rank < hash_stats.size(i)
    )
    fold = lit(0)
    for boundary in range(folds - 1):
        # A stratum too small to reach this boundary gets a null threshold, so none of its rows match.
        thresholds = ", ".join(
            literal(boundary_hashes.get((i, start_ranks[i][boundary])))
            for i in range(num_strata)
        )
        fold += when(key_hash >= expr(f"array({thresholds})")[stratum], 1).otherwise(0)
    return fold


def _fold_starts(stratum_sizes: Sequence[int], folds: int) -> list[list[int]]:
    """Return the start rank of every fold after fold 0, for each stratum.

    Remainder rows are assigned round-robin across all strata, which also balances the overall fold sizes.
    """
    start_ranks, offset = [], 0
    for size in stratum_sizes:
        base_size, remainder = divmod(size, folds)
        larger_folds = {(offset + i) % folds for i in range(remainder)}
        start_ranks.append(
            list(
                accumulate(
                    base_size + (fold in larger_folds) for fold in range(folds - 1)
                )
            )
        )
        offset += remainder
    return start_ranks


def _sampling_hash(df: DataFrame, key: str, seed: int, salt: str) -> Column:
    """Return a seeded hash of the key. The salt keeps a holdout independent of folds that use the same seed."""
    key_sql = f"bigint({quoted(key)})" if key in integer_columns(df) else quoted(key)
    return expr(f"xxhash64({literal(seed)}, {literal(salt)}, {key_sql})")


def _hash_order_statistics(
    df: DataFrame, key_hash: Column, stratum: Column, num_strata: int
) -> OrderStatistics:
    hashes_df = df.select(stratum.alias("series"), key_hash.alias("value"))
    return OrderStatistics(
        lambda _: hashes_df, range(num_strata), expr(_HASH_BUCKET_SQL)
    )


def _validate_fraction(fraction: float) -> None:
    if not 0 < fraction < 1:
        raise ValueError(f"The share must lie between 0 and 1, not {fraction}.")
