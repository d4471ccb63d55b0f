"""Pearson correlation of column pairs over pairwise-complete rows.

``pairwise_correlation`` scans the input once. The other functions operate on its result, which has one row
per column pair regardless of the input size.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    row_number,
    sqrt,
    try_divide,
    when,
)

from flatworth.functions.numeric import clip, finite
from flatworth.functions.sqltext import quoted
from flatworth.operators import comoments
from flatworth.session import create_local_df


def pairwise_correlation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``overlap_rows`` and ``r`` for each pair ``col_a``, ``col_b`` with positions ``pos_a <= pos_b``.

    NaN and infinities are treated as missing. ``r`` is null if either column is constant over the
    pairwise-complete rows, including when there are fewer than two.
    """
    doubles = df.selectExpr(
        *(f"double({quoted(name)}) AS c{i}" for i, name in enumerate(columns))
    )
    partials = doubles.mapInArrow(comoments.partition_moments, comoments.SCHEMA)

    # Centre on the largest partition's mean to keep the merge numerically stable, and exact for constant columns.
    window = Window.partitionBy("pos_a", "pos_b")
    offsets = {
        side: col(f"mean_{side}") - max_by(f"mean_{side}", "n").over(window)
        for side in ("a", "b")
    }
    moments = (
        _pool_moment("ss_a", "a", "a"),
        _pool_moment("ss_b", "b", "b"),
        _pool_moment("sp", "a", "b"),
    )
    merged = (
        partials.withColumns(offsets)
        .groupBy("pos_a", "pos_b")
        .agg(F.sum("n").alias("overlap_rows"), *moments)
    )
    r = try_divide("sp", finite(sqrt("ss_a") * sqrt("ss_b")))
    pairs = create_local_df(
        df.sparkSession,
        ((*a, *b) for a, b in combinations_with_replacement(enumerate(columns), 2)),
        "pos_a int, col_a string, pos_b int, col_b string",
    )
    overlap = coalesce("overlap_rows", lit(0)).alias("overlap_rows")
    return pairs.join(broadcast(merged), ["pos_a", "pos_b"], "left").select(
        "pos_a", "pos_b", "col_a", "col_b", overlap, clip(r, -1.0, 1.0).alias("r")
    )


def correlation_matrix(pairs: DataFrame) -> DataFrame:
    """Return the full symmetric correlation matrix in long format, including the diagonal."""
    return pairs.selectExpr(
        "inline(array_distinct(array(struct(col_a, col_b), struct(col_b AS col_a, col_a AS col_b))))",
        "overlap_rows",
        "if(pos_a = pos_b, signum(r), r) AS r",
    )


def rank_pairs(pairs: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Rank the off-diagonal pairs with ``abs_r >= threshold``; ``place`` 1 is the most correlated.

    Pairs are ordered by ``abs_r`` rounded to six decimals, then by position, so floating-point error cannot
    reorder duplicate columns.
    """
    window = Window.orderBy(F.round("abs_r", 6).desc(), "pos_a", "pos_b")
    return (
        pairs.withColumn("abs_r", F.abs("r"))
        .where((col("pos_a") < col("pos_b")) & (col("abs_r") >= threshold))
        .select("col_a", "col_b", "abs_r", row_number().over(window).alias("place"))
    )


def collect_correlated_pairs(
    pairs: DataFrame, threshold: float
) -> dict[tuple[str, str], float]:
    """Collect ``rank_pairs`` into a dict of column pair to absolute correlation, highest first."""
    ranked = sorted(rank_pairs(pairs, threshold).collect(), key=lambda pair: pair.place)
    return {(pair.col_a, pair.col_b): pair.abs_r for pair in ranked}


def correlations_with(pairs: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Return each target's absolute correlation with every other column that overlaps it in at least two rows."""
    return (
        correlation_matrix(pairs)
        .where(col("col_a").isin(*targets))
        .where("col_a != col_b AND overlap_rows >= 2")
        .selectExpr(
            "col_a AS target_feature",
            "col_b AS other_feature",
            "overlap_rows",
            "abs(r) AS correlation",
        )
    )


def screen_pairs(pairs: DataFrame, threshold: float, margin: float = 0.05) -> DataFrame:
    """Flag pairs with ``abs(r) >= threshold - margin`` as candidates for duplicate-column checks.

    Screening uses every row. Sampling would save little over a single scan, and would miss pairs with a
    small overlap or a correlation driven by a few outliers.
    """
    abs_r = when(F.abs("r") >= threshold - margin, F.abs("r"))
    return pairs.where("pos_a < pos_b").select(
        "col_a",
        "col_b",
        abs_r.isNotNull().alias("is_candidate"),
        abs_r.alias("approx_abs_r"),
    )


def _pool_moment(moment: str, x: str, y: str) -> Column:
    """Pool a moment by adding the between-partition term to the within-partition sums."""
    between_sql = (
        f"sum(n * {x} * {y}) - try_divide(sum(n * {x}) * sum(n * {y}), sum(n))"
    )
    return expr(f"sum({moment}) + ({between_sql})").alias(moment)
