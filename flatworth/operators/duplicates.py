"""Detect duplicate numeric columns, impute missing values from them, and drop redundant columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, count, count_if, expr

from flatworth.functions.numeric import finite, finite_or_null_sql, is_close
from flatworth.functions.sqltext import quoted
from flatworth.operators.columns import (
    drop_columns,
    attach_labels,
    melt,
    with_sql_columns,
)
from flatworth.operators.correlation import (
    pairwise_correlation,
    collect_correlated_pairs,
)
from flatworth.session import create_local_df

# Minimum absolute correlations for treating a column as a candidate duplicate or as redundant.
DUPLICATE_THRESHOLD = 0.8
REDUNDANCY_THRESHOLD = 0.95

Pair = tuple[str, str]


def complete_pairs(df: DataFrame, a: str, b: str) -> DataFrame:
    """Return the rows where both columns are finite."""
    return df.where(finite(a).isNotNull() & finite(b).isNotNull())


def compare_columns(df: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Count the rows where each column pair has both values, differs, or has only one value, in a single scan.

    ``close_everywhere`` also requires both columns to be missing in the same rows. ``close_on_overlap`` and
    ``identical_on_overlap`` are null if no row has both values.
    """
    expr_pairs = [
        (finite_or_null_sql(quoted(a)), finite_or_null_sql(quoted(b))) for a, b in pairs
    ]
    comparison_df = attach_labels(
        _compare_expressions(df, expr_pairs),
        col_a=(a for a, _ in pairs),
        col_b=(b for _, b in pairs),
    )
    return comparison_df.withColumn(
        "close_everywhere", expr("differing_rows + one_sided_rows = 0")
    )


def classify_correlated_pairs(
    df: DataFrame, correlations_df: DataFrame, threshold: float = REDUNDANCY_THRESHOLD
) -> DataFrame:
    """Distinguish duplicate columns from those that are only correlated, given the pairwise correlations."""
    correlated_pairs = collect_correlated_pairs(correlations_df, threshold)
    correlated_df = create_local_df(
        df.sparkSession,
        ((*pair, r) for pair, r in correlated_pairs.items()),
        "col_a string, col_b string, abs_r double",
    )
    return (
        compare_columns(df, list(correlated_pairs))
        .join(correlated_df, ["col_a", "col_b"])
        .selectExpr(
            "col_a",
            "col_b",
            "abs_r",
            "overlap_rows",
            "identical_on_overlap",
            "close_on_overlap",
            f"{len(correlated_pairs)} AS pair_count",
        )
    )


@dataclass(frozen=True)
class MutualImputer:
    """Imputes each column's missing values from its duplicate columns.

    ``sources`` maps each column to its source columns in coalesce order, starting with the column itself.
    """

    sources: Mapping[str, tuple[str, ...]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        candidates: Sequence[Pair] | None = None,
        agreeing: bool = False,
    ) -> "MutualImputer":
        """Fit on the candidate pairs in order, defaulting to highly correlated pairs, strongest first.

        A pair is merged if it matches wherever both columns have a value, and later pairs see the imputed values.
        Imputation never overwrites a value, so a mismatched pair is discarded permanently. One scan therefore
        validates all pairs up to the first that uses a column imputed since that scan. Set ``agreeing`` to skip
        the first scan when all candidates are already known to match in the input.
        """
        if candidates is None:
            candidates = list(
                collect_correlated_pairs(
                    pairwise_correlation(df, columns), DUPLICATE_THRESHOLD
                )
            )
        sources = {name: (name,) for name in columns}
        pending = list(candidates)
        while pending:
            if not agreeing:
                expr_pairs = [
                    (_coalesce_finite_sql(sources[a]), _coalesce_finite_sql(sources[b]))
                    for a, b in pending
                ]
                mismatched = {
                    row.position
                    for row in _compare_expressions(df, expr_pairs)
                    .where("differing_rows > 0")
                    .collect()
                }
                pending = [
                    pair
                    for position, pair in enumerate(pending)
                    if position not in mismatched
                ]
            agreeing = False
            imputed_cols: set[str] = set()
            while pending and imputed_cols.isdisjoint(pending[0]):
                a, b = pending.pop(0)
                sources[a], sources[b] = _merge_sources(
                    sources[a], sources[b]
                ), _merge_sources(sources[b], sources[a])
                imputed_cols.update((a, b))
        return cls(sources)

    @property
    def twinned(self) -> list[str]:
        """The columns that have at least one duplicate to impute from."""
        return [name for name, sources in self.sources.items() if len(sources) > 1]

    def transform(self, df: DataFrame, count_col: str | None = None) -> DataFrame:
        """Impute the columns as doubles, optionally counting the imputed values per row in ``count_col``."""
        exprs = {
            name: _coalesce_finite_sql(sources)
            for name, sources in self.sources.items()
        }
        if count_col:
            exprs[count_col] = "0" + "".join(
                f" + int({finite_or_null_sql(quoted(name))} IS NULL AND {exprs[name]} IS NOT NULL)"
                for name in self.twinned
            )
        return with_sql_columns(df, exprs)


@dataclass(frozen=True)
class PruningResult:
    """The pruned table and a report mapping each dropped column to the retained column that replaces it."""

    table: DataFrame
    report: DataFrame


def prune_redundant(
    df: DataFrame, columns: Sequence[str], threshold: float = REDUNDANCY_THRESHOLD
) -> PruningResult:
    """Drop each column that is highly correlated with an earlier retained column."""
    correlated_pairs = collect_correlated_pairs(
        pairwise_correlation(df, columns), threshold
    )
    duplicate_of: dict[str, str | None] = {}
    for name in columns:
        retained_cols = [
            earlier
            for earlier, replacement in duplicate_of.items()
            if replacement is None
        ]
        duplicate_of[name] = next(
            (
                earlier
                for earlier in retained_cols
                if (earlier, name) in correlated_pairs
            ),
            None,
        )
    report_df = create_local_df(
        df.sparkSession,
        (
            (name, other is None, other, correlated_pairs.get((other, name)))
            for name, other in duplicate_of.items()
        ),
        "column_name string, kept boolean, duplicate_of string, abs_r double",
    )
    return PruningResult(
        drop_columns(df, [name for name, other in duplicate_of.items() if other]),
        report_df,
    )


def _compare_expressions(
    df: DataFrame, expr_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compare pairs of SQL expressions, returning one row per ``position``."""
    if not expr_pairs:
        return _compare_expressions(df.limit(0), [("0D", "0D")])
    a, b = col("value.a"), col("value.b")
    return (
        melt(
            df,
            (f"named_struct('a', {left}, 'b', {right})" for left, right in expr_pairs),
        )
        .groupBy("position")
        .agg(
            count(a == b).alias("overlap_rows"),
            count_if(~is_close(a, b)).alias("differing_rows"),
            count_if(a.isNull() != b.isNull()).alias("one_sided_rows"),
            bool_and(is_close(a, b)).alias("close_on_overlap"),
            bool_and(a == b).alias("identical_on_overlap"),
        )
    )


def _coalesce_finite_sql(sources: Sequence[str]) -> str:
    return (
        f"coalesce({', '.join(finite_or_null_sql(quoted(name)) for name in sources)})"
    )


def _merge_sources(primary: Sequence[str], fallback: Sequence[str]) -> tuple[str, ...]:
    return tuple(dict.fromkeys([*primary, *fallback]))
