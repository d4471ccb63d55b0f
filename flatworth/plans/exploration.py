"""Exploratory analysis of a training table: profile it, drop redundant columns and clean the rest."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flatworth.operators import correlation, duplicates, profiling
from flatworth.operators.cleaning import nullify_missing_text
from flatworth.operators.columns import drop_columns, numeric_columns, text_columns
from flatworth.plans.resales import HAWKER_COUNTS, KEY, MALL_COUNTS, load_resales
from flatworth.session import (
    map_concurrently,
    materialize,
    run_concurrently,
    create_local_df,
)
from flatworth.sources import sinks

# Column pairs suspected of measuring the same quantity, and the column dropped from each pair.
SUSPECTED_DUPLICATES = (
    ("lease_commence_date", "hdb_age"),
    ("mid_storey", "mid"),
    ("floor_area_sqm", "floor_area_sqft"),
)
DUPLICATE_COLUMNS = ("mid_storey", "floor_area_sqft", "lease_commence_date")

# Almost perfectly correlated with lease age; dropped last so the reports still show the correlation.
NEAR_DUPLICATE_COLUMNS = ("year_completed",)

# Amenity columns with many nulls, for which it is worth finding correlated columns.
SPARSE_AMENITY_COLUMNS = (*HAWKER_COUNTS, *MALL_COUNTS, "mall_nearest_distance")

TOP_PAIR_COUNT = 20


@dataclass(frozen=True)
class ExplorationResult:
    """The cleaned table and the exploration reports, keyed by name."""

    table: DataFrame
    reports: dict[str, DataFrame]


def explore(sales: DataFrame) -> ExplorationResult:
    """Drop known duplicate columns, impute nulls from matching columns and normalize text, reporting on each step.

    Pairwise correlation does not depend on other columns, so the matrix computed before the drop is reused to
    find imputation candidates. A single scan compares those and the suspected duplicates. Correlations are recomputed
    only if the imputer has matching columns. Every scan is an aggregation, so raw rows are never shuffled.
    """
    spark = sales.sparkSession
    numeric_cols = numeric_columns(sales, [KEY])
    text_cols = text_columns(sales, [KEY])
    retained_cols = [name for name in numeric_cols if name not in DUPLICATE_COLUMNS]
    stats_dfs = correlation.pairwise_correlation(
        sales, numeric_cols
    ), profiling.profile_values(sales, retained_cols)
    correlations, initial_profile = map_concurrently(spark, materialize, stats_dfs)

    candidate_pairs = [
        pair
        for pair in correlation.collect_correlated_pairs(
            correlations, duplicates.DUPLICATE_THRESHOLD
        )
        if set(pair) <= set(retained_cols)
    ]
    suspected_pairs = [
        pair for pair in SUSPECTED_DUPLICATES if set(pair) <= set(numeric_cols)
    ]
    comparison_df = duplicates.compare_columns(
        sales, [*suspected_pairs, *candidate_pairs]
    )
    comparison_by_pair = {
        (row.col_a, row.col_b): row for row in comparison_df.collect()
    }
    matching_pairs = [
        pair for pair in candidate_pairs if not comparison_by_pair[pair].differing_rows
    ]
    imputer = duplicates.MutualImputer.fit(
        sales, retained_cols, matching_pairs, agreeing=True
    )

    imputed_df = imputer.transform(drop_columns(sales, DUPLICATE_COLUMNS))
    cleaned_df = nullify_missing_text(imputed_df, text_cols)
    imputed_correlations, final_profile = run_concurrently(
        spark,
        lambda: (
            materialize(correlation.pairwise_correlation(imputed_df, retained_cols))
            if imputer.twinned
            else correlations
        ),
        lambda: materialize(
            profiling.profile_values(cleaned_df, [*retained_cols, *text_cols])
        ),
    )
    imputed_correlations = imputed_correlations.where(
        col("col_a").isin(retained_cols) & col("col_b").isin(retained_cols)
    )
    is_text = col("column_name").isin(text_cols)
    reports = {
        "column_kinds": profiling.describe_column_types(sales).groupBy("kind").count(),
        "correlation_matrix": correlation.correlation_matrix(correlations),
        "strongest_pairs": correlation.rank_pairs(correlations).where(
            f"place <= {TOP_PAIR_COUNT}"
        ),
        "suspected_duplicates": create_local_df(
            spark, map(comparison_by_pair.get, suspected_pairs), comparison_df.schema
        ),
        "nulls_before_filling": profiling.null_counts(initial_profile),
        "negative_counts": profiling.negative_counts(initial_profile),
        "flag_columns": profiling.detect_binary_columns(initial_profile),
        "nulls_after_filling": profiling.null_counts(final_profile.where(~is_text)),
        "amenity_correlations": correlation.correlations_with(
            imputed_correlations, SPARSE_AMENITY_COLUMNS
        ),
        "nulls_after_text_cleaning": profiling.null_counts(
            final_profile.where(is_text)
        ),
        "still_correlated": duplicates.classify_correlated_pairs(
            imputed_df, imputed_correlations
        ),
    }
    return ExplorationResult(drop_columns(cleaned_df, NEAR_DUPLICATE_COLUMNS), reports)


def run_exploration(spark: SparkSession, train: str, output: str) -> ExplorationResult:
    """Explore a table or CSV files with a header, and write each report under ``output/reports``."""
    result = explore(load_resales(spark, train, f"{output}/quarantine/train"))
    written_reports = map_concurrently(
        spark,
        lambda name: sinks.write_table(
            result.reports[name], f"{output}/reports/{name}"
        ),
        result.reports,
    )
    return ExplorationResult(
        result.table, dict(zip(result.reports, written_reports, strict=True))
    )
