"""Queries for correlating numeric training columns and handling redundant ones."""

from pyspark.sql import DataFrame, SparkSession

from flatworth.operators import correlation, duplicates
from flatworth.operators.columns import numeric_columns
from flatworth.plans import exploration, market
from flatworth.plans.resales import KEY, PRICE
from flatworth.queries.data import TRAIN, read


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson's r for every ordered column pair, using pairwise-complete rows."""
    return correlation.correlation_matrix(
        _compute_correlations(read(spark, data_dir, TRAIN))
    )


def corr_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pairs of distinct columns by correlation strength, excluding undefined correlations."""
    return correlation.rank_pairs(_compute_correlations(read(spark, data_dir, TRAIN)))


def top_corr_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most strongly correlated column pairs."""
    return corr_pairs(spark, data_dir).where(f"place <= {exploration.TOP_PAIR_COUNT}")


def high_corr_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column pairs correlated at 0.95 or more, and whether their values match."""
    train = read(spark, data_dir, TRAIN)
    return duplicates.classify_correlated_pairs(train, _compute_correlations(train))


def corr_with_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the sparse amenity columns with all other columns to find candidate imputation sources."""
    return correlation.correlations_with(
        _compute_correlations(read(spark, data_dir, TRAIN)),
        exploration.SPARSE_AMENITY_COLUMNS,
    )


def approx_corr_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag, in a single scan, the column pairs correlated enough to be candidates for the duplicate checks."""
    return correlation.screen_pairs(
        _compute_correlations(read(spark, data_dir, TRAIN)),
        duplicates.DUPLICATE_THRESHOLD,
    )


def duplicate_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the values match in each of the three suspected duplicate column pairs."""
    comparison = duplicates.compare_columns(
        read(spark, data_dir, TRAIN), exploration.SUSPECTED_DUPLICATES
    )
    return comparison.select(
        "col_a",
        "col_b",
        "overlap_rows",
        "differing_rows",
        "one_sided_rows",
        "close_everywhere",
        "close_on_overlap",
    )


def filter_complete_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep sales where both lease age and completion year are present, so the two can be compared."""
    pair = ("hdb_age", "year_completed")
    return duplicates.complete_pairs(read(spark, data_dir, TRAIN), *pair).select(
        KEY, *pair
    )


def mutual_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute duplicate numeric columns from each other and count the imputed values per row."""
    train = read(spark, data_dir, TRAIN)
    columns = numeric_columns(train, [KEY])
    return duplicates.MutualImputer.fit(train, columns).transform(
        train.select(KEY, *columns), "filled_count"
    )


def prune_redundant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each numeric feature is kept and, if not, which earlier column makes it redundant."""
    return _prune_train_columns(spark, data_dir).report


def pruned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table without the columns that ``prune_redundant_columns`` drops."""
    return _prune_train_columns(spark, data_dir).table


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each engineered feature with the log price."""
    return market.feature_label_correlation(read(spark, data_dir, TRAIN))


def _compute_correlations(train: DataFrame) -> DataFrame:
    return correlation.pairwise_correlation(train, numeric_columns(train, [KEY]))


def _prune_train_columns(
    spark: SparkSession, data_dir: str
) -> duplicates.PruningResult:
    train = read(spark, data_dir, TRAIN)
    return duplicates.prune_redundant(train, numeric_columns(train, [KEY, PRICE]))
