"""Queries for column profiling and price trends."""

from pyspark.sql import DataFrame, SparkSession

from flatworth.operators import categories, profiling, quantiles
from flatworth.operators.columns import numeric_columns, text_columns
from flatworth.plans import market
from flatworth.plans.resales import KEY
from flatworth.queries.data import TRAIN, read, load_train_and_test


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five training rows with the lowest ids."""
    return profiling.preview(read(spark, data_dir, TRAIN), KEY)


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape, columns and column types of train and test, and which columns they share."""
    train, test = load_train_and_test(spark, data_dir)
    return profiling.schema_profile({"train": train, "test": test})


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and NaN values per training column, highest count first."""
    train = read(spark, data_dir, TRAIN)
    return profiling.null_counts(
        profiling.profile_values(train, [name for name in train.columns if name != KEY])
    )


def negative_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative values per numeric training column, highest count first."""
    train = read(spark, data_dir, TRAIN)
    return profiling.negative_counts(
        profiling.profile_values(train, numeric_columns(train, [KEY]))
    )


def flag_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect which numeric training columns are binary (0/1), with and without allowing missing values."""
    train = read(spark, data_dir, TRAIN)
    return profiling.detect_binary_columns(
        profiling.profile_values(train, numeric_columns(train, [KEY]))
    )


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report high cardinality, the most frequent value and test values unseen in training, per string column."""
    train, test = load_train_and_test(spark, data_dir)
    return categories.category_cardinality(train, test, text_columns(train))


def train_test_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each numeric feature's missing values, range, mean and median in train and test to detect drift."""
    train, test = load_train_and_test(spark, data_dir)
    return profiling.compare_distributions(train, test, numeric_columns(test, [KEY]))


def approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median of each numeric training column in a single scan, with at most 0.1% rank error."""
    train = read(spark, data_dir, TRAIN)
    return quantiles.approx_medians(train, numeric_columns(train, [KEY]))


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every training column to help choose encoders."""
    train = read(spark, data_dir, TRAIN)
    return profiling.approx_cardinality(train, train.columns)


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median price per town and month, covering the policy change and the later price surge."""
    return market.monthly_price_trend(read(spark, data_dir, TRAIN))


def lease_age_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price per square metre by flat age, to check the new-flat premium and the drop-off for old leases."""
    return market.lease_age_prices(read(spark, data_dir, TRAIN))
