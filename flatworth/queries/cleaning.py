"""Queries for cleaning, imputing and downcasting the sales data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from flatworth.functions.numeric import parse_double
from flatworth.operators import categories, cleaning, narrowing
from flatworth.operators.columns import numeric_columns, union_tables, text_columns
from flatworth.plans import features, resales
from flatworth.plans.exploration import run_exploration
from flatworth.plans.resales import KEY
from flatworth.queries.data import TRAIN, get_table_path, read, load_train_and_test
from flatworth.session import map_concurrently, new_run_dir


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop unused training columns, normalize text, and fill nulls with ``missing`` (string) or 0 (numeric)."""
    return features.clean_sales(read(spark, data_dir, TRAIN))


def clean_text_nullify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and lowercase string columns, and replace placeholders such as ``none`` with null."""
    train = read(spark, data_dir, TRAIN)
    columns = text_columns(train)
    return cleaning.nullify_missing_text(train.select(KEY, *columns), columns)


def text_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and distinct counts per string column, before and after each of the two cleaning methods."""
    train = read(spark, data_dir, TRAIN)
    return categories.text_cleaning_report(train, text_columns(train))


def map_yes_no(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the building facility flags to 0/1. Only an exact ``Y`` maps to 1."""
    facilities = read(spark, data_dir, TRAIN).select(KEY, *resales.YES_NO_COLUMNS)
    return cleaning.map_yes_no(facilities, resales.YES_NO_COLUMNS)


def fill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the school and distance columns of train and test, using each table's own exact medians."""
    columns = [*resales.SCHOOL_MEDIAN_COLUMNS, *resales.AMENITY_DISTANCES]
    train, test = map_concurrently(
        spark,
        lambda df: cleaning.fill_median(df.select(KEY, *columns), columns),
        load_train_and_test(spark, data_dir),
    )
    return union_tables({"train": train, "test": test})


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse postal codes as numbers and flag parse failures."""
    parsed = read(spark, data_dir, TRAIN).select(
        KEY, "postal", parse_double("postal").alias("postal_number")
    )
    return parsed.withColumn("failed", isnotnull("postal") & isnull("postal_number"))


def narrow_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored type and the narrowest lossless type of each numeric training column."""
    return _narrow_train_types(spark, data_dir).report


def narrowed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full training table, downcast to the types reported by ``narrow_types``."""
    return _narrow_train_types(spark, data_dir).table


def eda_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the EDA reports and return the deduplicated table, with matching columns imputed and text cleaned."""
    return run_exploration(
        spark, get_table_path(data_dir, TRAIN), new_run_dir(spark, "exploration")
    ).table


def _narrow_train_types(
    spark: SparkSession, data_dir: str
) -> narrowing.NarrowingResult:
    train = read(spark, data_dir, TRAIN)
    return narrowing.narrow_types(train, numeric_columns(train, [KEY]))
