"""Names and readers for the tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from flatworth.sources.tables import read_table

TRAIN = "resale_train"
TEST = "resale_test"
FEED = "resale_feed"
TRAIN_CSV = "train_csv"
TEST_CSV = "test_csv"
VALIDATION_LOG = "validation_log"
FOLD_OUTPUT_LOG = "fold_output_log"


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a table."""
    return f"{data_dir}/{table_name}.parquet"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory."""
    return read_table(spark, get_table_path(data_dir, table_name))


def load_train_and_test(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the training and test tables."""
    return read(spark, data_dir, TRAIN), read(spark, data_dir, TEST)
