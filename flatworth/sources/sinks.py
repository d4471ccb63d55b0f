"""Output writers. Each creates its directory and writes one part file per task, so no task handles the whole table."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flatworth.session import new_run_dir
from flatworth.sources import storage


def write_csv(frame: DataFrame, folder: str) -> None:
    """Write RFC 4180 CSV files with a header, archiving any existing output."""
    storage.archive_existing_output(frame.sparkSession, folder)
    frame.write.csv(
        folder,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_table(frame: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Write a Parquet table, archiving any existing output, and return a DataFrame over the written files."""
    spark = frame.sparkSession
    storage.archive_existing_output(spark, folder)
    frame.write.parquet(folder, partitionBy=list(partition_by))
    return spark.read.schema(frame.schema).parquet(folder)


def stage_table(frame: DataFrame, purpose: str) -> DataFrame:
    """Stage a wide table as Parquet in the shared directory. Unlike a checkpoint, this allows column pruning."""
    return write_table(frame, new_run_dir(frame.sparkSession, purpose))


def write_table_if_incomplete(frame: DataFrame, folder: str) -> None:
    """Write a Parquet table unless a complete one already exists. Partial output is rewritten."""
    if not storage.is_write_complete(frame.sparkSession, folder):
        write_table(frame, folder)


def read_written_csv(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the output of ``write_csv``, preserving embedded line breaks and empty strings."""
    # With a null token that matches no field, an unquoted empty field is null and a quoted one is an empty string.
    null_sentinel = uuid.uuid4().hex
    return spark.read.csv(
        folder,
        schema,
        header=True,
        escape='"',
        multiLine=True,
        nullValue=null_sentinel,
        mode="FAILFAST",
    )
