"""Format detection and loading for catalog tables, Parquet and CSV."""

import logging
import re
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, struct, to_json

from flatworth.operators.ranking import ensure_row_id, number_rows
from flatworth.sources import sinks, storage
from flatworth.sources.csv import INVALID_STATUSES, CsvLayout
from flatworth.sources.csv_files import read_records

# A CSV record's position in read order. Unlike an id from the file, it is never null or duplicated.
LINE_ID = "line_id"

_CSV_PATH_PATTERN = re.compile(r"\.csv(\.(gz|bz2|zst))?/?$", re.IGNORECASE)
_TABLE_NAME_PATTERN = re.compile(r"\w+(\.\w+){0,2}")

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a catalog table by name, or Parquet files by path."""
    if _TABLE_NAME_PATTERN.fullmatch(location) and not storage.exists(spark, location):
        return spark.table(location)
    return spark.read.parquet(location)


def is_csv_location(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a CSV file, or a glob or directory of CSV files."""
    return bool(_CSV_PATH_PATTERN.search(location)) or storage.has_glob_match(
        spark, f"{location}/*.{{csv,CSV}}*"
    )


def load_table(
    spark: SparkSession,
    location: str,
    key: str = "id",
    csv_types: Mapping[str, str] | None = None,
    quarantine: str | None = None,
    include_line_id: bool = False,
) -> DataFrame:
    """Read a table or CSV files with a header, generating zero-based row ids if the ``key`` column is missing.

    Ids follow read order, or row content for a view not backed by files. CSV column names are lowercased and their
    types inferred unless given in ``csv_types``. For CSV input, ``include_line_id`` adds the ``line_id`` column.
    Invalid records are written to the ``quarantine`` path with a reason, or raise an error if no path is given.
    """
    if not is_csv_location(spark, location):
        df = read_table(spark, location)
        return df if key in map(str.lower, df.columns) else _add_row_ids(df, key)
    layout, lines_df = read_records(spark, location)
    if len(layout.names) == 1:
        # In a single-column file, a later line equal to the header is data.
        layout = CsvLayout(layout.header, removed_headers=True)
        lines_df = lines_df.where("NOT is_first")
    invalid_df = (
        lines_df.drop("is_first")
        .withColumn("reason", layout.status())
        .where(col("reason").isin(*INVALID_STATUSES))
    )
    if quarantine:
        if invalid_count := sinks.write_table(invalid_df, quarantine).count():
            log.warning(
                "%d broken lines of %s are in %s.", invalid_count, location, quarantine
            )
    elif invalid_row := invalid_df.first():
        raise ValueError(
            f"{invalid_row.file_name} has a broken line ({invalid_row.reason}); name a quarantine folder to go on."
        )
    parsed_df = layout.table(
        lines_df.withColumnRenamed(LINE_ID, "_order"), csv_types, keep=["_order"]
    )
    df = sinks.stage_table(ensure_row_id(parsed_df, ["_order"], key), "parsed-csv")
    return (df.withColumn(LINE_ID, col("_order")) if include_line_id else df).drop(
        "_order"
    )


def load_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read CSV files, or a table of CSV lines, into ``line_id`` (bigint), ``file_name`` and ``line`` columns."""
    if not is_csv_location(spark, location):
        return read_table(spark, location)
    _, lines_df = read_records(spark, location)
    return lines_df.drop("is_first")


def _add_row_ids(df: DataFrame, key: str) -> DataFrame:
    try:
        metadata = df.metadataColumn("_metadata")
        sortable_df = df.withColumn(
            "_order", struct(metadata["file_path"], metadata["row_index"])
        )
    except AnalysisException:
        sortable_df = df.withColumn(
            "_order", struct(to_json(struct("*")), spark_partition_id())
        )
    return number_rows(sortable_df, ["_order"], key).drop("_order")
