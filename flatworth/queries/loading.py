"""Queries for CSV ingestion and export, and for validating feed events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from flatworth.operators import ranking
from flatworth.plans.feed import EVENT, check_feed
from flatworth.plans.model_inputs import align_to_training
from flatworth.plans.resales import CSV_TYPES, KEY
from flatworth.queries.data import FEED, TEST, TEST_CSV, TRAIN, TRAIN_CSV, read
from flatworth.session import new_run_dir
from flatworth.sources import sinks
from flatworth.sources.csv import CsvLayout, parse_lines


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inferred type and the missing and non-missing counts of each field in the raw training files."""
    lines = read(spark, data_dir, TRAIN_CSV)
    layout = CsvLayout.of(lines)
    return layout.profile(lines.where(layout.is_record()))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the raw training files using the inferred schema."""
    return parse_lines(read(spark, data_dir, TRAIN_CSV), keep=["line_id"])


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse like ``csv_scan``, with explicit types where inference is unreliable: id, lease year, price and postal."""
    return parse_lines(read(spark, data_dir, TRAIN_CSV), CSV_TYPES, keep=["line_id"])


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the test table to CSV and read it back."""
    test = read(spark, data_dir, TEST)
    run_dir = new_run_dir(spark, "csv-export")
    sinks.write_csv(test, run_dir)
    return sinks.read_written_csv(spark, run_dir, test.schema)


def ensure_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign zero-based ids, in read order, to the valid lines of the raw test files, which have no id field."""
    lines = read(spark, data_dir, TEST_CSV)
    layout = CsvLayout.of(lines)
    key_types = {KEY: "bigint"} if KEY in layout.columns else {}
    records = layout.parse(
        lines.where(layout.is_record()), key_types, ["line_id", "file_name"]
    )
    return ranking.ensure_row_id(records, ["line_id"], KEY)


def align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the raw test data to the training schema (columns, order and types), filling missing columns with 0."""
    train = read(spark, data_dir, TRAIN)
    lines = read(spark, data_dir, TEST_CSV)
    layout = CsvLayout.of(lines)
    shared_types = {
        name: dtype for name, dtype in train.dtypes if name in layout.columns
    }
    records = layout.parse(lines.where(layout.is_record()), shared_types, ["line_id"])
    return align_to_training(ranking.ensure_row_id(records, ["line_id"], KEY), train)


def validate_resales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid feed events, quarantine invalid ones, and return one row per rule violation."""
    result = check_feed(read(spark, data_dir, FEED), new_run_dir(spark, "feed-check"))
    return result.quarantined.select(
        EVENT, explode("broken_rules").alias("rule_name"), KEY
    )
