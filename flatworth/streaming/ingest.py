"""Streaming ingestion of CSV files of priced sales, with audit counts that cover every line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.types import StructType

from flatworth.functions.numeric import is_positive
from flatworth.plans.resales import PRICE, SALE_SCHEMA
from flatworth.session import run_concurrently
from flatworth.sources.csv import INVALID_STATUSES, RECORD, SKIPPED_STATUSES, CsvLayout
from flatworth.streaming.jobs import (
    StreamJob,
    append_batch,
    read_sink_table,
    create_stream_reader,
)

_LINE_COUNT_COLUMNS = (
    "accepted_lines",
    "rejected_lines",
    "skipped_lines",
    "priced_lines",
)


def read_csv_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files moved into ``input_dir`` as rows of ``file_name`` and ``line``."""
    lines_df = create_stream_reader(spark, "value string", files_per_batch).text(
        input_dir
    )
    # Spark URL-encodes the file name but leaves plus signs literal, so escape them before decoding.
    return lines_df.selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "value AS line",
    )


def ingest_sales(lines_df: DataFrame, header: str, folder: str) -> StreamJob:
    """Append valid records to ``folder/sales`` and invalid lines to ``folder/quarantine``, exactly once.

    Fields map to the sale schema by position, and values that cannot be cast become null.
    The job's result holds per-file counts of accepted, rejected, skipped and priced lines.
    """
    spark = lines_df.sparkSession
    layout = CsvLayout(header)
    schema = StructType.fromDDL(SALE_SCHEMA)
    if len(layout.columns) != len(schema):
        raise ValueError(
            f"The header has {len(layout.columns)} fields, but a sale has {len(schema)}."
        )
    types = {
        name: field.dataType.simpleString()
        for name, field in zip(layout.columns, schema, strict=True)
    }
    status, line = col("status"), col("line")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        classified_df = batch_df.withColumn("status", layout.status()).withColumns(
            {
                "broken_line": when(status.isin(*INVALID_STATUSES), line),
                "line": when(status == RECORD, line),
            }
        )
        audit_columns = ["file_name", "status", "broken_line"]
        parsed_df = (
            layout.parse(classified_df, types, audit_columns)
            .toDF(*audit_columns, *schema.names)
            .persist()
        )
        tables = {
            "sales": parsed_df.where(status == RECORD).select(*schema.names),
            "quarantine": parsed_df.where(status.isin(*INVALID_STATUSES)).selectExpr(
                "file_name", "broken_line AS line", "status AS reason"
            ),
            "line_counts": _count_lines(parsed_df),
        }
        try:
            run_concurrently(
                batch_df.sparkSession,
                *(
                    lambda name=name: append_batch(
                        tables[name], f"{folder}/{name}", batch_id
                    )
                    for name in tables
                ),
            )
        finally:
            parsed_df.unpersist()

    def read_line_counts() -> DataFrame:
        counts_schema = StructType.fromDDL(
            ", ".join(
                [
                    "file_name string",
                    *(f"{name} bigint" for name in _LINE_COUNT_COLUMNS),
                ]
            )
        )
        counts_df = read_sink_table(spark, f"{folder}/line_counts", counts_schema)
        return counts_df.groupBy("file_name").agg(
            *(F.sum(name).alias(name) for name in _LINE_COUNT_COLUMNS)
        )

    return StreamJob(
        folder, lines_df.writeStream.foreachBatch(process_batch), read_line_counts
    )


def read_ingested_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sales that ``ingest_sales`` has accepted so far."""
    return read_sink_table(spark, f"{folder}/sales", StructType.fromDDL(SALE_SCHEMA))


def _count_lines(parsed_df: DataFrame) -> DataFrame:
    status = col("status")
    conditions = (
        status == RECORD,
        status.isin(*INVALID_STATUSES),
        status.isin(*SKIPPED_STATUSES),
        is_positive(PRICE),
    )
    return parsed_df.groupBy("file_name").agg(
        *(
            count_if(condition).alias(name)
            for name, condition in zip(_LINE_COUNT_COLUMNS, conditions, strict=True)
        )
    )
