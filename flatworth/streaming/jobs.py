"""Checkpointed streaming jobs and three exactly-once write strategies."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import count, takewhile
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from flatworth.session import clone_session, create_local_df
from flatworth.sources import sinks, storage

# A backlog is processed in micro-batches of at most this size, each committed independently.
MAX_BATCH_BYTES = 64 * 1024**3

# Batches between full snapshots of an aggregate. This bounds the number of deltas a reader has to merge.
SNAPSHOT_INTERVAL_BATCHES = 20


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that checkpoints to ``folder``, so each run resumes where the last one stopped.

    ``result`` reads the output written so far.
    """

    folder: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start the query with the given ``DataStreamWriter.trigger`` options. By default, batches run back to back."""
        writer = self.writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return writer.trigger(**(trigger or {"processingTime": "0 seconds"})).start()

    def drain(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()


def create_stream_reader(
    spark: SparkSession,
    schema: StructType | str,
    files_per_batch: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> DataStreamReader:
    """Create a file stream reader with a bounded micro-batch size.

    Any ``settings`` are applied to a cloned session, so they do not affect other queries.
    """
    reader = (clone_session(spark, settings) if settings else spark).readStream.schema(
        schema
    )
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)


def append_stream(stream_df: DataFrame, folder: str) -> StreamJob:
    """Append the stream to ``folder/table`` using Spark's file sink, whose metadata log makes retries idempotent."""
    spark = stream_df.sparkSession
    table_path = f"{folder}/table"
    writer = stream_df.writeStream.format("parquet").option("path", table_path)
    return StreamJob(
        folder, writer, lambda: read_sink_table(spark, table_path, stream_df.schema)
    )


def append_batch(batch_df: DataFrame, table_path: str, batch_id: int) -> None:
    """Append a batch to a table from ``foreachBatch``. Each batch has its own partition, so retries are idempotent."""
    sinks.write_table_if_incomplete(batch_df, f"{table_path}/batch={batch_id}")


def materialize_aggregate(
    aggregate_df: DataFrame,
    keys: Sequence[str],
    folder: str,
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
    snapshot_batches: int = SNAPSHOT_INTERVAL_BATCHES,
) -> StreamJob:
    """Incrementally materialize a streaming aggregate under ``folder``, applying ``enrich`` to each batch.

    Each batch writes the new totals of its changed keys as a delta in ``figures``, and all totals are periodically
    written to ``snapshots``. Reads take the latest row per key from the last snapshot and subsequent deltas. A retried
    batch writes the same totals, so nothing is double-counted.
    """
    spark = aggregate_df.sparkSession

    def build_delta(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return enrich(batch_df).withColumn("batch_id", lit(batch_id).cast("bigint"))

    def read_latest() -> DataFrame:
        empty_df = build_delta(create_local_df(spark, [], aggregate_df.schema), 0)
        paths = _list_snapshot_and_deltas(spark, folder)
        stored_df = (
            spark.read.schema(empty_df.schema).parquet(*paths) if paths else empty_df
        )
        measures = struct(*(name for name in stored_df.columns if name not in keys))
        return (
            stored_df.groupBy(*keys)
            .agg(max_by(measures, "batch_id").alias("newest"))
            .select(*keys, "newest.*")
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sinks.write_table(
            build_delta(batch_df, batch_id), f"{folder}/figures/batch={batch_id}"
        )
        if (batch_id + 1) % snapshot_batches == 0:
            sinks.write_table_if_incomplete(
                read_latest(), f"{folder}/snapshots/{batch_id}"
            )

    writer = aggregate_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return StreamJob(folder, writer, lambda: read_latest().drop("batch_id"))


def read_sink_table(
    spark: SparkSession, table_path: str, schema: StructType
) -> DataFrame:
    """Read a stream's sink table, or return an empty DataFrame if no batch has run yet."""
    if not storage.exists(spark, table_path):
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(table_path).select(*schema.names)


def _list_snapshot_and_deltas(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of the latest complete snapshot, if any, and the complete deltas after it."""
    snapshot_ids = (
        int(path.split("/")[-2])
        for path in storage.glob_paths(spark, f"{folder}/snapshots/*/_SUCCESS")
    )
    latest_snapshot_id = max(snapshot_ids, default=-1)
    batch_paths = (
        f"{folder}/figures/batch={batch_id}"
        for batch_id in count(latest_snapshot_id + 1)
    )
    delta_paths = list(
        takewhile(lambda path: storage.is_write_complete(spark, path), batch_paths)
    )
    return (
        delta_paths
        if latest_snapshot_id < 0
        else [f"{folder}/snapshots/{latest_snapshot_id}", *delta_paths]
    )
