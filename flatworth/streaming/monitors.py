"""Streaming metrics for incoming sales and for the prediction errors of deployed models.

No monitor sets a watermark, so late data always counts toward its own day or month. The aggregates have
low-cardinality keys and are partially aggregated before the shuffle, so their state stays small.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, isnotnull, isnull, lit

from flatworth.functions.dates import utc_date, utc_month
from flatworth.operators.metrics import regression_metrics
from flatworth.operators.profiling import profile_values
from flatworth.operators.target_encoding import TargetEncoder
from flatworth.plans.feed import EVENT
from flatworth.plans.resales import PRICE, SALE_SCHEMA, filter_positive_prices
from flatworth.streaming.jobs import StreamJob, materialize_aggregate

# Feed columns that hold delivery metadata rather than sale attributes.
ENVELOPE_COLUMNS = (EVENT, "received_at", "revised_at")

# Schemas of the sales feed and the scored sales log.
FEED_SCHEMA = (
    f"event_id bigint, received_at timestamp, revised_at timestamp, {SALE_SCHEMA}"
)
SCORED_SCHEMA = (
    "model_name string, scored_at timestamp, estimate double, paid_price double"
)

# Settings for ``create_stream_reader``. A stream's state partition count is fixed at its first start and every
# partition is committed in every batch, so low-cardinality aggregates use few partitions.
_STATE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
SMALL_STATE_SETTINGS = {_STATE_PARTITIONS_KEY: "4"}

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def get_large_state_settings(
    spark: SparkSession, partitions: int | None = None
) -> dict[str, str]:
    """Return ``create_stream_reader`` settings for on-disk RocksDB state, by default with one partition per core."""
    partitions = partitions or spark.sparkContext.defaultParallelism
    return {
        _STATE_PARTITIONS_KEY: str(partitions),
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    }


def null_profile(feed: DataFrame, folder: str) -> StreamJob:
    """Count rows, missing values and negative values per column and UTC arrival day, including redeliveries."""
    sale_columns = [name for name in feed.columns if name not in ENVELOPE_COLUMNS]
    dated_df = feed.withColumn("received_day", utc_date(col("received_at")))
    daily_df = profile_values(dated_df, sale_columns, ["received_day"]).drop(
        "zero_one_count"
    )
    return materialize_aggregate(daily_df, ["received_day", "column_name"], folder)


def error_monitor(scored: DataFrame, folder: str) -> StreamJob:
    """Track bias, MAE and RMSE of ``estimate`` against ``paid_price`` per model and UTC day of ``scored_at``."""
    keys = ["model_name", "scored_day"]
    daily_df = regression_metrics(
        scored.withColumn("scored_day", utc_date(col("scored_at"))),
        "paid_price",
        "estimate",
        keys,
        ["scored_rows", "skipped_rows", "bias", "mae", "rmse"],
    )
    return materialize_aggregate(daily_df, keys, folder)


def town_prices(feed: DataFrame, encoder: TargetEncoder, folder: str) -> StreamJob:
    """Track each town's mean reported price per UTC revision month, alongside its fitted target encoding.

    Events are deduplicated without a watermark, so every event id stays in state. Read the
    feed with ``get_large_state_settings`` to accommodate this.
    """
    events_df = (
        filter_positive_prices(feed)
        .where(isnotnull("town"))
        .select(
            EVENT, utc_month(col("revised_at")).alias("revised_month"), "town", PRICE
        )
        .transform(_deduplicate_within_partitions)
        .dropDuplicates([EVENT])
    )
    keys = ["revised_month", "town"]
    monthly_df = events_df.groupBy(*keys).agg(
        count("*").alias("event_count"), avg(PRICE).alias("mean_price")
    )
    encodings_df = (
        encoder.means()
        .where("column_name = 'town'")
        .selectExpr("category AS town", "mean")
    )
    fallback = lit(encoder.overall_mean)

    def add_town_encoding(df: DataFrame) -> DataFrame:
        return df.join(encodings_df, "town", "left").select(
            *df.columns,
            coalesce("mean", fallback).alias("town_te"),
            isnull("mean").alias("is_unseen"),
        )

    return materialize_aggregate(monthly_df, keys, folder, add_town_encoding)


def _deduplicate_within_partitions(stream: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch locally, so a heavily redelivered event cannot skew a shuffle partition.

    On a stream, ``dropDuplicates`` shuffles all duplicates before dropping any.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema)
