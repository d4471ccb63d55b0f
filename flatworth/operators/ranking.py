"""Assign consecutive row numbers across a table without shuffling it into a single partition."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from flatworth.session import materialize, create_local_df

# monotonically_increasing_id() stores the partition ID in its upper bits and the row index in these lower bits.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, within: str | None = None
) -> DataFrame:
    """Add ``output_col``, a 0-based row number ordered by the unique key ``order_by``.

    Rows are range-partitioned and numbered within each partition; only partition-level counts are collected.
    Numbering restarts for each value of ``within``, which must be a non-null, low-cardinality string column.
    """
    sort_keys = [within, *order_by] if within else list(order_by)
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    indexed_df = materialize(
        sorted_df.withColumn("_place", monotonically_increasing_id())
    ).withColumns(
        {
            "_range": shiftright("_place", _ROW_BITS),
            "_group": col(within) if within else lit(""),
        }
    )
    segments_df = indexed_df.groupBy("_range", "_group").agg(
        F.min("_place").alias("start"), count("*").alias("rows")
    )

    group_counts: Counter[str] = Counter()
    offsets = []
    for segment in sorted(segments_df.collect(), key=lambda segment: segment.start):
        offsets.append(
            (
                segment["_range"],
                segment["_group"],
                group_counts[segment["_group"]] - segment.start,
            )
        )
        group_counts[segment["_group"]] += segment.rows
    # Small enough to broadcast: at most one row per shuffle partition, plus one per group.
    offsets_df = create_local_df(
        df.sparkSession, offsets, "_range bigint, _group string, _shift bigint"
    )
    return (
        indexed_df.join(broadcast(offsets_df), ["_range", "_group"])
        .withColumn(output_col, col("_place") + col("_shift"))
        .drop("_range", "_group", "_place", "_shift")
    )


def ensure_row_id(
    df: DataFrame, order_by: Sequence[str], id_col: str = "id"
) -> DataFrame:
    """Add ``id_col`` as a 0-based row number ordered by ``order_by``, unless the column already exists."""
    return df if id_col in df.columns else number_rows(df, order_by, id_col)
