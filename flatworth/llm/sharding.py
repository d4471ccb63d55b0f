"""Range-partition records into size-balanced shards, using splitters from size-weighted key samples.

The key space is first split at sample quantiles into many more ranges than shards. Exact range sizes are then
computed, and each oversized range is sampled and split again. A range is oversized if it is too large for one
task or would extend significantly past its shard boundary. Shards consist of consecutive whole ranges, so the
sample affects only the number of iterations, not how balanced the result is.

Everything runs as DataFrame expressions. Only the splitters and per-range totals leave the executors.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    greatest,
    lag,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from flatworth.llm.keys import with_boundary_rank
from flatworth.operators.columns import unique_column_name
from flatworth.session import materialize, get_shuffle_partitions, create_local_df
from flatworth.sources.sinks import stage_table, write_table

RECORD_OVERHEAD_BYTES = 8

_RANGES_PER_SHARD = 32
_RANGES_PER_TASK = 4
_SAMPLES_PER_RANGE = 16


@dataclass(frozen=True)
class Sharding:
    """Sharding configuration. Each shard boundary deviates from its ideal position by at most half the larger of
    ``tolerance`` times the mean shard size and the size of the record that spans that position.
    """

    shards: int
    tolerance: float = 0.002
    max_range_rows: int = 2_000_000
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shards < 1 or self.max_range_rows < 1 or self.tolerance < 0:
            raise ValueError(
                "Shards and rows per range must be positive, and the tolerance not negative."
            )


def record_size(text_col: str = "text") -> Column:
    """Return the text's UTF-8 byte length (0 for null) plus the size of its length field."""
    return (
        coalesce(octet_length(text_col).cast("bigint"), lit(0)) + RECORD_OVERHEAD_BYTES
    )


def assign_shards(
    records: DataFrame,
    sort_keys: Sequence[Column | str],
    size: Column,
    settings: Sharding,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (the row's zero-based position in its shard), both ordered by ``sort_keys``.

    Nulls sort first. Rows with equal keys, including duplicate rows, keep their input order and may be split
    across shards. A size that is null or below 1 counts as 1. A record larger than a shard counts as exactly one
    shard's size, so shards are empty only if there are fewer records than shards.
    """
    spark = records.sparkSession
    order_col, weight_col, range_col, first_slot_col = (
        unique_column_name(records, name)
        for name in ("order", "weight", "range", "slot")
    )
    fields = [
        *(col(key) if isinstance(key, str) else key for key in sort_keys),
        monotonically_increasing_id(),
    ]
    keyed = records.withColumns(
        {
            order_col: struct(
                *(field.alias(f"key{i}") for i, field in enumerate(fields))
            ),
            weight_col: greatest(size.cast("bigint"), lit(1)),
        }
    )
    staged = stage_table(keyed.drop("shard", "slot"), "records")
    splitters, ranges = _choose_splitters(
        staged.select(order_col, weight_col).toDF("key", "size"), settings
    )
    assignments = create_local_df(
        spark,
        _assign_ranges_to_shards(ranges, settings.shards),
        f"{range_col} int, shard int, {first_slot_col} bigint",
    )
    return (
        splitters.locate(staged, order_col, range_col)
        .join(broadcast(assignments), range_col, "left")
        .withColumn(
            "slot",
            col(first_slot_col)
            + row_number().over(Window.partitionBy(range_col).orderBy(order_col))
            - 1,
        )
        .drop(order_col, weight_col, range_col, first_slot_col)
    )


def write_shards(sharded: DataFrame, folder: str) -> DataFrame:
    """Write the result of ``assign_shards`` partitioned by shard, with each file sorted by slot, and return it."""
    return write_table(sharded.sortWithinPartitions("shard", "slot"), folder, "shard")


class _KeyRange(NamedTuple):
    """Row and byte totals for the key range between two adjacent splitters."""

    range: int
    rows: int
    bytes: int


@dataclass(frozen=True)
class _Splitters:
    """Range boundaries: the inclusive lower bound of every range except the first."""

    keys: DataFrame
    count: int = 0

    def locate(self, records: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Add ``output_col`` with the index of each record's range."""
        return with_boundary_rank(
            records, output_col, col(key_col), self.keys, self.count
        )

    def including(self, new_keys: DataFrame) -> "_Splitters":
        keys = materialize(self.keys.union(new_keys).repartition(1))
        return _Splitters(keys, keys.count())


def _choose_splitters(
    records: DataFrame, settings: Sharding
) -> tuple[_Splitters, list[_KeyRange]]:
    """Split ranges until none is oversized. Return the splitters and the sorted non-empty ranges with their totals."""
    spark = records.sparkSession
    target_ranges = max(
        settings.shards * _RANGES_PER_SHARD,
        get_shuffle_partitions(spark) * _RANGES_PER_TASK,
    )
    splitters = _Splitters(records.select("key").limit(0))
    iteration = 0
    while True:
        with_range = splitters.locate(records, "key", "range")
        range_totals = (
            with_range.groupBy("range").agg(F.count("*"), F.sum("size")).collect()
        )
        ranges = _cap_oversized_records(
            sorted(map(_KeyRange._make, range_totals)), settings.shards
        )
        oversized = _find_oversized_ranges(ranges, target_ranges, settings)
        if not oversized:
            return splitters, ranges
        split_plan = create_local_df(
            spark, oversized, "range int, rows bigint, bytes bigint, parts bigint"
        )
        splitters = splitters.including(
            _sample_split_keys(
                with_range.join(broadcast(split_plan), "range"),
                settings.seed,
                iteration,
            )
        )
        iteration += 1


def _cap_oversized_records(
    ranges: Sequence[_KeyRange], n_shards: int
) -> list[_KeyRange]:
    """Cap the size of each record that exceeds a whole shard at the mean size of the remaining shards."""
    remaining_bytes = sum(r.bytes for r in ranges)
    for size in sorted((r.bytes for r in ranges if r.rows == 1), reverse=True):
        if size * n_shards <= remaining_bytes or size == remaining_bytes:
            break
        remaining_bytes = remaining_bytes - size
        n_shards = n_shards - 1
    max_bytes = max(remaining_bytes // n_shards, 1)
    return [
        r._replace(bytes=min(r.bytes, max_bytes)) if r.rows == 1 else r for r in ranges
    ]


def _find_oversized_ranges(
    ranges: Sequence[_KeyRange], target_ranges: int, settings: Sharding
) -> list[tuple[int, int, int, int]]:
    """Return the ranges that need further splitting, each with its target number of parts."""
    total_rows = sum(r.rows for r in ranges)
    total_bytes = sum(r.bytes for r in ranges)
    target_rows = max(
        1, min(settings.max_range_rows // 2, math.ceil(total_rows / target_ranges))
    )
    oversized = []
    for key_range, end in zip(ranges, accumulate(r.bytes for r in ranges), strict=True):
        n_parts = max(
            key_range.rows / target_rows, key_range.bytes * target_ranges / total_bytes
        )
        first_shard, last_shard = (
            offset * settings.shards // total_bytes
            for offset in (end - key_range.bytes, end - 1)
        )
        if (
            first_shard != last_shard
            and key_range.bytes * settings.shards > settings.tolerance * total_bytes
        ):
            n_parts = max(n_parts, 2 * _RANGES_PER_SHARD)
        if key_range.rows > 1 and (
            n_parts > 4 or key_range.rows > settings.max_range_rows
        ):
            oversized.append(
                (key_range.range, key_range.rows, key_range.bytes, math.ceil(n_parts))
            )
    return oversized


def _sample_split_keys(records: DataFrame, seed: int, iteration: int) -> DataFrame:
    """Return the keys that split each range into its ``parts``, sampling about ``_SAMPLES_PER_RANGE`` rows per part.

    A record's sampling probability is based 90% on its fraction of the range's bytes and 10% on its fraction of
    the rows, so that long runs of tiny records also get splitters.
    """
    weight = 0.9 * col("size") / col("bytes") + 0.1 / col("rows")
    threshold = 1 / (col("parts") * _SAMPLES_PER_RANGE)
    uniform = shiftrightunsigned(
        xxhash64(lit(seed), lit(iteration), "key"), 11
    ) / float(1 << 53)
    # Inverse probability weighting: divide each sampled record's weight by its inclusion probability.
    sample = records.where(uniform * threshold < weight).withColumn(
        "mass", greatest(weight, threshold)
    )

    range_window = Window.partitionBy("range")
    ordered_window = range_window.orderBy("key")
    midpoint = (F.sum("mass").over(ordered_window) - col("mass") / 2) / F.sum(
        "mass"
    ).over(range_window)
    ranked = sample.withColumn("quantile", floor(midpoint * col("parts")))
    return (
        ranked.withColumn("before", lag("quantile").over(ordered_window))
        .where("quantile > before")
        .select("key")
    )


def _assign_ranges_to_shards(
    ranges: Sequence[_KeyRange], n_shards: int
) -> list[tuple[int, int, int]]:
    """Append each range to the shard containing its byte midpoint. Return (range, shard, first slot) tuples."""
    total_bytes = sum(r.bytes for r in ranges)
    shard_row_counts = [0] * n_shards
    assignments = []
    for key_range, end in zip(ranges, accumulate(r.bytes for r in ranges), strict=True):
        shard = (2 * end - key_range.bytes) * n_shards // (2 * total_bytes)
        assignments.append((key_range.range, shard, shard_row_counts[shard]))
        shard_row_counts[shard] += key_range.rows
    return assignments
