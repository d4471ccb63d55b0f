"""Exact order statistics by iterative histogram refinement, without sorting or shuffling the values.

The first pass counts the values of each series in ordered buckets. The counts identify the bucket that
contains a target rank, and later passes split only that bucket until it holds one distinct value. Each
pass is a scan with a partial aggregate, and the data collected scales with buckets rather than rows.
A bucket shrinks by a factor of at least ``FAN_OUT`` per pass, so 64-bit values need at most six passes;
two or three are typical. Ties and hot values only speed up convergence.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from flatworth.session import create_local_df

FAN_OUT = 2048

# Enough subdivisions to put each distinct value of a bucket in its own child bucket.
_FULL_RESOLUTION = 2**60


@dataclass(frozen=True)
class _Bucket:
    """A histogram bucket of one series: ``rows`` values in ``[low, high]``, starting at ``first_rank``."""

    series: int
    first_rank: int
    rows: int
    low: float
    high: float


class OrderStatistics:
    """Finds the values at given ranks in a fixed number of series.

    ``read_series`` returns the non-null ``(series, value)`` rows for at least the requested series, so
    later passes can skip columns that are already resolved. ``initial_bucket`` must be a bounded,
    non-decreasing function of ``value``. The constructor runs the first pass eagerly.
    """

    def __init__(
        self,
        read_series: Callable[[list[int]], DataFrame],
        series_ids: Iterable[int],
        initial_bucket: Column,
        fan_out: int = FAN_OUT,
    ) -> None:
        self._read = read_series
        self._fan_out = fan_out
        offsets = {series_id: (series_id, 0) for series_id in series_ids}
        self._cells = _count_buckets(
            read_series(list(offsets)), col("series"), initial_bucket, offsets
        )

    def size(self, series_id: int) -> int:
        """Return the number of values in a series."""
        return sum(bucket.rows for bucket in self._cells[series_id])

    def values_at(
        self, targets: Iterable[tuple[int, int]]
    ) -> dict[tuple[int, int], float]:
        """Return the value at each ``(series_id, rank)``. Ranks are zero-based."""
        buckets = {
            (series_id, rank): _find_bucket(self._cells[series_id], rank)
            for series_id, rank in targets
        }
        while unresolved := {
            bucket for bucket in buckets.values() if bucket.low < bucket.high
        }:
            children = self._divide(list(unresolved))
            for (series_id, rank), bucket in buckets.items():
                if bucket in unresolved:
                    buckets[series_id, rank] = _find_bucket(children[bucket], rank)
        return {target: bucket.low for target, bucket in buckets.items()}

    def _divide(self, buckets: list[_Bucket]) -> dict[_Bucket, list[_Bucket]]:
        values_df = self._read(sorted({bucket.series for bucket in buckets}))
        dtype = values_df.schema["value"].dataType.simpleString()
        # Small enough to broadcast: at most one row per target rank.
        parents_df = create_local_df(
            values_df.sparkSession,
            (
                (
                    parent_id,
                    b.series,
                    b.low,
                    b.high,
                    self._fan_out if b.rows > self._fan_out else _FULL_RESOLUTION,
                )
                for parent_id, b in enumerate(buckets)
            ),
            f"parent int, series int, low {dtype}, high {dtype}, parts bigint",
        )
        in_range_df = values_df.join(broadcast(parents_df), "series").where(
            "value BETWEEN low AND high"
        )
        bucket_expr = expr("floor((value - low) / (high - low) * parts)")
        offsets = {
            parent_id: (bucket.series, bucket.first_rank)
            for parent_id, bucket in enumerate(buckets)
        }
        children = _count_buckets(in_range_df, col("parent"), bucket_expr, offsets)
        return {bucket: children[parent_id] for parent_id, bucket in enumerate(buckets)}


def _count_buckets(
    values_df: DataFrame,
    parent_expr: Column,
    bucket_expr: Column,
    offsets: Mapping[int, tuple[int, int]],
) -> dict[int, list[_Bucket]]:
    """Return each parent's non-empty buckets in order. ``offsets`` maps a parent to its series and first rank."""
    counts = (
        values_df.groupBy(parent_expr.alias("parent"), bucket_expr.alias("cell"))
        .agg(count("*"), F.min("value"), F.max("value"))
        .toArrow()
    )
    buckets = defaultdict(list)
    for parent_id, _, row_count, low, high in sorted(
        zip(*(column.to_pylist() for column in counts.columns))
    ):
        series_id, first_rank = offsets[parent_id]
        if preceding := buckets[parent_id]:
            first_rank = preceding[-1].first_rank + preceding[-1].rows
        buckets[parent_id].append(_Bucket(series_id, first_rank, row_count, low, high))
    return buckets


def _find_bucket(buckets: list[_Bucket], rank: int) -> _Bucket:
    return buckets[
        bisect_right(buckets, rank, key=lambda bucket: bucket.first_rank) - 1
    ]
