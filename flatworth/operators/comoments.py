"""Per-partition co-moments for pairwise correlation, computed on the executors.

For k columns, four matrix products per batch cover all k * k pairs over their pairwise-complete rows.
Exploding every row into column pairs gives the same sums at dozens of times the cost.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

SCHEMA = "pos_a int, pos_b int, n bigint, mean_a double, mean_b double, ss_a double, ss_b double, sp double"

# Recompute a sum of squares directly if catastrophic cancellation leaves less than this fraction of its raw value.
_CANCELLATION_THRESHOLD = 1e-5


class Moments(NamedTuple):
    """Square matrices whose entry ``[a, b]`` describes column a over the rows where both a and b are non-missing."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def partition_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition of double columns to one row of moments per pair with ``pos_a <= pos_b``."""
    batch_moments = (
        block_moments(
            np.stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
        )
        for batch in batches
        if batch.num_rows
    )
    with np.errstate(all="ignore"):
        if (first := next(batch_moments, None)) is None:
            return
        n, mean, squares, products = reduce(merge_moments, batch_moments, first)
    a, b = (index.astype("int32") for index in np.triu_indices(len(n)))
    yield pa.record_batch(
        [
            a,
            b,
            n[a, b].astype("int64"),
            mean[a, b],
            mean[b, a],
            squares[a, b],
            squares[b, a],
            products[a, b],
        ],
        names=[field.split()[0] for field in SCHEMA.split(",")],
    )


def block_moments(columns: np.ndarray) -> Moments:
    """Compute centred moments for an array of shape (columns, rows), treating NaN and infinities as missing."""
    is_finite = np.isfinite(columns)
    # Centring on an observed value near the median removes large offsets and makes constant columns exactly zero.
    centre = np.array([[_estimate_centre(values)] for values in columns])
    shifted = np.where(is_finite, columns - centre, 0.0)
    weights = is_finite.astype("float64")

    n = weights @ weights.T
    sums = shifted @ weights.T
    raw_squares = (shifted * shifted) @ weights.T
    offset = sums / np.maximum(n, 1)
    moments = Moments(
        n,
        np.where(n > 0, centre + offset, 0.0),
        raw_squares - sums * offset,
        shifted @ shifted.T - sums * offset.T,
    )

    is_unstable = ~(moments.squares >= _CANCELLATION_THRESHOLD * raw_squares)
    for a, b in zip(
        *np.nonzero(np.triu((is_unstable | is_unstable.T) & (n > 0))), strict=True
    ):
        both_finite = is_finite[a] & is_finite[b]
        moments.mean[a, b], x = _centre_values(columns[a, both_finite])
        moments.mean[b, a], y = _centre_values(columns[b, both_finite])
        moments.squares[a, b], moments.squares[b, a] = x @ x, y @ y
        moments.products[a, b] = moments.products[b, a] = x @ y
    return moments


def merge_moments(left: Moments, right: Moments) -> Moments:
    """Merge the moments of two blocks using the pairwise update of Chan, Golub and LeVeque (1979)."""
    n = left.n + right.n
    right_weight = right.n / np.maximum(n, 1)
    delta = right.mean - left.mean
    weighted_delta = delta * (left.n * right_weight)
    return Moments(
        n,
        left.mean + delta * right_weight,
        left.squares + right.squares + weighted_delta * delta,
        left.products + right.products + weighted_delta * delta.T,
    )


def _estimate_centre(values: np.ndarray) -> float:
    """Estimate the median from a strided sample. This only affects precision; the sums still use every row."""
    sample = values[:: len(values) // 256 + 1]
    sorted_sample = np.sort(sample[np.isfinite(sample)])
    return sorted_sample[len(sorted_sample) // 2] if len(sorted_sample) else 0.0


def _centre_values(values: np.ndarray) -> tuple[float, np.ndarray]:
    shifted = values - values[0]
    return values[0] + shifted.mean(), shifted - shifted.mean()


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
