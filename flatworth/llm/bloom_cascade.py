"""A cascade of Bloom filters: exact membership within a known universe of keys (Larisch et al., 2017).

Level 0 holds the listed keys. Level 1 holds level 0's false positives among the rest of the universe, level 2 holds
level 1's false positives among the listed keys, and so on until a level has none. A key is listed if it matches an
odd number of consecutive levels from level 0. This takes a few bytes per listed key, independent of key length and
nearly independent of the size of the universe.

Spark sets the bits with an aggregation and finds false positives with a filter. Keys never leave the executors.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, lit, struct, xxhash64

from flatworth.llm.ragged import GOLDEN_GAMMA, mix64
from flatworth.llm.tasks import flat_map_batches, text_bytes, with_kernel_columns
from flatworth.sources.sinks import stage_table

MAX_BYTES = 256 << 20
# Extra bits are cheaper than another round of Spark jobs, so oversize small levels to end the cascade early.
MIN_LEVEL_BITS = 1 << 12
_LATER_LEVEL_FPP = 1 / 16
_MAX_PROBES = 24


def key_hash(key: Column) -> Column:
    """Return the 128-bit hash that identifies a key in the cascade."""
    return struct(
        xxhash64(key).alias("low"), xxhash64(lit("cascade"), key).alias("high")
    )


def unpack_hash_pairs(hashes: pa.StructArray) -> np.ndarray:
    """Convert a column of ``key_hash`` values to a uint64 array of shape ``(2, n)``."""
    return np.stack([half.to_numpy() for half in hashes.flatten()]).view(np.uint64)


@dataclass(frozen=True)
class _Shape:
    """Bloom filter parameters that map keys to bit positions for one level."""

    depth: int
    bits: int
    probes: int

    @classmethod
    def fitting(cls, depth: int, keys: int, fpp: float, min_bits: int) -> "_Shape":
        bits = 64 * math.ceil(
            max(min_bits, -keys * math.log(fpp) / math.log(2) ** 2) / 64
        )
        return cls(
            depth, bits, min(_MAX_PROBES, max(1, round(bits / keys * math.log(2))))
        )

    def place(self, hashes: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's 64-bit word index and bit mask for one probe."""
        salt = np.array([self.depth * _MAX_PROBES + probe], np.uint64) * GOLDEN_GAMMA
        position = mix64(hashes[0] ^ mix64(hashes[1] + salt)) % self.bits
        return position >> 6, np.uint64(1) << (position & 63)


@dataclass(frozen=True)
class _BloomLevel:
    shape: _Shape
    words: np.ndarray

    def accepted(self, hashes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the indices in ``candidates`` whose keys have all their bits set."""
        for probe in range(self.shape.probes):
            word_indices, bit_masks = self.shape.place(hashes[:, candidates], probe)
            candidates = candidates[(self.words[word_indices] & bit_masks) != 0]
        return candidates


@dataclass(frozen=True)
class BloomCascade:
    """A membership filter that is exact for listed keys and keys in its universe. Other keys may be misclassified."""

    levels: tuple[_BloomLevel, ...]

    @classmethod
    def build(
        cls,
        listed_df: DataFrame,
        universe_df: DataFrame,
        max_bytes: int = MAX_BYTES,
        min_bits: int = MIN_LEVEL_BITS,
    ) -> "BloomCascade":
        """Build a cascade from two DataFrames with a string column ``key``. Duplicates and nulls are ignored.

        Raises ``ValueError`` if the cascade would exceed ``max_bytes``. The default fits about 50 million keys.
        """
        members_df = stage_table(listed_df.select("key").dropna().distinct(), "listed")
        candidates_df = universe_df.select("key").dropna()
        member_count, levels = members_df.count(), []
        while member_count:
            # Size the first level for about as many false positives as members, so the second is no larger.
            fpp = (
                _LATER_LEVEL_FPP
                if levels
                else min(_LATER_LEVEL_FPP, member_count / max(candidates_df.count(), 1))
            )
            shape = _Shape.fitting(len(levels), member_count, fpp, min_bits)
            if (
                shape.bits // 8 + sum(level.words.nbytes for level in levels)
                > max_bytes
            ):
                raise ValueError(
                    f"The cascade would outgrow {max_bytes} bytes; raise that bound or split the list."
                )
            levels.append(_build_level(shape, members_df))
            false_positives_df = _filter_by_level(candidates_df, levels[-1]).distinct()
            if len(levels) == 1:
                false_positives_df = false_positives_df.join(
                    members_df, "key", "left_anti"
                )
            members_df, candidates_df = (
                stage_table(false_positives_df, "false-positives"),
                members_df,
            )
            member_count = members_df.count()
        return cls(tuple(levels))

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether each key is listed, given ``hashes`` from ``unpack_hash_pairs``."""
        is_listed = np.zeros(hashes.shape[1], bool)
        candidates = np.arange(hashes.shape[1])
        for level in self.levels:
            candidates = level.accepted(hashes, candidates)
            is_listed[candidates] = level.shape.depth % 2 == 0
        return is_listed


def _build_level(shape: _Shape, members_df: DataFrame) -> _BloomLevel:
    input_cols = text_bytes("key"), key_hash(col("key"))
    bits_df = flat_map_batches(
        members_df,
        partial(_bit_positions_kernel, shape),
        "word bigint, bit bigint",
        *input_cols,
    )
    merged = bits_df.groupBy("word").agg(bit_or("bit").alias("bits")).toArrow()
    words = np.zeros(shape.bits // 64, np.uint64)
    words[merged["word"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)
    return _BloomLevel(shape, words)


def _filter_by_level(keys: DataFrame, level: _BloomLevel) -> DataFrame:
    kernel = partial(
        _membership_kernel, keys.sparkSession.sparkContext.broadcast(level)
    )
    flagged_df = with_kernel_columns(
        keys, kernel, "passes boolean", text_bytes("key"), key_hash(col("key"))
    )
    return flagged_df.where("passes").select("key")


def _bit_positions_kernel(shape: _Shape, keys: pa.Array, hashes: pa.Array) -> dict:
    positions = (
        shape.place(unpack_hash_pairs(hashes), probe) for probe in range(shape.probes)
    )
    word_indices, bit_masks = (
        np.concatenate(column).view(np.int64) for column in zip(*positions)
    )
    return {"word": word_indices, "bit": bit_masks}


def _membership_kernel(level: Broadcast, keys: pa.Array, hashes: pa.Array) -> dict:
    passes = np.zeros(len(keys), bool)
    passes[level.value.accepted(unpack_hash_pairs(hashes), np.arange(len(keys)))] = True
    return {"passes": passes}
