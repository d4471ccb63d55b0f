"""Tokenize a batch of texts into words and word n-grams, represented as offsets and 64-bit hashes."""

from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np

from flatworth.llm.ragged import (
    GOLDEN_GAMMA,
    count_by_row,
    mix64,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
)

WHITESPACE = b" \t\n\v\f\r"
_SPACE = ord(" ")
_LIMB_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * n) - 1 for n in range(_LIMB_BYTES + 1)], np.uint64
)


def make_translation_table(separators: bytes, lower_case: bool) -> bytes:
    """Build a translation table that maps separators to spaces and optionally lowercases A-Z."""
    table = bytes(_SPACE if byte in separators else byte for byte in range(256))
    return table.lower() if lower_case else table


PRESERVE_CASE = make_translation_table(WHITESPACE, lower_case=False)
LOWER_CASE = make_translation_table(WHITESPACE, lower_case=True)
LETTERS_AND_DIGITS = make_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), lower_case=True
)

# In UTF-8, every byte of a code point after the first is in this range.
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class Words:
    """The words in a batch of UTF-8 texts, indexed consecutively across the batch."""

    def __init__(self, texts: Sequence[bytes], translation_table: bytes) -> None:
        self._raw = b" ".join([b"", *texts, b" " * _LIMB_BYTES])
        self._folded = self._raw.translate(translation_table)
        self._byte_offsets = 1 + lengths_to_offsets(
            np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        )
        in_word = np.frombuffer(self._folded, np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self.offsets = np.searchsorted(self._starts, self._byte_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return row_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each full word, computed in 8-byte limbs."""
        uint64_view = np.ndarray(
            len(self._folded) - _LIMB_BYTES + 1, "<u8", self._folded, strides=(1,)
        )
        lengths = self._ends - self._starts
        heads = (
            uint64_view[self._starts]
            & _LOW_BYTE_MASKS[np.minimum(lengths, _LIMB_BYTES)]
        )
        hashes = mix64(heads + lengths.astype(np.uint64) * GOLDEN_GAMMA)

        long_words = np.flatnonzero(lengths > _LIMB_BYTES)
        tail_counts = (lengths[long_words] - 1) // _LIMB_BYTES
        word_indices = np.repeat(long_words, tail_counts)
        limb_offsets = _LIMB_BYTES * concat_ranges(
            np.ones_like(tail_counts), tail_counts
        )
        tails = (
            uint64_view[self._starts[word_indices] + limb_offsets]
            & _LOW_BYTE_MASKS[
                np.minimum(lengths[word_indices] - limb_offsets, _LIMB_BYTES)
            ]
        )
        hashes[long_words] = mix64(
            hashes[long_words]
            + np.add.reduceat(
                mix64(tails ^ mix64(limb_offsets)), lengths_to_offsets(tail_counts)[:-1]
            )
        )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of ``width`` words. N-grams never span texts."""
        starts = concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - width + 1, 0)
        )
        return starts, self.window_hashes(starts, width)

    def window_hashes(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Hash the n-grams of ``width`` words that begin at the word indices ``starts``."""
        return _hash_ngrams(self.hashes, starts, width)

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes and the row offsets.

        A text with at least one but fewer than ``width`` words forms a single shingle.
        """
        padding_offsets = (width - 1) * np.arange(len(self.offsets))
        padded = np.zeros(self.offsets[-1] + padding_offsets[-1], np.uint64)
        starts = (self.offsets + padding_offsets)[:-1]
        padded[concat_ranges(starts, self.counts)] = self.hashes
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return distinct_by_row(
            _hash_ngrams(padded, concat_ranges(starts, counts), width),
            lengths_to_offsets(counts),
        )

    def phrase(self, start: int, width: int) -> bytes:
        """Return ``width`` words beginning at index ``start``, joined by single spaces."""
        return b" ".join(
            self._folded[self._starts[start] : self._ends[start + width - 1]].split()
        )

    def count_bytes(self, byte_values: bytes) -> np.ndarray:
        """Count the bytes of each raw, untranslated text that are in ``byte_values``."""
        mask = self._raw.translate(bytes(byte in byte_values for byte in range(256)))
        return np.array(
            [
                mask.count(1, start, end - 1)
                for start, end in pairwise(self._byte_offsets.tolist())
            ],
            int,
        )

    def character_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert the word ranges ``[starts, ends)`` to code point offsets within their texts."""
        continuation_offsets = np.flatnonzero(
            (np.frombuffer(self._raw, np.uint8) & 0xC0) == 0x80
        )
        byte_offsets = np.stack(
            [
                self._byte_offsets[self.rows[starts]],
                self._starts[starts],
                self._ends[ends - 1],
            ]
        )
        text_starts, span_starts, span_ends = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return span_starts - text_starts, span_ends - text_starts


def distinct_by_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the values within each row, and return them with the new row offsets."""
    sorted_values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        sorted_values[start:end].sort()
    is_first = np.ones(len(sorted_values) + 1, bool)
    is_first[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_first[offsets] = True
    return sorted_values[is_first[:-1]], lengths_to_offsets(
        count_by_row(is_first[:-1], offsets)
    )


def _hash_ngrams(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    acc = hashes[starts]
    for offset in range(1, width):
        acc *= GOLDEN_GAMMA
        acc += hashes[offset:][starts]
    return mix64(acc)
