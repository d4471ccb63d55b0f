"""Wu-Manber multi-pattern search over words instead of characters.

A cursor points to the last word of a potential match and hashes the block of words that ends there. The shift table
gives the distance it can advance without missing a match. On a zero shift, the block's bucket lists the candidate
phrases with that suffix, which are filtered by their first word and then verified by exact comparison.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from flatworth.llm.ragged import concat_ranges
from flatworth.llm.words import PRESERVE_CASE, Words

# Lower bounds of the phrase length classes. Each gets its own tables because the shortest phrase limits every shift.
_LENGTH_CLASSES = (1, 3, 7, 13)
# Cursors start this many words apart and advance together, so NumPy can vectorize the scan.
_LANE_WORDS = 256
_SLOTS_PER_BLOCK = 8
_PREFIX_BITS = 24
_BUILD_BATCH_SIZE = 50_000


class PhraseIndex:
    """A search index over distinct, non-empty phrases whose words are separated by single spaces."""

    def __init__(self, phrases: pa.Array, lengths: np.ndarray) -> None:
        self._phrases = phrases
        self.lengths = lengths
        class_ids = np.searchsorted(_LENGTH_CLASSES, lengths, side="right")
        self._tables = [
            _WuManberTables(phrases, lengths, np.flatnonzero(class_ids == class_id))
            for class_id in np.unique(class_ids)
        ]

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and phrase id of every match, including overlapping matches."""
        matches = [np.empty((2, 0), np.int64)]
        for tables in self._tables:
            starts, phrase_ids = tables.candidates(words)
            in_bounds = (
                starts + self.lengths[phrase_ids]
                <= words.offsets[words.rows[starts] + 1]
            )
            starts = starts[in_bounds]
            phrase_ids = phrase_ids[in_bounds]
            candidates = zip(
                starts.tolist(),
                self.lengths[phrase_ids].tolist(),
                self._phrases.take(phrase_ids).to_pylist(),
            )
            is_match = np.fromiter(
                (
                    words.phrase(start, length) == text
                    for start, length, text in candidates
                ),
                bool,
            )
            matches.append(np.stack([starts[is_match], phrase_ids[is_match]]))
        starts, phrase_ids = np.concatenate(matches, axis=1)
        return starts, phrase_ids


class _WuManberTables:
    """The shift table and suffix buckets over the first ``span`` words of the phrases in one length class."""

    def __init__(
        self, phrases: pa.Array, lengths: np.ndarray, phrase_ids: np.ndarray
    ) -> None:
        self.span = int(lengths[phrase_ids].min())
        self.block = 1 if self.span < 3 else 2 if self.span < 7 else 3
        self.slot_bits = max(16, (len(phrase_ids) * _SLOTS_PER_BLOCK).bit_length())
        max_shift = min(self.span - self.block + 1, 255)
        self.shifts = np.full(1 << self.slot_bits, max_shift, np.uint8)
        keys = []
        for words in _iter_phrase_batches(phrases, phrase_ids):
            last_indices = words.offsets[:-1] + self.span - 1
            for shift in range(max_shift):
                slots = self._slots(words, last_indices - shift)
                self.shifts[slots] = np.minimum(self.shifts[slots], shift)
            keys.append(self._bucket_keys(words, last_indices))
        order = np.argsort(np.concatenate(keys))
        self.keys = np.concatenate(keys)[order]
        self.members = phrase_ids[order]

    def candidates(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and phrase id of each candidate match that needs exact verification."""
        last_indices = self.stops(words)
        keys = self._bucket_keys(words, last_indices)
        low = np.searchsorted(self.keys, keys)
        high = np.searchsorted(self.keys, keys, side="right")
        return (
            np.repeat(last_indices - self.span + 1, high - low),
            self.members[concat_ranges(low, high - low)],
        )

    def stops(self, words: Words) -> np.ndarray:
        """Scan the words and return the cursor positions where the shift is zero."""
        cursors = np.arange(self.span - 1, words.offsets[-1], _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, words.offsets[-1])
        zero_shift_indices = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots(words, cursors)]
            zero_shift_indices.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(zero_shift_indices)

    def _slots(self, words: Words, last_indices: np.ndarray) -> np.ndarray:
        return words.window_hashes(last_indices - self.block + 1, self.block) >> (
            64 - self.slot_bits
        )

    def _bucket_keys(self, words: Words, last_indices: np.ndarray) -> np.ndarray:
        return (self._slots(words, last_indices) << _PREFIX_BITS) | (
            words.hashes[last_indices - self.span + 1] >> (64 - _PREFIX_BITS)
        )


def _iter_phrase_batches(
    phrases: pa.Array, phrase_ids: Sequence[int]
) -> Iterator[Words]:
    for start in range(0, len(phrase_ids), _BUILD_BATCH_SIZE):
        yield Words(
            phrases.take(phrase_ids[start : start + _BUILD_BATCH_SIZE]).to_pylist(),
            PRESERVE_CASE,
        )
