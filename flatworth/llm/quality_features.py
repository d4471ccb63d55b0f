"""Sparse features for the quality model: hashed words, binned structure statistics and hashed metadata."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from flatworth.llm.ragged import count_by_row, lengths_to_offsets, run_offsets
from flatworth.llm.text_statistics import structure_counts
from flatworth.llm.words import LOWER_CASE, Words, distinct_by_row

# Character classes whose relative frequency is a statistic: uppercase letters, digits, full stops, commas, and !/?.
_CHARACTER_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".", b",", b"!?")
_NUM_STATISTICS = 8 + len(_CHARACTER_CLASSES)
_NUM_KNOTS = 9


@dataclass(frozen=True)
class FeatureSpace:
    """Feature vector layout: statistics first, then ``metadata_buckets``, then ``word_buckets``."""

    word_buckets: int = 1 << 13
    metadata_buckets: int = 1 << 8

    @property
    def size(self) -> int:
        """The number of features."""
        return _NUM_STATISTICS * _NUM_KNOTS + self.metadata_buckets + self.word_buckets

    def encode(
        self, texts: Sequence[bytes], metadata: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return CSR offsets, sorted feature indices and non-zero values, given one ``metadata`` hash row per text."""
        words = Words(texts, LOWER_CASE)
        row_base = self.size * np.arange(len(texts))

        # Interpolate each statistic between its two nearest knots, so its effect is continuous and piecewise linear.
        scaled_stats = _compute_statistics(texts, words).clip(0, 1) * (_NUM_KNOTS - 1)
        knot = np.minimum(scaled_stats.astype(np.int64), _NUM_KNOTS - 2)
        lower_indices = (
            row_base[:, None] + _NUM_KNOTS * np.arange(_NUM_STATISTICS) + knot
        ).ravel()
        upper_weights = (scaled_stats - knot).ravel()

        metadata_indices = (
            row_base[:, None]
            + _NUM_STATISTICS * _NUM_KNOTS
            + metadata % self.metadata_buckets
        ).ravel()

        buckets = (
            (words.hashes % self.word_buckets).astype(np.int64)
            + self.size
            - self.word_buckets
        )
        term_indices, counts = np.unique(
            row_base[words.rows] + buckets, return_counts=True
        )
        # Normalise so that all words combined weigh as much as one statistic, to avoid overfitting small label sets.
        term_frequencies = counts / words.counts[term_indices // self.size]

        flat_indices = np.concatenate(
            [lower_indices, lower_indices + 1, metadata_indices, term_indices]
        )
        values = np.concatenate(
            [
                1 - upper_weights,
                upper_weights,
                np.ones(len(metadata_indices)),
                term_frequencies,
            ]
        )
        order = np.argsort(flat_indices, kind="stable")
        order = order[values[order] != 0]
        starts = run_offsets(flat_indices[order])[:-1]
        rows, features = np.divmod(flat_indices[order][starts], self.size)
        return (
            lengths_to_offsets(np.bincount(rows, minlength=len(texts))),
            features,
            np.add.reduceat(values[order], starts),
        )


def _compute_statistics(texts: Sequence[bytes], words: Words) -> np.ndarray:
    """Return one row of statistics per text, scaled so that typical values lie between 0 and 1."""
    counts = structure_counts(texts, words)
    n_words = np.maximum(words.counts, 1)
    n_chars = np.maximum(counts["word_chars"], 1)
    n_lines = words.count_bytes(b"\n") + 1
    is_adjacent_repeat = np.zeros(words.offsets[-1], bool)
    is_adjacent_repeat[1:] = (np.diff(words.hashes) == 0) & (np.diff(words.rows) == 0)
    columns = [
        np.log1p(words.counts) / 10,
        n_chars / n_words / 16,
        np.log1p(words.counts / n_lines) / 8,
        np.diff(distinct_by_row(words.hashes, words.offsets)[1]) / n_words,
        count_by_row(is_adjacent_repeat, words.offsets) / n_words,
        counts["n_repeat_words"] / n_words,
        counts["n_dup_lines"] / n_lines,
        np.sqrt(counts["n_symbols"] / n_chars),
        *(
            np.sqrt(words.count_bytes(characters) / n_chars)
            for characters in _CHARACTER_CLASSES
        ),
    ]
    return np.stack(columns, axis=1)
