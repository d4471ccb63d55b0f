"""Text structure statistics used by quality rules and models."""

from collections.abc import Sequence

import numpy as np

from flatworth.llm.ragged import count_by_row, mix64
from flatworth.llm.words import CONTINUATION_BYTES, WHITESPACE, Words

SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"

# Characters that are rare in prose and common in markup and spam.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3


def structure_counts(texts: Sequence[bytes], words: Words) -> dict[str, np.ndarray]:
    """Compute the ``SCHEMA`` columns for texts tokenized on ASCII whitespace.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` the words covered by any trigram that occurs more than once in the text.
    """
    byte_lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    return {
        "n_words": words.counts,
        "word_chars": byte_lengths - words.count_bytes(WHITESPACE + CONTINUATION_BYTES),
        "n_symbols": words.count_bytes(SYMBOLS),
        "n_dup_lines": np.fromiter(
            map(_count_duplicate_lines, texts), np.int64, len(texts)
        ),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, hashes = words.windows(REPEAT_WINDOW)
    keys = hashes + mix64(words.rows[starts])
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = np.zeros(words.offsets[-1], bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return count_by_row(is_repeated, words.offsets)
