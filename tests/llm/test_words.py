import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from flatworth.llm.words import LETTERS_AND_DIGITS, LOWER_CASE, Words
from tests.llm.support import words_of

TEXTS_STRATEGY = st.lists(st.text("aAb \n\t,\x00é\U0001f600", max_size=60), max_size=6)


@given(TEXTS_STRATEGY, st.integers(1, 5))
@settings(deadline=None)
def test_shingle_hashes_preserve_set_sizes_and_overlaps(texts, width):
    hashes, offsets = Words([text.encode() for text in texts], LOWER_CASE).shingle_sets(
        width
    )
    actual = [
        set(hashes[start:end].tolist()) for start, end in zip(offsets, offsets[1:])
    ]
    expected = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, bool(w)))}
        for w in map(words_of, texts)
    ]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_long_word_hash_depends_on_every_byte():
    base = b"a" * 40
    variants = [base[:i] + b"b" + base[i + 1 :] for i in range(40)] + [
        base[:n] for n in range(1, 41)
    ]
    variants += [b"a" + b"\x00" * n for n in range(1, 20)]
    assert len(set(Words(variants, LOWER_CASE).hashes.tolist())) == len(variants)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_spans_are_in_code_points(texts):
    words = Words([text.encode() for text in texts], LETTERS_AND_DIGITS)
    indices = np.arange(words.offsets[-1])
    substrings = [
        texts[row][start:end]
        for row, start, end in zip(
            words.rows, *words.character_spans(indices, indices + 1)
        )
    ]
    assert [word.replace("A", "a") for word in substrings] == [
        w for text in texts for w in words_of(text, "[^ \n\t,\x00]+")
    ]
