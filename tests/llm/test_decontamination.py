import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flatworth.llm.decontamination import Contamination, find_contamination
from flatworth.llm.words import PRESERVE_CASE, Words
from flatworth.llm.wu_manber import PhraseIndex
from flatworth.session import create_local_df
from tests.llm.support import (
    assert_extra_columns_preserved,
    collect_by_id,
    documents,
    create_edge_case_documents,
    prose,
    add_conflicting_columns,
)
from tests.support import final_plan

ITEM_SCHEMA = "item_id bigint, text string"
WORD_STRATEGY = st.sampled_from(["a", "b", "ab"])


def build_phrase_index(phrases):
    return PhraseIndex(
        pa.array([" ".join(words).encode() for words in phrases]),
        np.array(list(map(len, phrases))),
    )


@given(
    st.lists(st.lists(WORD_STRATEGY, max_size=400), min_size=1, max_size=4), st.data()
)
@settings(deadline=None)
def test_phrase_search_matches_brute_force(texts, data):
    stream = [word for text in texts for word in text] * 2 + ["a"]
    spans = data.draw(
        st.lists(
            st.tuples(st.integers(0, len(stream) - 1), st.integers(1, 20)),
            min_size=1,
            max_size=8,
        )
    )
    phrases = sorted({tuple(stream[start : start + length]) for start, length in spans})
    texts = texts * 20
    words = Words([" ".join(text).encode() for text in texts], PRESERVE_CASE)
    expected = [
        (offset + start, phrase_id)
        for offset, text in zip(words.offsets, texts)
        for start in range(len(text))
        for phrase_id, phrase in enumerate(phrases)
        if tuple(text[start : start + len(phrase)]) == phrase
    ]
    assert sorted(zip(*build_phrase_index(phrases).search(words))) == expected


def test_phrase_search_skips_most_windows_in_unrelated_text(monkeypatch):
    index = build_phrase_index([prose(seed, 13).split() for seed in range(1, 500)])
    words = Words([prose(0, 20_000).encode()], PRESERVE_CASE)
    hash_counts = []
    original = words.window_hashes
    monkeypatch.setattr(
        words,
        "window_hashes",
        lambda starts, n: hash_counts.append(len(starts)) or original(starts, n),
    )
    assert len(index.search(words)[0]) == 0
    assert sum(hash_counts) < 20_000 / 8


@pytest.mark.parametrize("part_bytes", [1 << 20, 1200])
def test_reports_matches_and_applies_contamination_threshold(spark, part_bytes):
    item = prose(1, 20).split()
    items = [
        (10, " ".join(item)),
        (9, " ".join(item[2:15])),
        (3, "Short, étude!"),
        (4, "..."),
        (5, None),
    ]
    benchmark_df = create_local_df(
        spark, [*items, items[0], (None, "no id here")], ITEM_SCHEMA
    )
    texts = [
        "éé " + "; ".join(item[:15]).upper() + " tail",
        " ".join(item[:12]),
        f"{prose(2, 247)} {' '.join(item[7:])}",
        f"{prose(2, 248)} {' '.join(item[7:])}",
        "short étude and SHORT-étude but short Étude",
        "no id here",
    ]
    rows = collect_by_id(
        find_contamination(
            documents(spark, texts), benchmark_df, Contamination(part_bytes=part_bytes)
        )
    )
    assert [
        (row.n_words, row.n_hit, row.item_ids, row.contaminated)
        for _, row in sorted(rows.items())
    ] == [
        (17, 15, [9, 10], True),
        (12, 0, [], False),
        (260, 13, [10], True),
        (261, 13, [10], False),
        (8, 4, [3], True),
        (3, 3, [], True),
    ]
    assert [texts[0][p.start : p.end] for p in rows[0].passages] == [
        "; ".join(item[:15]).upper()
    ]
    assert [(p.first_word, p.n_words) for p in rows[4].passages] == [(0, 2), (3, 2)]


def test_edge_case_documents_are_fully_scanned_without_shuffle(spark):
    last_words = " ".join(prose(1, 200_000).split()[-13:])
    result_df = find_contamination(
        add_conflicting_columns(create_edge_case_documents(spark)),
        create_local_df(spark, [(1, last_words)], ITEM_SCHEMA),
    )
    assert "Exchange" not in final_plan(result_df)
    rows = result_df.collect()
    assert len(rows) == 14
    assert [(row.doc_id, row.n_hit) for row in rows if row.n_hit] == [(8, 13)]
    assert not any(row.contaminated for row in rows)
    assert_extra_columns_preserved(rows, replaced=("n_words",))


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), create_local_df(spark, [(1, "a")], ITEM_SCHEMA)
        ).collect()
        == []
    )
    (row,) = find_contamination(
        documents(spark, ["a b"]), create_local_df(spark, [], ITEM_SCHEMA)
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (2, 0, [], False)
