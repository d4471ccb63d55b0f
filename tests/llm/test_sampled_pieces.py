import math
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from flatworth.llm import queries
from flatworth.llm.piece_lattice import PieceVocabulary
from flatworth.llm.sampled_pieces import PieceSampler
from flatworth.llm.vocabularies import vocabulary_path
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


@pytest.fixture(scope="module")
def model_path():
    return vocabulary_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def vocabulary(model_path):
    return PieceVocabulary(Path(model_path).read_bytes())


@pytest.fixture(scope="module")
def processor(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def sampler(spark, model_path):
    return PieceSampler(spark, model_path)


def enumerate_segmentations(text, processor):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if (piece_id := processor.piece_to_id(text[:end])) != processor.unk_id():
            yield from (
                (piece_id, *suffix_ids)
                for suffix_ids in enumerate_segmentations(text[end:], processor)
            )


@pytest.mark.parametrize(
    "text, alpha",
    [("there", 0.0), ("interest", 0.2), ("a  séance", 0.5), ("to to", 0.1)],
)
def test_sampled_segmentations_match_exact_distribution(
    vocabulary, processor, text, alpha
):
    paths = list(enumerate_segmentations(f" {text}".replace(" ", "▁"), processor))
    weights = np.array(
        [
            math.exp(alpha * vocabulary.log_probabilities[list(path)].sum())
            for path in paths
        ]
    )
    n_samples = 60_000
    observed = Counter(
        map(
            tuple,
            vocabulary.sample(
                [text.encode()] * n_samples, np.arange(n_samples), alpha
            ).to_pylist(),
        )
    )
    assert set(observed) <= set(paths)
    for path, expected in zip(paths, n_samples * weights / weights.sum()):
        assert abs(observed[path] - expected) <= 5 * math.sqrt(expected) + 2


@given(
    st.lists(
        st.text(
            st.sampled_from(" \n▁the<s>") | st.characters(codec="utf-8"), max_size=40
        ),
        max_size=5,
    )
)
@settings(deadline=None, max_examples=300)
def test_decoding_is_lossless_and_rows_are_independent(vocabulary, processor, texts):
    encoded = [text.encode() for text in texts]
    seeds = np.arange(len(texts))
    ids = vocabulary.sample(encoded, seeds, 0.3)
    assert vocabulary.decode(ids) == encoded
    assert [processor.decode(row) for row in ids.to_pylist()] == texts
    assert [
        vocabulary.sample([text], seeds[i : i + 1], 0.3)[0]
        for i, text in enumerate(encoded)
    ] == list(ids)


def test_invalid_utf8_bytes_round_trip(vocabulary):
    # Intentionally invalid UTF-8.
    texts = [b"\xff\xfe ok \xc3", b"\xa9\xc3\xa9"]
    assert vocabulary.decode(vocabulary.sample(texts, np.arange(2), 1.0)) == texts


def test_sampling_is_deterministic_per_key_and_seed(spark, sampler):
    docs_df = documents(spark, [prose(1)] * 6, ids=[1, 1, 2, 3, None, None])

    def collect_encodings(df, seed):
        return {
            (row.doc_id, tuple(row.token_ids))
            for row in sampler.encode(df, seed=seed).collect()
        }

    baseline = collect_encodings(docs_df.coalesce(1), 0)
    assert baseline == collect_encodings(docs_df.repartition(5), 0)
    assert len(baseline) == len({ids for _, ids in baseline}) == 4
    assert not baseline & collect_encodings(docs_df, 1)


def test_encoding_is_sentencepiece_compatible_and_avoids_shuffle(
    spark, small_dir, processor
):
    result_df = queries.sampled_segmentations(spark, small_dir)
    assert "Exchange" not in final_plan(result_df)
    rows = collect_by_id(result_df)
    for doc_id, document in collect_by_id(
        queries.read(spark, small_dir, "documents")
    ).items():
        row = rows[doc_id]
        assert (
            row.lossless
            and row.n_tokens == len(row.token_ids)
            and processor.decode(row.token_ids) == document.text
        )


def test_edge_case_documents_round_trip(spark, sampler):
    rows = (
        sampler.decode(
            sampler.encode(add_conflicting_columns(create_edge_case_documents(spark)))
        )
        .drop("token_ids")
        .collect()
    )
    assert len(rows) == 14
    assert all(row.lossless and row.decoded == (row.text or "") for row in rows)
    assert all(bool(row.n_tokens) == bool(row.text) for row in rows)
    assert_extra_columns_preserved(rows)


def test_decode_handles_null_special_and_invalid_token_ids(spark, sampler, processor):
    id_lists = [
        None,
        [],
        [1, processor.piece_to_id("▁the"), 2],
        [None],
        [10**6],
        [processor.piece_to_id("<0xFF>")],
    ]
    rows = collect_by_id(
        sampler.decode(
            create_local_df(
                spark, enumerate(id_lists), "doc_id bigint, token_ids array<int>"
            )
        )
    )
    assert [rows[i].decoded for i in range(6)] == [None, "", "the", "⁇ ", "⁇ ", "�"]


def test_empty_input_returns_no_rows(spark, sampler):
    assert sampler.decode(sampler.encode(documents(spark, []))).collect() == []
