import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from flatworth.llm import queries, token_ledger
from flatworth.llm.token_counts import SAFE_CHARS, BytePairTokenizer, count_tokens
from flatworth.llm.token_ledger import TokenLedger
from flatworth.llm.vocabularies import vocabulary_path
from flatworth.session import create_local_df
from flatworth.sources import storage
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    create_edge_case_documents,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, final_plan

TOKEN_COUNT_SCHEMA = "doc_id bigint, source string, lang string, tokenizer string, n_tokens bigint, n_bytes bigint"


@pytest.fixture(scope="module")
def tokenizer(spark):
    return BytePairTokenizer.load(spark, vocabulary_path("byte_bpe_50k.tiktoken"))


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path / "ledger"))


def reference_totals(rows):
    totals = defaultdict(int)
    for _, source, lang, version, n_tokens, n_bytes in rows:
        totals[source, lang, version] += np.array([1, n_tokens, n_bytes])
    return [(*group, *sums.tolist()) for group, sums in totals.items()]


def test_token_counts_match_huggingface_tokenizer(spark, small_dir, tokenizer, ledger):
    reference_tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    docs_df = add_conflicting_columns(
        create_edge_case_documents(spark).union(
            queries.read(spark, small_dir, "documents")
        )
    )
    counts_df = count_tokens(docs_df, tokenizer)
    rows = counts_df.collect()
    assert [row.n_tokens for row in rows] == [
        len(reference_tokenizer.encode(row.text or "")) for row in rows
    ]
    assert_extra_columns_preserved(rows)
    ledger.commit("all", counts_df)
    expected_counts = (
        (
            None,
            r.source,
            r.lang,
            tokenizer.version,
            r.n_tokens,
            len((r.text or "").encode()),
        )
        for r in rows
    )
    assert_same_rows(ledger.totals(), reference_totals(expected_counts))


def test_counts_tokens_in_long_character_runs(tokenizer):
    assert tokenizer.count(" " * (3 * SAFE_CHARS)) == 3 * SAFE_CHARS
    assert tokenizer.count("a" * (3 * SAFE_CHARS)) == 3 * SAFE_CHARS // 4
    text = f"It's 2 {'the' * SAFE_CHARS}  end\n"
    assert tokenizer.count(text) == len(
        Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json")).encode(text)
    )


def test_incremental_totals_match_full_recompute_after_each_batch(spark, ledger):
    rng, state = random.Random(4), {}
    for batch in range(4):
        keys = {(rng.randrange(40), rng.choice(["v1", "v2"])) for _ in range(30)}
        upserts = [
            (
                i,
                rng.choice(["a", "b", None]),
                rng.choice(["en", None]),
                v,
                rng.randrange(50),
                7,
            )
            for i, v in keys
        ]
        deleted_ids = rng.choices(range(45), k=8)
        state = {
            key: row for key, row in state.items() if key[0] not in deleted_ids
        } | {(r[0], r[3]): r for r in upserts}
        deletes_df = create_local_df(
            spark, [(i,) for i in [*deleted_ids, None]], "doc_id bigint"
        )
        assert ledger.commit(
            f"batch {batch}",
            create_local_df(spark, upserts, TOKEN_COUNT_SCHEMA),
            deletes_df,
        )
        assert_same_rows(ledger.totals(), reference_totals(state.values()))
        if batch == 1:
            ledger.compact()
    assert_same_rows(ledger.documents().drop("n_docs"), state.values())
    grand_totals_df = (
        ledger.rollup()
        .where("all_sources AND all_langs")
        .select("tokenizer", "n_tokens")
    )
    assert_same_rows(
        grand_totals_df,
        [
            (v, sum(row[4] for row in state.values() if row[3] == v))
            for v in ("v1", "v2")
        ],
    )


def test_commit_is_atomic_and_idempotent(spark, ledger, monkeypatch):
    initial_df = create_local_df(
        spark,
        [(1, "a", "en", "v", 10, 1)] * 2 + [(None, "a", "en", "v", 5, None)],
        TOKEN_COUNT_SCHEMA,
    )
    update_df = create_local_df(spark, [(1, "b", "en", "v", 3, 1)], TOKEN_COUNT_SCHEMA)
    ledger.commit("first", initial_df)

    def fail_write(*args, **kwargs):
        raise OSError("Lost just before the commit.")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "write_json", fail_write)
        ledger.commit("revision", update_df)
    assert_same_rows(ledger.totals(), [("a", "en", "v", 3, 25, 2)])

    applied = [
        ledger.commit(*batch)
        for batch in [("revision", update_df), ("first", initial_df)] * 2
    ]
    assert applied == [True, False, False, False]
    assert_same_rows(
        ledger.totals(), [("a", "en", "v", 1, 5, 0), ("b", "en", "v", 1, 3, 1)]
    )


def test_empty_ledger_and_empty_batch_have_no_totals(spark, ledger, tokenizer):
    assert ledger.totals().collect() == []
    assert ledger.commit("nothing", count_tokens(documents(spark, []), tokenizer))
    assert ledger.totals().collect() == []


def test_commit_pushes_down_doc_id_range_filters(spark, tmp_path, monkeypatch):
    def create_counts_df(ids, n_tokens):
        return create_local_df(
            spark,
            [(i, "site", "en", "v", n_tokens, 0) for i in ids],
            TOKEN_COUNT_SCHEMA,
        )

    def get_totals():
        return tuple(ledger.totals().select("n_docs", "n_tokens").first())

    ledger = TokenLedger(spark, str(tmp_path))
    boundary_ids = [-(2**63), 2**63 - 1]
    ledger.commit("first", create_counts_df([*range(1000), *boundary_ids], 1))
    plans = []
    original_write = token_ledger.write_table
    monkeypatch.setattr(
        token_ledger,
        "write_table",
        lambda df, path: plans.append(final_plan(df)) or original_write(df, path),
    )
    ledger.commit("both ends", create_counts_df([3, 4, 990], 2))
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(doc_id," in plans[
        0
    ] and get_totals() == (1002, 1005)
    ledger.commit("extremes", create_counts_df(boundary_ids, 3))
    ledger.commit("one id", create_counts_df([500], 0))
    ledger.commit("no id", create_counts_df([None], 10))
    assert get_totals() == (1003, 1018)
