import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from flatworth.llm.jaccard_join import JaccardJoin, Similarity
from tests.llm.support import (
    assert_extra_columns_preserved,
    collect_by_id,
    documents,
    replace_random_words,
    create_edge_case_documents,
    prose,
    reference_connected_components,
    add_conflicting_columns,
    words_of,
)


def shingles(text, width):
    words = words_of(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def make_overlapping_texts():
    """Generate edit chains, truncated copies, low-vocabulary texts, shared passages and exact duplicates."""
    rng, texts = random.Random(5), []
    for seed in range(8):
        variants = [prose(seed, rng.randint(20, 120))]
        for _ in range(14):
            parent = rng.choice(variants)
            truncated = " ".join(parent.split()[rng.randint(0, 4) :])
            variants.append(
                rng.choice(
                    [
                        replace_random_words(parent, rng.randrange(10**6), 1),
                        truncated or parent,
                        parent.upper(),
                    ]
                )
            )
        texts += variants
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 25))) for _ in range(80)]
    return texts + [f"{prose(50, 60)} {prose(60 + i, 2 + i)}" for i in range(20)]


@pytest.mark.parametrize("width, threshold", [(5, "0.8"), (2, "0.6")])
def test_links_and_components_match_brute_force(spark, width, threshold):
    texts = make_overlapping_texts()
    shingle_sets = [shingles(text, width) for text in texts]
    scores = {
        (a, b): Fraction(len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
    }
    expected_links = {
        pair: score for pair, score in scores.items() if score >= Fraction(threshold)
    }
    assert Fraction(threshold) in expected_links.values()

    join = JaccardJoin(
        documents(spark, texts),
        Similarity(width, float(threshold), fragments=3, block_texts=8),
    )
    roots = reference_connected_components(expected_links)
    assert {i: row[1:] for i, row in collect_by_id(join.components()).items()} == {
        i: (len(shingle_set), roots.get(i, i))
        for i, shingle_set in enumerate(shingle_sets)
    }
    representatives = {i: texts.index(text) for i, text in enumerate(texts)}
    assert dict(join.membership().collect()) == representatives
    assert sorted(map(tuple, join.links().collect())) == sorted(
        (a, b, float(score))
        for (a, b), score in expected_links.items()
        if representatives[a] == a and representatives[b] == b
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs passed to each verification call."""
    original_verify = JaccardJoin._verified
    pair_counts = []

    def verify_spy(self, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_verify(self, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_verified", verify_spy)
    return pair_counts


def test_prunes_most_pairs_just_below_threshold(spark, compared):
    texts = [replace_random_words(prose(1, 150), seed, 3) for seed in range(300)]
    pairs = list(combinations(enumerate(shingles(text, 5) for text in texts), 2))
    roots = reference_connected_components(
        (a, b) for (a, x), (b, y) in pairs if 5 * len(x & y) >= 4 * len(x | y)
    )
    rows = JaccardJoin(documents(spark, texts)).components().collect()
    assert roots and {row.doc_id: row.component_id for row in rows} == {
        i: roots.get(i, i) for i in range(300)
    }
    assert sum(compared) < len(pairs) / 50


def test_finds_large_components_without_comparing_all_pairs(
    spark, as_if_large, compared
):
    texts = (
        [replace_random_words(prose(1, 150), seed, 1) for seed in range(600)]
        + [prose(2)] * 600
        + list(map(prose, range(3, 603)))
    )
    rows = JaccardJoin(documents(spark, texts).repartition(6)).components().collect()
    assert Counter(row.component_id for row in rows) == {
        0: 600,
        600: 600,
    } | dict.fromkeys(range(1200, 1800), 1)
    assert sum(compared) <= 2 * 600


def test_deduplicates_edge_case_documents(spark):
    extra_df = documents(
        spark, [prose(4).upper(), prose(5), prose(5), ""], ids=[30, None, None, 31]
    )
    docs_df = add_conflicting_columns(create_edge_case_documents(spark).union(extra_df))
    join = JaccardJoin(docs_df)
    deduplicated_df = join.deduplicated()
    assert deduplicated_df.columns == docs_df.columns
    rows = deduplicated_df.collect()
    assert Counter(row.doc_id for row in rows) == dict.fromkeys(
        [*range(9), 30, 31], 1
    ) | {20: 2, None: 2}
    assert_extra_columns_preserved(rows)
    components = Counter(
        (row.doc_id, row.component_id) for row in join.components().collect()
    )
    assert components == {(i, i): 1 for i in [*range(9), 30, 31]} | {
        (20, 20): 3,
        (None, 30): 1,
        (None, None): 3,
    }


def test_empty_input_has_no_components(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.components().collect() == join.deduplicated().collect() == []


def test_rejects_zero_threshold():
    with pytest.raises(ValueError):
        Similarity(threshold=0)
