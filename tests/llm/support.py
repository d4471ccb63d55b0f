"""Small test corpora and helpers. All texts, addresses and numbers in these tests are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from flatworth.session import create_local_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGE_SCHEMA = "page_id bigint, url string, html string"

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two joined  WORDS\n\n",
    "nul\x00byte ▁mark \U0001f600 é ÉTÉ 漢字  line",
    "x" * 3000,
    "again " * 400,
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "count",
    "digest",
    "size",
    "key",
    "range",
    "node",
    "group",
    "host",
    "label",
    "shard",
    "slot",
    "score",
    "kept",
    "n_words",
    "clean_text",
    "spans",
    "document",
    "payload",
    "_computed",
    "_order",
    "_salt",
    "_hot",
    "_group",
    "a.b",
)


def prose(seed: int, words: int = 80) -> str:
    """Generate random words. Texts from different seeds share no long word sequence."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoprstu", k=rng.randint(2, 9)))
        for _ in range(words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Tokenize ``text`` into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def documents(spark: SparkSession, texts, ids=None, sources=None) -> DataFrame:
    """Create a DataFrame of documents, by default with zero-based ids and a single source."""
    texts = list(texts)
    rows = zip(
        ids or range(len(texts)), texts, sources or ["site"] * len(texts), strict=True
    )
    return create_local_df(
        spark,
        [(i, text, "en", source, text and len(text) or 0) for i, text, source in rows],
        DOCUMENT_SCHEMA,
    )


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with edge-case and very long texts, nulls in every column, and a duplicate row and id."""
    rows = [
        (i, text, "en", "site", None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, prose(1, 200_000)])
    ]
    rows += [
        (20, prose(2), None, None, 1),
        (20, prose(2), None, None, 1),
        (20, prose(3), "de", "site", -1),
    ]
    return create_local_df(
        spark, [*rows, (None, prose(4), "en", "site", 0), (None,) * 5], DOCUMENT_SCHEMA
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant column for each name in ``CONFLICTING_COLUMNS``."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def assert_extra_columns_preserved(rows, replaced=()) -> None:
    """Assert that every conflicting column not listed in ``replaced`` keeps its value."""
    assert rows and all(
        row[name] == "extra"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in replaced
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by ``key``, asserting that it is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def reference_connected_components(edges) -> dict:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    components = {}
    for a, b in edges:
        larger, smaller = sorted(
            (components.setdefault(a, {a}), components.setdefault(b, {b})),
            key=len,
            reverse=True,
        )
        if larger is not smaller:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}
