"""Quality rules: remove per-host boilerplate lines and reject documents with too little remaining content.

Boilerplate such as menus, footers and notices recurs in many documents from the same host. Lines are normalised,
hashed and counted per host over the whole corpus. Only hashes are shuffled for the count, after partial
aggregation, and the subsequent joins salt hot hosts, lines and texts to handle skew.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from flatworth.llm import text_statistics
from flatworth.llm.keys import digest
from flatworth.llm.tasks import text_bytes, with_kernel_columns
from flatworth.llm.words import PRESERVE_CASE, Words
from flatworth.operators.columns import unique_column_name
from flatworth.operators.joins import SideTable
from flatworth.sources.sinks import stage_table


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules.

    A line is removed if it occurs in more than ``max_line_documents`` of a host's documents, regardless of host size.
    A document is ``depleted`` if removed lines held more than ``max_removed_share`` of its letters and digits.
    Separately, it must have at least ``min_words`` words, with at most ``max_repeat_percent`` percent repeated.
    """

    max_line_documents: int = 5
    max_removed_share: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50


def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Add the ``text_statistics`` counts, the ``remove_frequent_lines`` columns, ``base_failed`` and ``kept``.

    ``base_failed`` is true if the original text is too short or too repetitive, which includes null and empty texts.
    ``kept`` is true if neither ``base_failed`` nor ``depleted`` is set.
    """
    with_counts = with_kernel_columns(
        documents, _structure_counts_kernel, text_statistics.SCHEMA, text_bytes()
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    cleaned = _remove_lines(with_counts, documents, rules, host)
    return cleaned.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~col("depleted")}
    )


def remove_frequent_lines(
    documents: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Add ``clean_text`` (the text without its host's frequent lines), ``n_removed_lines`` and ``depleted``.

    Lines are split on line feeds and compared after lowercasing, stripping non-alphanumerics and replacing each
    number with 0. Lines without letters or digits are always kept. Exact duplicates count as one document, so a
    frequently duplicated text is not removed as boilerplate. Null hosts form one group. Null text stays null.
    """
    return _remove_lines(documents, documents, rules, host)


def _structure_counts_kernel(texts: pa.Array) -> dict:
    rows = texts.to_pylist()
    return text_statistics.structure_counts(rows, Words(rows, PRESERVE_CASE))


def _line_summary(line: Column) -> Column:
    return struct(xxhash64(line).alias("hash"), length(line).alias("chars"))


def _normalize_line(line: Column) -> Column:
    return regexp_replace(
        regexp_replace(lower(line), r"[^\p{L}\p{M}\p{N}]+", ""), r"[0-9]+", "0"
    )


def _find_lines_to_remove(
    documents: DataFrame, rules: QualityRules, host: str
) -> SideTable:
    """Return the positions and character fraction of frequent lines for each distinct (host, text) that has any."""
    lines = transform(transform(split("text", "\n"), _normalize_line), _line_summary)
    hashed = documents.select(
        xxhash64(host).alias("host"), digest().alias("digest"), lines.alias("lines")
    )
    distinct_texts = stage_table(hashed.dropDuplicates(["host", "digest"]), "lines")

    total_chars = aggregate(
        "lines.chars", lit(0).cast("bigint"), lambda acc, chars: acc + chars
    )
    occurrences = (
        distinct_texts.withColumn("all_chars", total_chars)
        .select(
            "host", "digest", "all_chars", posexplode("lines").alias("position", "line")
        )
        .select("host", "digest", "all_chars", "position", "line.*")
        .where("chars > 0")
    )
    matched_lines = _find_frequent_lines(distinct_texts, rules).attach(
        occurrences, "frequent", how="inner"
    )
    removals = matched_lines.groupBy("host", "digest").agg(
        collect_list("position").alias("positions"),
        (F.sum("chars") / F.max("all_chars")).alias("share"),
    )
    return SideTable.store(removals, "host", "digest")


def _find_frequent_lines(texts: DataFrame, rules: QualityRules) -> SideTable:
    """Return lines that exceed the per-host document frequency threshold, keyed by ``host`` and ``hash``."""
    distinct_lines = texts.select(
        "host", explode(array_distinct("lines.hash")).alias("hash")
    )
    counts = distinct_lines.groupBy("host", "hash").count()
    return SideTable.store(
        counts.where(col("count") > rules.max_line_documents), "host", "hash"
    )


def _remove_lines(
    df: DataFrame, documents: DataFrame, rules: QualityRules, host: str
) -> DataFrame:
    """Remove frequent lines from ``df``, which is ``documents`` plus any columns the counting passes should skip."""
    removal_col = unique_column_name(df, "removal")
    removal = col(removal_col)

    def join_remaining_lines(lines: Column) -> Column:
        positions = array_except(
            sequence(lit(0), size(lines) - 1), removal["positions"]
        )
        return array_join(transform(positions, lambda position: lines[position]), "\n")

    # Bind the split text to a lambda argument so that it is split once rather than once per line.
    clean_text = transform(array(split("text", "\n")), join_remaining_lines)[0]
    new_columns = {
        "clean_text": when(removal.isNull(), col("text")).otherwise(clean_text),
        "n_removed_lines": coalesce(array_size(removal["positions"]), lit(0)).cast(
            "bigint"
        ),
        "depleted": coalesce(removal["share"] > rules.max_removed_share, lit(False)),
    }
    removals = _find_lines_to_remove(documents, rules, host)
    return (
        removals.attach(
            df, removal_col, on=[xxhash64(host), digest()], census=documents
        )
        .withColumns(new_columns)
        .drop(removal_col)
    )
