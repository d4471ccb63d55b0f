"""Detect passages from evaluation benchmarks in training documents.

Spark splits the benchmark into distinct word windows (n-grams). These are broadcast as a Wu-Manber index, so the
corpus is searched without a shuffle. A benchmark that exceeds the broadcast limit is split into partitions of that
size. The corpus is then scanned once per partition, and the matches are merged.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    length,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from flatworth.llm.keys import digest
from flatworth.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
)
from flatworth.llm.tasks import flat_map_batches, text_bytes, with_kernel_columns
from flatworth.llm.words import LETTERS_AND_DIGITS, Words
from flatworth.llm.wu_manber import PhraseIndex
from flatworth.operators.columns import unique_column_name
from flatworth.operators.joins import SideTable
from flatworth.sources.sinks import stage_table

_PASSAGES_TYPE = (
    "array<struct<first_word: bigint, n_words: bigint, start: bigint, end: bigint>>"
)
# Index overhead per window (excluding its text) and per item that contains the window.
_WINDOW_BYTES, _ITEM_BYTES = 48, 16


@dataclass(frozen=True)
class Contamination:
    """A document is contaminated if ``window``-word benchmark matches cover at least ``min_hit_percent`` of its words.

    ``part_bytes`` limits the size of the index broadcast for each scan.
    """

    window: int = 13
    min_hit_percent: int = 5
    part_bytes: int = 64 << 20


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: Contamination = Contamination()
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``passages``, ``item_ids`` and ``contaminated``.

    ``benchmark`` has columns ``item_id`` and ``text``. Words are runs of digits, letters and non-ASCII characters,
    with A-Z lowercased. An item shorter than the window size yields one window, and an item without words yields
    none. Every word inside a matched window counts as a hit. ``passages`` holds the matches, with overlaps merged
    and offsets in both words and code points. ``item_ids`` holds the sorted ids of the matched items. Items with a
    null id count towards hits but are not listed. A document with no hits is never contaminated.
    """
    windows = _distinct_windows(benchmark, rule.window)
    index_bytes = F.sum(
        length("phrase") + _WINDOW_BYTES + _ITEM_BYTES * size("item_ids")
    )
    n_parts = max(
        1, math.ceil((windows.agg(index_bytes).first()[0] or 0) / rule.part_bytes)
    )
    *prior_parts, last_part = (
        windows.where(pmod(xxhash64("phrase"), lit(n_parts)) == i)
        for i in range(n_parts)
    )

    matches_col = unique_column_name(documents, "earlier")
    if prior_parts:
        with_prior_matches = _collect_matches(documents, prior_parts).attach(
            documents, matches_col, on=[digest()]
        )
        with_matches = _search_benchmark_part(
            with_prior_matches, last_part, matches_col
        )
    else:
        with_matches = _search_benchmark_part(documents, last_part)
    n_hit = col("n_hit")
    is_contaminated = (n_hit > 0) & (
        100 * n_hit >= rule.min_hit_percent * col("n_words")
    )
    return with_matches.withColumn("contaminated", is_contaminated).drop(matches_col)


def _distinct_windows(benchmark: DataFrame, width: int) -> DataFrame:
    schema = f"phrase binary, length bigint, item_id {benchmark.schema['item_id'].dataType.simpleString()}"
    windows = flat_map_batches(
        benchmark, partial(_windows_kernel, width), schema, text_bytes(), col("item_id")
    )
    return stage_table(
        windows.groupBy("phrase", "length").agg(
            collect_set("item_id").alias("item_ids")
        ),
        "windows",
    )


def _collect_matches(documents: DataFrame, parts: list[DataFrame]) -> SideTable:
    """Return the passages and item ids matched across the benchmark partitions, keyed by text digest."""

    def stage_matches(part: DataFrame) -> DataFrame:
        matches = _search_benchmark_part(documents.select("text"), part).where(
            "n_hit > 0"
        )
        return stage_table(
            matches.select(digest().alias("digest"), "passages", "item_ids").distinct(),
            "hits",
        )

    agg_exprs = (
        flatten(collect_list(name)).alias(name) for name in ("passages", "item_ids")
    )
    return SideTable.store(
        reduce(DataFrame.union, map(stage_matches, parts))
        .groupBy("digest")
        .agg(*agg_exprs),
        "digest",
    )


def _search_benchmark_part(
    documents: DataFrame, part: DataFrame, earlier: str | None = None
) -> DataFrame:
    """Search for one benchmark partition's windows, and merge in prior matches from the struct column ``earlier``."""
    windows = part.toArrow()
    index = PhraseIndex(
        windows["phrase"].combine_chunks(), windows["length"].to_numpy()
    )
    broadcast = documents.sparkSession.sparkContext.broadcast(
        (index, windows["item_ids"].combine_chunks())
    )
    ids_type = part.schema["item_ids"].dataType.simpleString()
    schema = (
        f"n_words bigint, n_hit bigint, passages {_PASSAGES_TYPE}, item_ids {ids_type}"
    )
    prior = (
        col(earlier)
        if earlier
        else lit(None).cast(f"struct<passages: {_PASSAGES_TYPE}, item_ids: {ids_type}>")
    )
    result = with_kernel_columns(
        documents,
        partial(_matches_kernel, broadcast),
        schema,
        text_bytes(),
        prior["passages"],
    )
    item_ids = array_union("item_ids", coalesce(prior["item_ids"], array()))
    return result.withColumn("item_ids", sort_array(item_ids))


def _windows_kernel(width: int, texts: pa.Array, item_ids: pa.Array) -> dict:
    words = Words(texts.to_pylist(), LETTERS_AND_DIGITS)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    lengths = np.repeat(np.minimum(words.counts, width), counts)
    phrases = list(map(words.phrase, starts.tolist(), lengths.tolist()))
    return {
        "phrase": phrases,
        "length": lengths,
        "item_id": item_ids.take(row_indices(counts)),
    }


def _matches_kernel(shared: Broadcast, texts: pa.Array, earlier: pa.Array) -> dict:
    index, item_ids = shared.value
    words = Words(texts.to_pylist(), LETTERS_AND_DIGITS)
    match_starts, phrase_ids = index.search(words)
    row_bounds = np.arange(len(texts) + 1)

    match_rows, window_ids = np.unique(
        np.stack([words.rows[match_starts], phrase_ids]), axis=1
    )
    items = item_ids.take(window_ids)
    item_offsets = lengths_to_offsets(pc.list_value_length(items).to_numpy())[
        np.searchsorted(match_rows, row_bounds)
    ]

    prior = earlier.flatten()
    prior_starts = (
        words.offsets[pc.list_parent_indices(earlier).to_numpy()]
        + prior.field("first_word").to_numpy()
    )
    starts, ends = _merge_intervals(
        np.concatenate([match_starts, prior_starts]),
        np.concatenate(
            [
                match_starts + index.lengths[phrase_ids],
                prior_starts + prior.field("n_words").to_numpy(),
            ]
        ),
    )
    passage_rows = words.rows[starts]
    passage_fields = [
        starts - words.offsets[passage_rows],
        ends - starts,
        *words.character_spans(starts, ends),
    ]
    passages = pa.StructArray.from_arrays(
        passage_fields, ["first_word", "n_words", "start", "end"]
    )
    return {
        "n_words": words.counts,
        "n_hit": np.bincount(passage_rows, ends - starts, len(texts)).astype(np.int64),
        "passages": to_list_array(passages, np.searchsorted(passage_rows, row_bounds)),
        "item_ids": to_list_array(items.flatten(), item_offsets),
    }


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping intervals and return them sorted by start."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]
