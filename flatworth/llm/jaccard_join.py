"""Exact Jaccard similarity self-join on word n-gram sets, using vertical partitioning (Rong et al., 2017).

N-grams are globally ordered by their 64-bit hash and range-partitioned into fragments, which splits each text's set
into one segment per fragment. The overlap of two texts is counted per fragment and then summed per pair. Four
lossless filters prune the candidate pairs first:

1. Exact deduplication: identical texts collapse into one node.
2. Unique n-gram filter: a text with too many n-grams that occur in no other text cannot reach the threshold. Unique
   n-grams are found per fragment and counted per text. This eliminates most of a corpus.
3. Prefix and positional filter: two similar texts must share one of their rarest n-grams, early enough in both for
   the remaining n-grams to provide the required overlap.
4. Parity bitmap filter: each text gets one bit per fine-grained fragment, the parity of its n-gram count there. Each
   differing bit implies at least one unshared n-gram, which prunes variants of a text that just miss the threshold.

Grouping never enumerates all pairs in a large group: each text is first compared with the hubs (most central texts)
of its rare n-grams, and then only with texts that it is not yet connected to.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from flatworth.llm.components import connected_components
from flatworth.llm.keys import digest
from flatworth.llm.ragged import to_list_array, run_offsets
from flatworth.llm.tasks import flat_map_batches, text_bytes, with_kernel_columns
from flatworth.llm.words import LOWER_CASE, Words
from flatworth.operators.columns import select_columns, unique_column_name
from flatworth.operators.joins import SideTable
from flatworth.session import get_shuffle_partitions
from flatworth.sources.sinks import stage_table

# N-grams in at most this many texts are treated as equally rare, which keeps the frequency table small.
_RARE_THRESHOLD = 4
# Sentinel owner for an n-gram that occurs in multiple texts of a batch.
_MULTIPLE_OWNERS = 0
_SCREEN_SLICE_BYTES = 4 << 20
# Number of leading hash bits that determine an n-gram's fine-grained fragment in the parity bitmap.
_FINE_BITS = 10


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their ``words``-word n-gram sets is at least ``threshold``.

    The other settings only affect performance: the number of fragments used to count a pair's overlap, the number
    of n-grams a task sorts at a time, and the number of texts on each side of a comparison block.
    """

    words: int = 5
    threshold: float = 0.8
    fragments: int = 8
    fragment_ngrams: int = 1_000_000
    block_texts: int = 512

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.words, self.fragments, self.fragment_ngrams, self.block_texts)
            < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and every other setting be positive."
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, to avoid rounding errors for pairs exactly at it."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def slack(self, size: Column) -> Column:
        """Return the maximum number of n-grams in a set of this size that can be missing from a matching set."""
        numer, denom = self.ratio
        return floor(size * (denom - numer) / denom)


class JaccardJoin:
    """Finds near-duplicates in ``documents``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the n-gram size yields a single
    n-gram of all its words. A text that is null or has no words matches nothing, not even its exact duplicates.
    Null ids sort last when choosing the smallest id in a group.
    """

    def __init__(
        self, documents: DataFrame, settings: Similarity = Similarity()
    ) -> None:
        self._documents = documents
        self._similarity = settings

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, set size ``n_shingles`` and ``component_id`` (its component's smallest id)."""
        joined = self._groups(may_broadcast=False).attach(self._members, "group")
        return joined.selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(group.first_id, doc_id) AS component_id",
        )

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``representative``, the smallest id with identical text."""
        duplicates = SideTable(
            self._texts.where("copies > 1"), ("digest",), may_broadcast=False
        )
        joined = duplicates.attach(self._members, "text")
        return joined.selectExpr(
            "doc_id", "coalesce(text.first_id, doc_id) AS representative"
        )

    def links(self) -> DataFrame:
        """Return all matching pairs of distinct texts: representatives ``doc_a`` and ``doc_b``, and ``jaccard``.

        Unlike the other outputs, this one grows quadratically with the size of a near-duplicate group.
        """
        pairs = self._verified(
            self._pairs_across(self._entries.withColumn("group", col("node")))
        )
        id_lookup = SideTable(
            self._suspects.select("node", "first_id"), ("node",), may_broadcast=False
        )
        with_ids = id_lookup.attach(
            id_lookup.attach(pairs, "one", on=[col("a")]), "two", on=[col("b")]
        )
        sorted_ids = sort_array(array("one.first_id", "two.first_id"))
        return with_ids.select(
            sorted_ids[0].alias("doc_a"), sorted_ids[1].alias("doc_b"), "jaccard"
        )

    def deduplicated(self) -> DataFrame:
        """Keep exactly one document per group: the one with the smallest id, breaking ties by content."""
        columns = self._documents.columns
        group_col = unique_column_name(self._documents, "group")
        group = col(group_col)
        groups = self._groups(may_broadcast=True)
        is_canonical = group["leads"] & col("doc_id").eqNullSafe(group["first_id"])
        filtered = groups.attach(self._documents, group_col, on=[digest()]).where(
            group.isNull() | is_canonical
        )
        if not self._has_repeated_rows():
            return filtered.drop(group_col)
        row = struct(*(filtered[f"`{column}`"] for column in columns))
        canonical = (
            filtered.where(group.isNotNull())
            .groupBy(digest())
            .agg(min_by(row, to_json(row)).alias("row"))
        )
        return select_columns(filtered.where(group.isNull()), columns).union(
            canonical.select("row.*")
        )

    @cached_property
    def _members(self) -> DataFrame:
        """One row per input row: ``doc_id``, text ``digest`` and n-gram set ``size``."""
        kernel = partial(_set_sizes_kernel, self._similarity.words)
        with_sizes = with_kernel_columns(
            self._documents.select("doc_id", "text"),
            kernel,
            "size bigint",
            text_bytes(),
        )
        return stage_table(
            with_sizes.select("doc_id", digest().alias("digest"), "size"), "members"
        )

    def _has_repeated_rows(self) -> bool:
        return (
            not self._members.groupBy("digest", "doc_id")
            .count()
            .where("count > 1")
            .isEmpty()
        )

    @cached_property
    def _texts(self) -> DataFrame:
        """One row per distinct text with words: ``digest``, ``size``, ``copies``, ``first_id`` and a ``node`` id."""
        grouped = self._members.where("size > 0").groupBy("digest", "size")
        distinct_texts = grouped.agg(
            count("*").alias("copies"), F.min("doc_id").alias("first_id")
        )
        return stage_table(
            distinct_texts.withColumn("node", monotonically_increasing_id()), "texts"
        )

    @cached_property
    def _suspects(self) -> DataFrame:
        """The candidate rows of ``_texts`` that pass the unique n-gram filter."""
        tagged = self._texts.withColumn("tag", xxhash64("digest")).join(
            self._lone_counts(), "tag", "left"
        )
        # A hash collision on the tag merges the counts of different texts, so they cannot be used for pruning.
        unique_count = when(
            count("*").over(Window.partitionBy("tag")) == 1, col("count")
        )
        with_counts = tagged.withColumn("lone", coalesce(unique_count, lit(0)))
        candidates = with_counts.where(
            col("lone") <= self._similarity.slack(col("size"))
        )
        return stage_table(candidates.select(*self._texts.columns), "suspects")

    def _lone_counts(self) -> DataFrame:
        """Return a lower bound on the number of n-grams unique to each text, keyed by ``tag``.

        Scans only enough leading fragments to prune a mostly unique text. Missing an n-gram can pass an extra
        candidate to the later stages, but never causes a false negative.
        """
        settings = self._similarity
        scan_fraction = min(1.0, 1.6 * (1 - settings.threshold) + 0.05)
        n_ngrams = scan_fraction * (self._members.agg(F.sum("size")).first()[0] or 0)
        n_partitions = get_shuffle_partitions(self._documents.sparkSession)
        n_fragments = max(
            math.ceil(n_ngrams / settings.fragment_ngrams), 4 * n_partitions
        )
        kernel = partial(
            _fragment_postings_kernel, settings.words, scan_fraction, n_fragments
        )
        postings = flat_map_batches(
            self._documents,
            kernel,
            "fragment bigint, ngrams array<int>, tags array<bigint>",
            text_bytes(),
            xxhash64(digest()),
            slice_size=_SCREEN_SLICE_BYTES,
        )
        return (
            postings.groupBy("fragment")
            .applyInArrow(_find_unique_ngram_owners, "tag bigint")
            .groupBy("tag")
            .count()
        )

    @cached_property
    def _segments(self) -> DataFrame:
        """The candidates' n-gram sets, vertically partitioned: ``node``, ``size``, ``fragment`` and ``ngrams``."""
        candidates = SideTable(self._suspects, ("digest",))
        joined = candidates.attach(
            self._documents.select("doc_id", "text"), "own", on=[digest()], how="inner"
        )
        texts = (
            joined.where("doc_id <=> own.first_id")
            .select("own.node", "text")
            .dropDuplicates(["node"])
        )
        kernel = partial(
            _segments_kernel, self._similarity.words, self._similarity.fragments
        )
        schema = "node bigint, size bigint, fragment bigint, ngrams array<bigint>"
        return stage_table(
            flat_map_batches(texts, kernel, schema, text_bytes(), col("node")),
            "segments",
        )

    @cached_property
    def _entries(self) -> DataFrame:
        """Inverted index from each prefix ``ngram`` to the texts in which it could be a match's first shared n-gram.

        ``reach`` is the largest set size that the text can match using only its n-grams from this position on.
        ``hub`` is the text in which the n-gram ranks earliest, and ``holders`` is the posting list length.
        """
        numer, denom = self._similarity.ratio
        size = col("size")
        postings = self._segments.select(
            "node", "size", explode("ngrams").alias("ngram")
        )
        doc_freqs = SideTable.store(
            postings.groupBy("ngram").count().where(col("count") > _RARE_THRESHOLD),
            "ngram",
        )
        rarest_first = Window.partitionBy("node").orderBy(
            asc_nulls_first("count"), "ngram"
        )
        ranked = doc_freqs.attach(postings, "common").select(
            "node", "size", "ngram", "common.count"
        )
        ranked = ranked.withColumn("position", row_number().over(rarest_first) - 1)
        max_size = floor((size - col("position")) * (numer + denom) / numer) - size
        prefixes = ranked.where(col("position") <= self._similarity.slack(size))
        prefixes = stage_table(
            prefixes.select(
                "ngram", "node", "size", "position", max_size.alias("reach")
            ),
            "prefixes",
        )

        ngram_stats = prefixes.groupBy("ngram").agg(
            count("*").alias("holders"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            F.min(struct("position", "node", "size", "reach")).alias("hub"),
        )
        stats_lookup = SideTable.store(
            ngram_stats.where("holders > 1"), "ngram", may_broadcast=False
        )
        shared_prefixes = stats_lookup.attach(prefixes, "list", how="inner")
        entries = shared_prefixes.where(
            "reach >= list.least_size AND size <= list.most_reach"
        )
        return stage_table(
            entries.select(
                "ngram", "node", "size", "reach", "list.holders", "list.hub"
            ),
            "entries",
        )

    def _pairs_with_hubs(self) -> DataFrame:
        """Pair each text with at most two hubs: those of its most and least frequent prefix n-grams."""
        candidates = self._entries.where(
            "node <> hub.node AND size <= hub.reach AND hub.size <= reach"
        )
        hubs = candidates.groupBy("node").agg(
            expr("max_by(hub.node, struct(holders, -hub.position, -hub.node)) AS wide"),
            expr("min_by(hub.node, struct(holders, hub.position, hub.node)) AS close"),
        )
        pairs = hubs.selectExpr("node", "explode(array(wide, close)) AS hub")
        return pairs.selectExpr(
            "least(node, hub) AS a", "greatest(node, hub) AS b"
        ).distinct()

    def _pairs_across(self, entries: DataFrame) -> DataFrame:
        """Return all candidate pairs whose texts differ in ``group``.

        Texts in an n-gram's largest group are never compared with each other. The rest are compared with all of
        the n-gram's texts in a block join.
        """
        group_counts = entries.groupBy("ngram", "group").count()
        ngram_stats = group_counts.groupBy("ngram").agg(
            max_by("group", "count").alias("largest"),
            F.sum("count").alias("texts"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        stats_lookup = SideTable.store(
            ngram_stats.where("outsiders > 0"), "ngram", may_broadcast=False
        )
        postings = stats_lookup.attach(
            entries.select("ngram", "node", "size", "reach", "group"),
            "list",
            how="inner",
        )
        postings = postings.join(self._parities().hint("merge"), "node")

        def assign_blocks(count_field: str) -> tuple[Column, Column]:
            n_blocks = ceil(col("list")[count_field] / self._similarity.block_texts)
            return pmod(xxhash64("node"), n_blocks), explode(
                sequence(lit(0).cast("bigint"), n_blocks - 1)
            )

        (block_row, all_rows), (block_column, all_columns) = assign_blocks(
            "outsiders"
        ), assign_blocks("texts")
        payload = struct(
            "node",
            "size",
            "reach",
            "group",
            "parities",
            expr("group = list.largest AS inside"),
        )
        left = postings.where("group <> list.largest").select(
            "ngram", block_row, all_columns, payload
        )
        right = postings.select("ngram", all_rows, block_column, payload)
        join_keys = ["ngram", "block_row", "block_column"]
        joined = left.toDF(*join_keys, "x").join(
            right.toDF(*join_keys, "y").hint("merge"), join_keys
        )
        numer, denom = self._similarity.ratio
        hamming_sql = " + ".join(
            f"bit_count(x.parities[{i}] ^ y.parities[{i}])"
            for i in range(2**_FINE_BITS // 64)
        )
        candidates = (
            joined.where("x.group <> y.group AND (y.inside OR x.node < y.node)")
            .where("x.size <= y.reach AND y.size <= x.reach")
            .where(
                f"bigint({hamming_sql}) * {denom + numer} <= (x.size + y.size) * {denom - numer}"
            )
        )
        return candidates.selectExpr(
            "least(x.node, y.node) AS a", "greatest(x.node, y.node) AS b"
        ).distinct()

    def _parities(self) -> DataFrame:
        """Build a parity bitmap per ``node``: one bit per fine-grained fragment, set if its n-gram count is odd."""
        postings = self._segments.select("node", explode("ngrams").alias("ngram"))
        with_fragment = postings.withColumn(
            "fine", shiftrightunsigned("ngram", 64 - _FINE_BITS).cast("int")
        )
        exprs = (
            f"bit_xor(if(fine DIV 64 = {i}, shiftleft(1L, fine % 64), 0))"
            for i in range(2**_FINE_BITS // 64)
        )
        return with_fragment.groupBy("node").agg(
            array(*map(expr, exprs)).alias("parities")
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Sum each candidate pair's per-fragment overlaps and keep the pairs that meet the similarity threshold."""
        numer, denom = self._similarity.ratio
        segments = SideTable(self._segments, ("node", "fragment"), may_broadcast=False)
        max_index = lit(self._similarity.fragments - 1).cast("bigint")
        joined = exploded = stage_table(pairs, "pairs").withColumn(
            "fragment", explode(sequence(lit(0), max_index))
        )
        for key_col, alias in (("a", "x"), ("b", "y")):
            joined = segments.attach(
                joined,
                alias,
                on=[col(key_col), col("fragment")],
                how="inner",
                census=exploded,
            )
        partial_overlap = F.size(array_intersect("x.ngrams", "y.ngrams"))
        totals = joined.groupBy("a", "b").agg(
            F.sum(partial_overlap).alias("overlap"),
            expr("max(x.size + y.size) AS sizes"),
        )
        overlap = col("overlap")
        union = col("sizes") - col("overlap")
        matches = totals.where(denom * overlap >= numer * union).select(
            "a", "b", (overlap / union).alias("jaccard")
        )
        return stage_table(matches, "links")

    @cached_property
    def _roots(self) -> SideTable:
        """Lookup from each non-root ``node`` to the ``root`` of its connected component."""
        initial_roots = connected_components(self._verified(self._pairs_with_hubs()))
        entries = SideTable(initial_roots, ("node",), may_broadcast=False).attach(
            self._entries, "known"
        )
        cross_group_pairs = self._pairs_across(
            entries.withColumn("group", coalesce("known.root", "node"))
        )
        new_edges = self._verified(cross_group_pairs).select("a", "b")
        roots = (
            initial_roots
            if new_edges.isEmpty()
            else connected_components(new_edges.union(initial_roots))
        )
        return SideTable(roots, ("node",), may_broadcast=False)

    @cached_property
    def _grouped_texts(self) -> DataFrame:
        with_roots = self._roots.attach(self._texts, "linked")
        texts = stage_table(
            with_roots.withColumn("root", coalesce("linked.root", "node")).drop(
                "linked"
            ),
            "rooted",
        )
        groups = texts.groupBy("root").agg(
            F.sum("copies").alias("documents"),
            expr("min(struct(first_id IS NULL, first_id, digest)) AS leader"),
        )
        duplicate_groups = SideTable.store(
            groups.where("documents > 1"), "root", may_broadcast=False
        )
        joined = duplicate_groups.attach(texts, "group", how="inner")
        members = joined.selectExpr(
            "digest", "group.leader.first_id", "digest = group.leader.digest AS leads"
        )
        return stage_table(members, "groups")

    def _groups(self, may_broadcast: bool) -> SideTable:
        """Return a lookup, keyed by ``digest``, of the texts in multi-document groups.

        ``first_id`` is the group's smallest id, and ``leads`` flags its canonical text.
        """
        return SideTable(self._grouped_texts, ("digest",), may_broadcast)


def _set_sizes_kernel(words: int, texts: pa.Array) -> dict:
    return {
        "size": np.diff(Words(texts.to_pylist(), LOWER_CASE).shingle_sets(words)[1])
    }


def _assign_fragments(ngrams: np.ndarray, fragments: float) -> np.ndarray:
    """Range-partition n-gram hashes into fragments. Hashes are uniform, so equal ranges balance distinct n-grams."""
    return ((ngrams >> 32) * (fragments / 2**32)).astype(np.int64)


def _segments_kernel(
    words: int, fragments: int, texts: pa.Array, nodes: pa.Array
) -> dict:
    ngrams, offsets = Words(texts.to_pylist(), LOWER_CASE).shingle_sets(words)
    fragment_ids = _assign_fragments(ngrams, fragments)
    segment_offsets = np.union1d(run_offsets(fragment_ids), offsets)
    segment_rows = np.searchsorted(offsets, segment_offsets[:-1], side="right") - 1
    return {
        "node": nodes.take(segment_rows),
        "size": np.diff(offsets)[segment_rows],
        "fragment": fragment_ids[segment_offsets[:-1]],
        "ngrams": to_list_array(ngrams.view(np.int64), segment_offsets),
    }


def _fragment_postings_kernel(
    words: int, searched: float, fragments: int, texts: pa.Array, tags: pa.Array
) -> dict:
    """Emit one row per scanned fragment with its n-grams, deduplicated across the batch."""
    ngrams, offsets = Words(texts.to_pylist(), LOWER_CASE).shingle_sets(words)
    in_range = _assign_fragments(ngrams, fragments / searched) < fragments
    ngrams, owners = _resolve_ngram_owners(
        ngrams[in_range], np.repeat(tags.to_numpy(), np.diff(offsets))[in_range]
    )
    fragment_ids = _assign_fragments(ngrams, fragments / searched)
    fragment_offsets = run_offsets(fragment_ids)
    # 32 hash bits are enough within a fragment: a collision can only undercount unique n-grams.
    return {
        "fragment": fragment_ids[fragment_offsets[:-1]],
        "ngrams": to_list_array(ngrams.astype(np.int32), fragment_offsets),
        "tags": to_list_array(owners, fragment_offsets),
    }


def _find_unique_ngram_owners(fragment: pa.Table) -> pa.Table:
    """Return the owner tag of each n-gram in the fragment that occurs in exactly one text."""
    _, owners = _resolve_ngram_owners(
        *(
            fragment[name].combine_chunks().flatten().to_numpy()
            for name in ("ngrams", "tags")
        )
    )
    return pa.table({"tag": owners[owners != _MULTIPLE_OWNERS]})


def _resolve_ngram_owners(
    ngrams: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams, each with its owner tag, or ``_MULTIPLE_OWNERS`` if its tags differ."""
    order = np.argsort(ngrams)
    ngrams, tags = ngrams[order], tags[order]
    starts = run_offsets(ngrams)[:-1]
    min_tags = np.minimum.reduceat(tags, starts)
    max_tags = np.maximum.reduceat(tags, starts)
    return ngrams[starts], np.where(min_tags == max_tags, min_tags, _MULTIPLE_OWNERS)
