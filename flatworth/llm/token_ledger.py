"""Token totals by source, language and tokenizer version, maintained incrementally with signed deltas.

A batch of inserted, updated and deleted documents is converted to signed entries: negative entries retract the
previous counts and positive entries add the current ones. Totals are additive, so the new totals are the previous
totals plus the batch's entries, and unchanged text is never reread. Entries are sorted by id, so a batch can skip
data outside its own id ranges.

Each batch writes its entries and totals to a separate folder, then commits by creating the next versioned
manifest. Uncommitted data is invisible to readers, and a batch whose id is already committed is skipped, so a job
can be safely retried after a failure at any step. A ledger supports only one writer at a time.
"""

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    grouping,
    lit,
    width_bucket,
)

from flatworth.operators.joins import SideTable
from flatworth.session import create_local_df
from flatworth.sources import storage
from flatworth.sources.sinks import stage_table, write_table

DIMENSIONS = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_tokens", "n_bytes")

_TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint, n_bytes bigint"
_ENTRIES_SCHEMA = f"doc_id bigint, {_TOTALS_SCHEMA}"
_NUM_ID_RANGES = 32


@dataclass(frozen=True)
class _Manifest:
    """A committed snapshot: its batch ids and the folders containing its entries and totals."""

    version: int = 0
    batches: Sequence[str] = ()
    entries: Sequence[str] = ()
    totals: Sequence[str] = ()


class TokenLedger:
    """A ledger of token counts stored in ``folder``, which need not exist yet."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder.rstrip("/")

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch unless its id is already committed, and return whether it was applied.

        ``counts`` is the output of ``count_tokens`` and is upserted by ``doc_id`` and tokenizer. An update may change
        a document's source or language. ``deleted`` contains the ``doc_id`` of documents to delete across all
        tokenizers; unknown ids are ignored. Deletes are applied before upserts.

        Rows with the same id within a batch are all counted, and are updated or deleted together. Rows with a null id
        are counted but can never be updated or deleted. A null source or language forms its own group.
        """
        manifest = self._latest()
        if batch_id in manifest.batches:
            return False
        additions = (
            self._read((), _ENTRIES_SCHEMA)
            if counts is None
            else stage_table(_to_ledger_entries(counts), "counts")
        )
        entries = (
            additions.union(self._retractions(manifest, additions, deleted))
            if manifest.entries
            else additions
        )
        batch_dir = self._new_name(manifest)
        written_entries = write_table(
            _aggregate_entries(entries, "doc_id").sortWithinPartitions("doc_id"),
            self._path(f"{batch_dir}/entries"),
        )
        totals = _aggregate_entries(
            self._read(manifest.totals, _TOTALS_SCHEMA).union(
                written_entries.drop("doc_id")
            )
        )
        write_table(totals, self._path(f"{batch_dir}/totals"))
        batch_ids = [*manifest.batches, batch_id]
        entry_dirs = [*manifest.entries, f"{batch_dir}/entries"]
        self._publish(
            _Manifest(
                manifest.version + 1, batch_ids, entry_dirs, [f"{batch_dir}/totals"]
            )
        )
        return True

    def totals(self) -> DataFrame:
        """Return ``n_docs``, ``n_tokens`` and ``n_bytes`` for each non-empty (source, language, tokenizer) group."""
        return self._read(self._latest().totals, _TOTALS_SCHEMA)

    def rollup(self) -> DataFrame:
        """Return totals and per-tokenizer subtotals; ``all_sources`` and ``all_langs`` distinguish subtotals from nulls."""
        grouping_sets = [
            ["tokenizer", *dims]
            for dims in (["source", "lang"], ["source"], ["lang"], [])
        ]
        subtotal_flags = (
            grouping(name).cast("boolean").alias(f"all_{name}s")
            for name in ("source", "lang")
        )
        return (
            self.totals()
            .groupingSets(grouping_sets, *DIMENSIONS)
            .agg(*subtotal_flags, *(F.sum(m).alias(m) for m in MEASURES))
        )

    def documents(self) -> DataFrame:
        """Return the current counts for each document and tokenizer."""
        return _aggregate_entries(
            self._read(self._latest().entries, _ENTRIES_SCHEMA), "doc_id"
        )

    def compact(self) -> None:
        """Commit the net entries as a single table so later batches do not have to scan the full history."""
        manifest = self._latest()
        compacted_dir = f"{self._new_name(manifest)}/entries"
        write_table(
            _aggregate_entries(
                self._read(manifest.entries, _ENTRIES_SCHEMA), "doc_id"
            ).orderBy("doc_id"),
            self._path(compacted_dir),
        )
        self._publish(
            _Manifest(
                manifest.version + 1, manifest.batches, [compacted_dir], manifest.totals
            )
        )

    def _retractions(
        self, manifest: _Manifest, additions: DataFrame, deleted: DataFrame | None
    ) -> DataFrame:
        """Return the existing entries of updated or deleted documents, with their measures negated."""
        changed_keys = additions.selectExpr("doc_id", "tokenizer", "false AS deleted")
        if deleted is not None:
            changed_keys = changed_keys.union(
                deleted.selectExpr("bigint(doc_id)", "string(NULL)", "true")
            )
        changes = changed_keys.where("doc_id IS NOT NULL").groupBy("doc_id")
        changes = changes.agg(
            collect_set("tokenizer").alias("tokenizers"),
            bool_or("deleted").alias("deleted"),
        )
        change_lookup = SideTable.store(changes, "doc_id")
        history = self._read(manifest.entries, _ENTRIES_SCHEMA).where(
            _id_range_filter(change_lookup.frame)
        )
        matched_entries = change_lookup.attach(history, "change", how="inner")
        stale_entries = matched_entries.where(
            "change.deleted OR array_contains(change.tokenizers, tokenizer)"
        )
        return stale_entries.select(
            "doc_id", *DIMENSIONS, *((-col(name)).alias(name) for name in MEASURES)
        )

    def _latest(self) -> _Manifest:
        manifest_paths = storage.glob_paths(self._spark, self._path("commits/*.json"))
        return (
            _Manifest(**storage.read_json(self._spark, manifest_paths[-1]))
            if manifest_paths
            else _Manifest()
        )

    def _publish(self, manifest: _Manifest) -> None:
        path = self._path(f"commits/{manifest.version:010}.json")
        storage.write_json(self._spark, path, asdict(manifest), replace=False)

    def _read(self, names: Sequence[str], schema: str) -> DataFrame:
        if not names:
            return create_local_df(self._spark, (), schema)
        return self._spark.read.schema(schema).parquet(*map(self._path, names))

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    @staticmethod
    def _new_name(manifest: _Manifest) -> str:
        return f"data/{manifest.version + 1:010}-{uuid.uuid4().hex}"


def _to_ledger_entries(counts: DataFrame) -> DataFrame:
    dimension_cols = (col(name).cast("string") for name in DIMENSIONS)
    size_cols = (
        coalesce(col(name).cast("bigint"), lit(0)).alias(name)
        for name in ("n_tokens", "n_bytes")
    )
    return counts.select(
        col("doc_id").cast("bigint"),
        *dimension_cols,
        lit(1).cast("bigint").alias("n_docs"),
        *size_cols,
    )


def _id_range_filter(rows: DataFrame) -> Column:
    """Build a range predicate covering every ``doc_id`` in ``rows``, so Parquet can skip row groups and pages."""
    id_bounds = rows.agg(F.min("doc_id"), F.max("doc_id")).first()
    bucket = width_bucket(
        "doc_id", *(lit(bound).cast("double") for bound in id_bounds), _NUM_ID_RANGES
    )
    id_ranges = rows.groupBy(bucket).agg(F.min("doc_id"), F.max("doc_id")).collect()
    return reduce(
        or_,
        (col("doc_id").between(low, high) for _, low, high in id_ranges),
        lit(False),
    )


def _aggregate_entries(entries: DataFrame, *keys: str) -> DataFrame:
    """Sum the measures by ``keys`` and dimensions, dropping groups whose measures all net to zero."""
    sums = entries.groupBy(*keys, *DIMENSIONS).agg(
        *(F.sum(name).alias(name) for name in MEASURES)
    )
    return sums.where(" OR ".join(f"{name} <> 0" for name in MEASURES))
