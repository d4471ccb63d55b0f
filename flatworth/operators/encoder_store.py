"""A persisted target encoder that supports incremental upserts without refitting."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct

from flatworth.operators.columns import select_columns
from flatworth.operators.target_encoding import TargetEncoder, aggregate_label_totals
from flatworth.session import materialize, run_concurrently
from flatworth.sources import sinks, storage

# Maximum ratio of retracted to remaining label sum. Above it, subtraction loses too much precision.
_MAX_RETRACTION = 1e4


@dataclass(frozen=True)
class EncoderStore:
    """Versioned encoder storage in ``folder``. Supports only one writer at a time.

    Each version holds a full snapshot of ``totals`` and only the ``rows`` it inserted or updated. The rows let
    later updates retract old labels and ignore stale changes. A version is committed once both writes
    complete, so an interrupted update leaves the previous version active.
    """

    spark: SparkSession
    folder: str
    columns: Sequence[str]
    label: str
    key: str

    def create(self, df: DataFrame) -> None:
        """Fit and write version 0, archiving any existing store. ``df`` must have one row per key."""
        storage.archive_existing_output(self.spark, self.folder)
        rows_df = select_columns(df, self._row_columns())
        self._write(
            0, rows_df, aggregate_label_totals(rows_df, self.columns, self.label)
        )

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if the store has not been created."""
        versions = (
            int(path.rpartition("=")[2])
            for path in storage.glob_paths(self.spark, self._path("*"))
        )
        for version in sorted(versions, reverse=True):
            if all(
                storage.is_write_complete(self.spark, self._path(version, part))
                for part in ("rows", "totals")
            ):
                return version
        return None

    def encoder(self, version: int | None = None) -> TargetEncoder:
        """Load the encoder at the given version, defaulting to the latest."""
        path = self._path(
            self._required_version() if version is None else version, "totals"
        )
        return TargetEncoder(tuple(self.columns), self.spark.read.parquet(path))

    def update(self, changes_df: DataFrame, revision_cols: Sequence[str]) -> bool:
        """Upsert the latest change per key, ordered by ``revision_cols``, if it is newer than the stored row.

        Returns whether a version was written. Replaying changes that were already applied returns False.
        """
        version = self._required_version()
        incoming_df = self._newest(
            changes_df.select(
                *self._row_columns(), struct(*revision_cols).alias("revision")
            )
        )
        stored_df = self.spark.read.schema(incoming_df.select("row.*").schema).parquet(
            *(self._path(v, "rows") for v in range(version + 1))
        )
        existing_df = self._newest(
            stored_df.join(incoming_df, self.key, "left_semi")
        ).withColumnRenamed("row", "old")
        joined_df = incoming_df.join(existing_df, self.key, "left")
        upserts_df = materialize(
            joined_df.where("old.revision IS NULL OR row.revision > old.revision")
        )
        if upserts_df.isEmpty():
            return False

        added_df = upserts_df.select("row.*")
        totals_df = self._adjusted_totals(
            version, added_df, upserts_df.where("old IS NOT NULL").select("old.*")
        )
        if not totals_df.where(
            f"abs(taken_back) > {_MAX_RETRACTION} * abs(label_sum)"
        ).isEmpty():
            latest_df = self._newest(stored_df.unionByName(added_df)).select("row.*")
            totals_df = aggregate_label_totals(latest_df, self.columns, self.label)
        self._write(version + 1, added_df, totals_df.drop("taken_back"))
        return True

    def _adjusted_totals(
        self, version: int, added_df: DataFrame, removed_df: DataFrame
    ) -> DataFrame:
        retractions_df = aggregate_label_totals(
            removed_df, self.columns, self.label
        ).selectExpr(
            "column_name",
            "category",
            "label_sum AS taken_back",
            "-label_sum AS label_sum",
            "-row_count AS row_count",
        )
        return materialize(
            self.encoder(version)
            .totals.unionByName(
                aggregate_label_totals(added_df, self.columns, self.label)
            )
            .unionByName(retractions_df, allowMissingColumns=True)
            .groupBy("column_name", "category")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("label_sum", "row_count", "taken_back")
                )
            )
            .where("row_count > 0")
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        """Return the latest ``row`` per key using partial aggregation. The struct ranks null revisions lowest."""
        return df.groupBy(self.key).agg(
            max_by(struct("*"), struct("revision")).alias("row")
        )

    def _write(self, version: int, rows_df: DataFrame, totals_df: DataFrame) -> None:
        storage.archive_existing_output(self.spark, self._path(version))
        run_concurrently(
            self.spark,
            lambda: sinks.write_table(rows_df, self._path(version, "rows")),
            lambda: sinks.write_table(totals_df, self._path(version, "totals")),
        )

    def _required_version(self) -> int:
        if (version := self.latest_version()) is None:
            raise FileNotFoundError(f"No encoder is stored in {self.folder}.")
        return version

    def _row_columns(self) -> list[str]:
        return [self.key, *self.columns, self.label]

    def _path(self, version: int | str, *parts: str) -> str:
        return "/".join([self.folder, f"version={version}", *parts])
