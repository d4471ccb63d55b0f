"""Cross-validation that checkpoints each fold and can resume after an interruption or failure."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flatworth.models.layout import TrainingSet
from flatworth.models.settings import BoostingSettings
from flatworth.models.validation import FOLD, fit_fold
from flatworth.operators.columns import select_columns
from flatworth.operators.splits import FOLDS, kfold
from flatworth.sources import sinks, storage


@dataclass(frozen=True)
class ResumableCrossValidation:
    """Checkpoints each completed fold's predictions to ``folder``, the only state needed to resume.

    Fold assignment depends only on the keys and the seed, so it is the same on every attempt. Folds are fitted and
    committed sequentially, so a crash loses at most one fold; its partial output is not used.
    """

    spark: SparkSession
    folder: str
    settings: BoostingSettings
    folds: int = FOLDS

    def pending_folds(self) -> list[int]:
        """Return the folds that have no committed output yet, in order."""
        return [
            fold
            for fold in range(self.folds)
            if not storage.is_write_complete(self.spark, self._fold_path(fold))
        ]

    def attempt(
        self,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        key: str,
        extra_cols: Sequence[str] = (),
        stop_after: int | None = None,
    ) -> list[int]:
        """Fit and write the pending folds, at most ``stop_after`` if set, and return the folds processed."""
        input_df = select_columns(
            df, dict.fromkeys([key, *extra_cols, label, *features])
        )
        self._check_same_job(input_df)
        pending = self.pending_folds()[:stop_after]
        if not pending:
            return []
        attempt_number = (
            len(storage.glob_paths(self.spark, f"{self.folder}/attempts/*.json")) + 1
        )
        storage.write_json(
            self.spark,
            f"{self.folder}/attempts/{attempt_number}.json",
            {"folds": pending},
        )

        folds_df = input_df.withColumn(
            FOLD, kfold(input_df, key, self.folds, self.settings.seed)
        )
        training = TrainingSet.prepare(
            folds_df,
            features,
            label,
            key,
            self.settings.partitions,
            [*extra_cols, FOLD],
        )
        for fold in pending:
            _, predictions = fit_fold(training, self.settings, fold)
            sinks.write_table(
                predictions.withColumn("attempt", lit(attempt_number)),
                self._fold_path(fold),
            )
        return pending

    def predictions(self) -> DataFrame:
        """Read the completed job's out-of-fold predictions, each tagged with the ``attempt`` that produced it."""
        if pending := self.pending_folds():
            raise RuntimeError(f"Folds {pending} are not finished yet.")
        return self.spark.read.parquet(*map(self._fold_path, range(self.folds)))

    def _check_same_job(self, df: DataFrame) -> None:
        """Raise if committed folds used different data or settings; if there are none, record the job fingerprint."""
        row_count, checksum = df.selectExpr("count(*)", "bit_xor(xxhash64(*))").first()
        fingerprint = {
            "rows": row_count,
            "checksum": checksum,
            "columns": df.columns,
            "folds": self.folds,
            "settings": self.settings.report()["used"],
        }
        path = f"{self.folder}/job.json"
        if not storage.has_glob_match(self.spark, f"{self._fold_path('*')}/_SUCCESS"):
            storage.write_json(self.spark, path, fingerprint)
        elif storage.read_json(self.spark, path) != fingerprint:
            raise ValueError(
                f"{self.folder} holds folds of other rows or settings; use a new folder."
            )

    def _fold_path(self, fold: int | str) -> str:
        return f"{self.folder}/folds/{fold}"
