"""Mean target encoding for categorical columns, over the full training set or out of fold.

A single aggregation computes the label sum and count per column, category and fold. All means are
derived from those totals, so fitting takes one scan regardless of the number of columns and folds.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count_if,
    desc_nulls_last,
    lit,
    try_divide,
    when,
)

from flatworth.functions.numeric import finite
from flatworth.functions.sqltext import literal, quoted
from flatworth.operators.categories import aggregate_by_category
from flatworth.operators.columns import (
    attach_labels,
    melt,
    with_sql_columns,
    text_columns,
)
from flatworth.operators.lookup import Lookup
from flatworth.operators.metrics import error_measures
from flatworth.session import materialize
from flatworth.sources import sinks, storage


def aggregate_label_totals(
    df: DataFrame, columns: Sequence[str], label: str, fold: str | None = None
) -> DataFrame:
    """Compute ``label_sum`` and ``row_count`` of the finite labels per column, category and ``_fold``."""
    fold_cols = {"_fold": col(quoted(fold))} if fold else {}
    labeled_df = df.withColumns({"_label": finite(label), **fold_cols})
    return aggregate_by_category(
        labeled_df,
        columns,
        list(fold_cols),
        label_sum="coalesce(sum(_label), 0)",
        row_count="count(_label)",
    )


@dataclass(frozen=True)
class TargetEncoder:
    """Encodes each category as its unsmoothed mean label. Null and unseen categories get the overall mean.

    ``totals`` is the materialized result of ``aggregate_label_totals``. It stays distributed, so columns
    may have any cardinality.
    """

    columns: tuple[str, ...]
    totals: DataFrame
    fold: str | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label: str,
        columns: Sequence[str] | None = None,
        fold: str | None = None,
    ) -> "TargetEncoder":
        """Fit on ``columns`` (default: all string columns). Pass a ``fold`` column to enable out-of-fold encoding."""
        input_cols = tuple(text_columns(df) if columns is None else columns)
        return cls(
            input_cols,
            materialize(aggregate_label_totals(df, input_cols, label, fold)),
            fold,
        )

    @cached_property
    def overall_mean(self) -> float | None:
        """The mean of all finite labels. Each column's totals count every row once, including null categories."""
        first_col_totals_df = self.totals.where(
            col("column_name").isin(*self.columns[:1])
        )
        return first_col_totals_df.selectExpr(
            "try_divide(sum(label_sum), sum(row_count))"
        ).first()[0]

    def means(self) -> DataFrame:
        """Return ``row_count`` and ``mean`` for each non-null category with at least one finite label."""
        return (
            self._totals_over_folds()
            .where("category IS NOT NULL AND row_count > 0")
            .selectExpr(
                "column_name", "category", "row_count", "label_sum / row_count AS mean"
            )
        )

    def out_of_fold_means(self) -> DataFrame:
        """Return the ``mean`` over all other folds for each observed category and ``fold``, or null if undefined."""
        if self.fold is None:
            raise ValueError(
                "Fit the encoder with a fold column to encode out of fold."
            )
        mean = try_divide(
            _sum_over_other_folds("label_sum"), _sum_over_other_folds("row_count")
        )
        non_null_df = self.totals.where("category IS NOT NULL")
        return non_null_df.select(
            "column_name", "category", col("_fold").alias("fold"), mean.alias("mean")
        )

    def transform(self, df: DataFrame, key: str, suffix: str = "_te") -> DataFrame:
        """Add encodings computed from all training rows. Use for rows the encoder was not fitted on."""
        return self._encode(self.lookup, df, key, suffix, None)

    def transform_out_of_fold(
        self, df: DataFrame, key: str, suffix: str = "_te"
    ) -> DataFrame:
        """Add encodings computed from the other folds. Use for training rows to prevent target leakage."""
        return self._encode(self.out_of_fold_lookup, df, key, suffix, self.fold)

    def save(self, folder: str) -> None:
        """Save the state needed by ``transform``, replacing any existing encoder."""
        spark = self.totals.sparkSession
        storage.archive_existing_output(spark, folder)
        sinks.write_table(self._totals_over_folds(), f"{folder}/totals")
        storage.write_json(spark, f"{folder}/columns.json", self.columns)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TargetEncoder":
        """Load an encoder written by ``save``."""
        schema = (
            "column_name string, category string, label_sum double, row_count bigint"
        )
        columns = storage.read_json(spark, f"{folder}/columns.json")
        return cls(
            tuple(columns), spark.read.schema(schema).parquet(f"{folder}/totals")
        )

    def _totals_over_folds(self) -> DataFrame:
        if self.fold is None:
            return self.totals
        return self.totals.groupBy("column_name", "category").agg(
            F.sum("label_sum").alias("label_sum"), F.sum("row_count").alias("row_count")
        )

    def _encode(
        self, lookup: Lookup, df: DataFrame, key: str, suffix: str, fold: str | None
    ) -> DataFrame:
        output_cols = {name: name + suffix for name in self.columns}
        encoded_df = lookup.attach(df, output_cols, key, fold)
        fallback = literal(self.overall_mean)
        return with_sql_columns(
            encoded_df,
            {
                name: f"coalesce({quoted(name)}, {fallback})"
                for name in output_cols.values()
            },
        )

    @cached_property
    def lookup(self) -> Lookup:
        """``means`` as a lookup table, cached so it is sized and prepared only once."""
        return Lookup(
            self.means().selectExpr("column_name", "category", "mean AS value")
        )

    @cached_property
    def out_of_fold_lookup(self) -> Lookup:
        """``out_of_fold_means`` as a lookup table scoped by fold."""
        return Lookup(
            self.out_of_fold_means().withColumnsRenamed(
                {"fold": "scope", "mean": "value"}
            )
        )


def score_encoding_strength(
    df: DataFrame, columns: Sequence[str], label: str, fold: str, key: str
) -> DataFrame:
    """Evaluate each column's out-of-fold encoding as a standalone predictor of the label.

    Low-cardinality columns share one scan. Each remaining column is scanned separately, so that
    if its lookup requires a shuffle, only that column is shuffled.
    """
    labeled_df = df.where(finite(label).isNotNull())
    encoder = TargetEncoder.fit(labeled_df, label, columns, fold)
    lookup = encoder.out_of_fold_lookup
    broadcast_cols = [name for name in columns if lookup.is_broadcast(name)]
    column_groups = [
        broadcast_cols,
        *([name] for name in columns if name not in broadcast_cols),
    ]

    def build_predictions(names: Sequence[str]) -> DataFrame:
        output_cols = {name: f"_mean{i}" for i, name in enumerate(names)}
        melted_df = melt(
            lookup.attach(labeled_df, output_cols, key, fold),
            output_cols.values(),
            [f"{quoted(label)} AS actual"],
        )
        positions = ", ".join(str(columns.index(name)) for name in names)
        return melted_df.selectExpr(
            f"array({positions})[position] AS position",
            "actual",
            "value IS NULL AS fell_back",
            f"coalesce(value, {literal(encoder.overall_mean)}) AS predicted",
        )

    metrics = error_measures("actual", "predicted")
    # The mean predicts a constant label perfectly, so report an R2 of 1 regardless of floating-point error.
    r2 = when(F.min("actual") == F.max("actual"), 1.0).otherwise(metrics["r2"])
    scores_df = (
        reduce(DataFrame.union, map(build_predictions, filter(None, column_groups)))
        .groupBy("position")
        .agg(
            count_if("fell_back").alias("fallback_rows"),
            metrics["rmse"],
            metrics["mae"],
            r2.alias("r2"),
        )
    )
    return attach_labels(scores_df, column_name=columns)


def _sum_over_other_folds(column: str) -> Column:
    """Sum ``column`` per category over the folds before and after the current row's fold.

    Subtracting the current fold from the total would risk catastrophic cancellation from one extreme label.
    """
    category_window = Window.partitionBy("column_name", "category").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_sum = F.sum(column).over(
        category_window.orderBy(asc_nulls_first("_fold"))
    )
    following_sum = F.sum(column).over(
        category_window.orderBy(desc_nulls_last("_fold"))
    )
    return coalesce(preceding_sum, lit(0)) + coalesce(following_sum, lit(0))
