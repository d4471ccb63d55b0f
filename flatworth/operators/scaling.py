"""Standardize columns using statistics fitted on one DataFrame and applied to others."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from flatworth.functions.numeric import finite_or_null_sql
from flatworth.functions.sqltext import literal, quoted
from flatworth.operators.columns import with_sql_columns
from flatworth.operators.profiling import aggregate_by_column
from flatworth.session import create_local_df
from flatworth.sources import storage


class ColumnScale(NamedTuple):
    """Statistics of a column's finite values. Mean and scale are None if there are no finite values."""

    present_count: int = 0
    mean: float | None = None
    scale: float | None = None


@dataclass(frozen=True)
class Scaler:
    """Subtracts the mean and divides by the population standard deviation, or by 1 for a constant column.

    Spark's ``StandardScaler`` uses the sample standard deviation and cannot skip missing values per column.
    """

    scales: Mapping[str, ColumnScale]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Compute scaling statistics for the given columns in a single scan."""
        stats_df = aggregate_by_column(
            df,
            {name: finite_or_null_sql(quoted(name)) for name in columns},
            present_count="count(value)",
            # Detect constant columns with min = max, since summation introduces floating-point error.
            mean="if(min(value) = max(value), min(value), avg(value))",
            scale="if(min(value) = max(value), 1D, stddev_pop(value))",
        )
        scales = {name: ColumnScale(*values) for name, *values in stats_df.collect()}
        return cls({name: scales.get(name, ColumnScale()) for name in columns})

    def z(self, name: str) -> Column:
        """Return the z-score expression for a column. Missing values stay null."""
        return expr(self._z_sql(name))

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column with its z-score."""
        return with_sql_columns(df, {name: self._z_sql(name) for name in self.scales})

    def report(self, spark: SparkSession) -> DataFrame:
        """Return the fitted statistics, one row per column."""
        rows = ((name, *scale) for name, scale in self.scales.items())
        return create_local_df(
            spark,
            rows,
            "column_name string, present_count bigint, mean double, scale double",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted statistics to a single JSON file."""
        storage.write_json(
            spark, path, {name: scale._asdict() for name, scale in self.scales.items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        """Load a scaler written by ``save``."""
        return cls(
            {
                name: ColumnScale(**scale)
                for name, scale in storage.read_json(spark, path).items()
            }
        )

    def _z_sql(self, name: str) -> str:
        _, mean, scale = self.scales[name]
        return f"try_divide({finite_or_null_sql(quoted(name))} - {literal(mean)}, {literal(scale)})"
