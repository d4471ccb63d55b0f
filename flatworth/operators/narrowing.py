"""Downcast whole-number columns to integers and 0/1 columns to bytes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from flatworth.functions.sqltext import quoted
from flatworth.operators.columns import integer_columns, with_sql_columns
from flatworth.operators.profiling import aggregate_by_column
from flatworth.session import create_local_df


@dataclass(frozen=True)
class NarrowingResult:
    """The table with its narrowed types, and a report of ``source_type`` and ``narrow_type`` per column."""

    table: DataFrame
    report: DataFrame


def narrow_types(df: DataFrame, columns: Sequence[str]) -> NarrowingResult:
    """Cast each numeric column to the narrowest lossless type among ``tinyint``, ``bigint`` and ``double``.

    A column becomes ``tinyint`` if its non-missing values are all 0 or 1, and ``bigint`` if it already holds
    integers or has only whole numbers within 64 bits and no missing values. NaN becomes null.
    """
    value_exprs = {name: f"nanvl(double({quoted(name)}), NULL)" for name in columns}
    checks_df = aggregate_by_column(
        df,
        value_exprs,
        beyond_flag="count_if(value NOT IN (0, 1)) > 0",
        beyond_bigint="count_if(value = rint(value) AND value >= -pow(2, 63) AND value < pow(2, 63)) < count(*)",
    )
    integer_cols = integer_columns(df)
    target_types = dict.fromkeys(columns, "tinyint")
    for name, is_non_binary, needs_double in checks_df.collect():
        if is_non_binary:
            target_types[name] = (
                "double" if needs_double and name not in integer_cols else "bigint"
            )

    casts = {
        name: f"cast({quoted(name) if name in integer_cols else value_exprs[name]} AS {data_type})"
        for name, data_type in target_types.items()
    }
    source_types = dict(df.dtypes)
    report_df = create_local_df(
        df.sparkSession,
        (
            (name, source_types[name], data_type)
            for name, data_type in target_types.items()
        ),
        "column_name string, source_type string, narrow_type string",
    )
    return NarrowingResult(with_sql_columns(df, casts), report_df)
