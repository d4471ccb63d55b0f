"""Data cleaning and imputation. Each operator is a single projection; only median imputation scans the data first."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from flatworth.functions.numeric import finite_or_null_sql, parse_double_sql
from flatworth.functions.sqltext import literal, quoted
from flatworth.functions.text import (
    mark_missing_sql,
    normalize_sql,
    nullify_missing_sql,
)
from flatworth.operators.columns import float_columns, with_sql_columns, text_columns
from flatworth.operators.quantiles import exact_medians


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null, so that missing values have a single representation."""
    return as_finite_doubles(df, float_columns(df))


def as_finite_doubles(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast the columns to double, replacing NaN and infinities with null."""
    return with_sql_columns(
        df, {name: finite_or_null_sql(quoted(name)) for name in columns}
    )


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the string columns among ``columns`` as doubles. Unparseable values become null."""
    string_cols = [name for name in text_columns(df) if name in columns]
    return with_sql_columns(
        df, {name: parse_double_sql(quoted(name)) for name in string_cols}
    )


def mark_missing_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls and missing-value tokens with the ``missing`` sentinel, then trim and lowercase."""
    return with_sql_columns(
        df, {name: mark_missing_sql(quoted(name)) for name in columns}
    )


def nullify_missing_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim and lowercase, then replace missing-value tokens with null."""
    normalized = with_sql_columns(
        df, {name: normalize_sql(quoted(name)) for name in columns}
    )
    return with_sql_columns(
        normalized, {name: nullify_missing_sql(quoted(name)) for name in columns}
    )


def map_yes_no(
    df: DataFrame,
    columns: Iterable[str],
    ignore_case: bool = False,
    accept_one: bool = True,
) -> DataFrame:
    """Map ``Y`` to 1 and everything else, including null, to 0. Columns not in ``df`` are skipped.

    In numeric columns, 1 is preserved if ``accept_one`` is set; otherwise every value becomes 0.
    """
    string_cols = text_columns(df)

    def is_yes_sql(name: str) -> str:
        if name in string_cols:
            return (
                f"{quoted(name)} IN ('Y', 'y')"
                if ignore_case
                else f"{quoted(name)} = 'Y'"
            )
        return f"{quoted(name)} = 1" if accept_one else "false"

    existing_cols = (name for name in columns if name in df.columns)
    return with_sql_columns(
        df, {name: f"if({is_yes_sql(name)}, 1, 0)" for name in existing_cols}
    )


def fill_missing(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Replace null, NaN and infinities with each column's fill value. Columns not in ``df`` are skipped.

    Unlike ``fillna``, a fractional fill value widens an integer column instead of being truncated.
    """
    float_cols = float_columns(df)

    def fill_sql(name: str) -> str:
        value_sql = (
            finite_or_null_sql(quoted(name)) if name in float_cols else quoted(name)
        )
        return f"coalesce({value_sql}, {literal(fill_values[name])})"

    return with_sql_columns(
        df, {name: fill_sql(name) for name in df.columns if name in fill_values}
    )


def fill_constant(
    df: DataFrame, columns: Iterable[str], fill_value: float = 0
) -> DataFrame:
    """Impute missing values in the given columns with a constant."""
    return fill_missing(df, dict.fromkeys(columns, fill_value))


def fill_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute missing values in each column with its exact median, computed from ``df``."""
    return fill_missing(
        df, exact_medians(df, [name for name in columns if name in df.columns])
    )
