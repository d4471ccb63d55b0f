"""Helpers to select, drop, align, union and unpivot columns. None of them triggers a Spark job."""

from collections.abc import Callable, Collection, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
)

from flatworth.functions.numeric import finite
from flatworth.functions.sqltext import literal, quoted
from flatworth.session import create_local_df

# Maps each feature name to (formula, *input column names).
FeatureSpecs = Mapping[str, tuple[Callable[..., Column] | str, ...]]


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the numeric columns in schema order."""
    return _columns_of_type(df, (NumericType,), exclude)


def integer_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the integer columns in schema order."""
    return _columns_of_type(df, (IntegralType,), exclude)


def float_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the floating-point columns, which can hold NaN and infinities, in schema order."""
    return _columns_of_type(df, (DoubleType, FloatType), exclude)


def text_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the string columns in schema order."""
    return _columns_of_type(df, (StringType,), exclude)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_cols = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_cols:
        name += "_"
    return name


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by their literal names."""
    return df.selectExpr(*map(quoted, names))


def drop_columns(
    df: DataFrame, names: Collection[str], strict: bool = False
) -> DataFrame:
    """Drop columns by case-sensitive name, so dropping ``latitude`` keeps ``Latitude``.

    Names not in ``df`` are ignored unless ``strict`` is set.
    """
    missing_cols = [name for name in names if name not in df.columns]
    if strict and missing_cols:
        raise KeyError(f"No such columns: {missing_cols}")
    return select_columns(df, (name for name in df.columns if name not in names))


def drop_text_columns(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Drop all string columns except ``keep``, typically after categorical encoding."""
    return drop_columns(df, text_columns(df, keep))


def with_sql_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Apply SQL expressions like ``withColumns``: replaced columns keep their position and new ones are appended."""
    if not expressions:
        return df
    projection = {name: quoted(name) for name in df.columns}
    projection.update(
        {name: f"{sql} AS {quoted(name)}" for name, sql in expressions.items()}
    )
    return df.selectExpr(*projection.values())


def align_columns(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select, cast and order columns to match ``schema``, filling missing columns with 0."""
    sources = {name: quoted(name) for name in df.columns}
    return df.selectExpr(
        *(
            f"try_cast({sources.get(name, 0)} AS {dtype}) AS {quoted(name)}"
            for name, dtype in schema.items()
        )
    )


def derive_if_present(df: DataFrame, specs: FeatureSpecs) -> DataFrame:
    """Add, in one projection, each feature whose inputs are existing columns or earlier features; skip the rest.

    NaN and infinities in source columns are passed to the formulas as null.
    """
    existing_cols = set(df.columns)
    float_cols = float_columns(df)
    derived: dict[str, Column] = {}

    def resolve_input(name: str) -> Column:
        if name in derived:
            return derived[name]
        return finite(name) if name in float_cols else col(quoted(name))

    for name, (formula, *inputs) in specs.items():
        if all(
            input_col in derived or input_col in existing_cols for input_col in inputs
        ):
            derived[name] = formula(*map(resolve_input, inputs))
    return df.withColumns(derived)


def union_tables(
    tables: Mapping[str, DataFrame], source_col: str = "dataset"
) -> DataFrame:
    """Union tables by column name, keeping duplicates and recording each row's source table in ``source_col``."""
    tagged = (
        table.select(lit(name).alias(source_col), "*") for name, table in tables.items()
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def melt(df: DataFrame, values: Iterable[str], keep: Iterable[str] = ()) -> DataFrame:
    """Unpivot to one row per input row and SQL expression, with the ``keep`` expressions, ``position`` and ``value``.

    Grouping by position and resolving names afterwards is cheaper than storing a name in every row.
    """
    # A separate projection ensures codegen for the array; inside the generator it may be interpreted.
    packed_df = df.selectExpr(*keep, f"array({', '.join(values)}) AS _values")
    return packed_df.selectExpr(
        "* EXCEPT (_values)", "posexplode_outer(_values) AS (position, value)"
    )


def name_at_position(names: Iterable[str]) -> Column:
    """Look up the name for a melted row's ``position``."""
    return expr(
        f"cast(array({', '.join(map(literal, names))}) AS array<string>)[position]"
    )


def attach_labels(report: DataFrame, **labels: Iterable[str]) -> DataFrame:
    """Replace ``position`` with its labels in a report that has one row per position.

    Missing positions, e.g. after aggregating an empty table, get 0 in count (bigint) columns and null elsewhere.
    """
    rows = (
        (position, *values)
        for position, values in enumerate(zip(*labels.values(), strict=True))
    )
    lookup = create_local_df(
        report.sparkSession,
        rows,
        ", ".join(["position int", *(f"{n} string" for n in labels)]),
    )
    metric_exprs = [
        f"coalesce({name}, 0) AS {name}" if dtype == "bigint" else name
        for name, dtype in report.dtypes
        if name != "position"
    ]
    return lookup.join(broadcast(report), "position", "left").selectExpr(
        *labels, *metric_exprs
    )


def _columns_of_type(
    df: DataFrame, dtypes: tuple[type[DataType], ...], exclude: Collection[str]
) -> list[str]:
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, dtypes) and f.name not in exclude
    ]
