"""Profiling reports with one row per column. Each uses a single scan and shuffles only partial aggregates."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    hll_sketch_estimate,
    lit,
    row_number,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType, StringType

from flatworth.functions.numeric import finite_or_null_sql
from flatworth.functions.sqltext import literal, quoted
from flatworth.operators.columns import (
    float_columns,
    attach_labels,
    melt,
    numeric_columns,
    union_tables,
)
from flatworth.operators.quantiles import exact_medians
from flatworth.operators.sketches import sketch_columns
from flatworth.session import run_concurrently, create_local_df

# 2 ** 15 registers give a relative standard error below 0.6%.
_SKETCH_BITS = 15


def aggregate_by_column(
    df: DataFrame, values: Mapping[str, str], **measures: str
) -> DataFrame:
    """Apply the same SQL aggregates of ``value`` to each expression, returning one row per ``column_name``."""
    aggregates = (expr(sql).alias(name) for name, sql in measures.items())
    return attach_labels(
        melt(df, values.values()).groupBy("position").agg(*aggregates),
        column_name=values,
    )


def profile_values(
    df: DataFrame, columns: Iterable[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows, null or NaN values, negative values and 0/1 values in each column.

    The table is aggregated in wide format, and only the totals are unpivoted. Several reports can share one
    profile; Spark prunes the counts that none of them uses.
    """
    names = list(columns)
    numeric_cols = numeric_columns(df)
    float_cols = float_columns(df)

    def build_count_exprs(predicate: str) -> list[str]:
        return [
            f"count_if({quoted(name)} {predicate})" if name in numeric_cols else "0"
            for name in names
        ]

    non_null_counts = [
        (
            f"count(nanvl({quoted(name)}, NULL))"
            if name in float_cols
            else f"count({quoted(name)})"
        )
        for name in names
    ]
    count_exprs = {
        "present": non_null_counts,
        "negative": build_count_exprs("< 0"),
        "zero_one": build_count_exprs("IN (0, 1)"),
    }
    totals_df = df.groupBy(*by).agg(
        count("*").alias("row_count"),
        *(
            expr(f"cast(array({', '.join(exprs)}) AS array<bigint>)").alias(name)
            for name, exprs in count_exprs.items()
        ),
    )
    explode_sql = f"posexplode(cast(array({', '.join(map(literal, names))}) AS array<string>)) AS (position, column_name)"
    return totals_df.selectExpr("*", explode_sql).selectExpr(
        *by,
        "column_name",
        "row_count",
        "row_count - present[position] AS null_count",
        "negative[position] AS negative_count",
        "zero_one[position] AS zero_one_count",
    )


def null_counts(profile_df: DataFrame) -> DataFrame:
    """Return the count and fraction of null or NaN values per column, highest count first."""
    counts_df = profile_df.selectExpr(
        "column_name", "null_count", "try_divide(null_count, row_count) AS null_share"
    )
    return rank_report(counts_df, "null_count")


def negative_counts(profile_df: DataFrame) -> DataFrame:
    """Return the count of negative values per column, highest count first."""
    return rank_report(
        profile_df.select("column_name", "negative_count"), "negative_count"
    )


def detect_binary_columns(profile_df: DataFrame) -> DataFrame:
    """Report whether each column's non-missing values are all 0 or 1, and whether every row is 0 or 1."""
    return profile_df.selectExpr(
        "column_name",
        "zero_one_count + null_count = row_count AS is_flag",
        "zero_one_count = row_count AS is_strict_flag",
    )


def rank_report(report_df: DataFrame, metric_col: str) -> DataFrame:
    """Rank a report by ``metric_col`` descending. It has one row per column, so a single partition is enough."""
    rank_window = Window.orderBy(desc_nulls_last(metric_col), "column_name")
    return report_df.withColumn("place", row_number().over(rank_window))


def approx_cardinality(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return each column's exact non-missing count and a HyperLogLog estimate of its distinct count."""
    float_cols = float_columns(df)

    def build_hash_sql(name: str) -> str:
        # Hashing gives all columns one type, and keeps the sketch from ignoring the empty string.
        value_sql = (
            f"nanvl({quoted(name)} + 0D, NULL)" if name in float_cols else quoted(name)
        )
        return f"if({value_sql} IS NULL, NULL, xxhash64({value_sql}))"

    sketches_df = sketch_columns(
        df,
        {name: build_hash_sql(name) for name in columns},
        build=f"hll_sketch_agg({{}}, {_SKETCH_BITS})",
        merge="hll_union_agg({})",
    )
    estimate = coalesce(hll_sketch_estimate("sketch"), lit(0))
    return sketches_df.select(
        "column_name", "present_count", estimate.alias("approx_distinct")
    )


def describe_column_types(df: DataFrame) -> DataFrame:
    """Return each column's 1-based ``position`` and its ``kind`` (integer, float or text) from the schema."""
    rows = (
        (field.name, position, _classify_type(field.dataType))
        for position, field in enumerate(df.schema, start=1)
    )
    return create_local_df(
        df.sparkSession, rows, "column_name string, position int, kind string"
    )


def schema_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``describe_column_types`` on each table, adding its shape and whether all tables have the column."""
    columns_df = union_tables(
        {name: describe_column_types(df) for name, df in tables.items()}
    )
    row_counts_df = union_tables(
        {name: df.agg(count("*").alias("row_count")) for name, df in tables.items()}
    )
    return columns_df.join(row_counts_df, "dataset").selectExpr(
        "dataset",
        "column_name",
        "position",
        "kind",
        "int(count(*) OVER (PARTITION BY dataset, kind)) AS kind_columns",
        "row_count",
        "int(count(*) OVER (PARTITION BY dataset)) AS column_count",
        f"count(*) OVER (PARTITION BY column_name) = {len(tables)} AS in_both",
    )


def compare_distributions(
    train_df: DataFrame, test_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare each column's missing rate, mean and exact median, and count test values outside the train range."""
    spark = train_df.sparkSession
    value_exprs = {name: finite_or_null_sql(quoted(name)) for name in columns}
    summary_exprs = {
        "missing_share": "count_if(value IS NULL) / count(*)",
        "mean": "avg(value)",
    }
    train_stats, train_medians, test_medians = run_concurrently(
        spark,
        aggregate_by_column(
            train_df, value_exprs, **summary_exprs, low="min(value)", high="max(value)"
        ).collect,
        lambda: exact_medians(train_df, columns),
        lambda: exact_medians(test_df, columns),
    )
    train_stats.sort(key=lambda row: columns.index(row.column_name))
    mins_sql, maxs_sql = (
        ", ".join(literal(row[bound]) for row in train_stats)
        for bound in ("low", "high")
    )
    out_of_range_sql = f"count_if(value < array({mins_sql})[position] OR value > array({maxs_sql})[position])"
    stats_df = create_local_df(
        spark,
        (
            (*row, train_medians[row.column_name], test_medians[row.column_name])
            for row in train_stats
        ),
        "column_name string, train_missing_share double, train_mean double, train_min double, train_max double, "
        "train_median double, test_median double",
    )
    return (
        aggregate_by_column(
            test_df, value_exprs, **summary_exprs, test_outside=out_of_range_sql
        )
        .join(stats_df, "column_name")
        .selectExpr(
            "column_name",
            "train_missing_share",
            "missing_share AS test_missing_share",
            "train_mean",
            "mean AS test_mean",
            "train_median",
            "test_median",
            "train_min",
            "train_max",
            "test_outside",
        )
    )


def preview(df: DataFrame, key_col: str, num_rows: int = 5) -> DataFrame:
    """Return the first rows ordered by a non-null key. Keys are fetched first so the scan can skip other rows."""
    keys = [row[0] for row in df.select(key_col).orderBy(key_col).take(num_rows)]
    return df.where(col(key_col).isin(keys)).orderBy(key_col).limit(num_rows)


def _classify_type(data_type: DataType) -> str:
    for base_type, kind in (
        (IntegralType, "integer"),
        (FractionalType, "float"),
        (StringType, "text"),
    ):
        if isinstance(data_type, base_type):
            return kind
    return data_type.simpleString()
