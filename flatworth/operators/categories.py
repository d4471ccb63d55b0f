"""Exact value counts for categorical columns, and reports derived from them.

All columns are counted in one scan and one shuffle on ``(column, value)``. Map-side partial aggregation
avoids skew: even a very frequent value is shuffled only once per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, when

from flatworth.functions.sqltext import literal, quoted
from flatworth.functions.text import (
    MISSING_MARKER,
    mark_missing_sql,
    normalize_sql,
    nullify_missing_sql,
)
from flatworth.operators.columns import (
    attach_labels,
    melt,
    name_at_position,
    select_columns,
    union_tables,
)

# Maximum cardinality of a categorical feature in a tree model.
MAX_CATEGORIES = 255


def aggregate_by_category(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), **aggs: str
) -> DataFrame:
    """Compute SQL aggregates per ``column_name`` and ``category``, treating null as its own category.

    The aggregates can reference any input column whose name starts with an underscore.
    """
    extra_cols = [
        name for name in df.columns if name.startswith("_") and name not in by
    ]
    melted = melt(
        df,
        (f"string({quoted(name)})" for name in columns),
        map(quoted, [*by, *extra_cols]),
    )
    aggregated = melted.groupBy("position", "value", *by).agg(
        *(expr(sql).alias(name) for name, sql in aggs.items())
    )
    category = col("value").cast("string").alias("category")
    return aggregated.select(
        name_at_position(columns).alias("column_name"), category, *by, *aggs
    )


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` of each distinct value in each column."""
    return aggregate_by_category(df, columns, row_count="count(*)")


def train_test_counts(
    train: DataFrame, test: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the ``train_rows`` and ``test_rows`` counts of each value found in either dataset."""
    tables = {
        "train": select_columns(train, columns),
        "test": select_columns(test, columns),
    }
    df = union_tables(tables, "_dataset").withColumn(
        "_is_train", col("_dataset") == "train"
    )
    return aggregate_by_category(
        df,
        columns,
        train_rows="count_if(_is_train)",
        test_rows="count_if(NOT _is_train)",
    )


def category_cardinality(
    train: DataFrame,
    test: DataFrame,
    columns: Sequence[str],
    limit: int = MAX_CATEGORIES,
) -> DataFrame:
    """Report each column's cardinality, most frequent training value and number of test values unseen in training."""
    in_train = col("category").isNotNull() & (col("train_rows") > 0)
    in_test = col("category").isNotNull() & (col("test_rows") > 0)
    is_unseen = in_test & ~in_train
    most_frequent = F.min(
        when(in_train, struct((-col("train_rows")).alias("rarity"), "category"))
    )
    report = (
        train_test_counts(train, test, columns)
        .groupBy(_column_position(columns))
        .agg(
            count_if(in_train).alias("train_distinct"),
            count_if(in_test).alias("test_distinct"),
            (count_if(in_train) > limit).alias("over_limit"),
            count_if(is_unseen).alias("unseen_values"),
            F.sum(when(is_unseen, col("test_rows"))).alias("unseen_rows"),
            most_frequent["category"].alias("top_value"),
            (-most_frequent["rarity"]).alias("top_rows"),
        )
    )
    return attach_labels(report, column_name=columns).fillna(False, "over_limit")


def text_cleaning_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report missing and distinct counts per column, before and after each text cleaning strategy.

    Only distinct values are cleaned. The null and sentinel strategies agree wherever the former returns a
    non-null value, so a single regrouping yields the distinct counts for both.
    """
    raw_counts = category_counts(df, columns).selectExpr(
        "*",
        f"{mark_missing_sql('category')} AS marked",
        f"{nullify_missing_sql(normalize_sql('category'))} IS NULL AS nullified",
    )
    cleaned_counts = raw_counts.groupBy("column_name", "marked").agg(
        expr("sum(if(category IS NULL, row_count, 0))").alias("raw_nulls"),
        count("category").alias("spellings"),
        expr("sum(if(nullified, row_count, 0))").alias("nullify_nulls"),
        F.sum("row_count").alias("row_count"),
    )
    is_sentinel = col("marked") == MISSING_MARKER
    report = cleaned_counts.groupBy(_column_position(columns)).agg(
        F.sum("raw_nulls").alias("raw_nulls"),
        F.sum("spellings").alias("raw_distinct"),
        F.sum("nullify_nulls").alias("nullify_nulls"),
        count_if(col("nullify_nulls") < col("row_count")).alias("nullify_distinct"),
        F.sum(when(is_sentinel, col("row_count")).otherwise(0)).alias(
            "sentinel_missing"
        ),
        count("*").alias("sentinel_distinct"),
    )
    return attach_labels(report, column_name=columns)


def _column_position(columns: Sequence[str]) -> Column:
    return expr(
        f"array_position(array({', '.join(map(literal, columns))}), column_name) - 1 AS position"
    )
