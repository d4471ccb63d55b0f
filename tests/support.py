"""Helpers for comparing results and inspecting query plans."""

import csv
import math
import threading
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession
from flatworth.operators.joins import BROADCAST_BYTES_SETTING
from flatworth.plans.resales import KEY, PRICE, SALE_SCHEMA

TABLES = (
    "resale_train",
    "resale_test",
    "resale_feed",
    "train_csv",
    "test_csv",
    "validation_log",
    "fold_output_log",
)

# Force the large-data code paths by disabling lookup table broadcasts and partition coalescing.
LARGE_TABLE_SETTINGS = {
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(frame: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``frame`` has the same columns, types and rows as the DuckDB query result, ignoring order."""
    actual = frame.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert {f.name: f.type for f in actual.schema} == {
        f.name: f.type for f in expected.schema
    }
    assert_same_rows(
        *(
            zip(*(table[name].to_pylist() for name in actual.column_names))
            for table in (actual, expected)
        )
    )


def assert_same_rows(
    actual: Iterable[tuple] | DataFrame, expected: Iterable[tuple] | DataFrame
) -> None:
    """Assert that both inputs have the same rows, ignoring order and comparing floats with a 1e-9 tolerance."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        differences = [
            (i, a, b)
            for i, (a, b) in enumerate(zip(actual_row, expected_row, strict=True))
            if not _values_equal(a, b)
        ]
        assert not differences, f"{differences} in {actual_row}"


def values(frame: DataFrame, column: str, order_by: str = "id") -> list:
    """Collect a column into a list, sorted by ``order_by``."""
    return [row[column] for row in frame.orderBy(order_by).collect()]


def collect_finite_numeric(frame: DataFrame) -> pd.DataFrame:
    """Collect the numeric columns as floats indexed by id, replacing nulls and infinities with NaN."""
    numeric_pdf = frame.select(
        *(name for name, dtype in frame.dtypes if dtype != "string")
    ).toPandas()
    return (
        numeric_pdf.set_index("id")
        .sort_index()
        .astype(float)
        .replace([np.inf, -np.inf], np.nan)
    )


def out_of_fold_means(
    categories: pd.Series, labels: pd.Series, folds: pd.Series
) -> list[float]:
    """Compute the out-of-fold mean label for each row's category, falling back to the global mean."""
    categories = categories.to_numpy()
    labels = labels.to_numpy()
    folds = folds.to_numpy()
    finite_mask = np.isfinite(labels)
    means = []
    for category, fold in zip(categories, folds):
        out_of_fold_mask = (
            finite_mask
            & (categories == category)
            & (folds != fold)
            & (category is not None)
        )
        means.append(
            labels[out_of_fold_mask if out_of_fold_mask.any() else finite_mask].mean()
        )
    return means


def r2(actual: Iterable[float], predicted: Iterable[float]) -> float:
    y_true = np.asarray(actual)
    y_pred = np.asarray(predicted)
    return 1 - ((y_true - y_pred) ** 2).sum() / ((y_true - y_true.mean()) ** 2).sum()


def read_csv_folder(folder: Path) -> tuple[list[str], list[list[str]]]:
    """Return the header and combined rows of the CSV part files, which must all have the same header."""
    headers, rows = set(), []
    for part in sorted(folder.glob("*.csv")):
        with part.open(newline="") as file:
            header, *part_rows = csv.reader(file)
        headers.add(tuple(header))
        rows += part_rows
    (header,) = headers
    return list(header), rows


def final_plan(frame: DataFrame) -> str:
    """Execute ``frame`` and return its final physical plan, including any adaptive query execution changes."""
    frame.collect()
    plan = frame._jdf.queryExecution().executedPlan()
    return (
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    ).toString()


def write_synthetic_sales(spark: SparkSession, folder: Path, rows: int) -> str:
    """Write synthetic training and test tables to ``folder`` and return its path."""
    column_types = dict(map(str.split, SALE_SCHEMA.split(",")))
    column_exprs = (
        f"cast(id % 7 + 1 AS {dtype}) AS {name}"
        for name, dtype in column_types.items()
        if name != KEY
    )
    sales_df = spark.range(rows, numPartitions=1).selectExpr(KEY, *column_exprs)
    sales_df.write.parquet(f"{folder}/resale_train.parquet")
    sales_df.drop(PRICE).write.parquet(f"{folder}/resale_test.parquet")
    return str(folder)


@contextmanager
def losing_executor_state(
    spark: SparkSession, times: int = 12, every_seconds: float = 0.5
) -> Iterator[None]:
    """Simulate executor loss by repeatedly dropping all shuffle output and cached blocks."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    stop_event = threading.Event()

    def drop_executor_state():
        for _ in range(times):
            if stop_event.wait(every_seconds):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in java_context.getPersistentRDDs().keySet().toArray():
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    thread = threading.Thread(target=drop_executor_state)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
