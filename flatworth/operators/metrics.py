"""Regression metrics as plain aggregates, so they work per group, on streams and on skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, count, expr, stddev_pop

from flatworth.functions.numeric import finite, finite_or_null_sql
from flatworth.functions.sqltext import quoted

# Scaling by a power of two preserves precision and prevents overflow when summing extreme finite predictions.
_OVERFLOW_SCALE = 2.0**64


def error_measures(label_col: str, prediction_col: str) -> dict[str, Column]:
    """Build named metric aggregates over rows where both columns are finite; errors are null if there are none.

    ``bias`` is the mean of prediction minus label. For a constant label, ``r2`` is 1 if every prediction
    is exact and 0 otherwise.
    """
    error_sql = f"({finite_or_null_sql(quoted(prediction_col))} - {finite_or_null_sql(quoted(label_col))})"
    label_sql = f"if({error_sql} IS NULL, NULL, {quoted(label_col)})"
    mse_sql = f"avg({error_sql} * {error_sql})"
    metrics = {
        "scored_rows": f"count({error_sql})",
        "skipped_rows": f"count(*) - count({error_sql})",
        "bias": f"avg({error_sql})",
        "mae": f"avg(abs({error_sql}))",
        "rmse": f"sqrt({mse_sql})",
        "r2": f"""if(min({label_sql}) = max({label_sql}), double(max(abs({error_sql})) = 0),
                     1 - try_divide({mse_sql}, var_pop({label_sql})))""",
    }
    return {name: expr(sql).alias(name) for name, sql in metrics.items()}


def regression_metrics(
    df: DataFrame,
    label_col: str,
    prediction_col: str,
    by: Sequence[str] = (),
    measures: Sequence[str] = ("scored_rows", "skipped_rows", "rmse", "mae", "r2"),
) -> DataFrame:
    """Compute the selected ``error_measures`` per group, or for the whole table."""
    metrics = error_measures(label_col, prediction_col)
    return df.groupBy(*by).agg(*(metrics[name] for name in measures))


def rmse_by_fold(
    df: DataFrame,
    label_col: str,
    prediction_col: str,
    fold_col: str = "fold",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute RMSE per fold, with its unweighted mean and population standard deviation within each group."""
    fold_metrics_df = regression_metrics(
        df, label_col, prediction_col, [*by, fold_col], ["scored_rows", "rmse"]
    )
    group_window = Window.partitionBy(*by)
    return fold_metrics_df.where("scored_rows > 0").withColumns(
        {
            "fold_count": count("*").over(group_window).cast("int"),
            "mean_rmse": avg("rmse").over(group_window),
            "std_rmse": stddev_pop("rmse").over(group_window),
        }
    )


def average_over_folds(
    df: DataFrame, key_col: str, prediction: Column, fold_col: str = "fold"
) -> DataFrame:
    """Compute each key's ``fold_count`` and the unweighted ``mean`` of its finite predictions across folds.

    Each fold is averaged first, so a prediction that was logged twice has no extra weight.
    """
    fold_means_df = df.groupBy(key_col, fold_col).agg(
        avg(finite(prediction) / _OVERFLOW_SCALE).alias("fold_mean")
    )
    return fold_means_df.groupBy(key_col).agg(
        count("fold_mean").cast("int").alias("fold_count"),
        (avg("fold_mean") * _OVERFLOW_SCALE).alias("mean"),
    )
