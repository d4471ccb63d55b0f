"""Queries for evaluating and post-processing logged model predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expm1

from flatworth.functions.numeric import finite
from flatworth.models.label_range import LabelRange
from flatworth.operators import metrics
from flatworth.operators.quantiles import QuantileBins
from flatworth.plans.outputs import PREDICTED_PRICE, write_submission
from flatworth.plans.resales import KEY, PRICE, filter_positive_prices
from flatworth.queries.data import FOLD_OUTPUT_LOG, TRAIN, VALIDATION_LOG, read
from flatworth.session import materialize, new_run_dir


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and R2 of each model's predictions against the actual prices."""
    return metrics.regression_metrics(
        read(spark, data_dir, VALIDATION_LOG), "paid_price", "estimate", ["model_name"]
    )


def rmse_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's RMSE per fold, with the mean and spread across folds."""
    return metrics.rmse_by_fold(
        read(spark, data_dir, VALIDATION_LOG),
        "paid_price",
        "estimate",
        by=["model_name"],
    )


def error_by_price_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's bias, MAE and RMSE per decile of the training prices."""
    deciles = QuantileBins.fit(read(spark, data_dir, TRAIN), PRICE)
    binned = read(spark, data_dir, VALIDATION_LOG).withColumn(
        "bin", deciles.nearest_bin("paid_price")
    )
    metric_names = ["scored_rows", "bias", "mae", "rmse"]
    bin_metrics = metrics.regression_metrics(
        binned, "paid_price", "estimate", ["model_name", "bin"], metric_names
    )
    return bin_metrics.where("scored_rows > 0")


def fold_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert log-scale predictions to prices, average them across folds, and write the submission file."""
    fold_predictions = read(spark, data_dir, FOLD_OUTPUT_LOG)
    averages = metrics.average_over_folds(
        fold_predictions, "sale_id", expm1(finite("log_estimate"))
    )
    prices = materialize(
        averages.withColumnsRenamed({"sale_id": KEY, "mean": PREDICTED_PRICE})
    )
    write_submission(prices, new_run_dir(spark, "fold-average"))
    return prices


def clip_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert log-scale predictions to prices, clip them to the training range, and report which bound applied."""
    bounds = LabelRange.fit(filter_positive_prices(read(spark, data_dir, TRAIN)), PRICE)
    log_prediction = col("log_estimate")
    return read(spark, data_dir, FOLD_OUTPUT_LOG).select(
        "sale_id",
        "fold",
        bounds.clip(expm1(log_prediction)).alias(PREDICTED_PRICE),
        bounds.side_of_log(log_prediction).alias("clipped"),
    )
