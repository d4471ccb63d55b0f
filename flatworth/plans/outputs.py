"""Write prediction files and run reports to a modelling job's output directory."""

import json
import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from flatworth.models.validation import PREDICTION
from flatworth.plans.resales import KEY, PRICE
from flatworth.sources import sinks, storage

ACTUAL_PRICE = "actual_price"
PREDICTED_PRICE = "predicted_price"

log = logging.getLogger(__name__)


def select_prices(predictions_df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns from scored training rows, followed by the actual and predicted price."""
    return predictions_df.selectExpr(
        *columns,
        f"double({PRICE}) AS {ACTUAL_PRICE}",
        f"{PREDICTION} AS {PREDICTED_PRICE}",
    )


def write_out_of_fold(prices_df: DataFrame, output_dir: str) -> None:
    """Write ``oof_predictions`` with the header id, predicted_price, actual_price."""
    sinks.write_csv(
        prices_df.select(KEY, PREDICTED_PRICE, ACTUAL_PRICE),
        f"{output_dir}/oof_predictions",
    )


def write_submission(prices_df: DataFrame, output_dir: str) -> None:
    """Write ``submission`` with the header id, predicted_price."""
    sinks.write_csv(prices_df.select(KEY, PREDICTED_PRICE), f"{output_dir}/submission")


def write_final_submission(prices_df: DataFrame, output_dir: str) -> None:
    """Write ``final_stable_submission`` with the header id, resale_price."""
    sinks.write_csv(
        prices_df.selectExpr(KEY, f"{PREDICTED_PRICE} AS {PRICE}"),
        f"{output_dir}/final_stable_submission",
    )


def publish_report(
    spark: SparkSession, report: Mapping[str, Any], output_dir: str
) -> None:
    """Log a run's metrics and settings, and write them to ``report.json``."""
    log.info("Results are in %s\n%s", output_dir, json.dumps(report, indent=2))
    storage.write_json(spark, f"{output_dir}/report.json", report)
