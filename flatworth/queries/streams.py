"""Queries that run the streaming jobs by replaying a full table, with a stop and restart partway through."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flatworth.models.settings import LIGHT, Budget
from flatworth.operators.target_encoding import TargetEncoder
from flatworth.plans.feed import EVENT
from flatworth.plans.pricing import Pricer, run_training
from flatworth.plans.resales import KEY, PRICE
from flatworth.queries.data import (
    FEED,
    TEST,
    TRAIN,
    TRAIN_CSV,
    VALIDATION_LOG,
    get_table_path,
    read,
)
from flatworth.session import new_run_dir
from flatworth.sources.csv import CsvLayout
from flatworth.streaming import ingest, monitors, serving
from flatworth.streaming.replay import replay_files, replay_table


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw training files as a stream, and count the accepted and remaining lines per file."""
    lines = read(spark, data_dir, TRAIN_CSV)
    run_dir = new_run_dir(spark, "csv-ingest")
    header = CsvLayout.of(lines).header
    return replay_files(
        lines,
        f"{run_dir}/inbox",
        lambda stream: ingest.ingest_sales(stream, header, run_dir),
    )


def stream_town_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each town's monthly mean price in the feed with its fitted target encoding to detect drift."""
    encoder = TargetEncoder.fit(read(spark, data_dir, TRAIN), PRICE, ["town"])
    feed = read(spark, data_dir, FEED).select(EVENT, "revised_at", "town", PRICE)
    run_dir = new_run_dir(spark, "town-prices")
    monitor = partial(monitors.town_prices, encoder=encoder, folder=run_dir)
    return replay_table(
        feed,
        EVENT,
        f"{run_dir}/inbox",
        monitor,
        monitors.get_large_state_settings(spark),
    )


def stream_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and negative values in incoming sales, per column and arrival day."""
    feed = read(spark, data_dir, FEED)
    run_dir = new_run_dir(spark, "null-profile")
    monitor = partial(monitors.null_profile, folder=run_dir)
    return replay_table(
        feed, EVENT, f"{run_dir}/inbox", monitor, monitors.SMALL_STATE_SETTINGS
    )


def stream_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily bias, MAE and RMSE from a stream of its predictions."""
    predictions = read(spark, data_dir, VALIDATION_LOG)
    run_dir = new_run_dir(spark, "error-monitor")
    monitor = partial(monitors.error_monitor, folder=run_dir)
    return replay_table(
        predictions,
        "sale_id",
        f"{run_dir}/inbox",
        monitor,
        monitors.SMALL_STATE_SETTINGS,
    )


def stream_encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featurize and encode a stream of test sales, using a featurizer fitted once on the training table."""
    run_dir = new_run_dir(spark, "feature-stream")
    featurizer = serving.Featurizer.load_or_fit(
        spark, f"{run_dir}/featurizer", lambda: read(spark, data_dir, TRAIN)
    )
    sales = read(spark, data_dir, TEST)
    input_dir = f"{run_dir}/inbox"
    return replay_table(
        sales,
        KEY,
        input_dir,
        lambda stream: serving.encode_features(stream, featurizer, run_dir),
    )


def stream_score(
    spark: SparkSession, data_dir: str, budget: Budget = Budget()
) -> DataFrame:
    """Train and save a model, then reload it and score a stream of test sales with exactly-once semantics."""
    run_dir = new_run_dir(spark, "price-stream")
    run_training(spark, get_table_path(data_dir, TRAIN), run_dir, LIGHT.within(budget))
    pricer = Pricer.load(spark, f"{run_dir}/model")
    sales = read(spark, data_dir, TEST)
    return replay_table(
        sales,
        KEY,
        f"{run_dir}/inbox",
        lambda stream: serving.score_sales(stream, pricer, run_dir),
    )
