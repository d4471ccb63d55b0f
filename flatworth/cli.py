"""Run a job from the command line. Inputs are catalog tables, Parquet, or CSV files with a header."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from flatworth.models.settings import CATEGORICAL, DEFAULT, LIGHT, TUNED, Budget
from flatworth.operators.splits import FOLDS
from flatworth.operators.target_encoding import TargetEncoder
from flatworth.plans import (
    cross_validation_jobs,
    exploration,
    holdout_jobs,
    parameter_search,
    pricing,
)
from flatworth.plans import feed as feed_jobs
from flatworth.plans.resales import PRICE, SALE_SCHEMA, load_train
from flatworth.queries import get_queries
from flatworth.session import build_session
from flatworth.sources import sinks
from flatworth.sources.tables import read_table
from flatworth.streaming import ingest, monitors, serving
from flatworth.streaming.jobs import StreamJob, create_stream_reader

# ``add_argument`` keyword arguments for each command parameter.
_OPTIONS = {
    "train": {"required": True, "help": "the priced sales"},
    "test": {"required": True, "help": "the sales to be priced"},
    "feed": {"required": True, "help": "the table of new and corrected sales"},
    "model": {
        "required": True,
        "help": "the model folder that a training command wrote",
    },
    "inbox": {"required": True, "help": "the folder in which files arrive"},
    "header": {"required": True, "help": "the header line of the CSV files"},
    "output": {
        "required": True,
        "help": "the folder for results, reports and restart state",
    },
    "folds": {
        "type": int,
        "default": FOLDS,
        "help": "the number of folds for validation or for encodings",
    },
    "depths": {
        "type": int,
        "nargs": "+",
        "default": [6, 10],
        "help": "the tree depths to try",
    },
    "column_samples": {
        "type": float,
        "nargs": "+",
        "default": [0.5, 0.8],
        "help": "the shares of columns to try",
    },
    "stop_after": {"type": int, "help": "fit at most this many folds now"},
    "keep_running": {
        "action": "store_true",
        "help": "wait for more files instead of stopping when idle",
    },
    "name": {"required": True, "help": "the query to run"},
    "data_dir": {"required": True, "help": "the folder of Parquet tables"},
}

# Options that make up a command's ``budget``. Each overrides the preset's value.
_BOOSTING_OPTIONS = {
    "rounds": {"type": int, "help": "boost at most this often"},
    "learning_rate": {"type": float, "help": "the step size"},
    "patience": {"type": int, "help": "stop after this many steps without gain"},
    "partitions": {
        "type": int,
        "help": "the tasks of a fit; allow one per million rows",
    },
    "seed": {"type": int, "help": "the seed of splits, folds and sampling"},
}


def explore(spark: SparkSession, train: str, output: str) -> None:
    """Write profiling reports and the cleaned table."""
    sinks.write_table(
        exploration.run_exploration(spark, train, output).table, f"{output}/cleaned"
    )


def holdout(
    spark: SparkSession, train: str, test: str, output: str, folds: int, budget: Budget
) -> None:
    """Clean, featurize and encode, evaluate boosted trees on a holdout set, and save them with their preprocessing."""
    result = holdout_jobs.run_holdout(
        spark, train, test, output, DEFAULT.within(budget), folds=folds
    )
    result.pricer.save(spark, f"{output}/model")


def leak_free_holdout(
    spark: SparkSession, train: str, output: str, folds: int, budget: Budget
) -> None:
    """Evaluate boosted trees on a holdout set excluded from all fitted statistics."""
    holdout_jobs.run_leak_free_holdout(
        spark, train, output, DEFAULT.within(budget), folds=folds
    )


def categorical_holdout(
    spark: SparkSession, train: str, test: str, output: str, budget: Budget
) -> None:
    """Evaluate trees with categorical splits on a holdout set, and save them with their category mappings."""
    result = holdout_jobs.run_categorical_holdout(
        spark, train, test, output, CATEGORICAL.within(budget)
    )
    result.pricer.save(spark, f"{output}/model")


def compare(spark: SparkSession, train: str, output: str, budget: Budget) -> None:
    """Evaluate the default and light presets on the same holdout set."""
    candidates = {"default": DEFAULT.within(budget), "light": LIGHT.within(budget)}
    holdout_jobs.run_model_comparison(
        spark, train, output, candidates, seed=candidates["default"].seed
    )


def tuned_submission(
    spark: SparkSession, train: str, test: str, output: str, folds: int, budget: Budget
) -> None:
    """Fit deep trees with early stopping, write test predictions, and save the model with its preprocessing."""
    result = holdout_jobs.run_tuned_submission(
        spark, train, test, output, TUNED.within(budget), folds=folds
    )
    result.pricer.save(spark, f"{output}/model")


def cross_validate(
    spark: SparkSession, train: str, test: str, output: str, folds: int, budget: Budget
) -> None:
    """Write out-of-fold predictions and fold-averaged test predictions."""
    cross_validation_jobs.run_cross_validation(
        spark, train, test, output, CATEGORICAL.within(budget), folds
    )


def csv_submission(
    spark: SparkSession, train: str, test: str, output: str, folds: int, budget: Budget
) -> None:
    """Cross-validate from untrusted CSV files, inferring types and quarantining invalid records."""
    cross_validation_jobs.run_csv_submission(
        spark, train, test, output, CATEGORICAL.within(budget), folds
    )


def resume(
    spark: SparkSession,
    train: str,
    output: str,
    folds: int,
    stop_after: int | None,
    budget: Budget,
) -> None:
    """Cross-validate one fold at a time, resuming from the state saved in the output directory."""
    settings = cross_validation_jobs.RAW_PRICE.within(budget)
    cross_validation_jobs.run_resumable_cross_validation(
        spark, train, output, settings, folds, stop_after
    )


def search(
    spark: SparkSession,
    train: str,
    test: str,
    output: str,
    depths: Sequence[int],
    column_samples: Sequence[float],
    folds: int,
    budget: Budget,
) -> None:
    """Tune depth and column sampling by cross-validation, then save the best model and its test predictions."""
    base = DEFAULT.within(budget)
    candidates = parameter_search.grid(
        base, max_depth=depths, column_sample=column_samples
    )
    result = parameter_search.run_parameter_search(
        spark, train, test, output, candidates, folds, base.seed
    )
    result.winner.save(spark, f"{output}/model")


def train(spark: SparkSession, train: str, output: str, budget: Budget) -> None:
    """Fit a model on all labeled sales and save it."""
    pricing.run_training(spark, train, output, DEFAULT.within(budget))


def price(spark: SparkSession, model: str, test: str, output: str) -> None:
    """Write price predictions from a saved model."""
    pricing.run_pricing(spark, model, test, output)


def check_feed(spark: SparkSession, feed: str, output: str) -> None:
    """Write the feed's valid events and quarantine the rest."""
    feed_jobs.check_feed(read_table(spark, feed), output)


def refresh_encoder(spark: SparkSession, train: str, feed: str, output: str) -> None:
    """Update the saved target encoder from the feed, fitting it first if none exists."""
    store = feed_jobs.market_encoder_store(spark, f"{output}/encoder")
    if store.latest_version() is None:
        store.create(load_train(spark, train, output))
    feed_jobs.refresh_encoder(store, read_table(spark, feed))


def stream_csv(
    spark: SparkSession, inbox: str, header: str, output: str, keep_running: bool
) -> None:
    """Ingest a CSV file stream of labeled sales."""
    _run_streaming_job(
        ingest.ingest_sales(ingest.read_csv_stream(spark, inbox), header, output),
        keep_running,
    )


def stream_features(
    spark: SparkSession, train: str, inbox: str, output: str, keep_running: bool
) -> None:
    """Featurize a Parquet file stream of sales, fitting the featurizer on the first run."""
    state_path = f"{output}/featurizer"
    featurizer = serving.Featurizer.load_or_fit(
        spark, state_path, lambda: load_train(spark, train, output)
    )
    _run_streaming_job(
        serving.encode_features(
            create_stream_reader(spark, SALE_SCHEMA).parquet(inbox), featurizer, output
        ),
        keep_running,
    )


def stream_prices(
    spark: SparkSession, model: str, inbox: str, output: str, keep_running: bool
) -> None:
    """Predict prices for a Parquet file stream of sales with a saved model."""
    pricer = pricing.Pricer.load(spark, model)
    _run_streaming_job(
        serving.score_sales(
            create_stream_reader(spark, SALE_SCHEMA).parquet(inbox), pricer, output
        ),
        keep_running,
    )


def stream_nulls(
    spark: SparkSession, inbox: str, output: str, keep_running: bool
) -> None:
    """Profile missing values in a Parquet file stream of feed events."""
    feed_df = create_stream_reader(
        spark, monitors.FEED_SCHEMA, settings=monitors.SMALL_STATE_SETTINGS
    ).parquet(inbox)
    _run_streaming_job(monitors.null_profile(feed_df, output), keep_running)


def stream_towns(
    spark: SparkSession, train: str, inbox: str, output: str, keep_running: bool
) -> None:
    """Monitor monthly prices per town in a Parquet file stream of feed events."""
    encoder = TargetEncoder.fit(load_train(spark, train, output), PRICE, ["town"])
    feed_df = create_stream_reader(
        spark, monitors.FEED_SCHEMA, settings=monitors.get_large_state_settings(spark)
    ).parquet(inbox)
    _run_streaming_job(monitors.town_prices(feed_df, encoder, output), keep_running)


def stream_errors(
    spark: SparkSession, inbox: str, output: str, keep_running: bool
) -> None:
    """Monitor each model's daily prediction errors in a Parquet file stream of scored sales."""
    scored_df = create_stream_reader(
        spark, monitors.SCORED_SCHEMA, settings=monitors.SMALL_STATE_SETTINGS
    ).parquet(inbox)
    _run_streaming_job(monitors.error_monitor(scored_df, output), keep_running)


def query(
    spark: SparkSession, name: str, data_dir: str, output: str, budget: Budget
) -> None:
    """Write the result of a predefined query and show its first rows."""
    queries = get_queries()
    if name not in queries:
        raise SystemExit(
            f"Unknown query {name!r}. Choose from: {', '.join(sorted(queries))}"
        )
    options = (
        {"budget": budget}
        if "budget" in inspect.signature(queries[name]).parameters
        else {}
    )
    sinks.write_table(
        queries[name](spark, data_dir, **options), f"{output}/{name}"
    ).show()


_COMMANDS: Sequence[Callable[..., None]] = (
    explore,
    holdout,
    leak_free_holdout,
    categorical_holdout,
    compare,
    tuned_submission,
    cross_validate,
    csv_submission,
    resume,
    search,
    train,
    price,
    check_feed,
    refresh_encoder,
    stream_csv,
    stream_features,
    stream_prices,
    stream_nulls,
    stream_towns,
    stream_errors,
    query,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    if "rounds" in args:
        args["budget"] = Budget(**{name: args.pop(name) for name in _BOOSTING_OPTIONS})
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("flatworth").setLevel(logging.INFO)
    command(build_session(f"flatworth {command.__name__}"), **args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flatworth", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in _COMMANDS:
        sub = subparsers.add_parser(
            _to_kebab_case(command.__name__),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        for name in list(inspect.signature(command).parameters)[1:]:
            for option, kwargs in (
                _BOOSTING_OPTIONS if name == "budget" else {name: _OPTIONS[name]}
            ).items():
                sub.add_argument(f"--{_to_kebab_case(option)}", **kwargs)
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _run_streaming_job(job: StreamJob, keep_running: bool) -> None:
    if keep_running:
        job.start().awaitTermination()
    else:
        job.drain()
        job.result().show()
