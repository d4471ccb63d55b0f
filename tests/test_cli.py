"""Tests for the CLI, using real CSV files for the jobs that accept them."""

import csv
import json
import shutil

import pandas as pd
import pytest

from flatworth.cli import main
from flatworth.queries.data import (
    FEED,
    TEST,
    TEST_CSV,
    TRAIN,
    TRAIN_CSV,
    VALIDATION_LOG,
    get_table_path,
)
from tests.support import read_csv_folder


@pytest.fixture(scope="module")
def files(spark, small_dir, tmp_path_factory):
    """Write the raw line tables as CSV files and return the train and test directories."""
    folders = {}
    for split, table in (("train", TRAIN_CSV), ("test", TEST_CSV)):
        folders[split] = tmp_path_factory.mktemp(split)
        for name, lines in (
            pd.read_parquet(get_table_path(small_dir, table))
            .sort_values("line_id")
            .groupby("file_name")
        ):
            (folders[split] / name).write_text(
                "\n".join(lines.line) + "\n", encoding="utf-8"
            )
    return folders


@pytest.fixture(scope="module")
def line_counts(files):
    """Return the (valid, malformed) line counts for each split, computed with the csv module."""
    counts = {}
    for split, folder in files.items():
        header, *lines = "".join(
            file.read_text(encoding="utf-8") for file in folder.iterdir()
        ).split("\n")
        num_columns, data_lines = len(header.split(",")), [
            line for line in lines if line not in ("", header)
        ]
        is_valid = [
            len(next(csv.reader([line]))) == num_columns and line.count('"') % 2 == 0
            for line in data_lines
        ]
        counts[split] = is_valid.count(True), is_valid.count(False)
    return counts


def run_cli(command, **options):
    main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.mark.parametrize(
    "command",
    [
        "holdout",
        "categorical-holdout",
        "tuned-submission",
        "cross-validate",
        "csv-submission",
    ],
)
def test_jobs_on_train_and_test_files(files, line_counts, tmp_path, command):
    run_cli(command, **files, output=tmp_path, rounds=1, partitions=2, seed=5)
    settings = json.loads((tmp_path / "report.json").read_text())["settings"]["used"]
    assert (settings["rounds"], settings["partitions"], settings["seed"]) == (1, 2, 5)
    if (tmp_path / "model").exists():
        run_cli("price", model=tmp_path / "model", test=files["test"], output=tmp_path)
    submissions = [
        sorted(int(key) for key, _ in read_csv_folder(folder)[1])
        for folder in tmp_path.glob("*submission")
    ]
    assert submissions and all(
        ids == list(range(line_counts["test"][0])) for ids in submissions
    )
    is_unpriced = pd.read_parquet(tmp_path / "quarantine").reason == "unpriced"
    assert (~is_unpriced).sum() == line_counts["train"][1] + line_counts["test"][1]
    if command == "csv-submission":
        assert (
            len(read_csv_folder(tmp_path / "oof_predictions")[1]) + is_unpriced.sum()
            == line_counts["train"][0]
        )


def test_search_accepts_depths_folds_and_seed(files, line_counts, tmp_path):
    run_cli("search", **files, output=tmp_path, depths=2, folds=2, seed=9, rounds=1)
    report = json.loads((tmp_path / "report.json").read_text())
    assert [len(candidate["fold_rmse"]) for candidate in report["candidates"]] == [
        2,
        2,
    ] and report["fold_seed"] == 9
    assert len(read_csv_folder(tmp_path / "submission")[1]) == line_counts["test"][0]


@pytest.mark.parametrize("command", ["leak-free-holdout", "compare", "resume"])
def test_jobs_on_train_files(files, tmp_path, command):
    run_cli(command, train=files["train"], output=tmp_path, rounds=1)
    assert "rmse" in (tmp_path / "report.json").read_text()


def test_model_trained_on_csv_scores_parquet(files, small_dir, tmp_path):
    run_cli("train", train=files["train"], output=tmp_path, rounds=1)
    run_cli(
        "price",
        model=tmp_path / "model",
        test=get_table_path(small_dir, TEST),
        output=tmp_path,
    )
    assert len(read_csv_folder(tmp_path / "submission")[1]) == len(
        pd.read_parquet(get_table_path(small_dir, TEST))
    )


def test_model_trained_on_parquet_scores_csv_with_missing_column(
    files, small_dir, tmp_path
):
    run_cli("train", train=get_table_path(small_dir, TRAIN), output=tmp_path, rounds=1)
    run_cli("price", model=tmp_path / "model", test=files["test"], output=tmp_path)
    assert all(
        float(price) > 0 for _, price in read_csv_folder(tmp_path / "submission")[1]
    )


def test_explore_writes_cleaned_table_and_reports(files, line_counts, tmp_path):
    run_cli("explore", train=files["train"], output=tmp_path)
    cleaned = pd.read_parquet(tmp_path / "cleaned")
    assert "year_completed" not in cleaned and len(cleaned) == line_counts["train"][0]
    assert len(pd.read_parquet(tmp_path / "reports/strongest_pairs")) == 20
    assert len(pd.read_parquet(tmp_path / "reports/suspected_duplicates")) == 3


def test_check_feed_writes_one_validation_result_per_event(
    spark, hostile_dir, tmp_path
):
    run_cli("check-feed", feed=get_table_path(hostile_dir, FEED), output=tmp_path)
    feed = pd.read_parquet(get_table_path(hostile_dir, FEED))
    validated = pd.read_parquet(tmp_path / "events")
    assert sorted(validated.event_id) == sorted(set(feed.event_id)) and set(feed) < set(
        validated
    )
    assert list(validated.verdict == "sound") == list(
        validated.broken_rules.map(len) == 0
    )


def test_refresh_encoder_is_idempotent(spark, small_dir, tmp_path):
    for _ in range(2):
        run_cli(
            "refresh-encoder",
            train=get_table_path(small_dir, TRAIN),
            feed=get_table_path(small_dir, FEED),
            output=tmp_path,
        )
    assert sorted(path.name for path in (tmp_path / "encoder").iterdir()) == [
        "version=0",
        "version=1",
    ]


@pytest.mark.parametrize(
    ("command", "table", "needs_train", "result"),
    [
        ("stream-nulls", FEED, False, "figures"),
        ("stream-towns", FEED, True, "figures"),
        ("stream-errors", VALIDATION_LOG, False, "figures"),
        ("stream-features", TEST, True, "table"),
    ],
)
def test_streaming_jobs_process_available_files(
    spark, small_dir, tmp_path, command, table, needs_train, result
):
    (tmp_path / "inbox").mkdir()
    shutil.copyfile(get_table_path(small_dir, table), tmp_path / "inbox/first.parquet")
    train_options = {"train": get_table_path(small_dir, TRAIN)} if needs_train else {}
    run_cli(command, inbox=tmp_path / "inbox", output=tmp_path, **train_options)
    assert spark.read.parquet(f"{tmp_path}/{result}").count() > 0


def test_stream_prices_scores_stream_csv_output(spark, files, small_dir, tmp_path):
    header = (
        min(files["train"].iterdir()).read_text(encoding="utf-8").partition("\n")[0]
    )
    run_cli(
        "stream-csv", inbox=files["train"], header=header, output=tmp_path / "loaded"
    )
    run_cli("train", train=get_table_path(small_dir, TRAIN), output=tmp_path, rounds=1)
    run_cli(
        "stream-prices",
        model=tmp_path / "model",
        inbox=tmp_path / "loaded/sales/batch=0",
        output=tmp_path,
    )
    assert (
        spark.read.parquet(f"{tmp_path}/table").count()
        == spark.read.parquet(f"{tmp_path}/loaded/sales").count()
        > 0
    )


def test_saved_holdout_model_scores_stream(spark, small_dir, tmp_path):
    run_cli(
        "holdout",
        train=get_table_path(small_dir, TRAIN),
        test=get_table_path(small_dir, TEST),
        output=tmp_path,
        rounds=1,
        folds=3,
    )
    assert json.loads((tmp_path / "report.json").read_text())["encoding_folds"] == 3
    (tmp_path / "inbox").mkdir()
    shutil.copyfile(get_table_path(small_dir, TEST), tmp_path / "inbox/first.parquet")
    run_cli(
        "stream-prices",
        model=tmp_path / "model",
        inbox=tmp_path / "inbox",
        output=tmp_path,
    )
    assert sorted(pd.read_parquet(tmp_path / "table").id) == sorted(
        pd.read_parquet(get_table_path(small_dir, TEST)).id
    )


def test_query_writes_named_output_and_rejects_unknown_names(
    spark, small_dir, tmp_path
):
    run_cli("query", name="preview", data_dir=small_dir, output=tmp_path)
    assert len(pd.read_parquet(tmp_path / "preview")) == 5
    with pytest.raises(SystemExit, match="Unknown query"):
        run_cli("query", name="nothing", data_dir=small_dir, output=tmp_path)
