"""Test streaming jobs with redelivery, late data, small micro-batches and crashes. All events are synthetic."""

from datetime import date, datetime, timezone

import pytest
from flatworth.operators.target_encoding import TargetEncoder
from flatworth.queries import streams
from flatworth.queries.data import TEST, TRAIN, TRAIN_CSV, read
from flatworth.session import create_local_df
from flatworth.streaming import ingest, monitors, serving
from flatworth.streaming.jobs import materialize_aggregate, create_stream_reader
from tests.support import assert_same_rows

EVENT_SCHEMA = "event_id bigint, revised_at timestamp, town string, resale_price double"


def utc_datetime(year, month, day, hour=0):
    return datetime(year, month, day, hour, tzinfo=timezone.utc)


def write_to_inbox(df, folder, files=1):
    df.repartition(files).write.mode("append").parquet(f"{folder}/inbox")


def read_inbox_stream(spark, schema, folder, settings=None):
    return create_stream_reader(
        spark, schema, files_per_batch=1, settings=settings
    ).parquet(f"{folder}/inbox")


def simulate_crash_before_last_commit(folder):
    """Delete the latest checkpoint commit, as if the job had crashed after writing its last batch."""
    commits_dir = folder / "checkpoint/commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_deduplicates_events_across_batches_restarts_and_years(spark, tmp_path):
    encoder = TargetEncoder.fit(
        create_local_df(spark, [("A", 10.0), (None, 30.0)], "town string, y double"),
        "y",
    )
    duplicate_event = (1, utc_datetime(2021, 7, 31, 23), "A", 100.0)

    def run_job(*events):
        write_to_inbox(create_local_df(spark, events, EVENT_SCHEMA), tmp_path)
        stream = read_inbox_stream(
            spark,
            EVENT_SCHEMA,
            tmp_path,
            monitors.get_large_state_settings(spark, partitions=2),
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        job = monitors.town_prices(stream, encoder, str(tmp_path))
        job.drain()
        return job.result()

    run_job(duplicate_event, duplicate_event, (2, utc_datetime(2030, 1, 1), "B", 7.0))
    simulate_crash_before_last_commit(tmp_path)
    actual = run_job(
        duplicate_event,
        (3, utc_datetime(2021, 7, 1), "A", 200.0),
        (4, utc_datetime(2021, 7, 1), "A", 0.0),
    )
    assert_same_rows(
        actual,
        [("2021-07", "A", 2, 150.0, 10.0, False), ("2030-01", "B", 1, 7.0, 20.0, True)],
    )
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 2


def test_aggregate_reads_only_latest_snapshot_and_later_batches(spark, tmp_path):
    for keys in ("ab", "a", "c", "a", "b"):
        write_to_inbox(create_local_df(spark, zip(keys), "k string"), tmp_path)
    counts = (
        read_inbox_stream(spark, "k string", tmp_path, monitors.SMALL_STATE_SETTINGS)
        .groupBy("k")
        .count()
    )
    job = materialize_aggregate(counts, ["k"], str(tmp_path), snapshot_batches=2)
    job.drain()
    assert_same_rows(job.result(), [("a", 3), ("b", 2), ("c", 1)])
    assert {tuple(path.split("/")[-3:-1]) for path in job.result().inputFiles()} == {
        ("snapshots", "3"),
        ("figures", "batch=4"),
    }


def test_daily_error_metrics_update_after_each_batch(spark, tmp_path):
    event_ts = utc_datetime(2021, 7, 1, 13)
    write_to_inbox(
        create_local_df(spark, [("m", event_ts, 13.0, 10.0)], monitors.SCORED_SCHEMA),
        tmp_path,
    )
    job = monitors.error_monitor(
        read_inbox_stream(spark, monitors.SCORED_SCHEMA, tmp_path), str(tmp_path)
    )
    assert job.result().count() == 0
    job.drain()
    assert_same_rows(job.result(), [("m", date(2021, 7, 1), 1, 0, 3.0, 3.0, 3.0)])

    simulate_crash_before_last_commit(tmp_path)
    write_to_inbox(
        create_local_df(
            spark,
            [("m", event_ts, 7.0, 10.0), ("m", event_ts, None, 1.0)],
            monitors.SCORED_SCHEMA,
        ),
        tmp_path,
    )
    job.drain()
    assert_same_rows(job.result(), [("m", date(2021, 7, 1), 2, 1, 0.0, 3.0, 3.0)])


def test_csv_files_are_ingested_exactly_once(spark, hostile_dir, tmp_path):
    lines = read(spark, hostile_dir, TRAIN_CSV).toPandas().sort_values("line_id")
    (tmp_path / "inbox").mkdir()
    stream = ingest.read_csv_stream(spark, f"{tmp_path}/inbox")
    job = ingest.ingest_sales(stream, lines.line.iloc[0], str(tmp_path))
    for name, file_lines in lines.groupby("file_name"):
        (tmp_path / "inbox" / f"a+b 100% {name}").write_text(
            "\n".join(file_lines.line) + "\n", encoding="utf-8"
        )
        job.drain()
        simulate_crash_before_last_commit(tmp_path)
    (tmp_path / "sales/batch=1/_SUCCESS").unlink()
    job.drain()

    counts = job.result().toPandas()
    replayed = streams.stream_csv_ingest(spark, hostile_dir).collect()
    assert_same_rows(
        job.result(), [(f"a+b 100% {name}", *rest) for name, *rest in replayed]
    )
    sales = ingest.read_ingested_sales(spark, str(tmp_path))
    assert sales.dtypes == read(spark, hostile_dir, TRAIN).dtypes
    assert sales.count() == counts.accepted_lines.sum()
    assert (
        spark.read.parquet(f"{tmp_path}/quarantine").count()
        == counts.rejected_lines.sum()
        > 0
    )


def test_streaming_features_match_batch_features(spark, hostile_dir, tmp_path):
    sales = read(spark, hostile_dir, TEST)
    write_to_inbox(sales, tmp_path, files=3)
    fitted = serving.Featurizer.load_or_fit(
        spark, f"{tmp_path}/state", lambda: read(spark, hostile_dir, TRAIN)
    )
    serving.encode_features(
        read_inbox_stream(spark, sales.schema, tmp_path), fitted, str(tmp_path)
    ).drain()
    simulate_crash_before_last_commit(tmp_path)

    loaded = serving.Featurizer.load_or_fit(
        spark, f"{tmp_path}/state", lambda: pytest.fail("fitted twice")
    )
    job = serving.encode_features(
        read_inbox_stream(spark, sales.schema, tmp_path), loaded, str(tmp_path)
    )
    job.drain()
    assert_same_rows(job.result(), fitted.transform(sales))
