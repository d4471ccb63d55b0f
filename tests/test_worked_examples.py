"""Test reports on small tables against hand-calculated expected values. All sales are synthetic."""

import math
from datetime import date, datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flatworth.queries import correlation, encoding, profiling, scoring, streams
from flatworth.queries.data import FEED, TEST, TRAIN, VALIDATION_LOG, get_table_path
from tests.support import assert_same_rows


@pytest.fixture
def store(small_dir, tmp_path):
    """Provide a table writer that returns the data directory. IDs default to the row index, other columns to null."""

    def write_table(table, columns, *rows):
        records = [
            {"id": row_id, **dict(zip(columns.split(), row, strict=True))}
            for row_id, row in enumerate(rows)
        ]
        schema = pa.schema(
            field.with_nullable(True)
            for field in pq.read_schema(get_table_path(small_dir, table))
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), get_table_path(tmp_path, table)
        )
        return str(tmp_path)

    return write_table


def july_timestamp(day, hour=0):
    return datetime(2021, 7, day, hour, tzinfo=timezone.utc)


def test_prices_by_lease_age(spark, store):
    data_dir = store(
        TRAIN,
        "town tranc_yearmonth lease_commence_date floor_area_sqm resale_price",
        ("A", "2020-01", 2015, 10.0, 300.0),
        ("A", "2020-01", 1979, 10.0, 100.0),
        ("B", "2019-12", 2014, 2.0, 100.0),
        ("A", "2020-13", 2015, 1.0, 999.0),
        ("A", "2020-01", 2015, 0.0, 999.0),
    )
    # Mean price per sqm is 20 in town A and 50 in B, so the five-year-old flats are 1.5x and 1x their town mean.
    expected = [(5, 94, 1, 0, 2, 40.0, 1.25), (41, 58, 0, 1, 1, 10.0, 0.5)]
    assert_same_rows(profiling.lease_age_prices(spark, data_dir), expected)


def test_monthly_prices(spark, store):
    may_rows = [
        (town, "2019-05", price)
        for town, price in (("A", 1.0), (" a", 2.0), ("a\t", 3.0), ("A", 10.0))
    ]
    data_dir = store(
        TRAIN,
        "town tranc_yearmonth resale_price",
        *may_rows,
        ("None", "2020-07", 5.0),
        ("A", "2019/05", 9.0)
    )
    expected = [("a", 2019, 5, 2019 + 5 / 12, 1, 0, 4, 4.0, 2.5)]
    expected += [("missing", 2020, 7, 2020 + 7 / 12, 1, 1, 1, 5.0, 5.0)]
    assert_same_rows(profiling.monthly_price_trend(spark, data_dir), expected)


def test_train_and_test_distributions(spark, store):
    store(TRAIN, "vacancy", (1.0,), (2.0,), (9.0,), (math.nan,))
    data_dir = store(TEST, "vacancy", (0.0,), (1.0,), (9.0,), (10.0,), (None,))
    profile = profiling.train_test_profile(spark, data_dir).where(
        "column_name = 'vacancy'"
    )
    assert_same_rows(profile, [("vacancy", 0.25, 0.2, 4.0, 5.0, 2.0, 5.0, 1.0, 9.0, 2)])


def test_correlation_with_log_price(spark, store):
    rows = [
        (mall_count, math.expm1(log_price))
        for mall_count, log_price in ((None, 1), (1.0, 3), (2.0, 2))
    ]
    data_dir = store(TRAIN, "mall_within_2km resale_price", *rows, (50.0, 0.0))
    actual = correlation.feature_label_correlation(spark, data_dir).where(
        "overlap_rows > 0"
    )
    # The deviations are -1, 0, 1 and -1, 1, 0: the sum of products is 1 and each sum of squares is 2.
    assert_same_rows(actual, [("mall_score", 3, 0.5), ("hawker_score", 3, None)])


def test_encoding_strength(spark, store):
    rows = ("A", 2019, 10.0), ("A", 2019, 20.0), ("A", 2020, 30.0), ("B", 2020, 60.0)
    data_dir = store(TRAIN, "town tranc_year resale_price", *rows)
    # Predictions are 30, 30, 15 and the global mean of 30. Residual and total sums of squares are 1,625 and 1,400.
    expected = [("town", 1, math.sqrt(1625 / 4), 75 / 4, 1 - 1625 / 1400)]
    assert_same_rows(
        encoding.encoding_strength(spark, data_dir).where("column_name = 'town'"),
        expected,
    )


def test_errors_by_price_decile(spark, store):
    store(TRAIN, "resale_price", *((10.0 * i,) for i in range(11)))
    predictions = (
        ("m", 13.0, 10.0),
        ("m", -9.0, -5.0),
        ("m", 12.0, 11.0),
        ("m", 490.0, 500.0),
        ("m", None, 50.0),
    )
    data_dir = store(VALIDATION_LOG, "model_name estimate paid_price", *predictions)
    expected = [
        ("m", 0, 2, -0.5, 3.5, math.sqrt(12.5)),
        ("m", 1, 1, 1.0, 1.0, 1.0),
        ("m", 9, 1, -10.0, 10.0, 10.0),
    ]
    assert_same_rows(scoring.error_by_price_bin(spark, data_dir), expected)


def test_refresh_target_encoding(spark, store):
    store(TRAIN, "town resale_price", ("A", 10.0), ("A", 30.0), ("B", 50.0))
    data_dir = store(
        FEED,
        "event_id revised_at id town resale_price",
        (1, july_timestamp(2), 1, "B", 70.0),
        (2, july_timestamp(1), 1, "A", 999.0),
        (3, july_timestamp(1), 8, "C", 30.0),
        (3, july_timestamp(1), 8, "C", 30.0),
        (4, july_timestamp(3), 0, "A", 0.0),
    )
    changes = encoding.refresh_target_encoding(spark, data_dir).drop("column_name")
    assert_same_rows(
        changes,
        [
            ("A", 1, 10.0, 20.0, 40.0),
            ("B", 2, 60.0, 50.0, 40.0),
            ("C", 1, 30.0, None, 40.0),
        ],
    )


def test_streaming_daily_null_profile(spark, store):
    events = (
        (1, july_timestamp(1, 23), -1.0),
        (1, july_timestamp(1, 23), -1.0),
        (2, july_timestamp(1), math.nan),
        (3, july_timestamp(2), 4.0),
    )
    data_dir = store(FEED, "event_id received_at vacancy", *events)
    expected = [
        (date(2021, 7, 1), "vacancy", 3, 1, 2),
        (date(2021, 7, 2), "vacancy", 1, 0, 0),
    ]
    assert_same_rows(
        streams.stream_null_profile(spark, data_dir).where("column_name = 'vacancy'"),
        expected,
    )
