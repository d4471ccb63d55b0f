"""Edge-case tests for row-level column expressions."""

import math

import pytest
from pyspark.sql.functions import col, expr

from flatworth.functions import dates, geo, housing
from flatworth.functions.numeric import (
    clip,
    finite,
    is_close,
    parse_bigint_sql,
    parse_double,
)
from flatworth.functions.sqltext import literal, quoted
from flatworth.plans import features
from flatworth.session import create_local_df

NAN, INF = math.nan, math.inf


def evaluate(spark, column_fn, schema, rows):
    df = create_local_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )
    return [row[0] for row in df.select(column_fn(*map(col, df.columns))).collect()]


def test_sql_literals_and_identifiers_round_trip(spark):
    constants = [
        None,
        "it's \\ `x`\n",
        -(2**63),
        0.1,
        5e-324,
        -1.7976931348623157e308,
        INF,
    ]
    assert (
        list(spark.range(1).selectExpr(*map(literal, constants)).first()) == constants
    )
    assert spark.range(1).toDF("3a.b `c`").selectExpr(quoted("3a.b `c`")).columns == [
        "3a.b `c`"
    ]


def test_finite_maps_nan_and_infinity_to_null(spark):
    assert evaluate(spark, finite, "x double", [1.5, NAN, INF, -INF, None]) == [
        1.5,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(spark, finite, "x bigint", [-(2**63)]) == [-(2.0**63)]


def test_clip_returns_null_for_missing_values(spark):
    clipped = evaluate(
        spark, lambda x: clip(x, 1.0, 2.0), "x double", [-INF, 1.5, INF, NAN, None]
    )
    assert clipped == [1.0, 1.5, 2.0, None, None]


def test_is_close_tolerance_is_relative_to_second_value(spark):
    rows = [(100000.0, 100000.5), (1.0, 1.1), (0.0, 1e-9), (None, 1.0)]
    assert evaluate(spark, is_close, "a double, b double", rows) == [
        True,
        False,
        True,
        None,
    ]


def test_parse_double_accepts_only_finite_decimal_strings(spark):
    valid = {
        "050004": 50004,
        " 7.60E+05 ": 760000,
        "5.": 5,
        ".5": 0.5,
        "-1e-2": -0.01,
        "+3": 3,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "NIL",
        "NaN",
        "Infinity",
        "1,000",
        "1d",
        "0x10",
        "1e999",
    ]
    invalid += ["\t5", "5\n", "1.2.3", "\u0665"]
    parsed = evaluate(
        spark, lambda _: parse_double("x"), "x string", [*valid, *invalid]
    )
    assert parsed == [*valid.values()] + [None] * len(invalid)


def test_parse_bigint_accepts_only_64_bit_integers(spark):
    inputs = [
        " -9223372036854775808 ",
        "+7",
        "9223372036854775808",
        "3.0",
        "1e3",
        "-",
        "",
    ]
    parsed = evaluate(spark, lambda _: expr(parse_bigint_sql("x")), "x string", inputs)
    assert parsed == [-(2**63), 7, None, None, None, None, None]


def test_haversine(spark):
    schema = "a double, b double, c double, d double"
    rows = [
        (0, 0, 0, 0),
        (0, 0, 0, 1),
        (0, 1, 0, 0),
        (0, 0, 0, 180),
        (12.3, 4.5, -12.3, -175.5),
        (100, 0, 80, 180),
    ]
    expected = [0, 111.194927, 111.194927, 20015.086796, 20015.086796, 0]
    assert evaluate(spark, geo.haversine_km, schema, rows) == pytest.approx(
        expected, abs=1e-3
    )
    assert (
        evaluate(
            spark,
            geo.haversine_km,
            schema,
            [(None, 0, 0, 0), (0, NAN, 0, 0), (0, 0, INF, 0)],
        )
        == [None] * 3
    )


def test_market_period_boundaries(spark):
    months = [
        "2019-04",
        "2019-05",
        "2019-12",
        "2020-06",
        "2020-07",
        "2020-13",
        "2020-07\n",
        " 2020-07",
        None,
    ]
    derived = features.derive_features(
        create_local_df(spark, zip(months), "tranc_yearmonth string"),
        features.TIME_FEATURES,
    ).collect()
    flags = [(row.is_post_2019_rules, row.is_covid_surge) for row in derived]
    assert flags == [(0, 0), (1, 0), (1, 0), (1, 0), (1, 1)] + [(0, 0)] * 4
    assert derived[2].time_index == 2020.0
    assert {row.year for row in derived[5:]} == {None}


def test_lease_flags_and_logarithm(spark):
    ages = [4, 5, 9, 10, 40, 41, None]
    assert evaluate(spark, housing.is_premium_age, "age bigint", ages) == [
        0,
        1,
        1,
        0,
        0,
        0,
        0,
    ]
    assert evaluate(spark, housing.is_past_lease_cliff, "age bigint", ages) == [
        0,
        0,
        0,
        0,
        0,
        1,
        0,
    ]
    log_values = evaluate(spark, housing.lease_log, "years bigint", [-3, 0, 9, None])
    assert log_values == [0, 0, pytest.approx(math.log(10)), None]


def test_out_of_range_inputs_return_null_without_raising(spark):
    assert evaluate(
        spark, housing.flat_age, "sale int, lease bigint", [(2020, -(2**63))]
    ) == [None]
    assert evaluate(
        spark, housing.school_prestige, "a double, b double", [(200.0, -0.5)]
    ) == [None]
    assert evaluate(
        spark, housing.convenience_friction, "a double, b double", [(3.0, -1.0)]
    ) == [None]


def test_postal_sector_restores_leading_zeros(spark):
    codes = ["760151", "50004", "NIL", None, "missing", " 760151"]
    assert evaluate(spark, housing.postal_sector, "postal string", codes) == [
        "76",
        "05",
        "00",
        "00",
        "mi",
        " 7",
    ]


def test_amenity_score_treats_nulls_as_zero(spark):
    rows = [(1.0, 2.0, 5.0), (None, None, 4.0)]
    assert evaluate(
        spark, housing.amenity_score, "a double, b double, c double", rows
    ) == [12, 4]


def test_utc_date_and_month_ignore_session_time_zone(spark):
    timestamps = [
        "2021-07-31T23:59:59.9Z",
        "2021-08-01T00:00:00Z",
        "1969-12-31T23:59:59.5Z",
    ]
    days = evaluate(
        spark, lambda x: dates.utc_date(x.cast("timestamp")), "x string", timestamps
    )
    assert [day.isoformat() for day in days] == [
        timestamp[:10] for timestamp in timestamps
    ]
    months = evaluate(
        spark, lambda x: dates.utc_month(x.cast("timestamp")), "x string", timestamps
    )
    assert months == ["2021-07", "2021-08", "1969-12"]


def test_features_with_missing_input_columns_are_null_or_omitted(spark):
    (row,) = features.add_base_features(
        create_local_df(spark, [(1, 200.0)], "id bigint, cutoff_point double"), {}
    ).collect()
    assert (
        row.year,
        row.flat_age_at_sale,
        row.dist_to_cbd,
        row.prestige_cbd_interaction,
    ) == (None,) * 4
    assert (row.is_covid_surge, row.is_mop_premium) == (0, 0)
    assert not {
        "sec_sch_prestige_index",
        "convenience_friction",
        "postal_sector",
        "latitude",
    } & set(row.asDict())


def test_string_lease_year_is_parsed(spark):
    rows = [("2020-01", "1990"), ("2020-01", "unknown")]
    sales = create_local_df(
        spark, rows, "tranc_yearmonth string, lease_commence_date string"
    )
    assert [
        row.flat_age_at_sale
        for row in features.derive_features(sales, features.AGE_FEATURES).collect()
    ] == [30, None]
