"""Tests for column handling, text cleaning, imputation, type narrowing and scaling on small tables."""

import math

import pytest

from flatworth.operators import cleaning, columns
from flatworth.operators.narrowing import narrow_types
from flatworth.operators.scaling import Scaler
from flatworth.queries import cleaning as cleaning_queries
from flatworth.queries.data import TRAIN, read
from flatworth.session import create_local_df
from tests.support import assert_same_rows, values


def create_indexed_df(spark, items, dtype):
    return create_local_df(spark, enumerate(items), f"id bigint, x {dtype}")


def test_drop_columns_matches_names_exactly(spark):
    df = create_local_df(
        spark, [(1.0, 2, "a")], "Latitude double, `3.room` bigint, town string"
    )
    assert columns.drop_columns(df, ["latitude", "town"]).columns == [
        "Latitude",
        "3.room",
    ]
    assert columns.drop_text_columns(df).columns == ["Latitude", "3.room"]
    with pytest.raises(KeyError):
        columns.drop_columns(df, ["latitude"], strict=True)


def test_align_columns_reorders_fills_and_drops(spark):
    df = create_local_df(
        spark, [("x", "2.5", 1), ("y", "soon", 2)], "extra string, b string, a bigint"
    )
    aligned = columns.align_columns(
        df, {"a": "bigint", "b": "double", "c": "double", "d": "string"}
    )
    assert aligned.columns == ["a", "b", "c", "d"]
    assert_same_rows(aligned, [(1, 2.5, 0.0, "0"), (2, None, 0.0, "0")])


def test_mark_and_nullify_missing_text_differ_in_normalization_order(spark):
    df = create_indexed_df(
        spark, [" Ab ", "none", "", None, " NULL ", " ", "\u3000A  \u00c9\t "], "string"
    )
    expected_marked = ["ab", "missing", "missing", "missing", "null", "", "a  \u00e9"]
    assert values(cleaning.mark_missing_text(df, ["x"]), "x") == expected_marked
    assert values(cleaning.nullify_missing_text(df, ["x"]), "x") == [
        "ab",
        None,
        None,
        None,
        None,
        None,
        "a  \u00e9",
    ]


def test_yes_no_mapping(spark):
    text_df = create_indexed_df(spark, ["Y", "N", "y", "1", None], "string")
    numeric_df = create_indexed_df(spark, [1, 0, None], "bigint")
    assert values(cleaning.map_yes_no(text_df, ["x", "absent"]), "x") == [1, 0, 0, 0, 0]
    assert values(cleaning.map_yes_no(text_df, ["x"], ignore_case=True), "x") == [
        1,
        0,
        1,
        0,
        0,
    ]
    assert values(cleaning.map_yes_no(numeric_df, ["x"]), "x") == [1, 0, 0]
    assert values(cleaning.map_yes_no(numeric_df, ["x"], accept_one=False), "x") == [
        0,
        0,
        0,
    ]


def test_fractional_median_is_not_truncated(spark):
    df = create_indexed_df(spark, [1, 2, 3, 10, None], "bigint")
    assert values(cleaning.fill_median(df, ["x"]), "x") == [1, 2, 3, 10, 2.5]


def test_column_without_finite_values_stays_null(spark):
    df = create_indexed_df(spark, [math.nan, math.inf, None], "double")
    assert values(cleaning.fill_median(df, ["x"]), "x") == [None, None, None]


@pytest.mark.parametrize(
    ("items", "kind", "narrow"),
    [
        ([1.0, 2.0], "double", "bigint"),
        ([1.0, 2.5], "double", "double"),
        ([2.0, None], "double", "double"),
        ([2.0, math.inf], "double", "double"),
        ([2.0, 2.0**63], "double", "double"),
        ([2.0, -(2.0**63)], "double", "bigint"),
        ([0.0, 1.0, None], "double", "tinyint"),
        ([None], "double", "tinyint"),
        ([2**63 - 1, None], "bigint", "bigint"),
    ],
)
def test_narrow_types_preserves_values(spark, items, kind, narrow):
    narrowed = narrow_types(create_indexed_df(spark, items, kind), ["x"])
    assert_same_rows(narrowed.report, [("x", kind, narrow)])
    assert dict(narrowed.table.dtypes)["x"] == narrow
    assert values(narrowed.table, "x") == items


def test_narrowed_table_casts_back_to_original(spark, hostile_dir):
    train = read(spark, hostile_dir, TRAIN)
    restored = columns.align_columns(
        cleaning_queries.narrowed_table(spark, hostile_dir), dict(train.dtypes)
    )
    assert_same_rows(
        restored, train.replace(math.nan, None, columns.float_columns(train))
    )


@pytest.mark.parametrize(
    ("items", "expected"),
    [
        ([1.0, 2.0, 3.0, 10.0, math.nan], (4, 4.0, 3.535534)),
        ([1e12 + delta for delta in (1, 2, 3, 10)], (4, 1e12 + 4, 3.535534)),
        ([0.1] * 7, (7, 0.1, 1.0)),
        ([None], (0, None, None)),
    ],
)
def test_scaler_uses_population_stddev(spark, items, expected):
    assert tuple(
        Scaler.fit(create_indexed_df(spark, items, "double"), ["x"]).scales["x"]
    ) == pytest.approx(expected)


def test_saved_scaler_standardizes_new_data(spark, tmp_path):
    Scaler.fit(create_indexed_df(spark, [1.0, 3.0], "double"), ["x"]).save(
        spark, f"{tmp_path}/scaler.json"
    )
    scaler = Scaler.load(spark, f"{tmp_path}/scaler.json")
    assert values(
        scaler.transform(create_indexed_df(spark, [5.0, math.inf], "double")), "x"
    ) == [3.0, None]
