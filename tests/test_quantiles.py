"""Compare exact and approximate order statistics against sort-based reference results."""

import math
import statistics
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from flatworth.operators import profiling
from flatworth.operators.quantiles import (
    QuantileBins,
    approx_quantiles,
    exact_quantiles,
    grouped_median,
)
from flatworth.operators.ranking import ensure_row_id, number_rows
from flatworth.queries import profiling as profiling_queries
from flatworth.queries import splits as split_queries
from flatworth.queries.data import TRAIN, read
from flatworth.session import create_local_df
from tests.support import assert_same_rows, values

DECILES = [Fraction(k, 10) for k in range(11)]


def create_indexed_df(spark, items):
    return create_local_df(spark, enumerate(items), "id bigint, x double")


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=2, max_size=40)
)
def test_exact_quantiles_match_sorted_values_at_every_rank(spark, items):
    probabilities = [Fraction(rank, len(items) - 1) for rank in range(len(items))]
    df = create_indexed_df(spark, [*items, None, math.nan, -math.inf])
    assert exact_quantiles(df, ["x"], probabilities) == {"x": sorted(items)}


def test_multi_pass_quantiles_are_exact_on_clustered_and_skewed_columns(spark):
    rng = np.random.default_rng(1)
    columns = {
        "offset": 1e9 + rng.random(5000),
        "hot": np.where(rng.random(5000) < 1 / 3, 0.25, rng.normal(size=5000)),
        "tailed": rng.standard_cauchy(5000) ** 5,
    }
    df = create_local_df(
        spark, zip(*columns.values()), "offset double, hot double, tailed double"
    ).repartition(7)
    actual = exact_quantiles(df, list(columns), DECILES, fan_out=8)
    for name, items in columns.items():
        assert actual[name] == pytest.approx(
            np.quantile(items, np.linspace(0, 1, 11)), rel=1e-12
        )


@pytest.mark.parametrize(
    ("items", "count", "edges", "bins"),
    [
        ([1, 1, 1, 1, 2, 3, 4, 10], 4, (1, 1.5, 3.25, 10), [0, 0, 0, 0, 1, 1, 2, 2]),
        ([1, 2, 3, math.inf], 2, (1, 2, 3), [0, 0, 1, None]),
        ([7, 7], 10, (7,), [None, None]),
        ([None], 10, (), [None]),
    ],
)
def test_bins_are_right_closed_with_deduplicated_edges(
    spark, items, count, edges, bins
):
    df = create_indexed_df(spark, items)
    fitted = QuantileBins.fit(df, "x", count)
    assert fitted.edges == edges
    assert values(fitted.transform(df, "x"), "bin") == bins


def test_grouped_median_handles_groups_spanning_partitions(spark, as_if_large):
    rng = np.random.default_rng(2)
    groups = {
        "hot": rng.random(3000),
        "ties": rng.integers(0, 4, 500),
        None: [1, 2, 3, 10],
        "one": [5],
    }
    rows = [(name, float(x)) for name, items in groups.items() for x in items] + [
        ("none", math.nan)
    ]
    expected = [
        (name, len(x), float(np.mean(x)), float(statistics.median(x)))
        for name, x in groups.items()
    ]
    assert_same_rows(
        grouped_median(create_local_df(spark, rows, "g string, x double"), ["g"], "x"),
        expected,
    )


def test_rows_are_numbered_across_range_partitions_and_within_groups(
    spark, as_if_large
):
    df = spark.range(1000).select(
        expr("if(id < 900, 'a', 'b')").alias("g"), (col("id") * 7).alias("k")
    )
    assert values(number_rows(df.repartition(5), ["k"], "n"), "n", "k") == list(
        range(1000)
    )
    assert values(number_rows(df, ["k"], "n", within="g"), "n", "k") == [
        *range(900),
        *range(100),
    ]
    assert number_rows(df.limit(0), ["k"], "n").count() == 0


def test_ensure_row_id_preserves_existing_ids(spark):
    assert values(ensure_row_id(spark.range(5, 8), ["id"]), "id") == [5, 6, 7]


def test_sketches_stay_within_error_bounds_after_compression(spark):
    num_rows = 1_500_000
    df = spark.range(0, num_rows, 1, 30).selectExpr("id", "string(id DIV 3) AS text")
    (actual,) = approx_quantiles(df, ["id"], [k / 10 for k in range(11)]).collect()
    assert actual.quantiles == pytest.approx(
        [num_rows * k / 10 for k in range(11)], abs=0.001 * num_rows
    )
    assert (actual.quantiles[0], actual.quantiles[-1]) == (0, num_rows - 1)
    estimates = values(
        profiling.approx_cardinality(df, df.columns), "approx_distinct", "column_name"
    )
    assert estimates == pytest.approx([num_rows, num_rows / 3], rel=0.05)


def test_approx_profiles_match_pandas_on_edge_case_data(spark, hostile_dir):
    train = read(spark, hostile_dir, TRAIN).toPandas()
    for name, valid_count, estimate in profiling_queries.approx_cardinality(
        spark, hostile_dir
    ).collect():
        assert valid_count == train[name].count()
        assert estimate == pytest.approx(train[name].nunique(), rel=0.05, abs=2)
    for name, valid_count, missing_count, median in profiling_queries.approx_medians(
        spark, hostile_dir
    ).collect():
        finite = train[name][np.isfinite(train[name].astype(float))]
        assert (valid_count, missing_count, median is None) == (
            len(finite),
            len(train) - len(finite),
            finite.empty,
        )
        assert (
            finite.empty
            or max((finite < median).sum(), (finite > median).sum())
            <= 0.501 * valid_count + 1
        )


def test_approx_bins_bound_prices_and_are_balanced(spark, hostile_dir):
    binned = split_queries.approx_quantile_bins(spark, hostile_dir).toPandas()
    assert binned["bin"].isna().equals(binned.resale_price.isna())
    valid = binned.dropna()
    assert (
        (valid.resale_price > valid.lower_edge)
        | (valid.resale_price == valid.resale_price.min())
    ).all()
    assert (valid.resale_price <= valid.upper_edge).all()
    assert (
        valid["bin"].value_counts().between(0.08 * len(valid), 0.12 * len(valid)).all()
    )
