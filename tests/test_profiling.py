"""Test column profiling on empty tables and the physical plans that queries produce."""

import math
import re

import pytest

from flatworth.operators import (
    categories,
    correlation,
    duplicates,
    profiling,
    quantiles,
)
from flatworth.queries import get_queries
from flatworth.session import create_local_df
from tests.support import assert_same_rows, final_plan


@pytest.fixture(scope="module")
def empty(spark):
    return create_local_df(spark, [], "x double, k string")


def exclude_broadcast_subtrees(plan):
    """Return the plan without the operators below broadcast stages, leaving the main table's path."""
    main_lines, broadcast_depth = [], math.inf
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if depth <= broadcast_depth:
            broadcast_depth = depth if "BroadcastQueryStage" in line else math.inf
            main_lines.append(line)
    return "\n".join(main_lines)


def test_empty_table_reports_one_row_per_column(empty):
    profile = profiling.profile_values(empty, ["x"])
    assert_same_rows(profiling.null_counts(profile), [("x", 0, None, 1)])
    assert_same_rows(profiling.detect_binary_columns(profile), [("x", True, True)])
    assert_same_rows(profiling.approx_cardinality(empty, ["k"]), [("k", 0, 0)])
    assert_same_rows(quantiles.approx_medians(empty, ["x"]), [("x", 0, 0, None)])
    assert_same_rows(
        profiling.compare_distributions(empty, empty, ["x"]), [("x", *[None] * 8, 0)]
    )
    assert_same_rows(categories.text_cleaning_report(empty, ["k"]), [("k", *[0] * 6)])
    assert_same_rows(
        categories.category_cardinality(empty, empty, ["k"]),
        [("k", 0, 0, False, 0, 0, None, 0)],
    )


def test_empty_table_reports_one_row_per_column_pair(empty):
    matrix = correlation.correlation_matrix(
        correlation.pairwise_correlation(empty, ["x"])
    )
    assert_same_rows(matrix, [("x", "x", 0, None)])
    comparison_df = duplicates.compare_columns(empty, [("x", "x")])
    assert_same_rows(
        comparison_df.select("overlap_rows", "close_everywhere", "close_on_overlap"),
        [(0, True, None)],
    )


@pytest.mark.parametrize(
    "name",
    [
        "clean_table",
        "score_features",
        "cv_prepare",
        "main_model_inputs",
        "target_encode_oof",
        "fill_median",
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(spark, small_dir, name):
    plan = final_plan(get_queries()[name](spark, small_dir))
    assert "Python" not in plan and "Arrow" not in plan
    main_plan = exclude_broadcast_subtrees(plan)
    assert "FileScan" in main_plan and not re.search(
        "Exchange|(?<!BroadcastHash)Join", main_plan
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = final_plan(get_queries()["lease_age_prices"](spark, small_dir))
    assert plan.count("FileScan") == 1 and "GreaterThan(resale_price,0.0)" in plan
    assert plan.partition("ReadSchema: struct<")[2].partition(">")[0].count(":") == 5
