"""Tests for regression metrics against hand-computed examples."""

import math

from pyspark.sql.functions import col

from flatworth.operators.metrics import (
    average_over_folds,
    regression_metrics,
    rmse_by_fold,
)
from flatworth.session import create_local_df
from tests.support import assert_same_rows


def test_regression_metrics_handle_constant_labels_and_missing_values(spark):
    rows = [
        *(
            ("plain", y, p)
            for y, p in [(1.0, 1.0), (2.0, 2.0), (3.0, 5.0), (900.0, math.nan)]
        ),
        *[("exact", 0.1, 0.1)] * 3,
        *[("off", 0.1, 1.1)] * 3,
        ("unusable", None, 1.0),
    ]
    scores = regression_metrics(
        create_local_df(spark, rows, "model string, y double, p double"),
        "y",
        "p",
        ["model"],
    )
    expected = [
        ("plain", 3, 1, math.sqrt(4 / 3), 2 / 3, -1.0),
        ("exact", 3, 0, 0.0, 0.0, 1.0),
        ("off", 3, 0, 1.0, 1.0, 0.0),
        ("unusable", 0, 1, None, None, None),
    ]
    assert_same_rows(scores, expected)


def test_fold_scores_are_not_weighted_by_fold_size(spark):
    rows = [(0, 0.0, 1.0), *[(1, 0.0, 3.0)] * 5, (2, 0.0, None)]
    scores = rmse_by_fold(
        create_local_df(spark, rows, "fold int, y double, p double"), "y", "p"
    )
    assert_same_rows(scores, [(0, 1, 1.0, 2, 2.0, 1.0), (1, 5, 3.0, 2, 2.0, 1.0)])


def test_duplicate_predictions_do_not_increase_fold_weight(spark):
    rows = [
        (1, 0, 10.0),
        (1, 0, 10.0),
        (1, 1, 40.0),
        (2, 0, math.inf),
        *[(3, 0, 1.5e308)] * 2,
        (3, 1, 1.5e308),
    ]
    averages = average_over_folds(
        create_local_df(spark, rows, "id bigint, fold int, p double"), "id", col("p")
    )
    assert_same_rows(averages, [(1, 2, 25.0), (2, 0, None), (3, 2, 1.5e308)])
