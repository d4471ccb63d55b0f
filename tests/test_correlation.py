"""Tests for correlation, mutual imputation and column pruning against pandas and exact arithmetic."""

import itertools
import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from flatworth.operators.correlation import pairwise_correlation
from flatworth.operators.duplicates import (
    MutualImputer,
    compare_columns,
    classify_correlated_pairs,
)
from flatworth.plans.exploration import run_exploration
from flatworth.queries import cleaning, correlation
from flatworth.queries.data import TRAIN, get_table_path, read
from flatworth.session import create_local_df
from tests.support import assert_same_rows, collect_finite_numeric, values


def exact_pearson_r(a, b):
    rows = [
        (Fraction(x), Fraction(y))
        for x, y in zip(a, b)
        if math.isfinite(x) and math.isfinite(y)
    ]

    def scaled_cov(i, j):
        return len(rows) * sum(r[i] * r[j] for r in rows) - sum(
            r[i] for r in rows
        ) * sum(r[j] for r in rows)

    variance_product = scaled_cov(0, 0) * scaled_cov(1, 1)
    return (
        math.copysign(
            math.sqrt(scaled_cov(0, 1) ** 2 / variance_product), scaled_cov(0, 1)
        )
        if variance_product
        else None
    )


def reference_pairwise_impute(numeric_pdf: pd.DataFrame) -> pd.DataFrame:
    abs_corr = numeric_pdf.corr().abs()
    imputed = numeric_pdf.copy()
    pairs = [
        pair
        for pair in itertools.combinations(numeric_pdf, 2)
        if abs_corr.loc[pair] >= 0.8
    ]
    for pair in sorted(pairs, key=lambda pair: -round(abs_corr.loc[pair], 6)):
        pair_pdf = imputed[list(pair)]
        if np.allclose(*pair_pdf.dropna().to_numpy().T):
            imputed[list(pair)] = pair_pdf.ffill(axis=1).bfill(axis=1)
    return imputed


@pytest.mark.parametrize(("partitions", "batch_rows"), [(1, 10_000), (1, 37), (9, 20)])
def test_correlation_handles_numerical_edge_cases(
    spark, configure, partitions, batch_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rng = np.random.default_rng(3)
    base = rng.normal(size=400)
    is_early = np.arange(400) < 150
    columns = {
        "base": base,
        "offset": 1e9 + base + rng.normal(size=400),
        "constant": np.full(400, 0.1),
        "early_only": np.where(is_early, base**3, np.nan),
        "late_only": np.where(is_early, np.inf, base),
        "constant_early": np.where(is_early, 0.3, 50 + base),
        "wild_late": np.where(is_early, base, 1e14 + 1e9 * base),
        "single": np.where(np.arange(400) == 7, 1.0, np.nan),
    }
    df = spark.createDataFrame(pd.DataFrame(columns)).repartition(partitions)
    pairs = pairwise_correlation(df, list(columns)).collect()
    assert len(pairs) == 36
    for pair in pairs:
        a, b = columns[pair.col_a], columns[pair.col_b]
        assert pair.overlap_rows == (np.isfinite(a) & np.isfinite(b)).sum()
        assert pair.r == pytest.approx(exact_pearson_r(a, b), abs=1e-7), pair


def test_compare_columns_reports_approximate_and_exact_matches(spark):
    rows = [(100000.0, 100000.5, None), (None, None, 1.0), (1.0, None, None)]
    df = create_local_df(spark, rows, "a double, b double, c double")
    compared = compare_columns(df, [("a", "b"), ("a", "c")])
    match_flags = compared.select(
        "col_b", "close_everywhere", "close_on_overlap", "identical_on_overlap"
    )
    assert_same_rows(match_flags, [("b", False, True, False), ("c", False, None, None)])


def test_report_is_empty_without_highly_correlated_pairs(spark):
    df = spark.range(100).selectExpr("id AS a", "id % 2 AS b")
    report = classify_correlated_pairs(df, pairwise_correlation(df, ["a", "b"]))
    assert report.collect() == [] and dict(report.dtypes)["abs_r"] == "double"


def test_imputed_values_propagate_to_later_pairs(spark):
    schema = "id bigint, a double, b double, c double"
    df = create_local_df(
        spark, [(0, 1.0, 1.0, 1.0), (1, 2.0, None, None), (2, None, None, 3.0)], schema
    )
    imputed = MutualImputer.fit(df, "abc", [("a", "b"), ("b", "c")]).transform(
        df, "fills"
    )
    assert_same_rows(
        imputed, [(0, 1.0, 1.0, 1.0, 0), (1, 2.0, 2.0, 2.0, 2), (2, None, 3.0, 3.0, 1)]
    )


def test_pair_is_skipped_when_earlier_imputation_causes_mismatch(spark):
    schema = "id bigint, a double, b double, c double"
    df = create_local_df(
        spark, [(0, 1.0, 1.0, 1.0), (1, 2.0, None, 9.0), (2, 4.0, 4.0, None)], schema
    )
    imputed = MutualImputer.fit(df, "abc", [("a", "b"), ("b", "c")]).transform(df)
    assert (values(imputed, "b"), values(imputed, "c")) == ([1, 2, 4], [1, 9, None])


@pytest.mark.parametrize("folder", ["medium_dir", "hostile_dir"])
def test_mutual_imputation_matches_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    numeric_pdf = collect_finite_numeric(read(spark, data_dir, TRAIN))
    expected = reference_pairwise_impute(numeric_pdf)
    expected["filled_count"] = expected.count(axis=1) - numeric_pdf.count(axis=1)
    assert expected.filled_count.sum() > 0
    pd.testing.assert_frame_equal(
        collect_finite_numeric(correlation.mutual_impute(spark, data_dir)),
        expected.astype(float),
    )


def test_pruning_keeps_first_column_of_each_correlated_group(spark, medium_dir):
    train = read(spark, medium_dir, TRAIN)
    abs_corr = collect_finite_numeric(train.drop("resale_price")).corr().abs()
    retained_cols, expected = [], []
    for name in abs_corr:
        correlated_cols = [
            other for other in retained_cols if abs_corr.loc[name, other] >= 0.95
        ]
        if correlated_cols:
            expected.append(
                (
                    name,
                    False,
                    correlated_cols[0],
                    float(abs_corr.loc[name, correlated_cols[0]]),
                )
            )
        else:
            expected.append((name, True, None, None))
            retained_cols.append(name)
    assert_same_rows(correlation.prune_redundant_columns(spark, medium_dir), expected)
    assert_same_rows(
        correlation.pruned_table(spark, medium_dir),
        train.drop(*set(abs_corr) - set(retained_cols)),
    )


def test_exploration_cleaning_matches_reference(spark, hostile_dir):
    cleaned = cleaning.eda_clean_job(spark, hostile_dir)
    train = read(spark, hostile_dir, TRAIN)
    numeric_pdf = collect_finite_numeric(
        train.drop("mid_storey", "floor_area_sqft", "lease_commence_date")
    )
    pd.testing.assert_frame_equal(
        collect_finite_numeric(cleaned),
        reference_pairwise_impute(numeric_pdf).drop(columns="year_completed"),
    )
    text_df = cleaning.clean_text_nullify(spark, hostile_dir)
    assert_same_rows(cleaned.select(text_df.columns), text_df)


def test_exploration_reports_reflect_imputation(spark, small_dir, tmp_path):
    with_duplicate_col = read(spark, small_dir, TRAIN).selectExpr(
        "*", "mid_storey AS storey"
    )
    with_duplicate_col.write.parquet(get_table_path(str(tmp_path), TRAIN))
    reports = run_exploration(
        spark, get_table_path(str(tmp_path), TRAIN), f"{tmp_path}/out"
    ).reports
    assert sorted(reports) == sorted(
        path.parent.name for path in tmp_path.glob("out/reports/*/_SUCCESS")
    )
    assert all(report.count() for report in reports.values())
    nulls_before, nulls_after = (
        reports[f"nulls_{stage}_filling"]
        .where("column_name = 'mid'")
        .first()
        .null_count
        for stage in ("before", "after")
    )
    assert (
        nulls_before
        > nulls_after
        == with_duplicate_col.where("mid IS NULL AND storey IS NULL").count()
    )
    assert (
        reports["still_correlated"]
        .where("col_b = 'storey'")
        .first()
        .identical_on_overlap
    )
