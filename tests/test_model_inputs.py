"""Compare the model input tables against a pandas reference implementation."""

import numpy as np
import pandas as pd
import pytest

from flatworth.plans import model_inputs, resales
from flatworth.queries import cleaning, features
from flatworth.queries.data import TEST, TRAIN, read
from tests.support import collect_finite_numeric, out_of_fold_means


def to_pandas_by_id(df):
    return df.toPandas().set_index("id").sort_index()


def test_holdout_inputs_match_cleaned_table(spark, hostile_dir):
    inputs = to_pandas_by_id(features.main_model_inputs(spark, hostile_dir))
    train = inputs[inputs.dataset == "train"]
    test = inputs[inputs.dataset == "test"]
    cleaned = to_pandas_by_id(
        resales.filter_positive_prices(cleaning.clean_table(spark, hostile_dir))
    )
    assert (
        list(inputs.select_dtypes(object)) == ["dataset"]
        and len(test) == read(spark, hostile_dir, TEST).count()
    )

    for name in resales.MARKET_CATEGORIES:
        expected = out_of_fold_means(cleaned[name], train.resale_price, train.fold)
        assert list(train[f"{name}_te"]) == pytest.approx(expected)
    schools = cleaned[list(resales.SCHOOL_COLUMNS)].assign(
        pri_sch_affiliation=(cleaned.pri_sch_affiliation == 1) * 1.0
    )
    z_scores = (schools - schools.mean()) / schools.std(ddof=0)
    assert list(train.school_score) == pytest.approx(list(z_scores @ [-1, 1, 1, 1]))
    assert list(train.mall_distance_score) == list(-cleaned.mall_nearest_distance)
    assert inputs.flat_age_at_sale.isna().all() and not inputs.commercial.any()


def test_tuned_inputs_encode_tuned_features(spark, hostile_dir):
    inputs = to_pandas_by_id(features.tuned_model_inputs(spark, hostile_dir))
    train = inputs[inputs.dataset == "train"]
    test = inputs[inputs.dataset == "test"]
    featurized = to_pandas_by_id(
        resales.filter_positive_prices(features.tuned_features(spark, hostile_dir))
    )
    raw_test = to_pandas_by_id(read(spark, hostile_dir, TEST))

    for name in model_inputs.TUNED_PRICE_CATEGORIES:
        expected = out_of_fold_means(
            featurized[name], featurized.resale_price, train.fold
        )
        assert list(train[f"{name}_val"]) == pytest.approx(expected)
    means = featurized.groupby("pri_sch_name").resale_price.mean()
    expected = raw_test.pri_sch_name.map(means).fillna(featurized.resale_price.mean())
    assert list(test.pri_sch_name_val) == pytest.approx(list(expected))
    for name in model_inputs.TUNED_RANK_CATEGORIES:
        labels = pd.concat([featurized[name], raw_test[name]]).fillna("nan")
        assert [*train[name], *test[name]] == list(
            map(sorted(set(labels)).index, labels)
        )
    pd.testing.assert_series_equal(
        train.prestige_cbd_interaction, featurized.prestige_cbd_interaction
    )


def test_split_features_label_separates_label_and_imputes_missing_values(
    spark, hostile_dir
):
    numeric_pdf = collect_finite_numeric(read(spark, hostile_dir, TRAIN)).query(
        "resale_price > 0"
    )
    label = numeric_pdf.pop("resale_price")
    actual = to_pandas_by_id(features.split_features_label(spark, hostile_dir))
    expected = []
    for _, column in numeric_pdf.dropna(axis=1, how="all").items():
        expected += (
            [column.fillna(column.mean()), column.isna()]
            if column.hasnans
            else [column]
        )
    np.testing.assert_allclose(
        np.stack(actual.features), np.column_stack(expected), rtol=1e-9
    )
    np.testing.assert_allclose(actual.label, np.log1p(label))
