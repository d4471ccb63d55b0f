"""Test that splits have exact sizes, are pseudorandom, and depend only on the keys and seed."""

import math

import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, lit

from flatworth.operators import splits
from flatworth.operators.quantiles import QuantileBins
from flatworth.queries import splits as queries
from tests.support import assert_same_rows, final_plan, values


@pytest.mark.parametrize(
    ("rows", "share", "held"),
    [(0, 0.2, 0), (1, 0.2, 1), (100, 0.07, 7), (5001, 0.2, 1001)],
)
def test_holdout_size_is_exact_fraction_rounded_up(spark, rows, share, held):
    df = spark.range(rows)
    assert df.where(splits.holdout(df, "id", share)).count() == held


@pytest.mark.parametrize(("rows", "folds"), [(3, 5), (5, 5), (10_003, 5), (100, 7)])
def test_fold_sizes_differ_by_at_most_one(spark, rows, folds):
    df = spark.range(rows).select(col("id").cast("string"))
    fold_ids = values(df.withColumn("fold", splits.kfold(df, "id", folds)), "fold")
    sizes = [fold_ids.count(fold) for fold in range(folds)]
    assert sum(sizes) == rows and max(sizes) - min(sizes) <= 1


def test_folds_depend_on_keys_and_seed_not_physical_layout(spark):
    def assign_folds(df, seed=42):
        return values(df.withColumn("fold", splits.kfold(df, "id", seed=seed)), "fold")

    df = spark.range(2000)
    repartitioned_df = (
        df.select(col("id").cast("int"))
        .repartition(13)
        .sortWithinPartitions(desc("id"))
    )
    assert (
        assign_folds(df) == assign_folds(repartitioned_df) != assign_folds(df, seed=43)
    )


def test_holdout_and_folds_are_independent_of_year_id_and_each_other(spark, medium_dir):
    df = queries.holdout_split(spark, medium_dir).join(
        queries.kfold_assign(spark, medium_dir), ["id", "tranc_year"]
    )
    sales = df.toPandas()
    assert sales.is_validation.sum() == math.ceil(0.2 * len(sales))
    for group_key in (sales.tranc_year, pd.qcut(sales.id, 4, labels=False)):
        for _, group in sales.groupby(group_key):
            if len(group) >= 1000:
                assert 0.14 < group.is_validation.mean() < 0.26
                assert group.fold.value_counts(normalize=True).between(0.14, 0.26).all()
    assert sales.groupby("fold").is_validation.mean().between(0.16, 0.24).all()


def test_stratified_folds_are_balanced_per_bin_and_overall(spark, hostile_dir):
    folds_df = queries.stratified_kfold(spark, hostile_dir)
    assert_same_rows(
        folds_df.select("id", "bin"),
        queries.quantile_bins(spark, hostile_dir).select("id", "bin"),
    )
    sales = folds_df.toPandas().fillna(-1)
    sizes = pd.crosstab(sales["bin"], sales.fold, margins=True).drop(columns="All")
    assert -1 in sizes.index and list(sizes.columns) == [0, 1, 2, 3, 4]
    assert (sizes.max(axis=1) - sizes.min(axis=1) <= 1).all()


def test_constant_label_forms_single_stratum(spark):
    df = spark.range(11).withColumn("y", lit(1.0))
    fold = splits.stratified_kfold(df, "id", "y", QuantileBins.fit(df, "y"))
    assert sorted(row["count"] for row in df.groupBy(fold).count().collect()) == [
        2,
        2,
        2,
        2,
        3,
    ]


def test_train_and_validation_folds_cover_all_rows(spark, small_dir):
    split_df = queries.filter_fold(spark, small_dir, fold=3)
    assert_same_rows(split_df.drop("role"), queries.kfold_assign(spark, small_dir))
    assert all(
        (row.role == "validation") == (row.fold == 3) for row in split_df.collect()
    )


def test_approx_holdout_size_is_within_tolerance(spark):
    df = spark.range(20_000)
    assert df.where(splits.approx_holdout(df, "id", 0.1)).count() == pytest.approx(
        2000, rel=0.1
    )


def test_invalid_split_parameters_raise(spark):
    with pytest.raises(ValueError):
        splits.holdout(spark.range(5), "id", 1.5)
    with pytest.raises(ValueError):
        splits.kfold(spark.range(5), "id", folds=1)


def test_stratified_kfold_does_not_shuffle(spark, small_dir):
    assert "Exchange" not in final_plan(queries.stratified_kfold(spark, small_dir))
