"""Queries for holdout splits, k-fold assignment and price binning of the training table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from flatworth.functions.numeric import finite
from flatworth.operators import splits
from flatworth.operators.quantiles import QuantileBins
from flatworth.operators.splits import FOLDS, SEED
from flatworth.plans.resales import KEY, PRICE
from flatworth.queries.data import TRAIN, read


def holdout_split(
    spark: SparkSession, data_dir: str, share: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Flag an exact fraction of the sales for validation, using a reproducible random split."""
    train = read(spark, data_dir, TRAIN)
    return train.select(
        KEY,
        "tranc_year",
        splits.holdout(train, KEY, share, seed).alias("is_validation"),
    )


def kfold_assign(
    spark: SparkSession, data_dir: str, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign sales to reproducible random folds whose sizes differ by at most one."""
    train = read(spark, data_dir, TRAIN)
    return train.select(
        KEY, "tranc_year", splits.kfold(train, KEY, folds, seed).alias("fold")
    )


def filter_fold(spark: SparkSession, data_dir: str, fold: int = 0) -> DataFrame:
    """Add a ``role`` column to ``kfold_assign``: validation for rows in ``fold``, training for the rest."""
    role = when(splits.in_fold(fold), "validation").otherwise("training")
    return kfold_assign(spark, data_dir).select(role.alias("role"), "*")


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's price decile with its exact bin edges."""
    prices = read(spark, data_dir, TRAIN).select(KEY, PRICE)
    return QuantileBins.fit(prices, PRICE).transform(prices, PRICE).drop(PRICE)


def approx_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's price decile, using bin edges estimated in a single scan with at most 0.1% rank error."""
    prices = read(spark, data_dir, TRAIN).select(KEY, finite(PRICE).alias(PRICE))
    return QuantileBins.estimate(prices, PRICE).transform(prices, PRICE)


def stratified_kfold(
    spark: SparkSession, data_dir: str, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign sales to reproducible random folds, stratified by price decile."""
    prices = read(spark, data_dir, TRAIN).select(KEY, PRICE)
    bins = QuantileBins.fit(prices, PRICE)
    fold = splits.stratified_kfold(prices, KEY, PRICE, bins, folds, seed)
    return prices.select(KEY, bins.bin(PRICE).alias("bin"), fold.alias("fold"))
