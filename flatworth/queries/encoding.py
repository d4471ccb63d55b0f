"""Queries for categorical encoding: target encoding, label encoding and size-capped indexing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flatworth.functions.housing import postal_sector
from flatworth.operators import target_encoding
from flatworth.operators.category_encoding import CategoryIndexer, LabelEncoder
from flatworth.operators.columns import union_tables, text_columns
from flatworth.operators.splits import kfold
from flatworth.operators.target_encoding import TargetEncoder
from flatworth.plans import feed
from flatworth.plans.model_inputs import TUNED_PRICE_CATEGORIES, TUNED_RANK_CATEGORIES
from flatworth.plans.resales import KEY, MARKET_CATEGORIES, PRICE
from flatworth.queries.data import FEED, TRAIN, read, load_train_and_test
from flatworth.session import new_run_dir

SALE_YEAR = "tranc_year"


def target_encode_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a target encoder on all string columns; return the category means and the global fallback."""
    encoder = TargetEncoder.fit(read(spark, data_dir, TRAIN), PRICE)
    encoder.save(new_run_dir(spark, "target-encoder"))
    means = encoder.means().withColumnRenamed("mean", "mean_price")
    return means.withColumn("overall_mean", lit(encoder.overall_mean).cast("double"))


def target_encode_oof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode the training table's market categories out of fold, using five random folds."""
    train = read(spark, data_dir, TRAIN)
    sales = train.select(
        KEY, kfold(train, KEY).alias("fold"), *MARKET_CATEGORIES, PRICE
    )
    return TargetEncoder.fit(
        sales, PRICE, MARKET_CATEGORIES, "fold"
    ).transform_out_of_fold(sales.drop(PRICE), KEY)


def target_encode_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode the training table's schools, postal sector and address out of fold, with sale years as folds."""
    columns = [*TUNED_PRICE_CATEGORIES, "address"]
    train = read(spark, data_dir, TRAIN).withColumn(
        "postal_sector", postal_sector(col("postal"))
    )
    sales = train.select(KEY, SALE_YEAR, *columns, PRICE)
    encoded = TargetEncoder.fit(sales, PRICE, columns, SALE_YEAR).transform_out_of_fold(
        sales, KEY, "_val"
    )
    return encoded.select(KEY, "postal_sector", *(f"{name}_val" for name in columns))


def target_encode_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode every string column of the test table with mean prices from the training table."""
    train, test = load_train_and_test(spark, data_dir)
    columns = text_columns(test)
    return (
        TargetEncoder.fit(train, PRICE, columns)
        .transform(test.select(KEY, *columns), KEY)
        .drop(*columns)
    )


def encoding_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how well each string column's leave-one-year-out encoding predicts price, to select columns to encode."""
    train = read(spark, data_dir, TRAIN)
    return target_encoding.score_encoding_strength(
        train, text_columns(train), PRICE, SALE_YEAR, KEY
    )


def refresh_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the market encoder, refresh it from the feed, and return each mean price before and after."""
    store = feed.market_encoder_store(spark, new_run_dir(spark, "encoder-store"))
    store.create(read(spark, data_dir, TRAIN))
    feed.refresh_encoder(store, read(spark, data_dir, FEED))
    return feed.encoder_changes(store)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode five categorical columns with integer codes shared by train and test."""
    train, test = (
        df.select(KEY, *TUNED_RANK_CATEGORIES)
        for df in load_train_and_test(spark, data_dir)
    )
    encoder = LabelEncoder.fit(train, test, TUNED_RANK_CATEGORIES)
    encoded = encoder.transform(union_tables({"train": train, "test": test}), KEY)
    return encoded.selectExpr(
        "dataset",
        KEY,
        *(f"int({name}) AS {name}_code" for name in TUNED_RANK_CATEGORIES),
    )


def address_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code and row counts of every address. This vocabulary grows with the data."""
    encoder = LabelEncoder.fit(*load_train_and_test(spark, data_dir), ["address"])
    return encoder.vocabulary.selectExpr(
        "category AS address", "code", "train_rows", "test_rows"
    )


def index_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each string column for the tree model: its 254 most frequent values plus one bucket for the rest."""
    train = read(spark, data_dir, TRAIN)
    return CategoryIndexer.fit(train, text_columns(train)).dictionary
