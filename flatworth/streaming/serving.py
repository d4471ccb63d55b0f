"""Streaming feature generation and price prediction using previously fitted state."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from flatworth.functions.numeric import finite
from flatworth.operators.cleaning import fill_missing
from flatworth.operators.quantiles import exact_medians
from flatworth.operators.target_encoding import TargetEncoder
from flatworth.plans.features import LOCATION_FEATURES, Medians, derive_features
from flatworth.plans.outputs import PREDICTED_PRICE
from flatworth.plans.pricing import Pricer
from flatworth.plans.resales import KEY, MARKET_CATEGORIES, PRICE
from flatworth.session import run_concurrently, create_local_df
from flatworth.sources import storage
from flatworth.streaming.jobs import StreamJob, append_batch, append_stream

_LOCATION_FEATURES = (
    "cutoff_point",
    "dist_to_cbd",
    "prestige_cbd_interaction",
    "convenience_friction",
)


@dataclass(frozen=True)
class Featurizer:
    """The training median and target encodings needed to featurize each sale independently of other rows."""

    medians: Medians
    encoder: TargetEncoder

    @classmethod
    def fit(cls, train_df: DataFrame) -> "Featurizer":
        """Fit on the training data."""
        medians, encoder = run_concurrently(
            train_df.sparkSession,
            lambda: exact_medians(train_df, ["cutoff_point"]),
            lambda: TargetEncoder.fit(train_df, PRICE, MARKET_CATEGORIES),
        )
        return cls(medians, encoder)

    def transform(self, sales_df: DataFrame) -> DataFrame:
        """Return the id, location features and target encodings of each sale."""
        features_df = derive_features(
            fill_missing(sales_df, self.medians), LOCATION_FEATURES
        )
        selected_df = features_df.select(
            KEY, *_LOCATION_FEATURES, *self.encoder.columns
        )
        return self.encoder.transform(selected_df, KEY).drop(*self.encoder.columns)

    @classmethod
    def load_or_fit(
        cls, spark: SparkSession, folder: str, read_train: Callable[[], DataFrame]
    ) -> "Featurizer":
        """Load the saved state, or fit and save it on the first run, so encodings are consistent across restarts."""
        medians_file = f"{folder}/medians.json"
        if storage.exists(spark, medians_file):
            return cls(
                storage.read_json(spark, medians_file),
                TargetEncoder.load(spark, folder),
            )
        featurizer = cls.fit(read_train())
        featurizer.encoder.save(folder)
        storage.write_json(spark, medians_file, featurizer.medians)
        return featurizer


def encode_features(
    sales_df: DataFrame, featurizer: Featurizer, folder: str
) -> StreamJob:
    """Append each sale's features to ``folder/table``.

    Each micro-batch is encoded as a static DataFrame, so its hot keys can be detected if an encoder is too large
    to broadcast.
    """
    return _append_transformed_batches(sales_df, featurizer.transform, folder)


def score_sales(sales_df: DataFrame, pricer: Pricer, folder: str) -> StreamJob:
    """Append each sale's id, floor area and predicted price to ``folder/table``.

    A pricer with a ``recipe`` performs category lookups, so it runs per micro-batch like ``encode_features``.
    """

    def predict_prices(df: DataFrame) -> DataFrame:
        with_stated_area_df = df.withColumn(
            "stated", struct(finite("floor_area_sqm").alias("floor_area_sqm"))
        )
        return pricer.price(with_stated_area_df).select(
            KEY, "stated.*", PREDICTED_PRICE
        )

    return (
        _append_transformed_batches(sales_df, predict_prices, folder)
        if pricer.recipe
        else append_stream(predict_prices(sales_df), folder)
    )


def _append_transformed_batches(
    sales_df: DataFrame, transform: Callable[[DataFrame], DataFrame], folder: str
) -> StreamJob:
    spark = sales_df.sparkSession
    table_path = f"{folder}/table"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(transform(batch_df), table_path, batch_id)

    def read_result() -> DataFrame:
        if storage.exists(spark, table_path):
            return spark.read.parquet(table_path).drop("batch")
        return transform(create_local_df(spark, [], sales_df.schema))

    return StreamJob(
        folder, sales_df.writeStream.foreachBatch(write_batch), read_result
    )
