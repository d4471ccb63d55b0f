"""Queries for feature engineering, scaling and building model inputs."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log1p

from flatworth.functions import geo, housing
from flatworth.models.layout import FeatureLayout, pack_features
from flatworth.operators.cleaning import nullify_non_finite
from flatworth.operators.columns import union_tables
from flatworth.operators.quantiles import exact_medians
from flatworth.operators.scaling import Scaler
from flatworth.plans import features, model_inputs, resales
from flatworth.plans.resales import KEY, PRICE
from flatworth.queries.data import TRAIN, read, load_train_and_test
from flatworth.session import run_concurrently, new_run_dir


def haversine_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the great-circle distance in km from each flat to its bus stop and to the city centre."""
    flat_coords = col("latitude"), col("longitude")
    return read(spark, data_dir, TRAIN).select(
        KEY,
        geo.haversine_km(
            *flat_coords, col("bus_stop_latitude"), col("bus_stop_longitude")
        ).alias("dist_to_bus_stop"),
        housing.distance_to_centre(*flat_coords).alias("dist_to_cbd"),
    )


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a standard scaler, and return the mean and scale of each numeric feature."""
    train = read(spark, data_dir, TRAIN)
    scaler = Scaler.fit(train, model_inputs.get_numeric_features(train))
    scaler.save(spark, f"{new_run_dir(spark, 'scaler')}/scaler.json")
    return scaler.report(spark)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the test table's numeric features with a scaler fitted on the training table."""
    train, test = load_train_and_test(spark, data_dir)
    columns = model_inputs.get_numeric_features(train)
    return Scaler.fit(train, columns).transform(test.select(KEY, *columns))


def school_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test sale's four school z-scores from training statistics, and the combined school score."""
    train, test = load_train_and_test(spark, data_dir)
    scaler = Scaler.fit(train, resales.SCHOOL_COLUMNS)
    names = ("z_distance", "z_cutoff", "z_vacancy", "z_affiliation")
    z_scores = (
        scaler.z(column).alias(name)
        for column, name in zip(resales.SCHOOL_COLUMNS, names, strict=True)
    )
    return test.select(KEY, *z_scores).withColumn(
        "school_score", housing.school_score(*map(col, names))
    )


def score_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amenity, school and interaction scores from the raw training data."""
    train = read(spark, data_dir, TRAIN)
    scaler, medians = run_concurrently(
        spark,
        lambda: Scaler.fit(train, resales.SCHOOL_COLUMNS),
        lambda: exact_medians(train, resales.AMENITY_DISTANCES),
    )
    return features.derive_features(
        train, {**features.AGE_FEATURES, **features.scores(scaler, medians)}
    ).select(
        KEY,
        "mall_score",
        "hawker_score",
        "mall_distance_score",
        "hawker_distance_score",
        "school_score",
        "total_amenity_score",
        "combined_convenience",
        "age_log",
        "area_lease_interaction",
    )


def base_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the holdout model's time, lease, location and school features to the raw training table."""
    train = read(spark, data_dir, TRAIN)
    return features.add_base_features(
        nullify_non_finite(train), exact_medians(train, resales.SCHOOL_MEDIAN_COLUMNS)
    )


def tuned_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the tuned model's features, including the price drop-off for old leases, to the raw training table."""
    train = read(spark, data_dir, TRAIN)
    return features.add_tuned_features(
        nullify_non_finite(train), exact_medians(train, resales.SCHOOL_MEDIAN_COLUMNS)
    )


def main_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the holdout model's train and test inputs, including the fold used to encode each training row."""
    return _union_train_and_test(
        model_inputs.build_holdout_inputs(*load_train_and_test(spark, data_dir))
    )


def tuned_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tuned model's train and test inputs, including the fold used to encode each training row."""
    return _union_train_and_test(
        model_inputs.build_tuned_inputs(*load_train_and_test(spark, data_dir))
    )


def cv_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop redundant columns from train and test, and index each string column with at most 255 shared codes."""
    return _union_train_and_test(
        model_inputs.build_categorical_inputs(*load_train_and_test(spark, data_dir))
    )


def split_features_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imputed numeric features with missing indicators, and a log1p label, for sales with a positive price."""
    sales = resales.filter_positive_prices(read(spark, data_dir, TRAIN))
    feature_names = model_inputs.get_numeric_features(sales)
    packed = sales.select(KEY, PRICE, pack_features(feature_names))
    vector = FeatureLayout.fit(packed, feature_names).vector()
    return packed.select(
        KEY, vector_to_array(vector).alias("features"), log1p(PRICE).alias("label")
    )


def _union_train_and_test(inputs: model_inputs.ModelInputs) -> DataFrame:
    return union_tables({"train": inputs.train, "test": inputs.test})
