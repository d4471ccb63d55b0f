"""Market reports that validate feature assumptions against actual resale prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log1p, try_divide

from flatworth.functions import housing
from flatworth.functions.dates import YEAR_MONTH_PATTERN
from flatworth.functions.numeric import is_positive
from flatworth.functions.text import MISSING_MARKER
from flatworth.operators.cleaning import nullify_missing_text
from flatworth.operators.correlation import pairwise_correlation
from flatworth.operators.quantiles import grouped_median
from flatworth.plans import features
from flatworth.plans.resales import PRICE, SALE_MONTH, filter_positive_prices

# Derived features whose correlation with the log price is reported.
ENGINEERED_FEATURES = (
    "time_index",
    "flat_age_at_sale",
    "age_log",
    "area_lease_interaction",
    "dist_to_cbd",
    "convenience_friction",
    "mall_score",
    "hawker_score",
)


def monthly_price_trend(sales_df: DataFrame) -> DataFrame:
    """Return sale count, mean price and exact median price per normalized town and month, with market period flags."""
    valid_df = sales_df.where(col(SALE_MONTH).rlike(YEAR_MONTH_PATTERN)).select(
        "town", SALE_MONTH, PRICE
    )
    cleaned_df = nullify_missing_text(valid_df, ["town"]).fillna(MISSING_MARKER, "town")
    monthly_df = features.derive_features(
        grouped_median(cleaned_df, ["town", SALE_MONTH], PRICE), features.TIME_FEATURES
    )
    return monthly_df.selectExpr(
        "town",
        "year",
        "month",
        "time_index",
        "is_post_2019_rules",
        "is_covid_surge",
        "row_count AS sale_count",
        "mean AS mean_price",
        "median AS median_price",
    )


def lease_age_prices(sales_df: DataFrame) -> DataFrame:
    """Return the mean price per square metre by flat age, both absolute and relative to the town mean.

    Sales are pre-aggregated by town and age, so the town means need no second scan or join.
    """
    age = col("flat_age_at_sale")
    valid_df = filter_positive_prices(sales_df).where(is_positive("floor_area_sqm"))
    with_age_df = features.derive_features(valid_df, features.AGE_FEATURES).where(
        age.isNotNull()
    )
    town_age_totals_df = with_age_df.groupBy("town", age).agg(
        count("*").alias("sales"),
        F.sum(col(PRICE) / col("floor_area_sqm")).alias("unit_prices"),
    )
    town_window = Window.partitionBy("town")
    town_mean = F.sum("unit_prices").over(town_window) / F.sum("sales").over(
        town_window
    )
    return (
        town_age_totals_df.withColumn(
            "town_ratios", try_divide("unit_prices", town_mean)
        )
        .groupBy(age)
        .agg(
            housing.remaining_lease(age).alias("remaining_lease"),
            housing.is_premium_age(age).alias("is_mop_premium"),
            housing.is_past_lease_cliff(age).alias("is_old_lease_cliff"),
            F.sum("sales").alias("sale_count"),
            (F.sum("unit_prices") / F.sum("sales")).alias("mean_unit_price"),
            (F.sum("town_ratios") / F.sum("sales")).alias("mean_town_ratio"),
        )
    )


def feature_label_correlation(sales_df: DataFrame) -> DataFrame:
    """Return the signed correlation of each engineered feature with ln(1 + price), ignoring missing values."""
    specs = {
        **features.TIME_FEATURES,
        **features.AGE_FEATURES,
        **features.AGE_INTERACTION_FEATURES,
        **features.LOCATION_FEATURES,
        **features.AMENITY_FEATURES,
    }
    features_df = features.derive_features(
        filter_positive_prices(sales_df), {**specs, "log_price": (log1p, PRICE)}
    )
    corr_df = pairwise_correlation(features_df, ["log_price", *ENGINEERED_FEATURES])
    return corr_df.where("pos_a = 0 AND pos_b > 0").selectExpr(
        "col_b AS feature_name", "overlap_rows", "r"
    )
