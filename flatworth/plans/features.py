"""Data cleaning and feature engineering for resales.

Features are declared as specs and applied by ``derive_features`` in a single projection, with fitted
statistics inlined as literals. They need no shuffle and work on both batch and streaming DataFrames.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, log1p

from flatworth.functions import dates, housing
from flatworth.operators import cleaning
from flatworth.operators.columns import (
    FeatureSpecs,
    derive_if_present,
    drop_columns,
    numeric_columns,
    with_sql_columns,
    text_columns,
)
from flatworth.operators.scaling import Scaler
from flatworth.plans import resales
from flatworth.plans.resales import LEASE_YEAR, SALE_MONTH

Medians = Mapping[str, float | None]

# Columns that the holdout model does not use.
UNUSED_COLUMNS = (
    "mid_storey",
    "floor_area_sqft",
    "lease_commence_date",
    "bus_stop_name",
    "bus_stop_longitude",
    "bus_stop_latitude",
    "street_name",
    "address",
    "full_flat_type",
    "residential",
    "internal_organization",
    "market_hawker",
    "precinct_pavilion",
    "storey_range",
)

# Columns that are redundant once the features are derived.
SUPERSEDED_COLUMNS = (
    "tranc_yearmonth",
    "storey_range",
    "mid",
    "full_flat_type",
    "address",
    "postal",
)

# Input columns treated as null when absent. Features that depend on any other absent column are skipped.
OPTIONAL_COLUMN_TYPES = {
    SALE_MONTH: "string",
    LEASE_YEAR: "bigint",
    "latitude": "double",
    "longitude": "double",
}

TIME_FEATURES: FeatureSpecs = {
    "year": (dates.year_of, SALE_MONTH),
    "month": (dates.month_of, SALE_MONTH),
    "time_index": (dates.time_index, "year", "month"),
    "is_post_2019_rules": (housing.is_after_rule_change, "time_index"),
    "is_covid_surge": (housing.is_in_price_surge, "time_index"),
}

AGE_FEATURES: FeatureSpecs = {
    "year": TIME_FEATURES["year"],
    "flat_age_at_sale": (housing.flat_age, "year", LEASE_YEAR),
    "remaining_lease": (housing.remaining_lease, "flat_age_at_sale"),
}

LEASE_FEATURES: FeatureSpecs = {
    **AGE_FEATURES,
    "age_squared": (housing.age_squared, "flat_age_at_sale"),
    "is_mop_premium": (housing.is_premium_age, "flat_age_at_sale"),
    "lease_log": (housing.lease_log, "remaining_lease"),
}

# The tuned model adds the lease cliff flag and leaves the logarithm of an expired lease undefined.
TUNED_LEASE_FEATURES: FeatureSpecs = {
    **LEASE_FEATURES,
    "lease_log": (log1p, "remaining_lease"),
    "is_old_lease_cliff": (housing.is_past_lease_cliff, "flat_age_at_sale"),
}

AGE_INTERACTION_FEATURES: FeatureSpecs = {
    "age_log": (log1p, "flat_age_at_sale"),
    "area_lease_interaction": (
        housing.area_lease_interaction,
        "floor_area_sqm",
        "remaining_lease",
    ),
}

LOCATION_FEATURES: FeatureSpecs = {
    "dist_to_cbd": (housing.distance_to_centre, "latitude", "longitude"),
    "prestige_cbd_interaction": (
        housing.central_prestige,
        "cutoff_point",
        "dist_to_cbd",
    ),
    "sec_sch_prestige_index": (
        housing.school_prestige,
        "cutoff_point",
        "sec_sch_nearest_dist",
    ),
    "convenience_friction": (
        housing.convenience_friction,
        "dist_to_cbd",
        "mrt_nearest_distance",
    ),
    "postal_sector": (housing.postal_sector, "postal"),
}

AMENITY_FEATURES: FeatureSpecs = {
    "mall_score": (housing.amenity_score, *resales.MALL_COUNTS),
    "hawker_score": (housing.amenity_score, *resales.HAWKER_COUNTS),
    "total_amenity_score": (housing.combined_score, "mall_score", "hawker_score"),
}

_YES_NO_FEATURES = (*resales.YES_NO_COLUMNS, "pri_sch_affiliation")


def clean_sales(sales_df: DataFrame, untouched: Collection[str] = ()) -> DataFrame:
    """Drop unused columns, normalize text with a ``missing`` marker and fill missing numeric values with 0.

    Columns listed in ``untouched`` are left unchanged.
    """
    pruned_df = drop_columns(
        sales_df, [name for name in UNUSED_COLUMNS if name not in untouched]
    )
    normalized_df = cleaning.mark_missing_text(
        pruned_df, text_columns(pruned_df, untouched)
    )
    return cleaning.fill_constant(normalized_df, numeric_columns(pruned_df, untouched))


def derive_features(sales_df: DataFrame, specs: FeatureSpecs) -> DataFrame:
    """Add the features defined in ``specs``. A lease year stored as a string is parsed first."""
    missing_cols = {
        name: f"cast(NULL AS {dtype})"
        for name, dtype in OPTIONAL_COLUMN_TYPES.items()
        if name not in sales_df.columns
    }
    prepared_df = with_sql_columns(
        cleaning.coerce_numeric(sales_df, [LEASE_YEAR]), missing_cols
    )
    return derive_if_present(prepared_df, specs).drop(*missing_cols)


def scores(school_scaler: Scaler, distance_medians: Medians) -> FeatureSpecs:
    """Return feature specs for the amenity, school and interaction scores. Flat age must already be derived."""

    def build_proximity_spec(name: str) -> tuple:
        return lambda metres: -coalesce(metres, lit(distance_medians.get(name))), name

    def compute_school_score() -> Column:
        return housing.school_score(*map(school_scaler.z, resales.SCHOOL_COLUMNS))

    component_specs = {
        "mall_distance_score": build_proximity_spec("mall_nearest_distance"),
        "hawker_distance_score": build_proximity_spec("hawker_nearest_distance"),
        "school_score": (compute_school_score,),
    }
    return {
        **AMENITY_FEATURES,
        **component_specs,
        "combined_convenience": (housing.combined_score, *component_specs),
        **AGE_INTERACTION_FEATURES,
    }


def add_base_features(
    sales_df: DataFrame, school_medians: Medians, ignore_case: bool = False
) -> DataFrame:
    """Add the holdout model's time, lease, location and school features, and encode Y/N columns as 0/1."""
    imputed_df = cleaning.fill_missing(sales_df, {**school_medians, "exec_sold": 0})
    encoded_df = cleaning.map_yes_no(imputed_df, _YES_NO_FEATURES, ignore_case)
    return drop_columns(
        derive_features(
            encoded_df, {**TIME_FEATURES, **LEASE_FEATURES, **LOCATION_FEATURES}
        ),
        SUPERSEDED_COLUMNS,
    )


def add_tuned_features(
    sales_df: DataFrame, school_medians: Medians, numeric_affiliation: bool = False
) -> DataFrame:
    """Add the tuned model's time, lease, location and school features, and encode Y/N columns as 0/1.

    School affiliation is parsed as Y/N only, so a 0/1 column becomes all zeros unless
    ``numeric_affiliation`` is set.
    """
    imputed_df = cleaning.fill_missing(sales_df, school_medians)
    encoded_df = cleaning.map_yes_no(
        imputed_df, _YES_NO_FEATURES, accept_one=numeric_affiliation
    )
    return drop_columns(
        derive_features(
            encoded_df, {**TIME_FEATURES, **TUNED_LEASE_FEATURES, **LOCATION_FEATURES}
        ),
        SUPERSEDED_COLUMNS,
    )
