"""Schema, column groups and loaders for the flat resale tables."""

from pyspark.sql import DataFrame, SparkSession

from flatworth.functions.numeric import finite, is_positive
from flatworth.sources.tables import LINE_ID, load_table

KEY = "id"
PRICE = "resale_price"
SALE_MONTH = "tranc_yearmonth"
LEASE_YEAR = "lease_commence_date"

# Schema of a labeled sale record, in table column order.
SALE_SCHEMA = """
    id bigint, tranc_yearmonth string, town string, flat_type string, block string, street_name string,
    storey_range string, floor_area_sqm double, flat_model string, lease_commence_date bigint,
    resale_price double, tranc_year bigint, tranc_month bigint, mid_storey bigint, mid bigint,
    full_flat_type string, address string, floor_area_sqft double, hdb_age bigint, year_completed bigint,
    residential string, commercial string, market_hawker string, multistorey_carpark string,
    precinct_pavilion string, one_room_sold bigint, two_room_sold bigint, three_room_sold bigint,
    four_room_sold bigint, five_room_sold bigint, exec_sold bigint, multigen_sold bigint,
    studio_apartment_sold bigint, one_room_rental bigint, two_room_rental bigint, three_room_rental bigint,
    other_room_rental bigint, postal string, latitude double, longitude double, planning_area string,
    mall_nearest_distance double, mall_within_500m double, mall_within_1km double, mall_within_2km double,
    hawker_nearest_distance double, hawker_within_500m double, hawker_within_1km double,
    hawker_within_2km double, mrt_nearest_distance double, mrt_name string, bus_stop_name string,
    bus_stop_latitude double, bus_stop_longitude double, pri_sch_nearest_distance double,
    pri_sch_name string, vacancy double, pri_sch_affiliation bigint, sec_sch_nearest_dist double,
    sec_sch_name string, cutoff_point double, affiliation bigint
"""

_SALE_TYPES = dict(map(str.split, SALE_SCHEMA.split(",")))
NUMERIC_COLUMNS = tuple(
    name for name, dtype in _SALE_TYPES.items() if dtype != "string" and name != KEY
)

# Explicit CSV types that override inference: a single missing or non-numeric value would change the inferred
# type of the first three columns, and postal codes would lose their leading zeros.
CSV_TYPES = {KEY: "bigint", LEASE_YEAR: "bigint", PRICE: "double", "postal": "string"}

# Y/N flags for building facilities.
YES_NO_COLUMNS = (
    "residential",
    "commercial",
    "market_hawker",
    "multistorey_carpark",
    "precinct_pavilion",
)

# Nearby malls and hawker centres: counts in order of increasing radius, and distance to the nearest.
MALL_COUNTS = ("mall_within_500m", "mall_within_1km", "mall_within_2km")
HAWKER_COUNTS = ("hawker_within_500m", "hawker_within_1km", "hawker_within_2km")
AMENITY_DISTANCES = ("mall_nearest_distance", "hawker_nearest_distance")

# Inputs to the school score, and the subset that is imputed with the median.
SCHOOL_COLUMNS = (
    "pri_sch_nearest_distance",
    "cutoff_point",
    "vacancy",
    "pri_sch_affiliation",
)
SCHOOL_MEDIAN_COLUMNS = ("cutoff_point", "vacancy")

# The categorical columns most predictive of price: location and flat model.
MARKET_CATEGORIES = ("town", "flat_model", "planning_area", "mrt_name")


def load_resales(
    spark: SparkSession,
    location: str,
    quarantine_path: str | None = None,
    line_ids: bool = False,
) -> DataFrame:
    """Load resales from a catalog table, Parquet or CSV files with a header, and lowercase the column names.

    For CSV, ``SALE_SCHEMA`` determines whether a column is string or numeric, so one malformed value cannot
    cause a train/test type mismatch. Only columns outside the schema are inferred. See ``load_table`` for the options.
    """
    column_types = _SALE_TYPES | dict.fromkeys(NUMERIC_COLUMNS, "double") | CSV_TYPES
    sales = load_table(spark, location, KEY, column_types, quarantine_path, line_ids)
    return sales.toDF(*(name.lower() for name in sales.columns))


def load_train(spark: SparkSession, location: str, output_dir: str) -> DataFrame:
    """Load training data. Malformed CSV lines go to ``output_dir/quarantine/train``; valid ones get a ``line_id``."""
    return load_resales(
        spark, location, f"{output_dir}/quarantine/train", line_ids=True
    )


def load_test(spark: SparkSession, location: str, output_dir: str) -> DataFrame:
    """Load test data. Malformed CSV lines go to ``output_dir/quarantine/test``."""
    return load_resales(spark, location, f"{output_dir}/quarantine/test")


def get_split_key(sales: DataFrame) -> str:
    """Return the key column for splits. CSV input uses the line id, since sale ids may be missing or duplicated."""
    return LINE_ID if LINE_ID in sales.columns else KEY


def filter_finite_prices(sales: DataFrame) -> DataFrame:
    """Keep sales with a finite price, as required to train on the raw price."""
    return sales.where(finite(PRICE).isNotNull())


def filter_positive_prices(sales: DataFrame) -> DataFrame:
    """Keep sales with a positive price, as required to train on the log price."""
    return sales.where(is_positive(PRICE))
