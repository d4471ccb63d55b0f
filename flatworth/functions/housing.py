"""Feature expressions for flats: market period, lease, schools, transport and amenities.

Null inputs, undefined logarithms and division by zero return null unless documented otherwise.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    log1p,
    lpad,
    try_divide,
    try_subtract,
    when,
)

from flatworth.functions.geo import haversine_km
from flatworth.functions.numeric import indicator

# Latitude and longitude of the central business district.
CITY_CENTRE = (1.2830, 103.8513)

# Time indexes after which the financing rules changed and the price surge began.
RULE_CHANGE_YEAR = 2019.4
PRICE_SURGE_YEAR = 2020.5

# Lease term, the age range of flats newly eligible for resale, and the age beyond which financing is restricted.
LEASE_YEARS = 99
PREMIUM_AGES = (5, 9)
CLIFF_AGE = 40

# Weights of the amenities within 500 m, 1 km and 2 km.
AMENITY_WEIGHTS = (3, 2, 1)


def distance_to_centre(
    latitude: Column, longitude: Column, centre: tuple[float, float] = CITY_CENTRE
) -> Column:
    """Return the great-circle distance to the city centre in kilometres."""
    return haversine_km(latitude, longitude, lit(centre[0]), lit(centre[1]))


def is_after_rule_change(
    time_index: Column, moment: float = RULE_CHANGE_YEAR
) -> Column:
    """Return 1 for sales after the financing rule change, and 0 for earlier or undated sales."""
    return indicator(time_index > moment)


def is_in_price_surge(time_index: Column, moment: float = PRICE_SURGE_YEAR) -> Column:
    """Return 1 for sales after the price surge began, and 0 for earlier or undated sales."""
    return indicator(time_index > moment)


def flat_age(sale_year: Column, lease_year: Column) -> Column:
    """Return the years from lease start to sale; negative if the lease starts after the sale."""
    return try_subtract(sale_year, lease_year)


def remaining_lease(age: Column, lease_years: int = LEASE_YEARS) -> Column:
    """Return the years remaining on the lease at the time of sale."""
    return try_subtract(lit(lease_years), age)


def is_premium_age(age: Column, ages: tuple[int, int] = PREMIUM_AGES) -> Column:
    """Return 1 for flats just past their minimum occupation period, else 0."""
    return indicator(age.between(*ages))


def is_past_lease_cliff(age: Column, cliff_age: int = CLIFF_AGE) -> Column:
    """Return 1 for flats too old to be financed easily, else 0."""
    return indicator(age > cliff_age)


def age_squared(age: Column) -> Column:
    """Return the squared age as a double."""
    return age**2


def lease_log(years_left: Column) -> Column:
    """Return ln(1 + years_left), or 0 if the lease has expired."""
    return log1p(when(years_left < 0, 0).otherwise(years_left))


def area_lease_interaction(floor_area: Column, years_left: Column) -> Column:
    """Return the floor area weighted by ln(1 + years_left)."""
    return floor_area * log1p(years_left)


def central_prestige(cutoff_point: Column, km_to_centre: Column) -> Column:
    """Return the nearest school's squared admission cutoff, discounted by the distance to the centre."""
    return try_divide(cutoff_point**2, km_to_centre + 1)


def school_prestige(cutoff_point: Column, metres_to_school: Column) -> Column:
    """Return the nearest school's squared admission cutoff, discounted by the distance to that school."""
    return try_divide(cutoff_point**2, metres_to_school + 0.5)


def convenience_friction(km_to_centre: Column, metres_to_rail: Column) -> Column:
    """Return an interaction term that is high for flats far from both the centre and a rail station."""
    return km_to_centre * log1p(metres_to_rail)


def amenity_score(
    *counts: Column, weights: tuple[int, ...] = AMENITY_WEIGHTS
) -> Column:
    """Return the weighted sum of amenity counts, given in order of increasing radius. Nulls count as 0."""
    weight_count_pairs = zip(weights, counts, strict=True)
    return combined_score(
        *(weight * coalesce(count, lit(0.0)) for weight, count in weight_count_pairs)
    )


def combined_score(first: Column, *others: Column) -> Column:
    """Sum the scores without rescaling."""
    return sum(others, first)


def school_score(
    z_distance: Column, z_cutoff: Column, z_vacancy: Column, z_affiliation: Column
) -> Column:
    """Sum four standardized school features, with distance weighted negatively."""
    return z_cutoff + z_vacancy + z_affiliation - z_distance


def postal_sector(postal: Column) -> Column:
    """Return the first two characters of the postal code after restoring leading zeros, or ``00`` for null."""
    return lpad(coalesce(postal.cast("string"), lit("")), 6, "0").substr(1, 2)
