"""Expressions for parsing sale months and deriving UTC dates."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, unix_seconds, when

# Exactly YYYY-MM in ASCII digits, with a month from 01 to 12.
YEAR_MONTH_PATTERN = r"^[0-9]{4}-(?:0[1-9]|1[0-2])\z"

SECONDS_PER_DAY = 86_400


def year_of(year_month: Column) -> Column:
    """Extract the year from a ``YYYY-MM`` string, or return null if it is malformed."""
    return when(
        year_month.rlike(YEAR_MONTH_PATTERN), year_month.substr(1, 4).cast("int")
    )


def month_of(year_month: Column) -> Column:
    """Extract the month from a ``YYYY-MM`` string, or return null if it is malformed."""
    return when(
        year_month.rlike(YEAR_MONTH_PATTERN), year_month.substr(6, 2).cast("int")
    )


def time_index(year: Column, month: Column) -> Column:
    """Return the end of the month as a fractional year, so December 2019 is 2020.0."""
    return year + month / 12


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column) -> Column:
    """Return the UTC month of a timestamp as ``YYYY-MM``."""
    return utc_date(timestamp).cast("string").substr(1, 7)
