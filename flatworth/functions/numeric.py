"""Numeric expressions for non-finite values, clipping, approximate equality and parsing."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from flatworth.functions.sqltext import quoted

# A decimal number in ASCII digits, with optional leading and trailing spaces.
DECIMAL_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"

# Absolute and relative tolerances for approximate equality.
ABSOLUTE_TOLERANCE = 1e-8
RELATIVE_TOLERANCE = 1e-5


def finite_or_null_sql(value: str) -> str:
    """Build SQL that casts ``value`` to double, replacing NaN and infinities with null."""
    return f"if(abs(double({value})) < double('inf'), double({value}), NULL)"


def finite(value: Column | str) -> Column:
    """Cast the column to double, replacing NaN and infinities with null."""
    if isinstance(value, str):
        return expr(finite_or_null_sql(quoted(value)))
    number = value.cast("double")
    # Spark orders NaN above infinity, so one comparison excludes both.
    return when(F.abs(number) < math.inf, number)


def is_positive(col_name: str) -> Column:
    """Check whether the column is finite and above 0; null for null input. Supports predicate pushdown."""
    value = col(quoted(col_name))
    return (value > 0) & (value < math.inf)


def is_close(a: Column, b: Column) -> Column:
    """Check whether ``a`` is within tolerance of ``b``; null if either is null. Not symmetric."""
    return F.abs(a - b) <= ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * F.abs(b)


def clip(value: Column, low: float, high: float = math.inf) -> Column:
    """Clamp to ``[low, high]``. Unlike with ``greatest`` and ``least``, null and NaN return null, not a bound."""
    return (
        when(value < low, low).when(value <= high, value).when(value <= math.inf, high)
    )


def is_decimal_sql(text: str) -> str:
    """Build SQL that checks if ``text`` is a decimal number. A cast would also accept ``NaN``, ``1d`` and hexadecimal.

    The regex is slow, so the check short-circuits for plain unsigned decimals and strings starting with a letter.
    """
    is_plain_decimal = (
        f"btrim({text}, '0123456789') IN ('', '.') AND {text} NOT IN ('', '.')"
    )
    return (
        f"({text} < ':' AND ({is_plain_decimal} OR {text} RLIKE r'{DECIMAL_PATTERN}'))"
    )


def parse_double_sql(text: str) -> str:
    """Build SQL that parses ``text`` as a finite double, or returns null if it is not a decimal number."""
    return f"if({is_decimal_sql(text)}, {finite_or_null_sql(text)}, NULL)"


def parse_bigint_sql(text: str) -> str:
    """Build SQL that parses ``text`` as a bigint, or returns null if it is not a valid 64-bit integer."""
    # try_cast throws and catches an exception on failure, so reject non-numeric and fractional values first.
    return f"if(NOT contains({text}, '.') AND {is_decimal_sql(text)}, try_cast({text} AS bigint), NULL)"


def parse_double(col_name: str) -> Column:
    """Parse a string column as finite doubles, returning null for invalid values instead of raising."""
    return expr(parse_double_sql(quoted(col_name)))


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)
