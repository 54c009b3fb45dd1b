"""Numeric parsing, and monetary arithmetic that rounds exactly once."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    struct,
    try_divide,
    try_mod,
    when,
)
from pyspark.sql.types import DecimalType

from cropmart.functions.binding import let
from cropmart.tables import MEASURE_TYPE

_MANTISSA = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
_INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def reading(text: Column) -> Column:
    """Parse a numeric string into a struct of ``exact`` and ``beyond``.

    ``exact`` holds the value to six decimal places. If it overflows ``MEASURE_TYPE``, ``beyond`` holds it as a double.
    """

    def with_overflow(exact: Column) -> Column:
        approx = text.try_cast("double")
        return struct(
            exact.alias("exact"),
            when(exact.isNull() & (F.abs(approx) < math.inf), approx).alias("beyond"),
        )

    return let(text.try_cast(MEASURE_TYPE), with_overflow)


def read_value(number: Column) -> Column:
    """Convert a ``reading`` struct to a double, or null if both of its fields are null."""
    return coalesce(number["exact"].cast("double"), number["beyond"])


def parse_number_lenient(text: Column) -> Column:
    """Parse a number that uses a decimal point into a ``reading`` struct.

    Placeholders such as ``..``, ``-`` or ``NaN`` produce a struct with null fields.
    """
    # Parse multi-digit exponents as doubles first, because expanding them as decimals could exhaust task resources.
    normalized = when(text.rlike(_MANTISSA + r"(?:[eE][+-]?\d)?\s*\z"), text).when(
        text.rlike(_MANTISSA + r"[eE][+-]?\d+\s*\z"),
        text.try_cast("double").cast("string"),
    )
    return let(normalized, reading)


def lenient_number(text: Column) -> Column:
    """Parse a number of any magnitude to six decimal places and return it as a double, or null if invalid."""
    return let(parse_number_lenient(text), read_value)


def to_unscaled(value: Column, places: int) -> Column:
    """Return the unscaled integer ``value * 10**places`` of a decimal with at most ``places`` decimal places."""
    return (value * Decimal(10**places)).cast(_INTEGER_DECIMAL_TYPE)


def rounded_ratio(
    unscaled: Column, value_places: int, divisor: Column, places: int
) -> Column:
    """Divide ``unscaled`` (see ``to_unscaled``) by an integer ``divisor`` and round to ``places`` decimal places.

    Ties round away from zero. Decimal division rounds its quotient, so rounding it again can cause a double-rounding
    error. To avoid that, the quotient is truncated to one extra decimal place using exact integer arithmetic.
    A zero or null divisor returns null.
    """
    scaled_divisor = to_unscaled(divisor, value_places - places - 1)
    truncated = try_divide(
        unscaled - try_mod(unscaled, scaled_divisor), scaled_divisor
    ).cast("decimal(28,0)")
    return F.round(truncated * Decimal(1).scaleb(-places - 1), places)


def rounded_mean(value: Column, value_places: int, places: int) -> Column:
    """Return an aggregate expression for the exact mean of the non-null decimals, rounded once."""
    return rounded_ratio(
        F.sum(to_unscaled(value, value_places)), value_places, count(value), places
    )


def revenue_per_hectare(
    yield_kg_ha: Column, bag_price: Column, bag_kg: Column
) -> Column:
    """Compute revenue per hectare, rounded to the cent, from a yield (scale 6) and a price per bag (scale 10)."""
    return rounded_ratio(
        to_unscaled(yield_kg_ha, 6) * to_unscaled(bag_price, 10), 16, bag_kg, 2
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision without rounding, returning null when the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double, as the last step before returning results from the library."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
