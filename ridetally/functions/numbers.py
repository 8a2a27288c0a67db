"""Arithmetic and formatting for ridership counts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    format_number,
    lit,
    nanvl,
    try_divide,
)

from ridetally.functions import ColumnOrName, as_column
from ridetally.schemas import RIDERSHIP_TYPE, SUM_TYPE

# Maps each unit suffix to its power of ten.
UNIT_EXPONENTS = {"M": 6, "B": 9}


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since NaN would otherwise propagate through `max` and `sum`."""
    return nanvl(value, lit(None))


def to_stored_ridership(value: ColumnOrName) -> Column:
    """Cast to `RIDERSHIP_TYPE`, rounding half up to two decimals; null on NaN or overflow."""
    return as_column(value).try_cast(RIDERSHIP_TYPE)


def to_cents(ridership: ColumnOrName) -> Column:
    """Convert stored ridership to integer hundredths, which doubles represent exactly."""
    return (as_column(ridership) * 100).cast("bigint")


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer hundredths back to stored ridership. The inverse of `to_cents`."""
    return (as_column(cents) * lit(Decimal("0.01"))).cast(RIDERSHIP_TYPE)


def sum_or_zero(ridership: ColumnOrName) -> Column:
    """Return the exact sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(ridership), lit(0)).cast(SUM_TYPE)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles to avoid the rounding of decimal division; null if `denominator` is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as a percentage of `total`; null if `total` is 0."""
    return ratio(as_column(part) * 100, total)


def percent_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percentage change from `previous` to `current`; null if `previous` is 0."""
    return percent(as_column(current) - as_column(previous), previous)


def format_scaled(value: ColumnOrName, unit: str) -> Column:
    """Format the value in millions (`M`) or billions (`B`), rounded half-even to two decimals."""
    exponent = UNIT_EXPONENTS[unit]
    rounded = bround(value, 2 - exponent).cast("decimal(26,0)")
    scaled = (rounded * lit(Decimal(1).scaleb(-exponent))).cast("decimal(26,2)")
    return concat(scaled.cast("string"), lit(unit))


def count_label(count: ColumnOrName) -> Column:
    """Format the count as an integer with comma thousands separators."""
    return format_number(count, 0)
