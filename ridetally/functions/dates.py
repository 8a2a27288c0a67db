"""Calendar groupings and their labels."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import date_format, element_at, expr, lit, weekday, when

from ridetally.functions import ColumnOrName, as_column

# Month labels, in calendar order.
MONTH_LABELS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]

_SATURDAY = 5


def is_in_years(date: ColumnOrName, years: Iterable[int]) -> Column:
    """Check whether the date is in one of the years, using date ranges for predicate pushdown."""
    years = set(years)
    start_years = sorted(year for year in years if year - 1 not in years)
    end_years = sorted(year for year in years if year + 1 not in years)
    predicate = lit(False)
    for start, end in zip(start_years, end_years):
        bounds = expr(f"make_date({start:d}, 1, 1)"), expr(
            f"make_date({end:d}, 12, 31)"
        )
        predicate |= as_column(date).between(*bounds)
    return predicate


def is_weekend(date: ColumnOrName) -> Column:
    """Check whether the date is a Saturday or a Sunday. Holidays are not considered."""
    return weekday(date) >= _SATURDAY


def day_type(date: ColumnOrName) -> Column:
    """Classify the date as `Weekend` or `Weekday`."""
    return when(is_weekend(date), "Weekend").otherwise("Weekday")


def month_label(month: ColumnOrName) -> Column:
    """Map the month numbers 1 to 12 to the labels `Jan` to `Dec`."""
    return element_at(lit(MONTH_LABELS), as_column(month))


def iso_date_label(date: ColumnOrName) -> Column:
    """Format the date like `2021-03-01`."""
    return date_format(date, "yyyy-MM-dd")


def long_date_label(date: ColumnOrName) -> Column:
    """Format the date like `Mar 01, 2021`."""
    return date_format(date, "MMM dd, yyyy")
