"""Parse dates and counts from feed strings.

Spark's casts accept many formats that are invalid in a feed (`12d`, `1e3`, `2021-3`), so each cast
is guarded by a regex. Unparseable strings become null, and the caller decides how to handle them.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, when

from ridetally.functions import ColumnOrName, as_column

# Strings that represent a missing value in a feed or a CSV file.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null")

# In Java regexes `\d` matches ASCII digits only. Midnight is tried first as the most common time.
_YEAR_PATTERN = r"(?!0000)\d\d\d\d"
_TIME_PATTERN = r"T00:00:00\.000|T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d\d\d"
_ISO_DATE_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d-\d\d(?:{_TIME_PATTERN})?\z"
_US_DATE_PATTERN = rf"\A\d\d/\d\d/{_YEAR_PATTERN}\z"
_COUNT_PATTERN = r"\A *+[+-]?\d++(?:\.\d++)? *+\z"
_TYPE_SUFFIX_PATTERN = r"[\d.][dDfF]\s*\z"


def parse_date(text: ColumnOrName) -> Column:
    """The day written `2021-03-01`, `2021-03-01T00:00:00.000` or `03/01/2021`, if it exists."""
    text = as_column(text)
    us_as_iso = concat_ws("-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2))
    return (
        when(text.rlike(_ISO_DATE_PATTERN), text.substr(1, 10))
        .when(text.rlike(_US_DATE_PATTERN), us_as_iso)
        .try_cast("date")
    )


def parse_count(text: ColumnOrName) -> Column:
    """Parse a plain decimal number, optionally signed or padded with spaces, as a double."""
    text = as_column(text)
    return when(text.rlike(_COUNT_PATTERN), text).try_cast("double")


def parse_double(text: ColumnOrName) -> Column:
    """Parse a double such as `1.0E10` or `NaN`, rejecting Java type suffixes as in `12d`."""
    text = as_column(text)
    return when(~text.rlike(_TYPE_SUFFIX_PATTERN), text).try_cast("double")


def is_missing(text: ColumnOrName) -> Column:
    """Check whether the string is null or one of `MISSING_TOKENS`."""
    text = as_column(text)
    return text.isNull() | text.isin(*MISSING_TOKENS)


def missing_to_null(text: ColumnOrName) -> Column:
    """Replace `MISSING_TOKENS` with null, leaving other strings unchanged."""
    return when(~is_missing(text), as_column(text))
