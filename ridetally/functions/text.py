"""String normalization for column names and mode names."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    collate,
    concat,
    length,
    lit,
    lower,
    substr,
    substring,
    translate,
    upper,
)

from ridetally.functions import ColumnOrName

# The characters with Unicode's White_Space property. Spark's `trim` removes only ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def _with_locale_independent_collation(text: ColumnOrName) -> Column:
    """Apply a collation whose case conversion ignores the JVM locale (e.g. the Turkish `i`)."""
    return collate(text, "UNICODE")


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase the string and trim leading and trailing whitespace."""
    return lower(
        _with_locale_independent_collation(btrim(text, lit(WHITE_SPACE)))
    ).cast("string")


def capitalize(text: ColumnOrName) -> Column:
    """Uppercase the first character and lowercase the rest, as in `Light rail`."""
    text = _with_locale_independent_collation(text)
    first_char = substring(text, 1, 1)
    # Lowercasing depends on the preceding letters and can expand one character into two.
    rest = substr(lower(text), length(lower(first_char)) + 1)
    return concat(upper(first_char), rest).cast("string")


def tidy_name(name: str) -> str:
    """Normalize a column name: trim it, lowercase it and replace each space with an underscore."""
    return name.strip(WHITE_SPACE).lower().replace(" ", "_")


def tidy_name_column(name: ColumnOrName) -> Column:
    """Like `tidy_name`, for names stored in a column, such as page headers. Lowercases only A-Z."""
    trimmed = btrim(name, lit(WHITE_SPACE))
    return translate(trimmed, f"{ascii_uppercase} ", f"{ascii_lowercase}_")
