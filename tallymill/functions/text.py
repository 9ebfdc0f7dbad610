"""String expressions."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, as_column


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches a regex. Null input returns null."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the string is empty or contains only spaces."""
    return F.trim(text) == ""


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def build_label(*parts: ColumnOrName, separator: str = " - ") -> Column:
    """Concatenate the non-null parts into a display label."""
    return F.concat_ws(separator, *parts)


def fill_missing_name(name: ColumnOrName, *parts: ColumnOrName) -> Column:
    """Fill a null name by concatenating its non-null parts. Blank names are left unchanged."""
    return F.coalesce(name, build_label(*parts, separator=" "))
