"""Parse strings into typed values. Malformed input becomes null instead of failing the job.

Spark's casts are fast but lenient: they accept `2025` as a date and `12d` as a number. Each parser
therefore validates the input format first.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, as_column
from tallymill.functions.text import matches

# Default Spark datetime patterns, used unless a feed specifies its own.
DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
INTEGER_PATTERN = "[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"

# Matches a quoted literal, a run of one pattern letter, or any other single character.
_FORMAT_TOKEN_RE = re.compile(r"'[^']*'|([A-Za-z])\1*|.")
_ZONE_LETTERS = set("OVXZxz")


def _format_token_to_regex(part: re.Match) -> str:
    token, letter = part[0], part[1]
    if not letter:
        return {"[": "(?:", "]": ")?"}.get(token) or re.escape(token.strip("'") or "'")
    if token == "yyyy":
        return "(?!0000)[0-9]{4}"
    if letter == "S":
        return f"[0-9]{{1,{len(token)}}}"
    if letter in "yMdHhms" and len(token) <= 2:
        return f"[0-9]{{{len(token)},2}}"
    return ".+"


def _matches_format(text: ColumnOrName, pattern: str) -> Column:
    return matches(text, _FORMAT_TOKEN_RE.sub(_format_token_to_regex, pattern))


def to_date(text: ColumnOrName, pattern: str | None = None) -> Column:
    """Parse a date matching `pattern` exactly. By default, trim spaces and use `yyyy-MM-dd`."""
    if pattern is None:
        return to_date(F.trim(text), DATE_FORMAT)
    is_default = pattern == DATE_FORMAT
    parsed = (
        as_column(text).try_cast("date") if is_default else F.try_to_date(text, pattern)
    )
    return F.when(_matches_format(text, pattern), parsed)


def to_timestamp(text: ColumnOrName, pattern: str | None = None) -> Column:
    """Parse a timestamp with the same rules as `to_date`, defaulting to `yyyy-MM-dd HH:mm:ss`.

    Input is interpreted as UTC unless the pattern includes a time zone.
    """
    if pattern is None:
        return to_timestamp(F.trim(text), TIMESTAMP_FORMAT)
    utc_text = F.concat(text, F.lit("Z"))
    if pattern == TIMESTAMP_FORMAT:
        parsed = utc_text.try_cast("timestamp")
    elif _ZONE_LETTERS.intersection(_FORMAT_TOKEN_RE.findall(pattern)):
        parsed = F.try_to_timestamp(text, F.lit(pattern))
    else:
        parsed = F.try_to_timestamp(utc_text, F.lit(f"{pattern}X"))
    return F.when(_matches_format(text, pattern), parsed)


def to_integer(text: ColumnOrName, data_type: str = "int") -> Column:
    """Parse an optionally signed integer, returning null for fractions, spaces or overflow."""
    return F.when(matches(text, INTEGER_PATTERN), as_column(text).try_cast(data_type))


def to_truncated_integer(text: ColumnOrName, data_type: str = "int") -> Column:
    """Trim a decimal string and truncate it to an integer, returning null on overflow.

    Truncation is done on the string, because casting via double would lose precision on long IDs.
    """
    trimmed = F.trim(text)
    int_part = F.substring_index(trimmed, ".", 1)
    parsed = (
        F.when(int_part.isin("", "+", "-"), "0").otherwise(int_part).try_cast(data_type)
    )
    return F.when(matches(trimmed, DECIMAL_PATTERN), parsed)


def to_boolean(flag: ColumnOrName) -> Column:
    """Parse exactly `Y` as true and `N` as false. Any other value becomes null."""
    flag = as_column(flag)
    return F.when(flag.isin("Y", "N"), flag == "Y")
