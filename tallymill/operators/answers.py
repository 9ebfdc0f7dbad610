"""Collect small results to the driver as Python values."""

from typing import Any

from pyspark.sql import DataFrame

MAX_LIST_LENGTH = 100_000

# Default (name, value) that some reports return when no group qualifies.
DEFAULT_TOP_RESULT = ("", 0.0)


def collect_row(df: DataFrame) -> tuple | None:
    """Return a single-row result as a tuple, or None if it is empty."""
    row = df.first()
    return None if row is None else tuple(row)


def collect_scalar(df: DataFrame) -> Any:
    """Return the first value of a single-row result, or None if it is empty."""
    row = df.first()
    return None if row is None else row[0]


def collect_values(df: DataFrame, max_length: int = MAX_LIST_LENGTH) -> list:
    """Collect the first column as a list, preserving row order.

    Raises ValueError instead of truncating if there are more than `max_length` rows.
    """
    rows = df.take(max_length + 1)
    if len(rows) > max_length:
        raise ValueError(
            f"more than {max_length} values: use the DataFrame instead of a list"
        )
    return [row[0] for row in rows]
