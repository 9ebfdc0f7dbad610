"""Sorting and top-N queries.

A sort key is a column name, optionally followed by `asc` or `desc`. Nulls sort first in ascending
order and last in descending order.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import Names, as_names
from tallymill.operators.aggregates import summarize


class SortKey(NamedTuple):
    """A column name and its sort direction."""

    name: str
    descending: bool

    @property
    def column(self) -> Column:
        """The sort expression to pass to `orderBy`."""
        return F.desc(self.name) if self.descending else F.asc(self.name)


def parse_sort_keys(keys: Names) -> list[SortKey]:
    """Parse sort keys such as `region` and `order_date desc`."""
    parsed = []
    for key in as_names(keys):
        name, _, direction = key.rpartition(" ")
        if name and direction.lower() in ("asc", "desc"):
            parsed.append(SortKey(name.strip(), direction.lower() == "desc"))
        else:
            parsed.append(SortKey(key, False))
    return parsed


def sort_columns(keys: Names) -> list[Column]:
    """Convert sort keys to `orderBy` expressions."""
    return [key.column for key in parse_sort_keys(keys)]


def sort(df: DataFrame, *keys: str) -> DataFrame:
    """Sort rows by multiple keys, each with its own direction."""
    return df.orderBy(*sort_columns(keys))


def distinct_values(df: DataFrame, name: str) -> DataFrame:
    """Return a column's distinct values in ascending order, nulls first."""
    return sort(df.select(name).distinct(), name)


def top_rows(
    df: DataFrame, order_by: Names, n: int, position: str | None = None
) -> DataFrame:
    """Return the top `n` rows, with a 1-based row number in the column `position` if given.

    Each task keeps only its local top `n`, which avoids a full sort.
    """
    sort_exprs = sort_columns(order_by)
    top_df = df.orderBy(*sort_exprs).limit(n)
    if position is None:
        return top_df
    return top_df.select(
        F.row_number().over(Window.orderBy(*sort_exprs)).alias(position), "*"
    )


def top_groups(
    df: DataFrame, key: str, n: int, position: str | None = None, /, **measure: Column
) -> DataFrame:
    """Return the top `n` groups by a single aggregate, breaking ties by ascending key.

    Values are compared without rounding, so sum fractional values with `numbers.exact_sum`.
    """
    (measure_name,) = measure
    return top_rows(
        summarize(df, key, **measure), [f"{measure_name} desc", key], n, position
    )


def top_group(df: DataFrame, key: str, /, **measure: Column) -> DataFrame:
    """Return the group with the largest aggregate value, or no rows if the input is empty."""
    return top_groups(df, key, 1, **measure)


def flag_top_group(df: DataFrame, top_df: DataFrame, key: str, name: str) -> DataFrame:
    """Flag rows whose key matches the single row of `top_df`, using null-safe equality."""
    top_key = top_df.select(F.struct(key)).scalar()
    return df.withColumn(name, F.struct(key).eqNullSafe(top_key))


def or_default(top_df: DataFrame, *defaults: object) -> DataFrame:
    """Return the single row of `top_df`, or a row of `defaults` if it is empty."""
    has_rows = F.count("*") > 0
    column_defaults = zip(top_df.columns, defaults, strict=True)
    return top_df.agg(
        *(
            F.when(has_rows, F.first(name)).otherwise(value).alias(name)
            for name, value in column_defaults
        )
    )
