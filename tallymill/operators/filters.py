"""Row filtering helpers that extend `DataFrame.where`."""

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.conform import as_date

Condition = Column | str


def where_all(df: DataFrame, *conditions: Condition) -> DataFrame:
    """Return rows that satisfy all conditions, each given as a Column or a SQL string."""
    return reduce(lambda acc, condition: acc.filter(condition), conditions, df)


def where_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns, such as parsed timestamps, without predicate pushdown.

    The optimizer pushes a plain filter below the projection by inlining the derived expression once
    per reference. It does not push down a filter on generator output, so each value is parsed once.
    """
    return (
        df.withColumn("_wanted", F.explode(F.array(condition)))
        .filter("_wanted")
        .drop("_wanted")
    )


def is_in_date_range(
    df: DataFrame, name: str, start: dt.date | str, end: dt.date | str
) -> Column:
    """Check whether a raw or parsed date column is between `start` and `end`, inclusive."""
    start_date, end_date = (dt.date.fromisoformat(str(bound)) for bound in (start, end))
    return as_date(df, name).between(start_date, end_date)


def tag_extracts(
    df: DataFrame, extracts: Mapping[str, Column], name: str = "extract_name"
) -> DataFrame:
    """Build several extracts in one scan, emitting a tagged copy of a row per matching condition."""
    tags = F.array(*(F.when(condition, tag) for tag, condition in extracts.items()))
    return df.select(F.explode(tags).alias(name), "*").filter(F.col(name).isNotNull())
