"""Grouped aggregations. Null keys form their own group, and measures ignore null inputs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import Names, alias_columns, as_names
from tallymill.functions.dates import month_start
from tallymill.operators.conform import as_date
from tallymill.operators.filters import Condition, where_all
from tallymill.operators.joins import join


def summarize(df: DataFrame, keys: Names, /, **measures: Column) -> DataFrame:
    """Group by `keys` and compute each measure, aliased to its keyword name."""
    return df.groupBy(*as_names(keys)).agg(*alias_columns(measures))


def roll_up(df: DataFrame, keys: Names, measures: Names) -> DataFrame:
    """Sum partial aggregates to a coarser grain, preserving their column names."""
    return summarize(df, keys, **{name: F.sum(name) for name in as_names(measures)})


def summarize_joined(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    group_by: Names,
    /,
    **measures: Column,
) -> DataFrame:
    """Compute sums and counts over a fact-to-dimension inner join, grouped by dimension columns.

    Facts are pre-aggregated by join key, which reduces a hot key to one row before the join.
    Measures must be additive and use only fact columns. Duplicate dimension rows fan out, as in a
    regular join.
    """
    attributes_df = dimension.select(*dict.fromkeys([key, *as_names(group_by)]))
    totals_df = summarize(facts, key, **measures)
    return roll_up(
        join(attributes_df, totals_df, key, unique_right=True), group_by, measures
    )


def count_where(
    df: DataFrame, *conditions: Condition, name: str = "row_count"
) -> DataFrame:
    """Return one row with the count of rows that satisfy all conditions."""
    return where_all(df, *conditions).agg(F.count("*").alias(name))


def column_stats(df: DataFrame, name: str) -> DataFrame:
    """Return one row with the `min`, `max`, `mean` and `count` of a column's non-null values."""
    return summarize(
        df, (), min=F.min(name), max=F.max(name), mean=F.avg(name), count=F.count(name)
    )


def trend(
    df: DataFrame,
    date_col: str,
    grain: str = "day",
    keys: Names = (),
    /,
    **measures: Column,
) -> DataFrame:
    """Aggregate by `day` or `month`, sorted by date. Periods with no rows are omitted."""
    day = as_date(df, date_col)
    periods = {"day": day, "month": month_start(day)}
    if grain not in periods:
        raise ValueError(f"grain must be one of {sorted(periods)}, not {grain!r}")
    group_cols = [date_col, *as_names(keys)]
    return summarize(
        df.withColumn(date_col, periods[grain]), group_cols, **measures
    ).orderBy(*group_cols)


def latest(df: DataFrame, keys: Names, order_by: Names) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the greatest `order_by` values; nulls sort lowest.

    The remaining columns break ties, so the result does not depend on input order. Using an
    aggregate shuffles one candidate per key and task, whereas a window would shuffle every row.
    """
    keys, order_by = as_names(keys), as_names(order_by)
    key_and_order_cols = {name.lower() for name in keys + order_by}
    other_cols = [name for name in df.columns if name.lower() not in key_and_order_cols]
    latest_df = summarize(df, keys, _row=F.max(F.struct(*order_by, *other_cols)))
    return latest_df.select(*keys, "_row.*").select(*df.columns)
