"""Exact ranks and row numbers without shuffling an entire group to one task.

A window sorts each of its partitions in a single task, and an unpartitioned window does so for the
whole dataset. These operators instead range-partition rows into similarly sized slices, splitting
large groups and runs of ties where needed. The rows of one group within one slice form a *segment*.
Each segment is ranked locally, then offset using a small summary of the preceding segments.

The input is read more than once, so it is materialized and these operators execute eagerly.
Each operator shuffles the rows once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import Names, as_names, default
from tallymill.operators.aggregates import summarize
from tallymill.operators.filters import where_computed
from tallymill.operators.joins import join
from tallymill.operators.ordering import SortKey, sort_columns, parse_sort_keys
from tallymill.operators.slices import (
    ADDED_COLUMNS,
    matches_bound,
    key_struct,
    with_slices,
)
from tallymill.plans.scratch import materialize
from tallymill.plans.sizing import shuffle_partitions


def rank(
    df: DataFrame,
    order_by: Names,
    partition_by: Names = (),
    *,
    dense: bool = False,
    name: str = "rank",
) -> DataFrame:
    """Add each row's rank by `order_by`. Ties rank as 1, 1, 3, or as 1, 1, 2 if `dense`.

    Ranks restart for each distinct value of `partition_by`, including null.
    """
    rank_expr = F.dense_rank() if dense else F.rank()
    rank_count = (
        F.count_distinct(key_struct(parse_sort_keys(order_by)))
        if dense
        else F.count("*")
    )
    return _rank_by_range_partition(
        df, order_by, as_names(partition_by), rank_expr, rank_count, ["_slice"], name
    )


def rank_by_cents(
    df: DataFrame, cents_col: str, partition_by: Names = (), *, name: str
) -> DataFrame:
    """Rank by a total in integer cents, descending, then convert the total to currency units."""
    return rank(df, f"{cents_col} desc", partition_by, name=name).withColumn(
        cents_col, F.col(cents_col) / 100
    )


def number_rows(
    df: DataFrame, order_by: Names, partition_by: Names = (), *, name: str = "position"
) -> DataFrame:
    """Add 1-based row numbers ordered by `order_by`; tied rows get consecutive numbers."""
    if group_cols := as_names(partition_by):
        segment_cols = ["_slice", "_task"]
        return _rank_by_range_partition(
            df, order_by, group_cols, F.row_number(), F.count("*"), segment_cols, name
        )

    # Without groups or shared ranks, no window is needed: generated IDs are consecutive within a
    # partition. The input partition ID is the last range key, so ties can span partitions.
    sort_exprs = sort_columns(order_by)
    sorted_df = (
        _with_origin(df)
        .repartitionByRange(*sort_exprs, "_origin")
        .sortWithinPartitions(*sort_exprs)
    )
    id_exprs = {
        "_slice": F.spark_partition_id(),
        "_local": F.monotonically_increasing_id(),
    }
    materialized_df = materialize(
        sorted_df.drop("_origin").withColumns(id_exprs), "numbered"
    )
    # One row per slice, which bounds both the unpartitioned window and the broadcast.
    slice_stats_df = summarize(
        materialized_df, "_slice", _rows=F.count("*"), _start=F.min("_local")
    )
    offset = _sum_preceding("_rows", [], ["_slice"]) - F.col("_start") + 1
    offsets_df = F.broadcast(slice_stats_df.select("_slice", offset.alias("_offset")))
    numbered_df = materialized_df.join(offsets_df, "_slice").withColumn(
        name, F.col("_local") + F.col("_offset")
    )
    return numbered_df.drop(*id_exprs, "_offset")


def top_ranks(
    df: DataFrame, order_by: Names, partition_by: Names, n: int, name: str = "rank"
) -> DataFrame:
    """Add a dense rank within each group and keep rows ranked at most `n`, including all ties.

    Only distinct values are ranked, and each task emits only its top `n` per group, so neither
    large groups nor heavily tied values cause skew.
    """
    group_cols = as_names(partition_by)
    rank_key_cols = [*group_cols, *(key.name for key in parse_sort_keys(order_by))]
    materialized_df = materialize(df, "contenders")
    rank_expr = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*sort_columns(order_by))
    )
    ranks_df = (
        materialized_df.select(*rank_key_cols)
        .distinct()
        .withColumn(name, rank_expr)
        .filter(F.col(name) <= n)
    )
    key = F.struct(*rank_key_cols).alias("_standing")
    ranks_df = materialize(ranks_df.select(key, name), "places")
    return join(
        materialized_df.select(key, "*"), ranks_df, "_standing", unique_right=True
    ).drop("_standing")


def _with_origin(df: DataFrame) -> DataFrame:
    return df.withColumn("_origin", F.spark_partition_id())


def _sum_preceding(
    value_col: str, group_cols: list[str], order_by: list[str]
) -> Column:
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return default(F.sum(value_col).over(preceding_window), 0)


def _rank_by_range_partition(
    df: DataFrame,
    order_by: Names,
    group_cols: list[str],
    rank_expr: Column,
    rank_count: Column,
    segment_cols: list[str],
    name: str,
) -> DataFrame:
    """Split each group by `segment_cols` and rank each segment locally.

    Local ranks are offset by the total `rank_count` of the group's preceding segments.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    sort_keys = [
        SortKey(group_col, False) for group_col in group_cols
    ] + parse_sort_keys(order_by)
    sliced_df = with_slices(
        materialize(_with_origin(df), "unranked"),
        sort_keys,
        num_partitions,
        F.col("_origin"),
    )

    # Only groups on a slice boundary can have multiple segments, so there are few offsets per task.
    is_boundary_group = matches_bound(F.col("_lower"), group_cols) | matches_bound(
        F.col("_upper"), group_cols
    )
    boundary_df = (
        where_computed(sliced_df, is_boundary_group) if group_cols else sliced_df
    )
    segments_df = summarize(boundary_df, [*segment_cols, *group_cols], _used=rank_count)
    offset = _sum_preceding("_used", group_cols, segment_cols).alias("_offset")
    offsets_df = segments_df.select(
        F.struct(*segment_cols, *group_cols).alias("_piece"), offset
    )

    segment_window = Window.partitionBy("_slice", "_task", *group_cols).orderBy(
        *sort_columns(order_by)
    )
    return (
        sliced_df.repartitionById(num_partitions, "_task")
        .withColumn("_local", rank_expr.over(segment_window))
        .join(
            F.broadcast(offsets_df),
            matches_bound(F.col("_piece"), [*segment_cols, *group_cols]),
            "left",
        )
        .withColumn(name, F.col("_local") + default("_offset", 0))
        .drop("_piece", "_origin", *ADDED_COLUMNS, "_local", "_offset")
    )
