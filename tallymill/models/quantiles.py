"""Exact quantiles of an integer column per group.

A per-group quantile sketch would send one sketch from every input partition to a single task.
Instead, this shuffles a histogram by value, which is much smaller than the input. Cumulative counts
are computed in two levels, by the upper and lower 16 bits, so for 32-bit values no window partition
exceeds 65,536 rows.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import make_struct
from tallymill.operators.aggregates import roll_up, summarize


def integer_quantiles(
    df: DataFrame, key: str, value_col: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the `count` of non-null values and one column per quantile for each key.

    The p-quantile is the smallest value whose cumulative relative frequency is at least p.
    Null keys form their own group.
    """
    histogram_df = summarize(
        df.filter(F.isnotnull(value_col)), [key, value_col], _rows=F.count("*")
    )
    histogram_df = histogram_df.withColumn(
        "_block", make_struct(group=key, upper=F.shiftright(value_col, 16))
    )

    group_window = Window.partitionBy("_block.group")
    blocks_df = roll_up(histogram_df, "_block", "_rows").select(
        "_block",
        (
            F.sum("_rows").over(group_window.orderBy("_block.upper")) - F.col("_rows")
        ).alias("_below"),
        F.sum("_rows").over(group_window).alias("_total"),
    )
    block_running_count = F.sum("_rows").over(
        Window.partitionBy("_block").orderBy(value_col)
    )
    cumulative_df = histogram_df.join(blocks_df, "_block").withColumn(
        "_reached", F.col("_below") + block_running_count
    )
    quantiles = {
        name: F.min(
            F.when(F.col("_reached") >= probability * F.col("_total"), F.col(value_col))
        )
        for name, probability in probabilities.items()
    }
    return summarize(cumulative_df, key, count=F.sum("_rows"), **quantiles)
