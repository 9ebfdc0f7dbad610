"""Per-group mean and standard deviation after iterative sigma clipping.

The input is materialized once as a histogram, with one row per group and distinct value. Each
iteration reads it and writes one row per group with the range and moments of the retained values.
Iteration stops when no outliers remain.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import make_struct
from tallymill.operators.aggregates import summarize
from tallymill.operators.joins import join
from tallymill.plans.scratch import materialize

_EXACT_DECIMAL_TYPE = "decimal(38,0)"


def clipped_statistics(
    df: DataFrame, key: str, value_col: str, sigmas: float = 3.0
) -> DataFrame:
    """Return `kept_count`, `removed_count`, `mean` and `deviation` per key, including a null key.

    Each iteration removes values strictly more than `sigmas` population standard deviations from
    the mean of the remaining values. Values must be integers; null values are ignored.
    """
    if sigmas <= 1:
        raise ValueError(
            "within one deviation or less, a group could lose all of its values"
        )
    values_df = df.filter(F.isnotnull(value_col)).select(
        F.struct(key).alias("group"), F.col(value_col).cast("bigint").alias("x")
    )
    moments = F.col("spread")
    has_converged = _is_within_sigmas(
        F.col("lowest"), moments, sigmas
    ) & _is_within_sigmas(F.col("highest"), moments, sigmas)

    histogram_df = materialize(
        summarize(values_df, ["group", "x"], rows=F.count("*")), "histogram"
    )
    x = F.col("x")
    is_inlier = x.between(F.col("lowest"), F.col("highest")) & _is_within_sigmas(
        x, moments, sigmas
    )
    stats_df = materialize(_describe_groups(histogram_df, F.lit(True)), "groups")
    while not stats_df.filter(~has_converged).isEmpty():
        joined_df = join(histogram_df, stats_df, "group", unique_right=True)
        stats_df = materialize(_describe_groups(joined_df, is_inlier), "groups")

    return stats_df.select(
        "group.*",
        moments.n.alias("kept_count"),
        (F.col("total") - moments.n).alias("removed_count"),
        (moments.origin + moments.shift / moments.n).alias("mean"),
        (F.sqrt(moments.scaled_variance) / moments.n).alias("deviation"),
    )


def _describe_groups(histogram_df: DataFrame, is_inlier: Column) -> DataFrame:
    """Return each group's `total` row count and the range and moments of its inliers."""
    inlier = F.col("left").cast(_EXACT_DECIMAL_TYPE)
    frequency = F.col("rows")
    inlier_count = F.when(inlier.isNotNull(), frequency)
    stats_df = summarize(
        histogram_df.select(
            "group", "rows", F.when(is_inlier, F.col("x")).alias("left")
        ),
        "group",
        total=F.sum(frequency),
        lowest=F.min("left"),
        highest=F.max("left"),
        sums=make_struct(
            n=F.sum(inlier_count),
            x=F.sum(frequency * inlier),
            xx=F.sum(frequency * inlier * inlier),
        ),
    )
    return stats_df.withColumn("spread", _shifted_moments(F.col("sums"))).drop("sums")


def _shifted_moments(sums: Column) -> Column:
    """Compute moments about an integer `origin` near the mean to limit floating-point error.

    The mean is `origin + shift / n`, and the variance is `scaled_variance / n ** 2`.
    """
    origin = F.floor(sums.x.cast("double") / sums.n)
    shift = sums.x - sums.n * origin.cast(_EXACT_DECIMAL_TYPE)
    sum_of_squares = (sums.xx - origin * (sums.x + shift)).cast("double")
    shift = shift.cast("double")
    return make_struct(
        n=sums.n,
        origin=origin,
        shift=shift,
        scaled_variance=sums.n * sum_of_squares - shift**2,
    )


def _is_within_sigmas(x: Column, moments: Column, sigmas: float) -> Column:
    """Check whether `x` is within `sigmas` standard deviations of the mean.

    Avoids division and square roots so that rounding does not clip a value exactly on the boundary.
    """
    scaled_deviation = (x - moments.origin).cast("double") * moments.n - moments.shift
    return scaled_deviation**2 <= sigmas**2 * moments.scaled_variance
