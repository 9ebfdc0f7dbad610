"""Network quality: city rankings, latency percentiles and baselines, and most affected users."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.dates import month_start
from tallymill.functions.numbers import fraction_where
from tallymill.models.clipping import clipped_statistics
from tallymill.models.quantiles import integer_quantiles
from tallymill.operators.aggregates import summarize
from tallymill.operators.filters import where_computed
from tallymill.plans.reports import Reports
from tallymill.sources.files import Source
from tallymill.telecom.usage import dropped_call_rate, is_risky, load_usage

LATENCY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# Sketches from all input partitions are merged in this many tasks before the final merge.
SKETCH_MERGE_TASKS = 256


def city_quality(events: DataFrame) -> DataFrame:
    """Compute network quality metrics per month and city, ranked by the share of risky events.

    Each window partition has only one row per city, regardless of event volume.
    """
    with_city = events.filter("city IS NOT NULL").withColumn(
        "event_month", month_start("event_date")
    )
    metrics = summarize(
        where_computed(with_city, F.isnotnull("event_month")),
        ["event_month", "city"],
        event_count=F.count("*"),
        user_count=F.count_distinct("user_id"),
        avg_latency_ms=F.avg("latency_ms"),
        dropped_call_rate=dropped_call_rate(),
        risky_share=fraction_where(is_risky()),
    )
    rank_window = Window.partitionBy("event_month").orderBy(F.desc("risky_share"))
    return metrics.withColumn("risk_rank", F.rank().over(rank_window))


def latency_percentiles(events: DataFrame) -> DataFrame:
    """Compute p50, p95 and p99 latency per city, with the `event_count` of non-null latencies."""
    percentiles = integer_quantiles(events, "city", "latency_ms", LATENCY_QUANTILES)
    return percentiles.withColumnRenamed("count", "event_count")


def latency_baselines(events: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute each city's sigma-clipped mean latency and upper outlier threshold."""
    return clipped_statistics(events, "city", "latency_ms", sigmas).select(
        "city",
        "kept_count",
        "removed_count",
        F.col("mean").alias("baseline_ms"),
        (F.col("mean") + sigmas * F.col("deviation")).alias("upper_limit_ms"),
    )


def frequent_risky_users(events: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find users with at least `min_share` of risky events, with counts in `risky_estimate`.

    Fixed-size frequent-item sketches are built in one pass, so user IDs are never shuffled. A
    sketch tracking m items has an error below 3.5 / m of the total, here a quarter of `min_share`.
    Every user at or above `min_share` is therefore returned, and none below half of it.
    """
    max_items_tracked = F.lit(math.ceil(14 / min_share))
    risky_events = events.filter(is_risky() & F.col("user_id").isNotNull())
    partial_sketches = summarize(
        risky_events.withColumn("merger", F.spark_partition_id() % SKETCH_MERGE_TASKS),
        "merger",
        sketch=F.call_function("approx_top_k_accumulate", "user_id", max_items_tracked),
        total=F.count("*"),
    )
    # Group by a constant, because a global aggregation fails on tasks that have no sketch.
    merged_sketch = summarize(
        partial_sketches.withColumn("merger", F.lit(0)),
        "merger",
        sketch=F.call_function("approx_top_k_combine", "sketch", max_items_tracked),
        total=F.sum("total"),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(math.ceil(2 / min_share))
    )
    return (
        merged_sketch.select("total", F.inline(top_k))
        .filter(F.col("count") >= 0.75 * min_share * F.col("total"))
        .select(F.col("item").alias("user_id"), F.col("count").alias("risky_estimate"))
    )


def run(
    spark: SparkSession, usage: Source, *, sigmas: float = 3.0, min_share: float = 0.001
) -> Reports:
    """Rank cities by network risk, profile their latency and find the most affected users."""
    events = load_usage(spark, usage)
    return Reports(
        city_quality=lambda: city_quality(events),
        latency_percentiles=lambda: latency_percentiles(events),
        latency_baselines=lambda: latency_baselines(events, sigmas),
        risky_users=lambda: frequent_risky_users(events, min_share),
    )
