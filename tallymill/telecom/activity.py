"""Subscriber activity trends: new, daily and rolling active user counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.aggregates import summarize
from tallymill.plans.reports import Reports
from tallymill.sources.files import Source
from tallymill.telecom.usage import load_usage

WINDOW_DAYS = (7, 30)


def active_user_trend(
    events: DataFrame, spans: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Compute `new_users`, `daily_users` and `users_<n>d` for each day with activity.

    `users_<n>d` is the exact distinct user count over the n calendar days ending on that day.
    Each user is counted on their first active day in a window, when any previous active day falls
    before the window. Counts by day and gap are therefore enough, and users are shuffled only once.
    """
    active_days = F.sort_array(F.collect_set("event_date"))
    user_activity = summarize(
        events.filter("user_id IS NOT NULL"), "user_id", days=active_days
    )
    user_days = user_activity.select("days", F.posexplode("days").alias("index", "day"))
    gap = F.datediff("day", F.get("days", F.col("index") - 1))
    capped_gap = F.when(gap > max(spans), max(spans)).otherwise(gap)
    counts = summarize(
        user_days.withColumn("gap", capped_gap), ["day", "gap"], users=F.count("*")
    )

    age, is_new = F.col("age"), F.isnull("gap")
    exploded = counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1)))
    )

    def count_users(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("users")).otherwise(0))

    def count_active_users(span: int) -> Column:
        return count_users((age < span) & (is_new | (F.col("gap") + age >= span)))

    return summarize(
        exploded.withColumn("event_date", F.date_add("day", age)),
        "event_date",
        new_users=count_users((age == 0) & is_new),
        daily_users=count_active_users(1),
        **{f"users_{span}d": count_active_users(span) for span in spans},
    ).filter("daily_users > 0")


def run(
    spark: SparkSession, usage: Source, *, spans: Sequence[int] = WINDOW_DAYS
) -> Reports:
    """Count new, daily and rolling active users for every day."""
    return Reports(
        base_trend=lambda: active_user_trend(load_usage(spark, usage), spans)
    )
