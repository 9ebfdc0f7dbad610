"""Telecom usage and network quality metrics by user, plan, device and city."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.functions.dates import epoch_seconds
from tallymill.functions.numbers import exact_mean, exact_sum
from tallymill.operators.aggregates import summarize, trend
from tallymill.operators.answers import (
    MAX_LIST_LENGTH,
    collect_row,
    collect_scalar,
    collect_values,
)
from tallymill.operators.conform import as_date, cast_columns
from tallymill.operators.filters import is_in_date_range, tag_extracts
from tallymill.operators.ordering import top_group, distinct_values, top_groups
from tallymill.operators.sections import Section, sectioned_report
from tallymill.plans.reports import Reports
from tallymill.sources.files import Schema, Source, read_source

# Schema of the usage export, with columns in file order. Subscriber IDs exceed 32 bits.
USAGE_SCHEMA = """
    event_id string, user_id bigint, plan string, city string, event_date string, data_mb double,
    voice_minutes double, sms_count int, roaming string, device_type string, dropped_calls int,
    latency_ms int
"""
USAGE_TYPES = {"event_date": "date"}

# Per-unit weight of each usage type in the usage score.
SCORE_WEIGHTS = {"data_mb": 1.0, "voice_minutes": 0.5, "sms_count": 0.1}
# An event is flagged as risky if it exceeds either threshold.
LATENCY_LIMIT_MS = 100
DROPPED_CALL_LIMIT = 2


def define_schema() -> StructType:
    """Return the schema of the usage export."""
    return StructType.fromDDL(USAGE_SCHEMA)


def load_data(
    spark: SparkSession, path: Source, schema: Schema = USAGE_SCHEMA
) -> DataFrame:
    """Load raw usage records, leaving `event_date` as a string."""
    return read_source(spark, path, schema)


def parse_event_date(df: DataFrame) -> DataFrame:
    """Cast `event_date` to a date, replacing the original column."""
    return cast_columns(df, USAGE_TYPES)


def load_usage(spark: SparkSession, path: Source) -> DataFrame:
    """Load usage records and parse `event_date`."""
    return parse_event_date(load_data(spark, path))


def is_roaming() -> Column:
    """Return a predicate for roaming events."""
    return F.col("roaming") == "Y"


def is_high_latency(threshold: int = LATENCY_LIMIT_MS) -> Column:
    """Return a predicate for events with latency strictly above `threshold`."""
    return F.col("latency_ms") > threshold


def is_risky(
    latency_threshold: int = LATENCY_LIMIT_MS, drop_threshold: int = DROPPED_CALL_LIMIT
) -> Column:
    """Return a predicate for events above the latency or dropped call threshold.

    It evaluates to null if an input is null and neither threshold is known to be exceeded.
    """
    return is_high_latency(latency_threshold) | (
        F.col("dropped_calls") > drop_threshold
    )


def dropped_call_rate() -> Column:
    """Return an aggregate of dropped calls per event (not per call, so it can exceed 1)."""
    return F.try_divide(F.sum("dropped_calls"), F.count("*"))


def _usage_score() -> Column:
    return sum(F.col(name) * weight for name, weight in SCORE_WEIGHTS.items())


def add_total_activity(df: DataFrame) -> DataFrame:
    """Add `total_activity`, the sum of voice minutes and SMS count."""
    return df.withColumn("total_activity", F.col("voice_minutes") + F.col("sms_count"))


def add_usage_score(df: DataFrame) -> DataFrame:
    """Add `usage_score`, the weighted sum of data, voice and SMS; null if any input is null."""
    return df.withColumn("usage_score", _usage_score())


def flag_network_risk(
    df: DataFrame,
    latency_threshold: int = LATENCY_LIMIT_MS,
    drop_threshold: int = DROPPED_CALL_LIMIT,
) -> DataFrame:
    """Add `is_risky` to flag events above the latency or dropped call threshold."""
    return df.withColumn("is_risky", is_risky(latency_threshold, drop_threshold))


def add_event_epoch_seconds(df: DataFrame) -> DataFrame:
    """Add `event_epoch_seconds`, the Unix time of midnight UTC on the event date."""
    return df.withColumn(
        "event_epoch_seconds", epoch_seconds(as_date(df, "event_date"))
    )


def add_event_ts_from_epoch(epoch_df: DataFrame) -> DataFrame:
    """Add `event_ts` by converting `event_epoch_seconds` to a timestamp."""
    return epoch_df.withColumn("event_ts", F.timestamp_seconds("event_epoch_seconds"))


def score_events(
    df: DataFrame, latency_threshold: int, drop_threshold: int
) -> DataFrame:
    """Add total activity, usage score, risk flag, epoch seconds and timestamp columns."""
    return (
        df.transform(add_total_activity)
        .transform(add_usage_score)
        .transform(flag_network_risk, latency_threshold, drop_threshold)
        .transform(add_event_epoch_seconds)
        .transform(add_event_ts_from_epoch)
    )


def filter_roaming_events(df: DataFrame) -> DataFrame:
    """Return only the roaming events."""
    return df.filter(is_roaming())


def filter_high_latency_events(
    df: DataFrame, threshold: int = LATENCY_LIMIT_MS
) -> DataFrame:
    """Return the events with latency strictly above `threshold`."""
    return df.filter(is_high_latency(threshold))


def filter_events_by_date_range(
    df: DataFrame, start: dt.date | str, end: dt.date | str
) -> DataFrame:
    """Return the events dated from `start` to `end`, inclusive."""
    return df.filter(is_in_date_range(df, "event_date", start, end))


def build_event_extracts(
    df: DataFrame, latency_threshold: int, start: dt.date | str, end: dt.date | str
) -> DataFrame:
    """Build roaming, high-latency and date range extracts in one scan, tagged by `extract_name`."""
    conditions = {
        "roaming": is_roaming(),
        "high_latency": is_high_latency(latency_threshold),
        "date_range": is_in_date_range(df, "event_date", start, end),
    }
    return tag_extracts(df, conditions)


def top_n_users_by_data(df: DataFrame, n: int) -> DataFrame:
    """Return `user_id` and `total_data_mb` for the top `n` users by data usage, descending."""
    return top_groups(df, "user_id", n, total_data_mb=exact_sum("data_mb"))


def top_n_risky_users(df: DataFrame, n: int) -> DataFrame:
    """Return the top `n` users by number of events flagged by `flag_network_risk`, descending."""
    return top_groups(
        df.filter("is_risky"), "user_id", n, risky_event_count=F.count("*")
    )


def avg_latency_by_city(df: DataFrame) -> DataFrame:
    """Compute `avg_latency_ms` per city."""
    return summarize(df, "city", avg_latency_ms=F.avg("latency_ms"))


def count_users_per_city(df: DataFrame) -> DataFrame:
    """Compute `user_count`, the exact distinct user count, per city."""
    return summarize(df, "city", user_count=F.count_distinct("user_id"))


def dropped_call_rate_by_plan(df: DataFrame) -> DataFrame:
    """Compute `dropped_call_rate` per plan."""
    return summarize(df, "plan", dropped_call_rate=dropped_call_rate())


def avg_data_per_plan(df: DataFrame) -> DataFrame:
    """Compute `avg_data_mb`, the average data usage per event, for each plan."""
    return summarize(df, "plan", avg_data_mb=F.avg("data_mb"))


def daily_data_trend(df: DataFrame) -> DataFrame:
    """Compute `daily_data_mb` per event date, sorted by date."""
    return trend(df, "event_date", daily_data_mb=F.sum("data_mb"))


def top_plan_by_event_count(df: DataFrame) -> DataFrame:
    """Return the plan with the most events (not users) and its `event_count` as one row."""
    return top_group(df, "plan", event_count=F.count("*"))


def top_device_by_avg_score(df: DataFrame) -> DataFrame:
    """Return the device type with the highest `avg_usage_score` and that score as one row."""
    return top_group(df, "device_type", avg_usage_score=exact_mean(_usage_score()))


def build_usage_overview(
    df: DataFrame,
    n: int = 5,
    latency_threshold: int = LATENCY_LIMIT_MS,
    drop_threshold: int = DROPPED_CALL_LIMIT,
) -> DataFrame:
    """Build a summary of key usage metrics as rows of `section`, `label` and `value`."""
    return sectioned_report(
        parse_event_date(df),
        [
            Section("city_latency", "city", F.avg("latency_ms")),
            Section("top_plan", "plan", F.count("*"), best_only=True),
            Section("plan_drop_rate", "plan", dropped_call_rate()),
            Section("plan_data", "plan", F.avg("data_mb")),
            Section("daily_data", "event_date", F.sum("data_mb")),
        ],
        top_users=top_n_users_by_data(df, n),
        heaviest_user=top_n_users_by_data(df, 1),
        risky_users=top_n_risky_users(
            flag_network_risk(df, latency_threshold, drop_threshold), n
        ),
        city_users=count_users_per_city(df),
        top_device=top_device_by_avg_score(df),
    )


def most_used_plan(df: DataFrame) -> str | None:
    """Collect the plan name from `top_plan_by_event_count`."""
    return collect_scalar(top_plan_by_event_count(df))


def top_device_by_usage_score(df: DataFrame) -> str | None:
    """Collect the device type from `top_device_by_avg_score`."""
    return collect_scalar(top_device_by_avg_score(df))


def get_heaviest_user(df: DataFrame) -> tuple[int, float] | None:
    """Collect `(user_id, total_data_mb)` for the user with the highest data usage."""
    return collect_row(top_n_users_by_data(df, 1))


def list_cities(df: DataFrame, max_length: int = MAX_LIST_LENGTH) -> list[str | None]:
    """Collect the distinct cities in ascending order; raise if there are more than `max_length`."""
    return collect_values(distinct_values(df, "city"), max_length)


def run(
    spark: SparkSession,
    usage: Source,
    *,
    top_n: int = 5,
    latency_threshold: int = LATENCY_LIMIT_MS,
    drop_threshold: int = DROPPED_CALL_LIMIT,
    start: dt.date = dt.date(2025, 1, 1),
    end: dt.date = dt.date(2025, 1, 31),
) -> Reports:
    """Build event extracts and reports on top and risky users, cities, plans and devices."""
    events = load_usage(spark, usage)
    thresholds = latency_threshold, drop_threshold
    return Reports(
        overview=lambda: build_usage_overview(events, top_n, *thresholds),
        scored_events=lambda: score_events(events, *thresholds),
        top_users=lambda: top_n_users_by_data(events, top_n),
        heaviest_user=lambda: top_n_users_by_data(events, 1),
        risky_users=lambda: top_n_risky_users(
            flag_network_risk(events, *thresholds), top_n
        ),
        city_latency=lambda: avg_latency_by_city(events),
        city_users=lambda: count_users_per_city(events),
        top_plan=lambda: top_plan_by_event_count(events),
        plan_drop_rate=lambda: dropped_call_rate_by_plan(events),
        plan_data=lambda: avg_data_per_plan(events),
        daily_data=lambda: daily_data_trend(events),
        top_device=lambda: top_device_by_avg_score(events),
        cities=lambda: distinct_values(events, "city"),
        extracts=lambda: build_event_extracts(events, latency_threshold, start, end),
        roaming_events=lambda: filter_roaming_events(events),
        high_latency_events=lambda: filter_high_latency_events(
            events, latency_threshold
        ),
        date_range_events=lambda: filter_events_by_date_range(events, start, end),
    )
