"""Telecom report queries that run with default parameters on a directory of input feeds."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.reports import Reports
from tallymill.plans.scratch import scratch_path
from tallymill.sources.files import feed_path
from tallymill.telecom import activity, network, reach, segments, subscribers, usage

USAGE = "telecom_usage"
PROFILES = "subscriber_profiles"
PREVIEW_ROWS = 20


def _subscriber_reports(spark: SparkSession, data_dir: str) -> Reports:
    return subscribers.run(
        spark, feed_path(data_dir, PROFILES), feed_path(data_dir, USAGE)
    )


def telecom_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage metrics by user, city, plan, day and device, one row per section and label."""
    return usage.run(spark, feed_path(data_dir, USAGE))["overview"]


def telecom_scored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its activity, usage score, risk flag, epoch seconds and timestamp."""
    return usage.run(spark, feed_path(data_dir, USAGE))["scored_events"].select(
        "event_id",
        "user_id",
        "event_date",
        "total_activity",
        "usage_score",
        "is_risky",
        "event_epoch_seconds",
        "event_ts",
    )


def telecom_event_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roaming, high-latency and January events, tagged with their extract name."""
    extracts = usage.run(spark, feed_path(data_dir, USAGE))["extracts"]
    return extracts.select(
        "extract_name", "event_id", "user_id", "event_date", "latency_ms"
    )


def usage_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a few arbitrary raw usage records; the limit lets the scan stop early."""
    events = usage.load_data(spark, feed_path(data_dir, USAGE))
    return events.select("event_id", "user_id", "event_date", "data_mb").limit(
        PREVIEW_ROWS
    )


def telecom_profile_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile with its plan name, filling in missing full names."""
    return subscribers.load_profiles(spark, feed_path(data_dir, PROFILES))


def active_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles with at least one usage event."""
    active_profiles = _subscriber_reports(spark, data_dir)["active_profiles"]
    return active_profiles.select("user_id", "full_name", "plan_id")


def usage_profile_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with subscriber details and a billed vs. contracted plan mismatch flag."""
    enriched_df = _subscriber_reports(spark, data_dir)["named_events"]
    return enriched_df.select(
        "event_id", "user_id", "plan", "full_name", "plan_name", "plan_differs"
    )


def subscriber_usage_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a usage statement for each profile, including profiles with no usage."""
    return _subscriber_reports(spark, data_dir)["statements"]


def subscriber_base_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of new users and daily, 7-day and 30-day active users for each day."""
    return activity.run(spark, feed_path(data_dir, USAGE))["base_trend"]


def city_network_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities within each month by their risky event rate."""
    return network.run(spark, feed_path(data_dir, USAGE))["city_quality"]


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate median and tail latency per city, for choosing a latency threshold."""
    return network.run(spark, feed_path(data_dir, USAGE))["latency_percentiles"]


def city_latency_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a latency baseline per city that is robust to outliers."""
    return network.run(spark, feed_path(data_dir, USAGE))["latency_baselines"]


def approx_risky_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who account for at least 0.1% of all risky events."""
    return network.run(spark, feed_path(data_dir, USAGE))["risky_users"]


def approx_users_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per city, by month and overall, using a scratch HLL sketch table."""
    table_path = scratch_path(spark, "user-sketches")
    reports = reach.run(
        spark, feed_path(data_dir, USAGE), table=table_path, batch_id="history"
    )
    return reports["user_estimates"]


def subscriber_usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's usage features and their assignment to one of four segments."""
    return segments.run(spark, feed_path(data_dir, USAGE))["segments"]
