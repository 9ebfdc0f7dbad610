"""Last-mile delivery queries that run with default parameters on a directory of input feeds."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.files import feed_path
from tallymill.transport import deliveries, partners

TRIPS = "delivery_trips"


def delivery_partner_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total delay, average fare and count of completed trips per partner."""
    return deliveries.run(spark, feed_path(data_dir, TRIPS))["partner_summary"]


def trip_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip with its timestamps, delay, duration and average speed."""
    return deliveries.run(spark, feed_path(data_dir, TRIPS))["trips"].select(
        "trip_id",
        *deliveries.TRIP_TIMESTAMP_TYPES,
        "delay_hours",
        "trip_hours",
        "avg_speed_kmph"
    )


def significant_trip_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips of at least 10 km that arrived more than an hour late."""
    late_trips = deliveries.run(spark, feed_path(data_dir, TRIPS))["late_trips"]
    return late_trips.select(
        "trip_id", "partner", "delay_reason", "distance_km", "delay_hours"
    )


def worst_delay_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null delay reason with the highest average delay."""
    return deliveries.run(spark, feed_path(data_dir, TRIPS))["worst_reason"]


def partner_monthly_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank partners by on-time rate within each month, with their top reason by total delay."""
    return partners.run(spark, feed_path(data_dir, TRIPS))["league"]


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's base minutes and minutes per km, for estimating delivery times."""
    return partners.run(spark, feed_path(data_dir, TRIPS))["durations"]
