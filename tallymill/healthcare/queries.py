"""Patient monitoring queries over a feed directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.healthcare import episodes, monitoring
from tallymill.plans.reports import Reports
from tallymill.sources.files import feed_path

READINGS = "vital_readings"
PATIENTS = "patients"


def _monitoring_reports(spark: SparkSession, data_dir: str) -> Reports:
    return monitoring.run(
        spark, feed_path(data_dir, READINGS), feed_path(data_dir, PATIENTS)
    )


def care_team_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each care team's alert count and the average heart rate across those alerts."""
    return _monitoring_reports(spark, data_dir)["alert_summary"]


def care_team_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each care team's patients by the alert level of their latest reading."""
    return _monitoring_reports(spark, data_dir)["team_status"]


def patients_without_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrolled patients with no readings."""
    return _monitoring_reports(spark, data_dir)["silent_patients"]


def classified_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all parsed readings with their alert level."""
    readings = monitoring.load_readings(spark, feed_path(data_dir, READINGS))
    return monitoring.classify_readings(readings).drop("device_status")


def latest_reading_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each patient, whether or not they are enrolled."""
    readings = monitoring.load_readings(spark, feed_path(data_dir, READINGS))
    return monitoring.latest_reading_per_patient(readings).select(
        "patient_id",
        "observation_id",
        "reading_ts",
        "systolic",
        "heart_rate",
        "device_status",
    )


def patient_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's alert episodes with their start, end, alert count and peak level."""
    return episodes.run(spark, feed_path(data_dir, READINGS))["episodes"]
