"""Streaming table of each patient's latest reading."""

from pyspark.sql import SparkSession

from tallymill.healthcare.monitoring import (
    READING_SCHEMA,
    classify_readings,
    latest_reading_per_patient,
    load_readings,
)
from tallymill.plans.reports import Reports
from tallymill.sinks.tables import BatchTable
from tallymill.streaming.runner import LandingZone

TABLE_SCHEMA = """
    patient_id string, observation_id string, reading_ts timestamp, systolic int, heart_rate int,
    alert_level string
"""


def vitals_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the vitals table at `path`. An out-of-order reading never replaces a newer one."""
    return BatchTable(spark, path, TABLE_SCHEMA, latest_reading_per_patient)


def run(spark: SparkSession, readings: LandingZone, *, table: str) -> Reports:
    """Upsert each patient's latest reading and its alert level."""
    stream = load_readings(spark, readings.read(spark, READING_SCHEMA))
    sink = vitals_table(spark, table)
    classified = classify_readings(stream.filter("patient_id IS NOT NULL"))
    readings.for_each_batch(classified, table, sink.add)
    return Reports(latest_vitals=sink.read)
