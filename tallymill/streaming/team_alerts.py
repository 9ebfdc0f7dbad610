"""Streaming counts of critical and warning readings per care team and hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.healthcare.monitoring import (
    READING_SCHEMA,
    classify_readings,
    count_level,
    load_patients,
    load_readings,
    filter_alerts,
)
from tallymill.operators.aggregates import roll_up, summarize
from tallymill.plans.reports import Reports
from tallymill.plans.scratch import materialize
from tallymill.sinks.tables import BatchTable
from tallymill.sources.files import Source
from tallymill.streaming.runner import LandingZone

TABLE_SCHEMA = "care_team string, hour_start timestamp, critical_count bigint, warning_count bigint"
COUNTED_LEVELS = {"critical_count": "Critical", "warning_count": "Warning"}


def _team_totals(rows: DataFrame) -> DataFrame:
    return roll_up(rows, ["care_team", "hour_start"], COUNTED_LEVELS)


def alert_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the alert table at `path`. Late readings count toward their event-time hour."""
    return BatchTable(spark, path, TABLE_SCHEMA, _team_totals)


def count_assignments(patients: DataFrame) -> DataFrame:
    """Count assignments per patient and care team."""
    return summarize(patients, ["patient_id", "care_team"], assignments=F.count("*"))


def hourly_alerts(readings: DataFrame, teams: DataFrame) -> DataFrame:
    """Count alerts per care team and hour, once for each of the patient's assignments.

    `teams` comes from `count_assignments`. Both sides are aggregated before the join, so neither
    high-volume monitors nor duplicate assignments cause skew or fan-out.
    """
    alerts = filter_alerts(classify_readings(readings))
    patient_counts = summarize(
        alerts.withColumn("hour_start", F.window("reading_ts", "1 hour").start),
        ["patient_id", "hour_start"],
        **{name: count_level(level) for name, level in COUNTED_LEVELS.items()},
    )
    weighted_counts = {
        name: F.col(name) * F.col("assignments") for name in COUNTED_LEVELS
    }
    return _team_totals(
        patient_counts.join(teams, "patient_id").withColumns(weighted_counts)
    )


def run(
    spark: SparkSession, readings: LandingZone, patients: Source, *, table: str
) -> Reports:
    """Incrementally update each care team's hourly alert counts."""
    teams = materialize(count_assignments(load_patients(spark, patients)), "care-teams")
    sink = alert_table(spark, table)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        sink.add(hourly_alerts(batch_df, teams), batch_id)

    stream = load_readings(spark, readings.read(spark, READING_SCHEMA))
    readings.for_each_batch(stream, table, process_batch)
    return Reports(hourly_alerts=sink.read)
