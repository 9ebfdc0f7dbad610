"""Remote patient monitoring: classify home readings and report alert status by care team."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.functions.columns import classify_by_rules
from tallymill.operators.aggregates import latest, summarize, summarize_joined
from tallymill.operators.conform import column_type, cast_columns
from tallymill.operators.filters import where_computed
from tallymill.operators.joins import join, anti_join
from tallymill.plans.reports import Reports
from tallymill.sources.files import Schema, Source, read_source

# Raw monitor reading schema, in file column order. All columns arrive as strings.
READING_SCHEMA = """
    observation_id string, patient_id string, reading_ts string, systolic string,
    heart_rate string, device_status string
"""
READING_TYPES = {"reading_ts": "timestamp", "systolic": "int", "heart_rate": "int"}

# Inclusive (systolic pressure, heart rate) thresholds for each level, most severe first.
ALERT_THRESHOLDS = {"Critical": (180, 130), "Warning": (140, 100)}
NO_ALERT = "Normal"
# Break timestamp ties on the remaining columns, so results do not depend on arrival order.
READING_ORDER = (
    "reading_ts",
    "observation_id",
    "systolic",
    "heart_rate",
    "device_status",
)


def define_observation_schema() -> StructType:
    """Return the schema of the readings export."""
    return StructType.fromDDL(READING_SCHEMA)


def load_readings(
    spark: SparkSession, path: Source, schema: Schema = READING_SCHEMA
) -> DataFrame:
    """Load readings, parsing timestamps and integer vitals (`120.5` -> 120, `118/76` -> null)."""
    return cast_columns(read_source(spark, path, schema), READING_TYPES)


def load_patients(spark: SparkSession, path: Source) -> DataFrame:
    """Load the patients' care team assignments."""
    return read_source(spark, path, text=["patient_id", "care_team"])


def load_monitoring_data(
    spark: SparkSession,
    observations_path: Source,
    patients_path: Source,
    schema: Schema = READING_SCHEMA,
) -> tuple[DataFrame, DataFrame]:
    """Load the parsed readings and the patients' care team assignments."""
    return load_readings(spark, observations_path, schema), load_patients(
        spark, patients_path
    )


def classify_readings(df: DataFrame) -> DataFrame:
    """Add `alert_level`. Null vitals never trigger an alert, so all-null vitals are `Normal`."""
    alert_rules = {
        level: (F.col("systolic") >= systolic) | (F.col("heart_rate") >= heart_rate)
        for level, (systolic, heart_rate) in ALERT_THRESHOLDS.items()
    }
    return df.withColumn("alert_level", classify_by_rules(alert_rules, NO_ALERT))


def filter_alerts(classified_df: DataFrame) -> DataFrame:
    """Return the classified readings that triggered an alert."""
    return where_computed(classified_df, F.col("alert_level").isin(*ALERT_THRESHOLDS))


def count_level(level: str) -> Column:
    """Count the readings in a group that have the given alert level."""
    return F.count_if(F.col("alert_level") == level)


def latest_reading_per_patient(df: DataFrame) -> DataFrame:
    """Return the latest reading for each patient, even if all their timestamps are null."""
    return latest(
        df, "patient_id", [name for name in READING_ORDER if column_type(df, name)]
    )


def care_team_alert_summary(
    observations_df: DataFrame, patients_df: DataFrame
) -> DataFrame:
    """Compute `alert_count` and `avg_heart_rate` over each care team's alerts.

    `observations_df` must already be classified.
    """
    totals_df = summarize_joined(
        filter_alerts(observations_df),
        patients_df,
        "patient_id",
        "care_team",
        alert_count=F.count("observation_id"),
        beats=F.sum("heart_rate"),
        measured=F.count("heart_rate"),
    )
    avg_heart_rate = F.try_divide("beats", "measured").alias("avg_heart_rate")
    return totals_df.select("care_team", "alert_count", avg_heart_rate)


def care_team_status(readings: DataFrame, patients: DataFrame) -> DataFrame:
    """Count each care team's patients by latest alert level, including those with no readings.

    A patient is counted once in each team they are assigned to.
    """
    latest_df = classify_readings(latest_reading_per_patient(readings))
    roster = (
        patients.filter("patient_id IS NOT NULL")
        .select("patient_id", "care_team")
        .distinct()
    )
    return summarize(
        join(roster, latest_df, "patient_id", "left", unique_right=True),
        "care_team",
        patient_count=F.count("*"),
        **{
            level.lower(): count_level(level) for level in [*ALERT_THRESHOLDS, NO_ALERT]
        },
        no_reading=F.count_if(F.isnull("alert_level")),
    )


def silent_patients(patients: DataFrame, readings: DataFrame) -> DataFrame:
    """Return enrolled patients with no readings. An unparseable reading still counts as one."""
    return anti_join(patients, readings, "patient_id")


def run(spark: SparkSession, readings: Source, patients: Source) -> Reports:
    """Classify readings, select the latest per patient and summarize alerts by care team."""
    readings_df, patients_df = load_monitoring_data(spark, readings, patients)
    classified_df = classify_readings(readings_df)
    return Reports(
        alert_summary=lambda: care_team_alert_summary(classified_df, patients_df),
        classified_readings=lambda: classified_df,
        latest_readings=lambda: latest_reading_per_patient(readings_df),
        team_status=lambda: care_team_status(readings_df, patients_df),
        silent_patients=lambda: silent_patients(patients_df, readings_df),
    )
