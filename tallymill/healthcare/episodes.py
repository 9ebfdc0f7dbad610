"""Patient alert episodes: start time, peak severity and resolution."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.dates import SECONDS_PER
from tallymill.healthcare.monitoring import (
    ALERT_THRESHOLDS,
    classify_readings,
    load_readings,
)
from tallymill.operators.aggregates import summarize
from tallymill.operators.filters import where_computed
from tallymill.plans.reports import Reports
from tallymill.sources.files import Source

# Partition each patient's history into periods of this length, so no single task sorts all of it.
PERIOD_SECONDS = 14 * SECONDS_PER["days"]


def _merge_episodes(df: DataFrame, keys: list[str], **extra_aggs: Column) -> DataFrame:
    return summarize(
        df,
        [*keys, "cleared_ts"],
        start_ts=F.min("start_ts"),
        last_alert_ts=F.max("last_alert_ts"),
        alert_count=F.sum("alert_count"),
        level=F.min("level"),
        **extra_aggs,
    )


def alert_episodes(
    classified_df: DataFrame, period_seconds: int = PERIOD_SECONDS
) -> DataFrame:
    """Group each patient's consecutive alerts into episodes, regardless of the time between them.

    Readings with the same timestamp are merged, keeping the most severe level. `cleared_ts` is the
    time of the normal reading that ends the episode, or null if it is still open. Readings with a
    null patient ID or timestamp are ignored.
    """
    levels = F.lit(list(ALERT_THRESHOLDS))
    level = F.nullif(F.array_position(levels, F.col("alert_level")), F.lit(0))
    valid_df = where_computed(
        classified_df.filter("patient_id IS NOT NULL"), F.isnotnull("reading_ts")
    )
    timeline_df = summarize(
        valid_df,
        ["patient_id", "reading_ts"],
        level=F.min(level),
        alert_count=F.count(level),
    ).withColumn("period", F.floor(F.unix_seconds("reading_ts") / period_seconds))

    # Alerts belong to the same episode if they share the same next normal reading.
    alert_time = F.when(F.isnotnull("level"), F.col("reading_ts"))
    normal_time = F.when(F.isnull("level"), F.col("reading_ts"))
    period_window = Window.partitionBy("patient_id", "period").orderBy(
        F.desc("reading_ts")
    )
    bounds = timeline_df.withColumns(
        {
            "start_ts": alert_time,
            "last_alert_ts": alert_time,
            "cleared_ts": F.min(normal_time).over(period_window),
            "opens_period": F.lead("period").over(period_window).isNull(),
        }
    )
    runs = _merge_episodes(
        bounds, ["patient_id", "period"], opens_period=F.bool_or("opens_period")
    )

    # Only the first run and the still-open run of each period need merging across periods.
    inner_run = F.when(~F.col("opens_period"), F.col("cleared_ts"))
    runs = runs.filter("opens_period OR alert_count > 0").withColumn(
        "inner_run", inner_run
    )
    cross_period_window = Window.partitionBy("patient_id", "inner_run").orderBy(
        F.desc("period"), F.desc_nulls_first("cleared_ts")
    )
    backfilled_df = runs.withColumn(
        "cleared_ts", F.min("cleared_ts").over(cross_period_window)
    )
    episodes = _merge_episodes(backfilled_df, ["patient_id", "inner_run"]).filter(
        "alert_count > 0"
    )
    peak_level = F.element_at(levels, F.col("level").cast("int")).alias("peak_level")
    timestamp_columns = "start_ts", "last_alert_ts", "cleared_ts"
    return episodes.select("patient_id", *timestamp_columns, "alert_count", peak_level)


def run(spark: SparkSession, readings: Source) -> Reports:
    """Build alert episodes from each patient's readings."""
    classified_df = classify_readings(load_readings(spark, readings))
    return Reports(episodes=lambda: alert_episodes(classified_df))
