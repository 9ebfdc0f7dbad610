"""Streaming impressions, clicks and spend per campaign in 1-hour windows sliding by 15 minutes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.media.ads import (
    IMPRESSION_SCHEMA,
    is_delivered,
    load_ad_impressions,
    performance_measures,
)
from tallymill.operators.aggregates import roll_up, summarize
from tallymill.plans.reports import Reports
from tallymill.sinks.tables import BatchTable
from tallymill.streaming.runner import LandingZone

TABLE_SCHEMA = """
    campaign_id string, window_start timestamp, impression_count bigint, click_count bigint,
    total_spend double
"""
WINDOW_LENGTH = "1 hour"
WINDOW_STEP = "15 minutes"


def _window_totals(rows: DataFrame) -> DataFrame:
    return roll_up(rows, ["campaign_id", "window_start"], performance_measures())


def spend_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the spend table at `path`. Late impressions count toward their event-time windows."""
    return BatchTable(spark, path, TABLE_SCHEMA, _window_totals)


def sliding_spend(impressions: DataFrame) -> DataFrame:
    """Aggregate delivered impressions by campaign and sliding window.

    Impressions are pre-aggregated per slide interval, so only the partial aggregates are
    replicated across the overlapping windows.
    """
    delivered = impressions.filter(is_delivered() & F.isnotnull("campaign_id"))
    step_totals = summarize(
        delivered.withColumn("step", F.window("impression_ts", WINDOW_STEP).start),
        ["campaign_id", "step"],
        **performance_measures(),
    )
    window = F.window("step", WINDOW_LENGTH, WINDOW_STEP)
    return _window_totals(step_totals.withColumn("window_start", window.start))


def run(spark: SparkSession, impressions: LandingZone, *, table: str) -> Reports:
    """Incrementally update each campaign's totals over sliding 1-hour windows."""
    sink = spend_table(spark, table)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        sink.add(sliding_spend(batch_df), batch_id)

    stream = load_ad_impressions(spark, impressions.read(spark, IMPRESSION_SCHEMA))
    impressions.for_each_batch(stream, table, process_batch)
    return Reports(campaign_spend=sink.read)
