"""Streaming data usage per day and plan, from a feed with at-least-once delivery."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.filesystem import get_size_bytes
from tallymill.operators.aggregates import roll_up, summarize
from tallymill.plans.reports import Reports
from tallymill.plans.sizing import INPUT_BYTES_PER_PARTITION, MAX_PARTITIONS
from tallymill.session import overridden
from tallymill.sinks.tables import BatchTable
from tallymill.streaming.runner import LandingZone
from tallymill.telecom.usage import USAGE_SCHEMA, parse_event_date

TABLE_SCHEMA = "event_date date, plan string, event_count bigint, daily_data_mb double"

MIN_STATE_PARTITIONS = 8
# State is unbounded without a watermark, so keep it on disk in RocksDB, off the executor heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _daily_totals(rows: DataFrame) -> DataFrame:
    return roll_up(rows, ["event_date", "plan"], ["event_count", "daily_data_mb"])


def usage_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the usage table at `path`. Late records count toward their event date."""
    return BatchTable(spark, path, TABLE_SCHEMA, _daily_totals)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    `dropDuplicates` would send all duplicates of a row to one task, whereas an aggregation in
    update mode combines them before the shuffle. A row is new if all its occurrences share one
    timestamp: in a stream, `current_timestamp` is the micro-batch timestamp, even on replay.
    """
    timestamped = stream.withColumn("_batch", F.current_timestamp())
    flagged = summarize(
        timestamped, stream.columns, _is_new=F.min("_batch") == F.max("_batch")
    )
    return flagged.filter("_is_new").drop("_is_new")


def estimate_state_partitions(input_bytes: int, growth: float) -> int:
    """Estimate the state partition count for a feed that grows to `growth` times `input_bytes`."""
    num_partitions = math.ceil(input_bytes * growth / INPUT_BYTES_PER_PARTITION)
    return min(max(num_partitions, MIN_STATE_PARTITIONS), MAX_PARTITIONS)


def run(
    spark: SparkSession,
    usage: LandingZone,
    *,
    table: str,
    growth: float = 100.0,
    state_partitions: int | None = None,
) -> Reports:
    """Incrementally update daily data usage per plan, deduplicating redelivered records.

    Event IDs are reused, so records are deduplicated on all raw columns. A duplicate can arrive at
    any time, so the state store retains every record seen. The number of `state_partitions` cannot
    change after the first run. By default it is sized for `growth` times the size of the landing
    zone at that point.
    """
    sink = usage_table(spark, table)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        if sink.holds(batch_id):
            # Fully consume a replayed batch, or its records never reach the state store.
            batch_df.count()
        # Spark disables AQE for stateful queries. Re-enable it to avoid writing many small files.
        with overridden(batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            sink.add(batch_df, batch_id)

    deduplicated = parse_event_date(deduplicate_stream(usage.read(spark, USAGE_SCHEMA)))
    increments = deduplicated.select(
        "event_date",
        "plan",
        F.lit(1).alias("event_count"),
        F.col("data_mb").alias("daily_data_mb"),
    )
    input_bytes = get_size_bytes(spark.sparkContext, usage.folder)
    num_partitions = state_partitions or estimate_state_partitions(input_bytes, growth)
    settings = STATE_STORE_SETTINGS | {
        "spark.sql.shuffle.partitions": str(num_partitions)
    }
    usage.for_each_batch(increments, table, process_batch, settings)
    return Reports(daily_usage=sink.read)
