"""Approximate distinct users per city over any range of months, from stored monthly sketches.

Distinct counts are not additive, but HyperLogLog (HLL) sketches can be merged. Once a month's
sketch is stored, longer periods can be estimated without rescanning its raw records.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.dates import month_start
from tallymill.operators.aggregates import summarize
from tallymill.operators.filters import where_computed
from tallymill.plans.reports import Reports
from tallymill.sinks.tables import BatchTable
from tallymill.sources.files import Source
from tallymill.telecom.usage import load_usage

SKETCH_SCHEMA = "city string, month date, users binary"
# 2 ** 14 registers: at most 16 kB per sketch, for a standard error of 0.8%.
SKETCH_PRECISION = 14


def monthly_sketches(events: DataFrame) -> DataFrame:
    """Build a `users` HLL sketch per city and month, ignoring events with a null user or date."""
    events_with_month = events.filter("user_id IS NOT NULL").withColumn(
        "month", month_start("event_date")
    )
    return summarize(
        where_computed(events_with_month, F.isnotnull("month")),
        ["city", "month"],
        users=F.hll_sketch_agg("user_id", SKETCH_PRECISION),
    )


def _merge_sketches(sketches: DataFrame) -> DataFrame:
    return summarize(sketches, ["city", "month"], users=F.hll_union_agg("users"))


def sketch_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the sketch table at `path`. Later batches may add data to existing months."""
    return BatchTable(spark, path, SKETCH_SCHEMA, _merge_sketches)


def estimate_users(sketches: DataFrame) -> DataFrame:
    """Compute `user_estimate` per city and `period` (yyyy-MM, or `all` for all months combined)."""
    periods = F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))
    return summarize(
        sketches.withColumn("period", F.explode(periods)),
        ["city", "period"],
        user_estimate=F.hll_sketch_estimate(F.hll_union_agg("users")),
    )


def run(spark: SparkSession, usage: Source, *, table: str, batch_id: str) -> Reports:
    """Add a usage batch to the stored monthly sketches and estimate distinct users per city."""
    batch_table = sketch_table(spark, table)
    batch_table.add(monthly_sketches(load_usage(spark, usage)), batch_id)
    return Reports(user_estimates=lambda: estimate_users(batch_table.read()))
