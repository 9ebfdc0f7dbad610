"""Last-mile delivery: delay metrics by trip, partner and delay reason."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.dates import elapsed
from tallymill.functions.numbers import exact_mean, safe_ratio
from tallymill.operators.aggregates import summarize
from tallymill.operators.answers import DEFAULT_TOP_RESULT, collect_row
from tallymill.operators.conform import cast_columns
from tallymill.operators.filters import where_computed
from tallymill.operators.ordering import top_group, or_default
from tallymill.plans.reports import Reports
from tallymill.sources.files import Source, read_source, read_typed

# Schema of the trip export, for readers that do not use schema inference.
TRIP_SCHEMA = """
    trip_id string, partner string, dispatch_ts string, promised_ts string, actual_ts string,
    distance_km double, fare_amount double, delay_reason string, status string
"""
TRIP_TIMESTAMP_TYPES = {
    "dispatch_ts": "timestamp",
    "promised_ts": "timestamp",
    "actual_ts": "timestamp",
}
TRIP_TYPES = TRIP_TIMESTAMP_TYPES | {"distance_km": "double", "fare_amount": "double"}
TRIP_STRING_COLUMNS = ("trip_id", "partner", "delay_reason", "status")


def load_delivery_trips(spark: SparkSession, path: Source) -> DataFrame:
    """Load trips with parsed timestamps. Distance and fare are doubles even for integer input."""
    return read_typed(spark, path, TRIP_TYPES, TRIP_STRING_COLUMNS)


def load_trips_with_parse_error_counts(spark: SparkSession, path: Source) -> DataFrame:
    """Load trips with `unreadable_times`, the per-row count of unparseable non-null timestamps."""
    raw_df = read_source(spark, path, text=[*TRIP_STRING_COLUMNS, *TRIP_TYPES])
    non_null_count = sum(F.isnotnull(name).cast("int") for name in TRIP_TIMESTAMP_TYPES)
    parsed_df = cast_columns(
        raw_df.withColumn("unreadable_times", non_null_count), TRIP_TYPES
    )
    return parsed_df.withColumn(
        "unreadable_times", F.col("unreadable_times") - non_null_count
    )


def is_completed() -> Column:
    """Return a predicate for completed trips."""
    return F.col("status") == "Completed"


def compute_trip_metrics(df: DataFrame) -> DataFrame:
    """Add `delay_hours` and `trip_hours`, both floored at 0, and `avg_speed_kmph`.

    A duration is null if either of its timestamps is null. The speed is 0 unless `trip_hours`
    is positive.
    """
    duration_exprs = {
        "delay_hours": elapsed("promised_ts", "actual_ts", "hours"),
        "trip_hours": elapsed("dispatch_ts", "actual_ts", "hours"),
    }
    trips_with_durations = cast_columns(df, TRIP_TIMESTAMP_TYPES).withColumns(
        duration_exprs
    )
    return trips_with_durations.withColumn(
        "avg_speed_kmph", safe_ratio("distance_km", "trip_hours")
    )


def filter_significant_delays(
    df: DataFrame, delay_threshold: float, min_distance: float
) -> DataFrame:
    """Return the trips of at least `min_distance` km delayed more than `delay_threshold` hours."""
    long_trips = df.filter(F.col("distance_km") >= min_distance)
    return where_computed(long_trips, F.col("delay_hours") > delay_threshold)


def partner_delay_summary(df: DataFrame) -> DataFrame:
    """Compute `total_delay_hours`, `avg_fare` and `trip_count` of completed trips per partner."""
    return summarize(
        df.filter(is_completed()),
        "partner",
        total_delay_hours=F.sum("delay_hours"),
        avg_fare=F.avg("fare_amount"),
        trip_count=F.count("trip_id"),
    )


def worst_reason(df: DataFrame) -> DataFrame:
    """Return the non-null delay reason with the highest `avg_delay_hours` as one row.

    Falls back to `DEFAULT_TOP_RESULT` if there is none.
    """
    valid_trips = where_computed(
        df.filter("delay_reason IS NOT NULL"), F.isnotnull("delay_hours")
    )
    top_reason = top_group(
        valid_trips, "delay_reason", avg_delay_hours=exact_mean("delay_hours")
    )
    return or_default(top_reason, *DEFAULT_TOP_RESULT)


def highest_average_delay_reason(df: DataFrame) -> tuple[str, float]:
    """Collect the delay reason and average delay from `worst_reason`."""
    return collect_row(worst_reason(df))


def run(
    spark: SparkSession,
    trips: Source,
    *,
    delay_threshold: float = 1.0,
    min_distance: float = 10.0
) -> Reports:
    """Compute trip delays, summarize them by partner, and report late trips and the top reason."""
    trip_metrics = compute_trip_metrics(load_delivery_trips(spark, trips))
    return Reports(
        partner_summary=lambda: partner_delay_summary(trip_metrics),
        trips=lambda: trip_metrics,
        checked_trips=lambda: load_trips_with_parse_error_counts(spark, trips),
        late_trips=lambda: filter_significant_delays(
            trip_metrics, delay_threshold, min_distance
        ),
        worst_reason=lambda: worst_reason(trip_metrics),
    )
