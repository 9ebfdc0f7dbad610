"""Delivery partner performance: monthly on-time rankings and trip duration regression."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.dates import SECONDS_PER, date_of, elapsed, month_start
from tallymill.functions.numbers import floor_at_zero
from tallymill.operators.aggregates import summarize
from tallymill.operators.filters import where_computed
from tallymill.plans.reports import Reports
from tallymill.sources.files import Source
from tallymill.transport.deliveries import is_completed, load_delivery_trips


def _filter_completed_partner_trips(trips: DataFrame) -> DataFrame:
    return trips.filter(is_completed() & F.isnotnull("partner"))


def rank_partners_by_month(trips: DataFrame) -> DataFrame:
    """Dense-rank partners by `on_time_rate` within each promised delivery month.

    `main_reason` is the partner's non-null delay reason with the highest total delay. Delays are
    summed in whole seconds, so equal totals tie exactly. Each window partition holds only one row
    per partner.
    """
    trip_delays = _filter_completed_partner_trips(trips).withColumns(
        {
            "trip_month": month_start(date_of("promised_ts")),
            "delay": elapsed("promised_ts", "actual_ts", "seconds"),
        }
    )
    reason_totals = summarize(
        trip_delays,
        ["trip_month", "partner", "delay_reason"],
        trips=F.count("delay"),
        punctual=F.count_if(F.col("delay") == 0),
        delay=F.sum("delay"),
    )
    reason_sort_key = F.when(
        F.isnotnull("delay_reason"), F.struct(-F.col("delay"), "delay_reason")
    )
    partner_metrics = summarize(
        reason_totals.filter("trips > 0"),
        ["trip_month", "partner"],
        trip_count=F.sum("trips"),
        on_time_rate=F.sum("punctual") / F.sum("trips"),
        avg_delay_hours=F.sum("delay") / F.sum("trips") / SECONDS_PER["hours"],
        main_reason=F.min(reason_sort_key).delay_reason,
    )
    rank_window = Window.partitionBy("trip_month").orderBy(F.desc("on_time_rate"))
    return partner_metrics.withColumn("league_rank", F.dense_rank().over(rank_window))


def fit_trip_durations(trips: DataFrame, min_trips: int = 10) -> DataFrame:
    """Fit a least-squares regression of trip minutes on distance per partner, and report its RMSE.

    All partners are fitted in a single aggregation. A partner needs at least `min_trips` completed
    trips with a positive duration and distance, and at least two distinct distances.
    """
    minutes = F.col("minutes")
    km = F.col("distance_km")
    completed_trips = _filter_completed_partner_trips(trips).filter(km > 0)
    completed_trips = completed_trips.withColumn(
        "minutes", elapsed("dispatch_ts", "actual_ts", "minutes")
    )
    moments = summarize(
        where_computed(completed_trips, minutes > 0),
        "partner",
        trip_count=F.count("*"),
        distances_differ=F.min(km) < F.max(km),
        mean_km=F.avg(km),
        mean_minutes=F.avg(minutes),
        km_variance=F.var_pop(km),
        minutes_variance=F.var_pop(minutes),
        covariance=F.covar_pop(km, minutes),
    )
    slope = F.try_divide("covariance", "km_variance")
    residual_variance = floor_at_zero(
        F.col("minutes_variance") - slope * F.col("covariance")
    )
    return moments.filter(
        F.col("distances_differ") & (F.col("trip_count") >= min_trips)
    ).select(
        "partner",
        "trip_count",
        (F.col("mean_minutes") - slope * F.col("mean_km")).alias("base_minutes"),
        slope.alias("minutes_per_km"),
        F.sqrt(residual_variance).alias("rmse_minutes"),
    )


def run(spark: SparkSession, trips: Source, *, min_trips: int = 10) -> Reports:
    """Rank delivery partners within each month and fit a trip duration model per partner."""
    trips_df = load_delivery_trips(spark, trips)
    return Reports(
        league=lambda: rank_partners_by_month(trips_df),
        durations=lambda: fit_trip_durations(trips_df, min_trips),
    )
