"""Ride hailing: loyalty discounts for frequent riders, and trip and driver leaderboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numbers import exact_sum
from tallymill.operators.aggregates import summarize
from tallymill.operators.conform import as_type, column_type, cast_columns
from tallymill.operators.joins import flag_members
from tallymill.operators.ordering import top_groups, top_rows
from tallymill.operators.sections import union_tagged
from tallymill.plans.reports import Reports
from tallymill.sources.files import Source, read_source

RIDE_STRING_COLUMNS = ("RideId", "CustomerID", "DriverID", "source", "destination")
RIDE_MEASURES = ("distance", "earnings")

# Discount rates for loyal customers and for all other customers.
LOYAL_DISCOUNT = 0.10
STANDARD_DISCOUNT = 0.07
LEADERBOARD_SIZE = 3


def load_rides_csv(spark: SparkSession, path: Source) -> DataFrame:
    """Load rides with IDs and locations as strings and any measure columns present as doubles."""
    raw_df = read_source(spark, path, text=RIDE_STRING_COLUMNS + RIDE_MEASURES)
    return cast_columns(
        raw_df, {name: "double" for name in RIDE_MEASURES if column_type(raw_df, name)}
    )


def find_loyal_customers(df: DataFrame, min_rides: int) -> DataFrame:
    """Return the `CustomerID` of each customer with at least `min_rides` rides."""
    ride_counts = summarize(
        df.filter("CustomerID IS NOT NULL"), "CustomerID", rides=F.count("*")
    )
    return ride_counts.filter(F.col("rides") >= min_rides).drop("rides")


def apply_discounts(df: DataFrame, loyal_customers: DataFrame) -> DataFrame:
    """Add `Is_loyal` (true or null) and the corresponding `discount` rate. Fares are unchanged."""
    rate = F.when(F.col("Is_loyal"), LOYAL_DISCOUNT).otherwise(STANDARD_DISCOUNT)
    return flag_members(df, loyal_customers, "CustomerID", "Is_loyal").withColumn(
        "discount", rate
    )


def top_three_longest_trips(
    df: DataFrame, position_col: str | None = None
) -> DataFrame:
    """Return the top rides by distance, descending, with their source and destination.

    If `position_col` is given, add a row number column with that name.
    """
    ride_cols = ["RideId", "source", "destination"]
    ride_distances = cast_columns(df, {"distance": "double"}).select(
        *ride_cols, "distance"
    )
    return top_rows(
        ride_distances, ["distance desc", *ride_cols], LEADERBOARD_SIZE, position_col
    )


def get_top_earners(df: DataFrame, position_col: str | None = None) -> DataFrame:
    """Return `DriverID` and `total_earnings` for the top drivers by earnings, descending.

    If `position_col` is given, add a row number column with that name.
    """
    earnings = exact_sum(as_type(df, "earnings", "double"))
    return top_groups(
        df, "DriverID", LEADERBOARD_SIZE, position_col, total_earnings=earnings
    )


def build_leaderboards(df: DataFrame) -> DataFrame:
    """Union both leaderboards into rows of `board`, `position`, `label` and `value`."""

    def format_leaderboard(
        ranked_df: DataFrame, label_col: str, value_col: str
    ) -> DataFrame:
        entries = ranked_df.select(
            "position", F.col(label_col).cast("string"), value_col
        )
        return entries.toDF("position", "label", "value")

    leaderboards = {
        "longest_trips": format_leaderboard(
            top_three_longest_trips(df, "position"), "RideId", "distance"
        ),
        "top_earners": format_leaderboard(
            get_top_earners(df, "position"), "DriverID", "total_earnings"
        ),
    }
    return union_tagged(leaderboards, "board")


def run(spark: SparkSession, rides: Source, *, min_rides: int = 10) -> Reports:
    """Assign a discount rate to each ride, list loyal customers and build the leaderboards."""
    rides_df = load_rides_csv(spark, rides)
    reports = Reports(
        discounts=lambda: apply_discounts(rides_df, reports["loyal_customers"]),
        loyal_customers=lambda: find_loyal_customers(rides_df, min_rides),
        leaderboards=lambda: build_leaderboards(rides_df),
        longest_trips=lambda: top_three_longest_trips(rides_df),
        top_earners=lambda: get_top_earners(rides_df),
    )
    return reports
