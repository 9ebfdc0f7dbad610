"""Cricket player reports: statistics by role and country, and filtered, sorted listings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import Names, as_names, default
from tallymill.operators.aggregates import summarize
from tallymill.operators.filters import Condition, where_all
from tallymill.operators.ordering import sort
from tallymill.operators.ranking import number_rows
from tallymill.plans.reports import Reports
from tallymill.sources.files import Source, read_typed

PLAYER_TYPES = {"age": "int", "runs": "bigint", "wickets": "bigint"}
PLAYER_STRING_COLUMNS = ("player_name", "country", "role")
LISTING_ORDER = ("country", "age desc", "player_name")


def load_players(spark: SparkSession, path: Source) -> DataFrame:
    """Load players, casting age, runs and wickets to integer types."""
    return read_typed(spark, path, PLAYER_TYPES, PLAYER_STRING_COLUMNS)


def _country_filter(countries: Sequence[str] | None) -> Column:
    return (
        F.lit(True) if countries is None else F.col("country").isin(as_names(countries))
    )


def _avg_runs() -> Column:
    return F.round(F.avg("runs"), 1)


def role_summary(df: DataFrame) -> DataFrame:
    """Return average age (two decimals), total runs, max wickets and player count per role."""
    return summarize(
        df,
        "role",
        avg_age=F.round(F.avg("age"), 2),
        total_runs=F.sum("runs"),
        max_wickets=F.max("wickets"),
        total_players=F.count("*"),
    )


def sort_players(df: DataFrame, order: Names = LISTING_ORDER) -> DataFrame:
    """Sort players by the keys in `order`."""
    return sort(df, *as_names(order))


def find_players(
    df: DataFrame, *conditions: Condition, order: Names = LISTING_ORDER
) -> DataFrame:
    """Return players matching all conditions, with a `position` row number based on `order`."""
    return number_rows(where_all(df, *conditions), order).select(
        "position", *df.columns
    )


def player_counts(df: DataFrame, group_by: Names = ()) -> DataFrame:
    """Return `player_count`, optionally grouped by the `group_by` columns."""
    return summarize(df, group_by, player_count=F.count("*"))


def country_runs(df: DataFrame, countries: Sequence[str] | None = None) -> DataFrame:
    """Return `total_runs` per country, optionally filtered to `countries`."""
    return summarize(
        df.filter(_country_filter(countries)), "country", total_runs=F.sum("runs")
    )


def country_runs_over(
    df: DataFrame, countries: Sequence[str] | None, floor: int
) -> DataFrame:
    """Return the selected countries whose `total_runs` is strictly greater than `floor`."""
    return country_runs(df, countries).filter(F.col("total_runs") > floor)


def country_avg_runs(df: DataFrame) -> DataFrame:
    """Return `avg_runs` per country, rounded to one decimal place."""
    return summarize(df, "country", avg_runs=_avg_runs())


def build_country_overview(
    df: DataFrame, countries: Sequence[str] | None, floor: int
) -> DataFrame:
    """Return player count, total runs and average runs for every country.

    `passes_floor` flags the countries that `country_runs_over` would return.
    """
    totals_df = summarize(
        df,
        "country",
        player_count=F.count("*"),
        total_runs=F.sum("runs"),
        avg_runs=_avg_runs(),
    )
    passes_floor = _country_filter(countries) & (F.col("total_runs") > floor)
    return totals_df.withColumn("passes_floor", default(passes_floor, False))


def run(
    spark: SparkSession,
    players: Source,
    *,
    countries: Sequence[str] | None = None,
    floor: int = 10_000,
    conditions: Sequence[str] = (),
    order: Sequence[str] = LISTING_ORDER,
) -> Reports:
    """Build role and country summaries and a player listing filtered by SQL predicates."""
    players_df = load_players(spark, players)
    return Reports(
        roles=lambda: role_summary(players_df),
        countries=lambda: build_country_overview(players_df, countries, floor),
        countries_over_floor=lambda: country_runs_over(players_df, countries, floor),
        player_count=lambda: player_counts(players_df),
        search=lambda: find_players(players_df, *conditions, order=order),
    )
