"""Aircraft maintenance: cost rankings and aircraft with no maintenance records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymill.functions.numbers import to_cents, checked_sum
from tallymill.operators.aggregates import summarize, summarize_joined
from tallymill.operators.conform import cast_columns
from tallymill.operators.joins import join, anti_join
from tallymill.operators.ranking import rank_by_cents
from tallymill.plans.reports import Reports
from tallymill.sources.files import Schema, Source, read_source

# Schema of the maintenance log, with columns in file order.
MAINTENANCE_SCHEMA = """
    maintenance_id string, aircraft_id string, maintenance_date string, maintenance_cost double,
    maintenance_status string
"""

_AIRCRAFT_GROUP_COLUMNS = ["aircraft_model", "aircraft_id"]


def define_maintenance_schema() -> StructType:
    """Return the schema of the maintenance log."""
    return StructType.fromDDL(MAINTENANCE_SCHEMA)


def load_maintenance_data(
    spark: SparkSession, path: Source, schema: Schema = MAINTENANCE_SCHEMA
) -> DataFrame:
    """Load maintenance records and parse `maintenance_date`."""
    return cast_columns(read_source(spark, path, schema), {"maintenance_date": "date"})


def join_aircraft_with_maintenance(
    aircraft_df: DataFrame, maintenance_df: DataFrame
) -> DataFrame:
    """Join aircraft to their maintenance records, returning one row per matching pair."""
    return join(aircraft_df, maintenance_df, "aircraft_id")


def find_aircraft_without_maintenance(
    aircraft_df: DataFrame, maintenance_df: DataFrame
) -> DataFrame:
    """Return the aircraft that have no maintenance record of any status."""
    return anti_join(aircraft_df, maintenance_df, "aircraft_id")


def _total_cost() -> dict[str, Column]:
    return {"total_maintenance_cost": checked_sum(to_cents("maintenance_cost"))}


def _rank_within_model(totals: DataFrame) -> DataFrame:
    return rank_by_cents(
        totals, "total_maintenance_cost", "aircraft_model", name="maintenance_rank"
    )


def rank_aircraft_by_maintenance_cost(df: DataFrame) -> DataFrame:
    """Rank aircraft by total maintenance cost within each model, from already joined records."""
    return _rank_within_model(summarize(df, _AIRCRAFT_GROUP_COLUMNS, **_total_cost()))


def build_maintenance_ranking(aircraft: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Rank aircraft by total maintenance cost within each model, aggregating before the join."""
    totals = summarize_joined(
        maintenance, aircraft, "aircraft_id", _AIRCRAFT_GROUP_COLUMNS, **_total_cost()
    )
    return _rank_within_model(totals)


def run(spark: SparkSession, aircraft: Source, maintenance: Source) -> Reports:
    """Rank aircraft by maintenance cost within each model, and list those with no records."""
    aircraft_df = read_source(spark, aircraft, text=_AIRCRAFT_GROUP_COLUMNS)
    maintenance_df = load_maintenance_data(spark, maintenance)
    return Reports(
        ranking=lambda: build_maintenance_ranking(aircraft_df, maintenance_df),
        never_maintained=lambda: find_aircraft_without_maintenance(
            aircraft_df, maintenance_df
        ),
    )
