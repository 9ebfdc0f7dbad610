"""Subscriber profile enrichment and usage statements."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.functions.text import fill_missing_name
from tallymill.operators.aggregates import summarize
from tallymill.operators.joins import join, semi_join
from tallymill.plans.reports import Reports
from tallymill.sources.files import Source, read_source
from tallymill.sources.literals import lookup_table
from tallymill.telecom.usage import is_risky, is_roaming, load_usage

# Schemas of the profile export and the plan lookup table, with columns in file order.
PROFILE_SCHEMA = """
    user_id bigint, first_name string, last_name string, full_name string, plan_id string
"""
PLAN_SCHEMA = "plan_id string, plan_name string"

CURRENT_PLANS = {"T10": "Sprout", "T20": "Stride", "T30": "Summit", "T40": "Fleet"}


def define_profile_schema() -> StructType:
    """Return the schema of the profile export."""
    return StructType.fromDDL(PROFILE_SCHEMA)


def define_plan_schema() -> StructType:
    """Return the schema of the plan lookup table."""
    return StructType.fromDDL(PLAN_SCHEMA)


def create_plans_df(spark: SparkSession, plans: Mapping[str, str]) -> DataFrame:
    """Create a lookup table from a mapping of plan IDs to plan names."""
    return lookup_table(spark, plans.items(), PLAN_SCHEMA)


def join_profile_plan(profiles_df: DataFrame, plans_df: DataFrame) -> DataFrame:
    """Left join profiles to plans to add `plan_name`, which is null for unmatched plans."""
    return join(profiles_df, plans_df, "plan_id", "left").select(
        *profiles_df.columns, "plan_name"
    )


def enrich_full_name(profiles_df: DataFrame) -> DataFrame:
    """Fill null `full_name` values from the first and last name."""
    full_name = fill_missing_name("full_name", "first_name", "last_name")
    return profiles_df.withColumn("full_name", full_name)


def load_profiles(
    spark: SparkSession, path: Source, plans: Mapping[str, str] = CURRENT_PLANS
) -> DataFrame:
    """Load profiles with their plan name and a non-null full name."""
    profiles = read_source(spark, path, PROFILE_SCHEMA)
    return enrich_full_name(join_profile_plan(profiles, create_plans_df(spark, plans)))


def filter_profiles_with_usage(profiles: DataFrame, events: DataFrame) -> DataFrame:
    """Return the profiles with at least one usage event, preserving duplicate profile rows."""
    return semi_join(profiles, events, "user_id")


def enrich_events_with_profiles(
    events: DataFrame, profiles: DataFrame, plans: DataFrame
) -> DataFrame:
    """Add the subscriber's `full_name`, `plan_id` and contracted `plan_name` to each event.

    `plan_differs` flags events whose billed plan does not match the contracted plan.
    """
    subscribers = enrich_full_name(profiles).select("user_id", "full_name", "plan_id")
    enriched_df = join_profile_plan(join(events, subscribers, "user_id", "left"), plans)
    return enriched_df.withColumn("plan_differs", F.col("plan") != F.col("plan_name"))


def build_usage_statements(profiles: DataFrame, events: DataFrame) -> DataFrame:
    """Build one statement per profile row; without usage, counts are 0 and other metrics null."""
    usage_totals = summarize(
        events.filter("user_id IS NOT NULL"),
        "user_id",
        event_count=F.count("*"),
        active_days=F.count_distinct("event_date"),
        last_event_date=F.max("event_date"),
        total_data_mb=F.sum("data_mb"),
        roaming_events=F.count_if(is_roaming()),
        risky_events=F.count_if(is_risky()),
    )
    subscribers = profiles.select("user_id", "plan_id")
    statements = join(subscribers, usage_totals, "user_id", "left", unique_right=True)
    return statements.fillna(
        0, ["event_count", "active_days", "roaming_events", "risky_events"]
    )


def run(
    spark: SparkSession,
    profiles: Source,
    usage: Source,
    *,
    plans: Mapping[str, str] = CURRENT_PLANS,
) -> Reports:
    """Enrich profiles and events, flag plan mismatches and build usage statements."""
    profiles_df = read_source(spark, profiles, PROFILE_SCHEMA)
    events = load_usage(spark, usage)
    return Reports(
        profiles=lambda: load_profiles(spark, profiles_df, plans),
        active_profiles=lambda: filter_profiles_with_usage(profiles_df, events),
        named_events=lambda: enrich_events_with_profiles(
            events, profiles_df, create_plans_df(spark, plans)
        ),
        statements=lambda: build_usage_statements(profiles_df, events),
    )
