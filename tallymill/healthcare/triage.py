"""Emergency triage: patient wait times, with a focus on urgent cases."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.aggregates import summarize
from tallymill.operators.answers import MAX_LIST_LENGTH, collect_values
from tallymill.operators.conform import add_elapsed
from tallymill.operators.filters import where_computed
from tallymill.operators.ordering import distinct_values
from tallymill.operators.ranking import number_rows
from tallymill.plans.reports import Reports
from tallymill.sources.files import Source, read_source

# Triage case schema, in file column order.
CASE_SCHEMA = """
    case_id string, department string, arrival_time string, doctor_start_time string,
    priority string, status string
"""
URGENT_PRIORITIES = ("Critical", "High")


def _is_urgent() -> Column:
    return F.col("priority").isin(*URGENT_PRIORITIES)


def _is_active() -> Column:
    return F.col("status") == "ACTIVE"


def compute_wait_minutes(df: DataFrame) -> DataFrame:
    """Add `wait_minutes` from arrival to doctor start, clamped at zero. Times may be strings."""
    return add_elapsed(
        df, "wait_minutes", "arrival_time", "doctor_start_time", "minutes"
    )


def filter_priority_cases(df: DataFrame) -> DataFrame:
    """Return urgent cases with a non-null wait time."""
    return where_computed(df.filter(_is_urgent()), F.isnotnull("wait_minutes"))


def _aggregate_department_waits(df: DataFrame, **extra_aggs: Column) -> DataFrame:
    summary_df = summarize(
        df, "department", avg_wait_minutes=F.avg("wait_minutes"), **extra_aggs
    )
    return summary_df.filter("avg_wait_minutes IS NOT NULL")


def average_wait_by_department(df: DataFrame) -> DataFrame:
    """Compute `avg_wait_minutes` for each department with at least one non-null wait time."""
    return _aggregate_department_waits(df)


def department_overview(df: DataFrame) -> DataFrame:
    """Extend `average_wait_by_department` with a `priority_cases` count and an `is_active` flag.

    A department is active if it has at least one active case.
    """
    return _aggregate_department_waits(
        df,
        priority_cases=F.count_if(_is_urgent() & F.isnotnull("wait_minutes")),
        is_active=F.count_if(_is_active()) > 0,
    )


def active_departments(df: DataFrame) -> DataFrame:
    """Return the distinct departments with an active case, in ascending order."""
    return distinct_values(df.filter(_is_active()), "department")


def numbered_active_departments(df: DataFrame) -> DataFrame:
    """Return `active_departments` with a row number in `position`."""
    return number_rows(active_departments(df), "department").select(
        "position", "department"
    )


def list_active_departments(
    df: DataFrame, max_length: int = MAX_LIST_LENGTH
) -> list[str | None]:
    """Collect `active_departments` into a list, raising if there are more than `max_length`."""
    return collect_values(active_departments(df), max_length)


def run(spark: SparkSession, cases: Source) -> Reports:
    """Report wait times by department, urgent cases and active departments."""
    cases_df = compute_wait_minutes(read_source(spark, cases, CASE_SCHEMA))
    return Reports(
        departments=lambda: department_overview(cases_df),
        priority_cases=lambda: filter_priority_cases(cases_df),
        active_departments=lambda: numbered_active_departments(cases_df),
    )
