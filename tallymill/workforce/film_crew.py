"""Film crew payment reports: pay rankings by department and crew with no payments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymill.functions.columns import default
from tallymill.functions.dates import calendar_columns
from tallymill.functions.numbers import to_cents, checked_sum
from tallymill.operators.aggregates import summarize, summarize_joined
from tallymill.operators.conform import cast_columns
from tallymill.operators.joins import join, anti_join
from tallymill.operators.ranking import rank_by_cents
from tallymill.plans.reports import Reports
from tallymill.sources.files import Schema, Source, read_source

# Column order must match the payment export file.
PAYMENT_SCHEMA = """
    payment_id string, crew_id string, payment_date string, payment_amount double,
    payment_status string
"""
REQUIRED_COLUMNS = ("payment_id", "crew_id", "payment_amount")

_CREW_GROUP_COLUMNS = ["department", "crew_id", "crew_name"]


def define_payment_schema() -> StructType:
    """Return the schema of the payment export."""
    return StructType.fromDDL(PAYMENT_SCHEMA)


def load_and_clean_payments(
    spark: SparkSession, path: Source, schema: Schema = PAYMENT_SCHEMA
) -> DataFrame:
    """Load payments and drop rows with nulls in required columns.

    Casts `payment_date` to a date, adds year and month columns, and defaults a missing status
    to `Pending`.
    """
    valid_df = read_source(spark, path, schema).dropna(subset=REQUIRED_COLUMNS)
    status_columns = {"payment_status": default("payment_status", "Pending")}
    typed_df = cast_columns(valid_df, {"payment_date": "date"})
    return typed_df.withColumns(
        status_columns | calendar_columns("payment_date", "payment")
    )


def join_crew_with_payments(crew_df: DataFrame, payments_df: DataFrame) -> DataFrame:
    """Inner join crew members to their payments on `crew_id`."""
    return join(crew_df, payments_df, "crew_id")


def crew_without_payments(crew_df: DataFrame, payments_df: DataFrame) -> DataFrame:
    """Return crew members with no payment record of any status."""
    return anti_join(crew_df, payments_df, "crew_id")


def _total_pay() -> dict[str, Column]:
    return {"total_payment": checked_sum(to_cents("payment_amount"))}


def _rank_within_department(totals_df: DataFrame) -> DataFrame:
    return rank_by_cents(totals_df, "total_payment", "department", name="payment_rank")


def rank_crew_by_total_payment(df: DataFrame) -> DataFrame:
    """Rank crew by total pay within each department, regardless of payment status.

    Expects crew already joined to payments.
    """
    return _rank_within_department(summarize(df, _CREW_GROUP_COLUMNS, **_total_pay()))


def build_pay_ranking(crew: DataFrame, payments: DataFrame) -> DataFrame:
    """Rank crew by total pay within each department, aggregating payments before the join."""
    totals_df = summarize_joined(
        payments, crew, "crew_id", _CREW_GROUP_COLUMNS, **_total_pay()
    )
    return _rank_within_department(totals_df)


def run(spark: SparkSession, crew: Source, payments: Source) -> Reports:
    """Build the department pay ranking, unpaid crew and cleaned payments reports."""
    crew_df = read_source(spark, crew, text=_CREW_GROUP_COLUMNS)
    payments_df = load_and_clean_payments(spark, payments)
    return Reports(
        ranking=lambda: build_pay_ranking(crew_df, payments_df),
        unpaid=lambda: crew_without_payments(crew_df, payments_df),
        payments=lambda: payments_df,
    )
