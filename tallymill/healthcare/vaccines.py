"""Vaccine batch stability: shelf life, review dates, potency and release readiness."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.dates import age_days, days_between
from tallymill.operators.aggregates import count_where
from tallymill.operators.answers import collect_scalar
from tallymill.operators.conform import as_date
from tallymill.plans.reports import Reports
from tallymill.sources.files import Source, read_typed

BATCH_TYPES = {
    "manufacture_date": "date",
    "expiry_date": "date",
    "potency_pct": "double",
}
BATCH_STRING_COLUMNS = ("batch_id", "product_name", "release_status")
REQUIRED_COLUMNS = ("batch_id", "product_name", *BATCH_TYPES)
DAYS_TO_REVIEW = 30


def load_vaccine_batches(spark: SparkSession, path: Source) -> DataFrame:
    """Load vaccine batches, parsing the date and potency columns."""
    return read_typed(spark, path, BATCH_TYPES, BATCH_STRING_COLUMNS)


def drop_incomplete_batches(df: DataFrame) -> DataFrame:
    """Drop batches with a missing value in any of `REQUIRED_COLUMNS`."""
    return df.dropna(subset=REQUIRED_COLUMNS)


def add_stability_dates(df: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Add `shelf_life_days`, `review_date` and `days_since_manufacture`.

    `days_since_manufacture` is relative to `as_of`, which defaults to today.
    """
    manufacture_date = as_date(df, "manufacture_date")
    return df.withColumns(
        {
            "shelf_life_days": days_between(
                manufacture_date, as_date(df, "expiry_date")
            ),
            "review_date": F.date_add(manufacture_date, DAYS_TO_REVIEW),
            "days_since_manufacture": age_days(manufacture_date, as_of),
        }
    )


def filter_potency_range(
    df: DataFrame, min_potency: float, max_potency: float
) -> DataFrame:
    """Return batches whose potency is within the inclusive range."""
    return df.filter(F.col("potency_pct").between(min_potency, max_potency))


def summarize_release_ready(df: DataFrame) -> DataFrame:
    """Count released batches with a non-null potency, returning one row with `ready_batches`."""
    is_released = F.col("release_status") == "RELEASED"
    return count_where(
        df, is_released, F.isnotnull("potency_pct"), name="ready_batches"
    )


def count_release_ready_batches(df: DataFrame) -> int:
    """Collect the count from `summarize_release_ready` as an integer."""
    return collect_scalar(summarize_release_ready(df))


def run(
    spark: SparkSession,
    batches: Source,
    *,
    min_potency: float = 96.0,
    max_potency: float = 99.0,
    as_of: dt.date | None = None,
) -> Reports:
    """Add stability dates to complete batches in a potency range; count release-ready batches."""
    batches_df = load_vaccine_batches(spark, batches)
    valid_df = filter_potency_range(
        drop_incomplete_batches(batches_df), min_potency, max_potency
    )
    return Reports(
        stable_batches=lambda: add_stability_dates(valid_df, as_of),
        release_ready=lambda: summarize_release_ready(batches_df),
    )
