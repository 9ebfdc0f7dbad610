"""Library circulation: loan durations and category popularity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.dates import days_between
from tallymill.operators.aggregates import summarize
from tallymill.operators.answers import collect_row
from tallymill.operators.conform import cast_columns
from tallymill.operators.filters import where_computed
from tallymill.operators.ordering import flag_top_group, top_rows
from tallymill.plans.reports import Reports
from tallymill.sources.files import Source, read_typed

LOAN_TYPES = {"borrow_date": "date", "return_date": "date"}
LOAN_LABELS = ("category",)


def load_circulation_data(spark: SparkSession, path: Source) -> DataFrame:
    """Load loans, parsing the borrow and return dates."""
    return read_typed(spark, path, LOAN_TYPES, LOAN_LABELS)


def with_late_days(df: DataFrame) -> DataFrame:
    """Add `days`, the total loan duration rather than the number of days overdue."""
    return cast_columns(df, LOAN_TYPES).withColumn(
        "days", days_between("borrow_date", "return_date")
    )


def filter_valid_loans(df: DataFrame) -> DataFrame:
    """Keep loans returned on or after their borrow date."""
    return where_computed(df, F.col("days") >= 0)


def category_popularity(df: DataFrame) -> DataFrame:
    """Count loans per category as `borrows`."""
    return summarize(df, "category", borrows=F.count("*"))


def leading_category(popularity_df: DataFrame) -> DataFrame:
    """Return the `category_popularity` row with the most borrows, breaking ties by ascending name."""
    return top_rows(
        popularity_df.select("category", "borrows"), ["borrows desc", "category"], 1
    )


def top_category(df: DataFrame) -> tuple[str, int] | None:
    """Collect `leading_category` as a `(category, borrows)` tuple."""
    return collect_row(leading_category(df))


def run(spark: SparkSession, loans: Source) -> Reports:
    """Count valid loans per category and flag the most borrowed category."""
    valid_df = filter_valid_loans(with_late_days(load_circulation_data(spark, loans)))
    popularity_df = category_popularity(valid_df)
    return Reports(
        popularity=lambda: flag_top_group(
            popularity_df, leading_category(popularity_df), "category", "is_top"
        ),
        valid_loans=lambda: valid_df,
    )
