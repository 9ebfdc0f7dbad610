"""Employee performance reports: join employees to reviews and filter by rating."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.text import fill_missing_name
from tallymill.operators.conform import cast_columns
from tallymill.operators.joins import join
from tallymill.plans.reports import Reports
from tallymill.sources.files import Source, read_source

ID_TYPE = {"employee_id": "bigint"}
STRING_COLUMNS = ("first_name", "last_name", "full_name", "department", "rating")


def join_employees_with_reviews(employees: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join employees to their reviews, filling a null `full_name` from the first and last name.

    The join key `employee_id` is cast on both sides because its type may differ between exports.
    """
    filled_df = employees.withColumn(
        "full_name", fill_missing_name("full_name", "first_name", "last_name")
    )
    return join(
        cast_columns(filled_df, ID_TYPE), cast_columns(reviews, ID_TYPE), "employee_id"
    )


def _filter_by_rating(df: DataFrame, rating: str) -> DataFrame:
    return df.filter(F.col("rating") == rating)


def find_reviews_by_rating(df: DataFrame, rating: str) -> DataFrame:
    """Return the name, department and rating for reviews that exactly match `rating`."""
    return _filter_by_rating(df, rating).select("full_name", "department", "rating")


def run(
    spark: SparkSession, employees: Source, reviews: Source, *, rating: str = "Poor"
) -> Reports:
    """Build reports of all employee reviews and of those with the given rating."""
    string_columns = [*ID_TYPE, *STRING_COLUMNS]
    employees_df, reviews_df = (
        read_source(spark, source, text=string_columns)
        for source in (employees, reviews)
    )
    return Reports(
        rated=lambda: find_reviews_by_rating(
            join_employees_with_reviews(
                employees_df, _filter_by_rating(reviews_df, rating)
            ),
            rating,
        ),
        reviews=lambda: join_employees_with_reviews(employees_df, reviews_df),
    )
