"""Enrich store orders with calendar columns, a display date and order age."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.dates import age_days, calendar_columns
from tallymill.operators.conform import cast_columns
from tallymill.plans.reports import Reports
from tallymill.sources.files import Schema, Source, read_source

# The columns of the store export, in file order.
STORE_ORDER_SCHEMA = """
    order_id bigint, order_date string, customer_id string, customer_name string, product string,
    category string, quantity int, unit_price double, payment_method string, store_city string,
    status string, discount int
"""
DISPLAY_FORMAT = "dd-MMM-yyyy"


def load_store_orders(
    spark: SparkSession, path: Source, schema: Schema = STORE_ORDER_SCHEMA
) -> DataFrame:
    """Load store orders, casting `order_date` to a date."""
    return cast_columns(read_source(spark, path, schema), {"order_date": "date"})


def order_calendar(df: DataFrame, year: int) -> DataFrame:
    """Add `order_year`, `order_month` and the reporting year as `current_year`."""
    return df.withColumns(
        calendar_columns("order_date", "order") | {"current_year": F.lit(year)}
    )


def format_order_date(df: DataFrame, pattern: str = DISPLAY_FORMAT) -> DataFrame:
    """Add `formatted_date`, such as 05-Mar-2025."""
    return df.withColumn("formatted_date", F.date_format("order_date", pattern))


def order_age(df: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Add `days_since_order` relative to `as_of` (default: today), negative for later orders."""
    return df.withColumn("days_since_order", age_days("order_date", as_of))


def run(
    spark: SparkSession,
    orders: Source,
    *,
    as_of: dt.date | None = None,
    current_year: int | None = None,
    schema: str = STORE_ORDER_SCHEMA,
) -> Reports:
    """Add date columns to store orders as of a given date (default: today in UTC).

    The reporting year defaults to the year of that date. To process any other export with an
    `order_date` column, pass its `schema`.
    """
    as_of_date = as_of or dt.datetime.now(dt.timezone.utc).date()
    enriched_df = order_calendar(
        load_store_orders(spark, orders, schema), current_year or as_of_date.year
    )
    return Reports(
        dated_orders=lambda: order_age(format_order_date(enriched_df), as_of_date)
    )
