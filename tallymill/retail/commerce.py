"""Commerce operations reports: sales, customers, discounts and delivery performance.

Each row is one order of one product. Returned orders and duplicate rows count in every total.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.functions.dates import days_between
from tallymill.functions.numbers import exact_sum, fraction_where
from tallymill.operators.aggregates import count_where, summarize, trend
from tallymill.operators.answers import (
    MAX_LIST_LENGTH,
    collect_row,
    collect_scalar,
    collect_values,
)
from tallymill.operators.conform import as_date, cast_columns, add_column_if_missing
from tallymill.operators.filters import is_in_date_range, tag_extracts
from tallymill.operators.ordering import top_group, distinct_values, top_groups
from tallymill.operators.sections import Section, sectioned_report
from tallymill.plans.reports import Reports
from tallymill.sources.files import Schema, Source, read_source

# The columns of the order export, in file order.
ORDER_SCHEMA = """
    txn_id string, order_date string, customer_id string, region string, channel string,
    category string, product_id string, quantity int, unit_price double, discount_rate double,
    returned string, ship_date string, delivery_date string
"""
ORDER_TYPES = {"order_date": "date", "ship_date": "date", "delivery_date": "date"}

PROMISED_DAYS = 5


def define_schema() -> StructType:
    """Return the schema of the order export."""
    return StructType.fromDDL(ORDER_SCHEMA)


def load_data(
    spark: SparkSession, path: Source, schema: Schema = ORDER_SCHEMA
) -> DataFrame:
    """Load raw orders, leaving dates as strings."""
    return read_source(spark, path, schema)


def parse_dates(df: DataFrame) -> DataFrame:
    """Cast the order, ship and delivery date columns to dates."""
    return cast_columns(df, ORDER_TYPES)


def load_orders(
    spark: SparkSession, path: Source, max_days: int = PROMISED_DAYS
) -> DataFrame:
    """Load orders with parsed dates, amounts, delivery days and the on-time flag."""
    return flag_on_time_delivery(
        add_net_amount(parse_dates(load_data(spark, path))), max_days
    )


def is_returned() -> Column:
    """Build a predicate that matches returned orders."""
    return F.col("returned") == "Y"


def revenue() -> Column:
    """Return an aggregate expression that sums `net_amount`."""
    return exact_sum("net_amount")


def _gross_amount() -> Column:
    return F.col("quantity") * F.col("unit_price").cast("double")


def _delivery_days(df: DataFrame) -> Column:
    return days_between(as_date(df, "ship_date"), as_date(df, "delivery_date"))


def _in_region(region: str) -> Column:
    return F.col("region") == region


def _net_amount_exceeds(threshold: float) -> Column:
    return F.col("net_amount") > threshold


def add_gross_amount(df: DataFrame) -> DataFrame:
    """Add `gross_amount`, quantity times unit price before discount."""
    return df.withColumn("gross_amount", _gross_amount())


def add_net_amount(df: DataFrame) -> DataFrame:
    """Add `net_amount`, reusing `gross_amount` if present. A null discount yields null."""
    net_amount = F.col("gross_amount") * (1 - F.col("discount_rate"))
    return add_column_if_missing(df, "gross_amount", _gross_amount()).withColumn(
        "net_amount", net_amount
    )


def add_delivery_days(df: DataFrame) -> DataFrame:
    """Add `delivery_days`, the signed days from ship date (not order date) to delivery date."""
    return df.withColumn("delivery_days", _delivery_days(df))


def flag_on_time_delivery(df: DataFrame, max_days: int = PROMISED_DAYS) -> DataFrame:
    """Add `is_on_time`, null where a date is missing, reusing `delivery_days` if present."""
    delivery_df = add_column_if_missing(df, "delivery_days", _delivery_days(df))
    return delivery_df.withColumn("is_on_time", F.col("delivery_days") <= max_days)


def filter_returned_orders(df: DataFrame) -> DataFrame:
    """Filter to returned orders."""
    return df.filter(is_returned())


def filter_by_region(df: DataFrame, region: str) -> DataFrame:
    """Filter to orders whose region matches `region` exactly."""
    return df.filter(_in_region(region))


def high_value_orders(df: DataFrame, threshold: float) -> DataFrame:
    """Add amount columns and filter to orders whose net amount is strictly above `threshold`."""
    return add_net_amount(df).filter(_net_amount_exceeds(threshold))


def orders_in_date_range(
    df: DataFrame, start: dt.date | str, end: dt.date | str
) -> DataFrame:
    """Filter to orders placed from `start` to `end` inclusive."""
    return df.filter(is_in_date_range(df, "order_date", start, end))


def order_extracts(
    df: DataFrame,
    region: str,
    threshold: float,
    start: dt.date | str,
    end: dt.date | str,
) -> DataFrame:
    """Build the four extracts above in a single scan, tagging each row with its `extract_name`."""
    conditions = {
        "returned": is_returned(),
        "region": _in_region(region),
        "high_value": _net_amount_exceeds(threshold),
        "date_range": is_in_date_range(df, "order_date", start, end),
    }
    return tag_extracts(add_net_amount(df), conditions)


def top_n_customers_by_spend(df: DataFrame, n: int) -> DataFrame:
    """Return `customer_id` and `total_spend` for the top `n` customers, highest spend first."""
    return top_groups(add_net_amount(df), "customer_id", n, total_spend=revenue())


def revenue_by_category(df: DataFrame) -> DataFrame:
    """Return `total_revenue` per category."""
    return summarize(add_net_amount(df), "category", total_revenue=revenue())


def leading_category(df: DataFrame) -> DataFrame:
    """Return the top category by revenue and its `total_revenue` as a single row."""
    return top_group(add_net_amount(df), "category", total_revenue=revenue())


def leading_product(df: DataFrame) -> DataFrame:
    """Return the top product by units sold and its `total_qty` as a single row."""
    return top_group(df, "product_id", total_qty=F.sum("quantity"))


def avg_discount_by_channel(df: DataFrame) -> DataFrame:
    """Return `avg_discount` per channel, weighting all orders equally."""
    return summarize(df, "channel", avg_discount=F.avg("discount_rate"))


def daily_revenue_trend(df: DataFrame) -> DataFrame:
    """Return `daily_revenue` per order date, sorted by date."""
    return trend(add_net_amount(df), "order_date", daily_revenue=revenue())


def return_rate_by_category(df: DataFrame) -> DataFrame:
    """Compute the order count, returned order count and return rate per category."""
    return summarize(
        df,
        "category",
        total_cnt=F.count("*"),
        returned_cnt=F.count_if(is_returned()),
        return_rate=fraction_where(is_returned()),
    )


def late_deliveries(df: DataFrame, max_days: int = PROMISED_DAYS) -> DataFrame:
    """Return `late_count` as a single row. Orders with a missing date do not count as late."""
    return count_where(
        flag_on_time_delivery(df, max_days), ~F.col("is_on_time"), name="late_count"
    )


def operations_overview(
    df: DataFrame, n: int = 5, max_days: int = PROMISED_DAYS
) -> DataFrame:
    """Return the key metrics as rows of `section`, `label` and `value`."""
    orders = add_net_amount(parse_dates(df))
    return sectioned_report(
        orders,
        [
            Section("category_revenue", "category", revenue()),
            Section("top_category", "category", revenue(), best_only=True),
            Section("channel_discount", "channel", F.avg("discount_rate")),
            Section("daily_revenue", "order_date", revenue()),
            Section("return_rate", "category", fraction_where(is_returned())),
        ],
        top_customers=top_n_customers_by_spend(orders, n),
        best_product=leading_product(orders),
        late_deliveries=late_deliveries(orders, max_days).selectExpr(
            "NULL AS label", "late_count"
        ),
    )


def top_category_by_revenue(df: DataFrame) -> str | None:
    """Collect the category name from `leading_category`."""
    return collect_scalar(leading_category(df))


def best_selling_product(df: DataFrame) -> tuple[str, int] | None:
    """Collect the product ID and units sold from `leading_product`."""
    return collect_row(leading_product(df))


def count_late_deliveries(df: DataFrame, max_days: int = PROMISED_DAYS) -> int:
    """Collect the count from `late_deliveries`."""
    return collect_scalar(late_deliveries(df, max_days))


def list_channels(df: DataFrame, max_length: int = MAX_LIST_LENGTH) -> list[str | None]:
    """Collect the distinct sales channels, ascending. Raise if there are more than `max_length`."""
    return collect_values(distinct_values(df, "channel"), max_length)


def run(
    spark: SparkSession,
    orders: Source,
    *,
    top_n: int = 5,
    max_days: int = PROMISED_DAYS,
    region: str = "South",
    high_value: float = 5000.0,
    start: dt.date = dt.date(2025, 1, 1),
    end: dt.date = dt.date(2025, 1, 31),
) -> Reports:
    """Build the customer, revenue, discount, return and delivery reports, and order extracts."""
    parsed_df = parse_dates(load_data(spark, orders))
    return Reports(
        overview=lambda: operations_overview(parsed_df, top_n, max_days),
        enriched_orders=lambda: load_orders(spark, parsed_df, max_days),
        top_customers=lambda: top_n_customers_by_spend(parsed_df, top_n),
        category_revenue=lambda: revenue_by_category(parsed_df),
        top_category=lambda: leading_category(parsed_df),
        channel_discount=lambda: avg_discount_by_channel(parsed_df),
        daily_revenue=lambda: daily_revenue_trend(parsed_df),
        return_rate=lambda: return_rate_by_category(parsed_df),
        best_product=lambda: leading_product(parsed_df),
        late_deliveries=lambda: late_deliveries(parsed_df, max_days),
        channels=lambda: distinct_values(parsed_df, "channel"),
        extracts=lambda: order_extracts(parsed_df, region, high_value, start, end),
        returned_orders=lambda: filter_returned_orders(parsed_df),
        region_orders=lambda: filter_by_region(parsed_df, region),
        high_value_orders=lambda: high_value_orders(parsed_df, high_value),
        date_range_orders=lambda: orders_in_date_range(parsed_df, start, end),
    )
