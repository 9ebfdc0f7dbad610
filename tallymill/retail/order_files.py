"""Parse raw CSV lines from store order files into typed orders and sales summaries.

Fields map to columns by position, regardless of the header. A malformed field becomes null and a
malformed line still produces a row; the `order_intake` job quarantines such lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.dates import calendar_columns
from tallymill.functions.parsing import to_integer
from tallymill.operators.aggregates import summarize
from tallymill.operators.conform import as_date, column_metadata
from tallymill.operators.ordering import sort
from tallymill.operators.sections import summarize_by_dimension
from tallymill.plans.reports import Reports
from tallymill.sinks.tables import BatchTable
from tallymill.sources.files import Source
from tallymill.sources.lines import (
    filter_data_lines,
    get_field,
    read_lines,
    with_fields,
)

# The fields of an order line, in file order.
ORDER_FIELD_TYPES = {
    "order_id": "bigint",
    "order_date": "string",
    "customer_id": "string",
    "customer_name": "string",
    "product_category": "string",
    "product_name": "string",
    "brand": "string",
    "unit_price": "int",
    "quantity": "int",
    "payment_mode": "string",
    "city": "string",
}
DATE_FORMAT = "MM/dd/yyyy"

# The columns of the order report, in display order.
REPORT_COLUMNS = (
    "order_id",
    "order_date",
    "customer_name",
    "product_category",
    "product_name",
    "brand",
    "price",
    "quantity",
    "total_amount",
    "payment_mode",
    "city",
)
SUMMARY_DIMENSIONS = (
    "product_category",
    "brand",
    "city",
    "payment_mode",
    "order_month",
)

TABLE_SCHEMA = """
    file_name string, line_no bigint, order_id bigint, order_date date, customer_id string,
    customer_name string, product_category string, product_name string, brand string, price int,
    quantity int, total_amount bigint, payment_mode string, city string, order_year int,
    order_month int, order_day int
"""


def parse_order_fields(lines: DataFrame) -> DataFrame:
    """Parse each non-blank, non-header line into the declared columns and its `cell_count`."""
    columns = {"cell_count": F.size("cells")}
    for index, (name, data_type) in enumerate(ORDER_FIELD_TYPES.items()):
        raw_value = get_field("cells", index)
        columns[name] = (
            raw_value if data_type == "string" else to_integer(raw_value, data_type)
        )
    parsed_df = with_fields(filter_data_lines(lines)).withColumns(columns).drop("cells")
    return parsed_df.withMetadata("order_date", column_metadata(lines, "line_text"))


def prepare_orders(df: DataFrame) -> DataFrame:
    """Parse the date, add its parts and a 64-bit `total_amount`; rename `unit_price` to `price`."""
    parsed_df = df.withColumn("order_date", as_date(df, "order_date", DATE_FORMAT))
    derived_columns = {
        "total_amount": F.col("price") * F.col("quantity").cast("bigint")
    }
    derived_columns |= calendar_columns("order_date", "order", ("year", "month", "day"))
    return parsed_df.withColumnRenamed("unit_price", "price").withColumns(
        derived_columns
    )


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Parse a batch or streaming DataFrame of numbered lines into typed orders."""
    return prepare_orders(parse_order_fields(lines))


def order_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the append-only table of typed orders at `path`."""
    return BatchTable(spark, path, TABLE_SCHEMA)


def order_report(df: DataFrame) -> DataFrame:
    """Select the report columns for store managers."""
    return df.select(*REPORT_COLUMNS)


def order_report_with_lineage(df: DataFrame) -> DataFrame:
    """Select the report columns plus each order's source file, line number and date parts."""
    return df.select(
        "file_name",
        "line_no",
        *REPORT_COLUMNS,
        "order_year",
        "order_month",
        "order_day"
    )


def _orders() -> Column:
    return F.count("order_id")


def _priced_order_count() -> Column:
    return F.count("total_amount")


def _total_sales() -> Column:
    return F.sum("total_amount")


def category_sales(df: DataFrame) -> DataFrame:
    """Return `total_sales` per product category, in descending order."""
    totals_df = summarize(df, "product_category", total_sales=_total_sales())
    return sort(totals_df, "total_sales desc", "product_category")


def brand_orders(df: DataFrame) -> DataFrame:
    """Return `order_count` per brand, without deduplicating order IDs."""
    return summarize(df, "brand", order_count=_orders())


def city_sales(df: DataFrame) -> DataFrame:
    """Return the sales count (`city_sales`) and `total_sales` per city, highest count first."""
    totals_df = summarize(
        df, "city", city_sales=_priced_order_count(), total_sales=_total_sales()
    )
    return sort(totals_df, "city_sales desc", "city")


def payment_sales(df: DataFrame) -> DataFrame:
    """Return the sales count (`payment_sales`) and `total_sales` per payment mode."""
    return summarize(
        df,
        "payment_mode",
        payment_sales=_priced_order_count(),
        total_sales=_total_sales(),
    )


def monthly_orders(df: DataFrame) -> DataFrame:
    """Return `total_orders` per calendar month, combining the same month across years."""
    return summarize(df, "order_month", total_orders=_orders())


def sales_summaries(df: DataFrame) -> DataFrame:
    """Aggregate order count, sales count and total sales by each summary dimension in one pass."""
    return summarize_by_dimension(
        df,
        SUMMARY_DIMENSIONS,
        order_count=_orders(),
        sales_count=_priced_order_count(),
        total_sales=_total_sales(),
    )


def run(spark: SparkSession, files: Source) -> Reports:
    """Build the order report and sales summaries from order files or a table of their lines."""
    orders = parse_order_lines(read_lines(spark, files))
    return Reports(
        orders=lambda: order_report_with_lineage(orders),
        summaries=lambda: sales_summaries(orders),
        category_sales=lambda: category_sales(orders),
        brand_orders=lambda: brand_orders(orders),
        city_sales=lambda: city_sales(orders),
        payment_sales=lambda: payment_sales(orders),
        monthly_orders=lambda: monthly_orders(orders),
    )
