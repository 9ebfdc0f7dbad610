"""The order book: all store order files deduplicated to the latest record per order ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import make_struct
from tallymill.operators.aggregates import summarize
from tallymill.operators.filters import where_computed
from tallymill.plans.reports import Reports
from tallymill.retail.order_intake import validate_order_lines
from tallymill.sources.files import Source
from tallymill.sources.lines import read_lines


def latest_orders(lines: DataFrame) -> DataFrame:
    """Return the latest valid record per order ID, by date, then `source_path`, then `source_line`.

    `line_count` is the number of valid lines for the ID, and `version_count` the number of
    distinct line texts among them.
    """
    valid_df = where_computed(validate_order_lines(lines), F.isnull("reason"))
    order_struct = make_struct(
        order_date="order_date",
        source_path="file_name",
        source_line="line_no",
        total_amount="total_amount",
    )
    versions_df = summarize(
        valid_df,
        ["order_id", "line_text"],
        entry=F.max(order_struct),
        lines=F.count("*"),
    )
    latest_df = summarize(
        versions_df,
        "order_id",
        entry=F.max("entry"),
        line_count=F.sum("lines"),
        version_count=F.count("*"),
    )
    latest_columns = (
        "entry.order_date",
        "entry.total_amount",
        "entry.source_path",
        "entry.source_line",
    )
    return latest_df.select("order_id", *latest_columns, "line_count", "version_count")


def run(spark: SparkSession, files: Source) -> Reports:
    """Report each order's latest version and occurrence count from a directory tree of files."""
    return Reports(orders=lambda: latest_orders(read_lines(spark, files)))
