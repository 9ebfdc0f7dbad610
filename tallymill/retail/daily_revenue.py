"""An incrementally updated table of revenue per day and category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.aggregates import roll_up
from tallymill.plans.reports import Reports
from tallymill.retail.commerce import load_orders
from tallymill.sinks.tables import BatchTable
from tallymill.sources.files import Source

TABLE_SCHEMA = (
    "order_date date, category string, order_count bigint, daily_revenue double"
)


def _daily_totals(rows: DataFrame) -> DataFrame:
    return roll_up(rows, ["order_date", "category"], ["order_count", "daily_revenue"])


def revenue_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the table at `path`. Batches are additive: late-arriving orders update past days."""
    return BatchTable(spark, path, TABLE_SCHEMA, _daily_totals)


def run(
    spark: SparkSession,
    orders: Source,
    *,
    table: str,
    batch_id: str,
    compact: bool = True
) -> Reports:
    """Idempotently add a batch of orders to the daily revenue table.

    Previously loaded orders are never reprocessed. The totals are small, so by default they are
    also compacted to one row per day and category.
    """
    batch_df = load_orders(spark, orders).withColumns(
        {"order_count": F.lit(1), "daily_revenue": F.col("net_amount")}
    )
    target_table = revenue_table(spark, table)
    target_table.add(batch_df, batch_id)
    if compact:
        target_table.compact()
    return Reports(daily_revenue=target_table.read)
