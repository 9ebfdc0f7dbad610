"""Customer, product and regional rankings and scorecards, built from enriched commerce orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.dates import month_start
from tallymill.functions.numbers import fraction_where
from tallymill.operators.aggregates import summarize
from tallymill.operators.ordering import parse_sort_keys
from tallymill.operators.ranking import number_rows, rank, top_ranks
from tallymill.plans.reports import Reports
from tallymill.retail.commerce import PROMISED_DAYS, is_returned, load_orders, revenue
from tallymill.sources.files import Source

LISTING_ORDER = ("region", "order_date desc", "unit_price desc", "txn_id")


def rank_customers_by_spend(orders: DataFrame) -> DataFrame:
    """Return each customer's `order_count`, `total_spend` and global `spend_rank`.

    Amounts are summed in fixed point and rounded to four decimals, so equal totals always tie.
    """
    total_spend = F.round(revenue(), 4)
    spend_df = summarize(
        orders, "customer_id", order_count=F.count("*"), total_spend=total_spend
    )
    return rank(spend_df, "total_spend desc", name="spend_rank")


def product_leaders(orders: DataFrame, places: int = 3) -> DataFrame:
    """Select each category's top `places` products by units sold, with ties and return rates."""
    sales_df = summarize(
        orders.filter("product_id IS NOT NULL AND quantity IS NOT NULL"),
        ["category", "product_id"],
        total_qty=F.sum("quantity"),
        return_rate=fraction_where(is_returned()),
    )
    return top_ranks(
        sales_df, "total_qty desc", "category", places, name="product_rank"
    )


def regional_scorecard(orders: DataFrame) -> DataFrame:
    """Compute order, customer, revenue, return and on-time metrics per region and month.

    `on_time_rate` includes only orders that have both a ship and a delivery date.
    """
    return summarize(
        orders.withColumn("order_month", month_start("order_date")),
        ["region", "order_month"],
        order_count=F.count("*"),
        customer_count=F.count_distinct("customer_id"),
        revenue=revenue(),
        return_rate=fraction_where(is_returned()),
        on_time_rate=F.avg(F.col("is_on_time").cast("int")),
    )


def order_listing(orders: DataFrame, order: Sequence[str] = LISTING_ORDER) -> DataFrame:
    """Return each order's sort columns and its global row number as `position`."""
    sort_columns = [key.name for key in parse_sort_keys(order)]
    return number_rows(orders.select(*sort_columns), order).select(
        "position", *sort_columns
    )


def run(
    spark: SparkSession,
    orders: Source,
    *,
    places: int = 3,
    max_days: int = PROMISED_DAYS,
    order: Sequence[str] = LISTING_ORDER,
) -> Reports:
    """Build the customer and product rankings, regional scorecard and order listing."""
    enriched_df = load_orders(spark, orders, max_days)
    return Reports(
        customer_ranking=lambda: rank_customers_by_spend(enriched_df),
        product_leaders=lambda: product_leaders(enriched_df, places),
        regional_scorecard=lambda: regional_scorecard(enriched_df),
        order_listing=lambda: order_listing(enriched_df, order),
    )
