"""Retail reports with standard parameters, over a folder of feeds."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.reports import Reports
from tallymill.plans.scratch import scratch_path
from tallymill.retail import (
    cohorts,
    commerce,
    order_files,
    order_intake,
    return_risk,
    scorecards,
    store_orders,
)
from tallymill.sources.files import feed_path

ORDERS = "commerce_txns"
ORDER_LINES = "order_file_lines"
AGEING_DATE = dt.date(2026, 1, 1)


def commerce_operations_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key operations metrics, one row per section and label."""
    return commerce.run(spark, feed_path(data_dir, ORDERS))["overview"]


def top_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by net spend, highest first."""
    return commerce.run(spark, feed_path(data_dir, ORDERS))["top_customers"]


def commerce_enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with its dates, amounts, delivery days and on-time flag."""
    return commerce.run(spark, feed_path(data_dir, ORDERS))["enriched_orders"].select(
        "txn_id",
        "customer_id",
        *commerce.ORDER_TYPES,
        "gross_amount",
        "net_amount",
        "delivery_days",
        "is_on_time",
    )


def commerce_order_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract returned, South region, high-value and January orders, tagged by `extract_name`."""
    extracts_df = commerce.run(spark, feed_path(data_dir, ORDERS))["extracts"]
    return extracts_df.select(
        "extract_name", "txn_id", "customer_id", "order_date", "net_amount"
    )


def customer_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers globally by net spend."""
    return scorecards.run(spark, feed_path(data_dir, ORDERS))["customer_ranking"]


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and revenue for each customer cohort."""
    return cohorts.run(spark, feed_path(data_dir, ORDERS))["retention"]


def category_product_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products in each category, including ties."""
    return scorecards.run(spark, feed_path(data_dir, ORDERS))["product_leaders"]


def regional_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order, customer, revenue, return and on-time metrics per region and month."""
    return scorecards.run(spark, feed_path(data_dir, ORDERS))["regional_scorecard"]


def sorted_order_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all orders, sorting by region, then by order date and unit price descending."""
    return scorecards.run(spark, feed_path(data_dir, ORDERS))["order_listing"]


def store_order_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with calendar columns, a display date and its age as of `AGEING_DATE`."""
    reports = store_orders.run(spark, feed_path(data_dir, ORDERS), as_of=AGEING_DATE)
    return reports["dated_orders"].select(
        "txn_id",
        "customer_id",
        "order_date",
        "order_year",
        "order_month",
        "current_year",
        "formatted_date",
        "days_since_order",
    )


def return_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict return probability for orders from September 2025 on, training on earlier orders."""
    scored_df = return_risk.run(spark, feed_path(data_dir, ORDERS))["scored_orders"]
    return scored_df.select("txn_id", "category", "returned", "return_probability")


def order_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed order per data line of the store files, including malformed lines."""
    return order_files.run(spark, feed_path(data_dir, ORDER_LINES))["orders"]


def order_sales_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize store sales by category, brand, city, payment mode and calendar month."""
    return order_files.run(spark, feed_path(data_dir, ORDER_LINES))["summaries"]


def _run_trial_load(spark: SparkSession, data_dir: str) -> Reports:
    return order_intake.run(
        spark,
        feed_path(data_dir, ORDER_LINES),
        orders_table=scratch_path(spark, "accepted-orders"),
        quarantine_table=scratch_path(spark, "quarantine"),
        batch_id="trial",
    )


def accepted_store_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a trial load of the store files into scratch tables and return the accepted orders."""
    return _run_trial_load(spark, data_dir)["accepted"]


def order_file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a trial load of the store files and return the rejected lines with their reasons."""
    return _run_trial_load(spark, data_dir)["rejected"]
