"""Data quality audits, file profiles and ad hoc queries over a feed directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.feeds import adhoc, audits, file_profiles
from tallymill.feeds.catalogue import ORDER_LINES, load_raw_feed
from tallymill.retail.commerce import filter_returned_orders
from tallymill.sources.files import feed_path

# Pre-aggregate each feed by join key before joining its master table, to reduce hot-key skew.
MONTHLY_VOLUMES = """
    SELECT 'retail_net_sales' AS measure, trunc(order_date, 'month') AS month,
           count(*) AS records, sum(quantity * unit_price * (1 - discount_rate)) AS volume
    FROM commerce_txns
    GROUP BY ALL
    UNION ALL
    SELECT 'subscriber_data_mb', month, sum(records), sum(volume)
    FROM (
        SELECT user_id, trunc(event_date, 'month') AS month,
               count(*) AS records, sum(data_mb) AS volume
        FROM telecom_usage
        GROUP BY ALL
    )
    LEFT SEMI JOIN (SELECT DISTINCT user_id FROM subscriber_profiles) USING (user_id)
    GROUP BY month
    UNION ALL
    SELECT 'risky_merchant_payouts', month, sum(records), sum(volume)
    FROM (
        SELECT merchant_id,
               trunc(convert_timezone('UTC', settlement_ts)::date, 'month') AS month,
               count(*) AS records, sum(gross_amount - fee_amount) AS volume
        FROM settlements
        WHERE settlement_status = 'SUCCESS'
        GROUP BY ALL
    )
    LEFT SEMI JOIN (SELECT DISTINCT merchant_id FROM merchants WHERE risk_score >= 70)
        USING (merchant_id)
    GROUP BY month
"""


def adhoc_sql_over_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query monthly sales, subscriber data usage and high-risk merchant payouts with SQL."""
    feeds = [
        "commerce_txns",
        "telecom_usage",
        "subscriber_profiles",
        "settlements",
        "merchants",
    ]
    return adhoc.run(spark, data_dir, feeds=feeds, query=MONTHLY_VOLUMES)["answer"]


def distinct_value_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enumerate the distinct sales channels, cities and customers who returned an order."""
    orders = load_raw_feed(spark, data_dir, "commerce_txns")
    return adhoc.enumerate_distinct_values(
        {
            "channels": orders.select("channel"),
            "cities": load_raw_feed(spark, data_dir, "telecom_usage").select("city"),
            "returning_customers": filter_returned_orders(orders).select("customer_id"),
        }
    )


def feed_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing and unparseable values in each parsed string column."""
    return audits.run(spark, data_dir)["parsing"]


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each feed that a join to its master table would drop or duplicate."""
    return audits.run(spark, data_dir)["joins"]


def text_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and anomalies of each store order file."""
    return file_profiles.run(spark, feed_path(data_dir, ORDER_LINES))["inventory"]


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each store order file to reveal schema drift between exports."""
    return file_profiles.run(spark, feed_path(data_dir, ORDER_LINES))["column_types"]


def csv_headerless_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the store order files as raw string cells, including header rows."""
    return file_profiles.run(spark, feed_path(data_dir, ORDER_LINES))["cells"]
