"""Customer cohort analysis: monthly retention and revenue by first-order month."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.dates import month_start
from tallymill.operators.aggregates import summarize
from tallymill.operators.filters import where_computed
from tallymill.plans.reports import Reports
from tallymill.retail.commerce import load_orders
from tallymill.sources.files import Source


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Return `cohort_size`, `active_customers`, `retention_rate` and `revenue` per `cohort_month`
    (the month of a customer's first order) and `months_since`, omitting months with no orders.

    Orders without a customer or a date are ignored. Orders are first aggregated to one row per
    customer and month, so window partition size is bounded by the number of months.
    """
    customer_orders_df = orders.filter("customer_id IS NOT NULL").withColumn(
        "month", month_start("order_date")
    )
    customer_months_df = summarize(
        where_computed(customer_orders_df, F.isnotnull("month")),
        ["customer_id", "month"],
        revenue=F.sum("net_amount"),
    )
    cohorts_df = summarize(
        customer_months_df.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        ),
        ["cohort_month", "month"],
        active_customers=F.count("*"),
        revenue=F.sum("revenue"),
    )
    # Every customer is active in their first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts_df.select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("retention_rate"),
        "revenue",
    )


def run(spark: SparkSession, orders: Source) -> Reports:
    """Build the monthly cohort retention report."""
    return Reports(retention=lambda: cohort_retention(load_orders(spark, orders)))
