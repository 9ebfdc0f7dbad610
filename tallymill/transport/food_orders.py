"""Food delivery: delayed orders, and the partner and reason with the highest delay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numbers import exact_mean, exact_sum
from tallymill.operators.conform import add_elapsed
from tallymill.operators.filters import where_computed
from tallymill.operators.ordering import top_group
from tallymill.operators.sections import Section, sectioned_report
from tallymill.plans.reports import Reports
from tallymill.sources.files import Source, read_source

# Schema of the order export, with columns in file order.
FOOD_ORDER_SCHEMA = """
    order_id string, partner string, expected_delivery string, actual_delivery string,
    delay_reason string
"""


def compute_delay(df: DataFrame) -> DataFrame:
    """Add `delay_hours` from expected to actual delivery, floored at 0. Inputs may be strings."""
    return add_elapsed(
        df, "delay_hours", "expected_delivery", "actual_delivery", "hours"
    )


def get_delayed_orders(df: DataFrame, threshold: float) -> DataFrame:
    """Return the orders delayed by strictly more than `threshold` hours, with `delay_hours`."""
    return where_computed(compute_delay(df), F.col("delay_hours") > threshold)


def most_delayed_partner(df: DataFrame) -> DataFrame:
    """Return the partner with the highest `total_delay` as one row."""
    return top_group(df, "partner", total_delay=exact_sum("delay_hours"))


def most_common_delay_reason(df: DataFrame) -> DataFrame:
    """Return the delay reason with the highest `avg_delay` as one row.

    Frequency does not affect the ranking, and the returned reason may be null.
    """
    return top_group(df, "delay_reason", avg_delay=exact_mean("delay_hours"))


def build_delay_overview(df: DataFrame, threshold: float) -> DataFrame:
    """Combine delayed orders, top partner and top reason as `section`, `label` and `hours` rows."""
    overview = sectioned_report(
        compute_delay(df),
        [
            Section(
                "most_delayed_partner",
                "partner",
                exact_sum("delay_hours"),
                best_only=True,
            ),
            Section(
                "worst_reason",
                "delay_reason",
                exact_mean("delay_hours"),
                best_only=True,
            ),
        ],
        delayed_order=get_delayed_orders(df, threshold).select(
            "order_id", "delay_hours"
        ),
    )
    return overview.withColumnRenamed("value", "hours")


def run(spark: SparkSession, orders: Source, *, threshold: float = 1.0) -> Reports:
    """Report delayed orders, the top partner by total delay and the top reason by average delay."""
    orders_df = compute_delay(read_source(spark, orders, FOOD_ORDER_SCHEMA))
    return Reports(
        overview=lambda: build_delay_overview(orders_df, threshold),
        delayed_orders=lambda: get_delayed_orders(orders_df, threshold),
        most_delayed_partner=lambda: most_delayed_partner(orders_df),
        worst_reason=lambda: most_common_delay_reason(orders_df),
    )
