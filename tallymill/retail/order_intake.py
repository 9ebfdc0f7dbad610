"""Ingest store order files, loading valid orders and quarantining invalid lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import classify_by_rules
from tallymill.operators.filters import where_computed
from tallymill.plans.reports import Reports
from tallymill.retail.order_files import (
    ORDER_FIELD_TYPES,
    order_table,
    parse_order_lines,
)
from tallymill.sinks.tables import BatchTable
from tallymill.sources.files import Source
from tallymill.sources.lines import read_lines

QUARANTINE_SCHEMA = "file_name string, line_no bigint, reason string, line_text string"


def validate_order_lines(lines: DataFrame) -> DataFrame:
    """Parse order lines and add `reason`: the first failed check, or null if the line is valid."""
    rejection_rules = {
        "cell_count": F.col("cell_count") != len(ORDER_FIELD_TYPES),
        "order_id": F.isnull("order_id"),
        "order_date": F.isnull("order_date"),
        "unit_price": F.isnull("price"),
        "quantity": F.isnull("quantity"),
    }
    return parse_order_lines(lines).withColumn(
        "reason", classify_by_rules(rejection_rules)
    )


def run(
    spark: SparkSession,
    files: Source,
    *,
    orders_table: str,
    quarantine_table: str,
    batch_id: str
) -> Reports:
    """Load a batch's valid orders and quarantine its invalid lines. Both writes are idempotent."""
    orders_sink = order_table(spark, orders_table)
    quarantine_sink = BatchTable(spark, quarantine_table, QUARANTINE_SCHEMA)
    validated_df = validate_order_lines(read_lines(spark, files))
    orders_sink.add(where_computed(validated_df, F.isnull("reason")), batch_id)
    quarantine_sink.add(where_computed(validated_df, F.isnotnull("reason")), batch_id)
    return Reports(accepted=orders_sink.read, rejected=quarantine_sink.read)
