"""Streaming ingestion of store order files into a typed table."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.conform import with_datetime_formats
from tallymill.plans.reports import Reports
from tallymill.retail.order_files import order_table, parse_order_lines
from tallymill.sources.lines import LINE_SCHEMA, number_lines
from tallymill.streaming.runner import LandingZone


def run(spark: SparkSession, files: LandingZone, *, table: str) -> Reports:
    """Append each incoming order line to a typed table, exactly once.

    CSV input is the raw store files. Parquet input contains lines that are already numbered, so
    the lines of one source file may span multiple batches.
    """
    sink = order_table(spark, table)
    is_csv = files.file_format == "csv"

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        lines = with_datetime_formats(
            number_lines(batch_df) if is_csv else batch_df, files.date_layouts
        )
        sink.add(parse_order_lines(lines), batch_id)

    stream = files.read_text(spark) if is_csv else files.read(spark, LINE_SCHEMA)
    files.for_each_batch(stream, table, process_batch)
    return Reports(orders=sink.read)
