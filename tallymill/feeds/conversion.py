"""Convert a feed's CSV export to Parquet to avoid re-parsing the CSV for every report."""

from dataclasses import replace

from pyspark.sql import SparkSession

from tallymill.feeds.audits import count_parse_failures
from tallymill.feeds.catalogue import ORDER_LINES, get_feed
from tallymill.plans.reports import Reports
from tallymill.sources.files import Source, as_source_spec, read_source
from tallymill.sources.lines import read_lines


def run(spark: SparkSession, export: Source, *, feed: str, table: str) -> Reports:
    """Write a feed's CSV export to a new Parquet table and count its null and unparseable values.

    Dates and timestamps are stored as the original strings, so downstream jobs need the same
    format patterns. To include the table in a data directory, name it `<data_dir>/<feed>.parquet`.
    """
    feed_spec = get_feed(feed)
    if feed == ORDER_LINES:
        read_lines(spark, export).write.parquet(table)
    else:
        read_source(spark, export, feed_spec.schema).write.parquet(table)
    parquet_df = read_source(
        spark, replace(as_source_spec(export), rows=spark.read.parquet(table))
    )
    return Reports(
        losses=lambda: count_parse_failures(
            parquet_df, {**dict(parquet_df.dtypes), **feed_spec.types}
        )
    )
