"""Ad-hoc queries over the typed feeds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymill.feeds.catalogue import FEEDS, load_typed_feed
from tallymill.operators.ranking import number_rows
from tallymill.operators.sections import union_tagged
from tallymill.plans.reports import Reports
from tallymill.sources.views import sql


def query_feeds(
    spark: SparkSession, data_dir: str, query: str, feeds: Sequence[str] = tuple(FEEDS)
) -> DataFrame:
    """Register each typed feed as a view of the same name and plan a SQL query over the views."""
    return sql(
        spark, query, **{name: load_typed_feed(spark, data_dir, name) for name in feeds}
    )


def filter_feed(
    spark: SparkSession, data_dir: str, feed: str, condition: str
) -> DataFrame:
    """Filter a typed feed with a SQL predicate."""
    return load_typed_feed(spark, data_dir, feed).filter(condition)


def enumerate_distinct_values(dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Number the distinct values of each single-column DataFrame in ascending order.

    Values are not collected to the driver, so the result can be as large as the input tables.
    """
    tagged_df = union_tagged(
        {name: df.toDF("value") for name, df in dfs_by_name.items()}, "list_name"
    )
    numbered_df = number_rows(tagged_df.distinct(), "value", "list_name")
    return numbered_df.select("list_name", "position", "value")


def run(
    spark: SparkSession,
    data_dir: str,
    *,
    feeds: Sequence[str] = tuple(FEEDS),
    query: str | None = None,
    condition: str | None = None,
) -> Reports:
    """Run a SQL query over the typed feeds, or filter a single feed with a condition."""
    if query and not condition:
        return Reports(answer=lambda: query_feeds(spark, data_dir, query, feeds))
    if condition and not query and len(feeds) == 1:
        return Reports(answer=lambda: filter_feed(spark, data_dir, feeds[0], condition))
    raise ValueError("give either a query, or a condition and exactly one feed")
