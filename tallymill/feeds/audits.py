"""Data quality audits that detect silent parse failures, dropped rows and join fan-out up front."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.feeds.catalogue import FEEDS, get_feed, load_raw_feed
from tallymill.functions.columns import default, make_struct
from tallymill.operators.aggregates import summarize
from tallymill.operators.conform import as_type, column_type
from tallymill.operators.sections import union_tagged
from tallymill.plans.reports import Reports


def count_parse_failures(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Count the rows, nulls and unparseable values for each column in `types`."""
    counts = [
        make_struct(
            column_name=F.lit(name),
            row_count=F.count("*"),
            null_count=F.count("*") - F.count(name),
            unreadable_count=F.count(name) - F.count(as_type(df, name, data_type)),
        )
        for name, data_type in types.items()
    ]
    return df.agg(F.array(*counts).alias("columns")).select(F.inline("columns"))


def compute_join_key_stats(
    feed_df: DataFrame, master_df: DataFrame, join_key: str
) -> DataFrame:
    """Return a one-row summary of the rows an inner join would drop or duplicate.

    The statistics are derived from the key counts on each side, without running the join.
    """
    feed_count = F.col("in_feed")
    master_count = F.col("in_master")
    has_key = F.isnotnull(join_key)

    def sum_if(value: Column, condition: Column) -> Column:
        return default(F.sum(F.when(condition, value)), 0)

    key_counts_df = summarize(
        union_tagged(
            {"feed": feed_df.select(join_key), "master": master_df.select(join_key)},
            "side",
        ),
        join_key,
        in_feed=F.count_if(F.col("side") == "feed"),
        in_master=F.count_if(F.col("side") == "master"),
    )
    return summarize(
        key_counts_df,
        (),
        feed_rows=default(F.sum(feed_count), 0),
        null_key_rows=sum_if(feed_count, ~has_key),
        orphan_rows=sum_if(feed_count, has_key & (master_count == 0)),
        joined_rows=sum_if(feed_count * master_count, has_key),
        repeated_master_keys=F.count_if(has_key & (master_count > 1)),
        unused_master_keys=F.count_if(has_key & (feed_count == 0)),
    )


def audit_parsing(
    spark: SparkSession, data_dir: str, feeds: Sequence[str]
) -> DataFrame:
    """Run `count_parse_failures` on every feed column stored as a string and parsed on load."""
    audits = {}
    for name in feeds:
        if not (types := get_feed(name).types):
            continue
        feed_df = load_raw_feed(spark, data_dir, name)
        target_types = {
            col: dtype
            for col, dtype in types.items()
            if column_type(feed_df, col) == "string"
        }
        if target_types:
            audits[name] = count_parse_failures(feed_df, target_types)
    return union_tagged(audits, "table_name")


def audit_joins(spark: SparkSession, data_dir: str, feeds: Sequence[str]) -> DataFrame:
    """Run `compute_join_key_stats` on each feed that has a master table."""
    audits = {}
    for name in feeds:
        if master := get_feed(name).master:
            join_inputs = load_raw_feed(spark, data_dir, name), load_raw_feed(
                spark, data_dir, master.name
            )
            audits[name] = compute_join_key_stats(*join_inputs, master.key)
    return union_tagged(audits, "feed")


def run(
    spark: SparkSession, data_dir: str, *, feeds: Sequence[str] = tuple(FEEDS)
) -> Reports:
    """Count values that would fail to parse and rows that joins would drop or duplicate."""
    return Reports(
        parsing=lambda: audit_parsing(spark, data_dir, feeds),
        joins=lambda: audit_joins(spark, data_dir, feeds),
    )
