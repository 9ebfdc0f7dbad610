"""Helpers for joining per-document results back to their rows without a full corpus shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm import bloom
from tallymill.plans.scratch import materialize
from tallymill.plans.sizing import shuffle_partitions


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> Column:
    """Build a join key whose text hash distinguishes rows with a null or duplicate `doc_id`."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "key"
    )


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Sample up to `max_rows` rows by hashing `key_cols`, which should uniquely identify a row.

    Scans `df` twice. Tasks emit only about `2 * max_rows` rows in total, whatever the task count.
    """
    row_hash = F.xxhash64(*key_cols)
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(row_hash <= (fraction - 0.5) * 2.0**64)
        .orderBy(row_hash)
        .limit(max_rows)
    )


def _split_by_bloom_filter(
    docs: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    key_hash = F.xxhash64("key")
    keyed_docs = docs.select(F.struct("*").alias("row"), row_key())
    return bloom.build_filter(keys, key_hash).split(keyed_docs, key_hash)


def drop_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose `row_key` is not in the `key` column of `keys`."""
    keys = materialize(keys.select("key"), "unwanted-rows")
    unmatched, candidates = _split_by_bloom_filter(docs, keys)
    return unmatched.select("row.*").union(
        candidates.join(keys, "key", "left_anti").select("row.*")
    )


def fetch_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of `keys` per `key`, with the matching document in the `row` struct."""
    keys = materialize(keys, "wanted-rows")
    return (
        _split_by_bloom_filter(docs, keys)[1].join(keys, "key").dropDuplicates(["key"])
    )


def with_group_totals(
    df: DataFrame, group_col: str, member_col: str, /, **aggs: tuple[str, Column | str]
) -> DataFrame:
    """Add per-group aggregates, such as `size=("sum", F.lit(1))`, and a `salt` to each row.

    Groups are salted by a hash of `member_col`. Partial aggregates are computed per salt, merged
    and joined back, so no task has to process all of a skewed group. The aggregate functions must
    be able to merge their own partial results: sum, min, max or bit_xor.
    """
    n_salts = F.lit(shuffle_partitions(df.sparkSession))
    salted = df.withColumn("salt", F.pmod(F.xxhash64(member_col), n_salts))
    partial_aggs = salted.groupBy(group_col, "salt").agg(
        *(
            F.call_function(func, value).alias(name)
            for name, (func, value) in aggs.items()
        )
    )
    window = Window.partitionBy(group_col)
    final_aggs = {
        name: F.call_function(func, name).over(window)
        for name, (func, _) in aggs.items()
    }
    return salted.join(partial_aggs.withColumns(final_aggs), [group_col, "salt"])
