"""Salted shuffle joins that distribute each hot key across many tasks.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle, which excludes a side that was just aggregated. Above 2,000 partitions it also sees averaged
block sizes that can hide skew. This module detects hot keys from a sample and salts them. Sampling
affects only partitioning, never the join result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.plans.sizing import shuffle_partitions

SAMPLE_FRACTION = 0.01
# Use several salt buckets per task, because different buckets may hash to the same task.
SALT_BUCKETS_PER_TASK = 4

_HOT_KEY = "_hot_key"
_SALT_BUCKETS = "_pieces"
_MATCHED = "_matched"
_LEFT_SALT = "_left_salt"
_RIGHT_SALT = "_right_salt"


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return keys with more rows than an average shuffle partition, and their salt bucket counts.

    There are always fewer such keys than shuffle partitions, which bounds the result size. The
    result is collected into a local DataFrame so that both sides of a join use the same sample.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    sample_df = df.select(F.col(key).alias(_HOT_KEY)).sample(SAMPLE_FRACTION, seed=0)
    counts_df = sample_df.groupBy(_HOT_KEY).count()
    skew_ratio = F.try_divide(
        F.col("count") * num_partitions, counts_df.agg(F.sum("count")).scalar()
    )
    num_buckets = F.ceil(skew_ratio * SALT_BUCKETS_PER_TASK).cast("int")
    hot_keys_df = counts_df.filter(skew_ratio > 1).select(
        _HOT_KEY, num_buckets.alias(_SALT_BUCKETS)
    )
    return df.sparkSession.createDataFrame(hot_keys_df.toArrow(), hot_keys_df.schema)


def _with_salt_bucket_count(
    df: DataFrame, key: str, hot_keys_df: DataFrame
) -> DataFrame:
    """Add the salt bucket count for each row's key, or null if the key is not hot."""
    return df.join(
        F.broadcast(hot_keys_df), F.col(key).eqNullSafe(F.col(_HOT_KEY)), "left"
    ).drop(_HOT_KEY)


def _salt_hot_keys(
    df: DataFrame, key: str, hot_keys_df: DataFrame, salt_col: str
) -> DataFrame:
    """Assign each row with a hot key to one of that key's salt buckets.

    The salt is derived from the input partition ID. Unlike a row hash, it can separate exact
    duplicates, and unlike a random number, it is deterministic across task retries.
    """
    bucket = F.spark_partition_id() % F.coalesce(_SALT_BUCKETS, F.lit(1))
    return (
        _with_salt_bucket_count(df, key, hot_keys_df)
        .withColumn(salt_col, bucket)
        .drop(_SALT_BUCKETS)
    )


def _replicate_hot_keys(
    df: DataFrame, key: str, hot_keys_df: DataFrame, salt_col: str
) -> DataFrame:
    """Replicate each row with a hot key across all of that key's salt buckets."""
    all_buckets = F.sequence(F.lit(0), F.coalesce(_SALT_BUCKETS, F.lit(1)) - 1)
    return _with_salt_bucket_count(df, key, hot_keys_df).withColumn(
        salt_col, F.explode(all_buckets)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    unique_right: bool = False,
    left_keys: DataFrame | None = None,
) -> DataFrame:
    """Return the same rows as `left.join(right, key, how)`, salting hot keys on either side.

    `how` is `inner` or `left`. `unique_right` declares that keys are unique on the right, which
    skips sampling that side and also allows `left_semi` and `left_anti`. Pass `left_keys` to sample
    a cheaper DataFrame with the same keys instead of `left`.
    """
    has_key = F.col(key).isNotNull()
    right = right.filter(has_key)
    if how in ("inner", "left_semi"):
        left = left.filter(has_key)

    join_keys = [key]
    salted_left = left
    salted_right = right
    if not (
        hot_keys_df := find_hot_keys(left if left_keys is None else left_keys, key)
    ).isEmpty():
        join_keys.append(_LEFT_SALT)
        salted_left = _salt_hot_keys(salted_left, key, hot_keys_df, _LEFT_SALT)
        salted_right = _replicate_hot_keys(
            salted_right, key, hot_keys_df, _LEFT_SALT
        ).drop(_SALT_BUCKETS)
    if unique_right or (hot_keys_df := find_hot_keys(right, key)).isEmpty():
        return salted_left.join(salted_right, join_keys, how).drop(_LEFT_SALT)

    salted_left = _replicate_hot_keys(salted_left, key, hot_keys_df, _RIGHT_SALT)
    salted_right = _salt_hot_keys(
        salted_right, key, hot_keys_df, _RIGHT_SALT
    ).withColumn(_MATCHED, F.lit(True))
    joined_df = salted_left.join(salted_right, [*join_keys, _RIGHT_SALT], how)
    # Drop replicas that landed in an empty salt bucket: a key that is hot on the right always has
    # a match, so they are not true unmatched rows.
    result_df = joined_df.filter(F.col(_MATCHED) | F.col(_SALT_BUCKETS).isNull())
    return result_df.drop(_LEFT_SALT, _RIGHT_SALT, _SALT_BUCKETS, _MATCHED)
