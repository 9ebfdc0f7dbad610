"""Two-pass exact deduplication with a Bloom filter, using native Spark expressions.

The first pass builds a filter of text hashes that may occur more than once. The second probes it:
rows not in the filter are unique and skip the shuffle, while the remaining candidates are shuffled
and compared by SHA-256. False positives affect only performance, never the result. They stay rare
as long as `max_blocks`, which limits the broadcast size, is at least a quarter of the number of
duplicated texts.

Only identical texts are duplicates; null is treated as empty, and there is no length limit. Each
group keeps the row with the largest `doc_id`, with null ids ranked lowest. If that row is itself
duplicated, exactly one copy is kept. Empty input produces an empty result.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm import bloom
from tallymill.llm.rows import text_or_empty, with_group_totals
from tallymill.plans.scratch import materialize


def duplicate_groups(docs: DataFrame, max_blocks: int = bloom.MAX_BLOCKS) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row."""
    digests = docs.select("doc_id", F.sha2(text_or_empty(), 256).alias("text_sha256"))
    digests = materialize(digests, "digests")
    hash_col = F.xxhash64("text_sha256")
    unique, candidates = bloom.build_duplicate_filter(
        digests, hash_col, max_blocks
    ).split(digests, hash_col)

    one = F.lit(1).cast("long")
    singletons = unique.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": one, "kept": F.lit(True)}
    )
    grouped = with_group_totals(
        candidates,
        "text_sha256",
        "doc_id",
        keep_id=("max", "doc_id"),
        group_size=("sum", one),
    )
    salted_window = Window.partitionBy("text_sha256", "salt").orderBy(F.desc("doc_id"))
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (
        F.row_number().over(salted_window) == 1
    )
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    return singletons.select(columns).union(
        grouped.withColumn("kept", is_kept).select(columns)
    )


def drop_exact_duplicates(
    docs: DataFrame, max_blocks: int = bloom.MAX_BLOCKS
) -> DataFrame:
    """Return one row per distinct text, preserving all columns."""
    packed = docs.select(
        F.struct("*").alias("row"), "doc_id", text_or_empty().alias("text")
    )
    hash_col = F.xxhash64("text")
    unique, candidates = bloom.build_duplicate_filter(
        packed, hash_col, max_blocks
    ).split(packed, hash_col)

    # Include the id in the join key to avoid skew from heavily duplicated texts.
    join_key = F.struct(F.sha2("text", 256).alias("digest"), "doc_id")
    candidates = candidates.select("row", join_key.alias("key"))
    keys_to_keep = candidates.groupBy("key.digest").agg(
        F.max("key.doc_id").alias("doc_id")
    )
    keys_to_keep = keys_to_keep.select(F.struct("digest", "doc_id").alias("key"))
    deduplicated = candidates.join(keys_to_keep, "key", "left_semi").dropDuplicates(
        ["key"]
    )
    return unique.select("row.*").union(deduplicated.select("row.*"))
