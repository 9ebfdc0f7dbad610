"""Size-bounded sharding using extendible hashing.

A bucket holds the documents whose `doc_id` hashes share a prefix. All documents start in one
bucket, which is split on the next bit only if it exceeds the byte limit. A directory maps hash
prefixes to buckets, so only full shards change as the corpus grows.

A document's size is the UTF-8 byte length of its text, or zero if null or empty. Rows with the same
id, including null, cannot be split by a longer prefix, so their bucket gets overflow shards if they
exceed the limit. A shard exceeds the limit only when it holds a single oversized document.
Duplicate rows are preserved, and an empty table produces no shards.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.rows import text_or_empty
from tallymill.operators.joins import join
from tallymill.plans.scratch import materialize
from tallymill.plans.sizing import shuffle_partitions

MAX_SHARD_BYTES = 64 * 2**20
HASH_BITS = 62
# Number of extra hash bits resolved by each additional directory level.
LEVEL_BITS = 10


def _hash_prefix(depth: int) -> Column:
    return F.shiftright("address", HASH_BITS - depth)


def _with_hash_address(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.struct("*").alias("row"),
        F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - HASH_BITS).alias("address"),
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
    )


@dataclass(frozen=True)
class Directory:
    """Lookup tables from hash prefix to bucket, keyed by depth (prefix length in bits).

    Uniformly hashed ids need one level. Deeper levels cover only the prefixes that are still
    oversized, so one deep bucket does not repeatedly double the whole directory.
    """

    levels: dict[int, DataFrame]
    max_bytes: int

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add a `shard` column to the documents, replacing any existing one.

        A shard name is `s` followed by its bucket's prefix bits, plus a suffix for overflow shards.
        """
        rows = _with_hash_address(docs.drop("shard")).withColumn("bucket", F.lit(None))
        for depth, slots in self.levels.items():
            unresolved_slot = F.when(F.isnull("bucket"), _hash_prefix(depth))
            rows = rows.withColumn("slot", unresolved_slot)
            rows = join(
                rows, slots.toDF("slot", "found"), "slot", "left", unique_right=True
            )
            rows = rows.withColumn("bucket", F.coalesce("bucket", "found")).drop(
                "slot", "found"
            )

        bucket_name = F.col("bucket.name")
        if all(
            slots.filter("bucket.overflows").isEmpty() for slots in self.levels.values()
        ):
            return rows.select("row.*", bucket_name.alias("shard"))
        overflow_rows = rows.filter("bucket.overflows").withColumn(
            "lane", F.spark_partition_id()
        )
        overflow_name = F.concat_ws(
            "-", bucket_name, "lane", _overflow_page(self.max_bytes)
        )
        regular_rows = rows.filter("NOT bucket.overflows").select(
            "row.*", bucket_name.alias("shard")
        )
        overflow_rows = materialize(overflow_rows, "overflow")
        return regular_rows.union(
            overflow_rows.select("row.*", overflow_name.alias("shard"))
        )


def _overflow_page(max_bytes: int) -> Column:
    """Assign rows to size-bounded overflow pages, per id and input partition.

    Byte offsets are divided into intervals of half the limit. Rows up to that size that start in
    the same interval share a page. At most one larger row starts per interval and gets its own.
    """
    half_limit = max(max_bytes // 2, 1)
    window = Window.partitionBy("address", "lane").orderBy("n_bytes")
    offset = F.sum("n_bytes").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("n_bytes")
    return F.floor(offset / half_limit) * 2 + (F.col("n_bytes") > half_limit).cast(
        "int"
    )


def _aggregate_bucket_stats(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("n_bytes").alias("n_bytes"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )


def _must_split(
    n_bytes: Column, min_hash: Column, max_hash: Column, max_bytes: int
) -> Column:
    return (n_bytes > max_bytes) & (min_hash < max_hash)


def _build_directory_level(
    slot_stats: DataFrame, min_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Map slots to buckets with prefixes of `min_depth` to `depth` bits, using per-slot totals.

    A prefix becomes a bucket if its parent must split but it does not.
    """
    suffix_bits = depth - F.col("depth")
    by_depth = slot_stats.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(depth)))
    )
    prefix = F.call_function("shiftright", F.col("slot"), suffix_bits).alias("prefix")
    nodes = _aggregate_bucket_stats(by_depth, "depth", prefix)
    siblings = Window.partitionBy("depth", F.shiftright("prefix", 1))
    parent_stats = (
        F.sum("n_bytes").over(siblings),
        F.min("low").over(siblings),
        F.max("high").over(siblings),
    )
    nodes = nodes.withColumn(
        "reached", (F.col("depth") == 0) | _must_split(*parent_stats, max_bytes)
    )
    needs_split = _must_split(F.col("n_bytes"), F.col("low"), F.col("high"), max_bytes)

    def first_slot(prefix: Column) -> Column:
        return F.call_function("shiftleft", prefix, suffix_bits)

    slots = F.sequence(first_slot(F.col("prefix")), first_slot(F.col("prefix") + 1) - 1)
    bucket_name = F.concat(
        F.lit("s"), F.lpad(F.bin("prefix"), F.col("depth"), F.lit("0"))
    )
    bucket = F.struct(
        bucket_name.alias("name"), (F.col("n_bytes") > max_bytes).alias("overflows")
    )
    return nodes.filter(F.col("reached") & ~needs_split).select(
        F.explode(slots).alias("slot"), bucket.alias("bucket")
    )


def build_directory(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> Directory:
    """Split buckets until each fits `max_bytes`. Shuffles only per-prefix totals, never texts."""
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    doc_sizes = materialize(_with_hash_address(docs).drop("row"), "weights")
    total_bytes = doc_sizes.agg(F.sum("n_bytes")).first()[0] or 0
    pending = doc_sizes.withColumns({"low": F.col("address"), "high": F.col("address")})
    needs_split = _must_split(F.col("n_bytes"), F.col("low"), F.col("high"), max_bytes)

    levels, min_depth = {}, 0
    depth = min(total_bytes // max_bytes, doc_sizes.count()).bit_length() + 2
    while True:
        pending = pending.withColumn("slot", _hash_prefix(depth))
        slot_stats = materialize(
            _aggregate_bucket_stats(pending, "slot"), "prefix-totals"
        )
        levels[depth] = materialize(
            _build_directory_level(slot_stats, min_depth, depth, max_bytes), "directory"
        )
        oversized_slots = slot_stats.filter(needs_split).select("slot")
        if oversized_slots.isEmpty():
            return Directory(levels, max_bytes)
        pending = join(pending, oversized_slots, "slot", "left_semi", unique_right=True)
        pending = materialize(pending, "weights")
        min_depth = depth + 1
        depth = min(depth + LEVEL_BITS, HASH_BITS)


def _writing_task(n_partitions: int) -> Column:
    """Return each shard's output partition id.

    Bit-reversed bucket prefixes are distinct small integers, so they distribute evenly.
    """
    bits, overflow_suffix = (
        F.regexp_extract("shard", "s([01]*)(.*)", group) for group in (1, 2)
    )
    reversed_prefix = F.conv(F.reverse(F.concat(bits, F.lit("0"))), 2, 10).cast("long")
    return F.pmod(reversed_prefix + F.hash(overflow_suffix), F.lit(n_partitions)).cast(
        "int"
    )


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard to `<path>/shard=<name>` and return the written rows.

    The hash directory is written to `<path>/_directory/depth=<bits>`. `path` must not exist yet.
    """
    directory = build_directory(docs, max_bytes)
    sharded_docs = directory.assign(docs)
    n_partitions = shuffle_partitions(docs.sparkSession)
    repartitioned = sharded_docs.repartitionById(
        n_partitions, _writing_task(n_partitions)
    )
    repartitioned.write.partitionBy("shard").parquet(path, compression="zstd")
    for depth, slots in directory.levels.items():
        slots.select("slot", "bucket.*").write.parquet(
            f"{path}/_directory/depth={depth}"
        )
    return docs.sparkSession.read.schema(sharded_docs.schema).parquet(path)
