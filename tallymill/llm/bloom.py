"""Blocked Bloom filters built and probed with native Spark expressions.

A 64-bit hash selects one 64-bit block and a few bits within it. A filter is a DataFrame of blocks,
folded to at most `max_blocks` rows to limit its broadcast size. Folding increases the false
positive rate but never causes false negatives.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.plans.scratch import materialize

# Capacity for 16 million members.
MAX_BLOCKS = 2**22
BITS_PER_HASH = 4
# Gives a false positive rate of about 1 in 200.
MEMBERS_PER_BLOCK = 4
# Keeps block collisions rare during duplicate detection. Empty blocks are not stored.
BLOCKS_PER_ROW = 4


def _bit_mask(hash_col: Column) -> Column:
    rehashed = F.xxhash64(hash_col)
    one = F.lit(1).cast("long")
    positions = (
        F.shiftright(rehashed, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_HASH)
    )
    masks = (F.call_function("shiftleft", one, position) for position in positions)
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter built on `span` blocks and folded to `size`, storing only non-empty blocks."""

    blocks: DataFrame
    span: int
    size: int

    def split(self, df: DataFrame, hash_col: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows into (definite non-members, possible members) without a shuffle."""
        blocks, mask = self.blocks, _bit_mask(hash_col)
        block_index = F.pmod(hash_col, F.lit(self.span)) % self.size
        is_match = (blocks["block"] == block_index) & (
            blocks["bits"].bitwiseAND(mask) == mask
        )
        broadcast_df = F.broadcast(blocks)
        return df.join(broadcast_df, is_match, "left_anti"), df.join(
            broadcast_df, is_match, "left_semi"
        )


def _fold_filter(
    blocks: DataFrame, span: int, n_members: int, max_blocks: int
) -> BloomFilter:
    size = min(n_members // MEMBERS_PER_BLOCK + 1, max_blocks)
    folded = blocks.groupBy((F.col("block") % size).alias("block")).agg(
        F.bit_or("bits").alias("bits")
    )
    return BloomFilter(materialize(folded, "bloom-filter"), span, size)


def _hash_to_blocks(df: DataFrame, hash_col: Column, span: int) -> DataFrame:
    return df.select(
        F.pmod(hash_col, F.lit(span)).alias("block"), _bit_mask(hash_col).alias("bits")
    )


def build_filter(
    df: DataFrame, hash_col: Column, max_blocks: int = MAX_BLOCKS
) -> BloomFilter:
    """Build a Bloom filter of all row hashes. `df` is scanned twice, so materialize it first."""
    span = 2**62
    return _fold_filter(
        _hash_to_blocks(df, hash_col, span), span, df.count(), max_blocks
    )


def build_duplicate_filter(
    df: DataFrame, hash_col: Column, max_blocks: int = MAX_BLOCKS
) -> BloomFilter:
    """Build a Bloom filter of the hashes that occur in more than one row.

    Within a block, the bits set an even number of times are those in its OR but not in its XOR.
    If counting them twice accounts for the total bit count, no other bit was set more than once.
    Otherwise every set bit in the block may belong to a duplicate. All three totals support partial
    aggregation, so even a hot key covering a third of the table shuffles only one row per task.
    """
    span = df.count() * BLOCKS_PER_ROW + 1
    set_bits = F.bit_or("bits")
    even_count_bits = set_bits.bitwiseXOR(F.bit_xor("bits"))
    counts_match = F.sum(F.bit_count("bits")) == F.bit_count(set_bits) + F.bit_count(
        even_count_bits
    )
    duplicate_bits = (
        F.when(counts_match, even_count_bits).otherwise(set_bits).alias("bits")
    )
    blocks = (
        _hash_to_blocks(df, hash_col, span)
        .groupBy("block")
        .agg(duplicate_bits)
        .filter("bits != 0")
    )
    blocks = materialize(blocks, "repeated-bits")
    return _fold_filter(blocks, span, blocks.count(), max_blocks)
