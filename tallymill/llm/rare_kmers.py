"""Candidate pair filters for aligning texts in oversized buckets, with no false negatives.

The number of k-mers in the longer text that the other lacks is a lower bound on edit distance. With
k-mers ordered rarest first, two similar texts must therefore share one of their first few (prefix
filtering). Grouping on that k-mer keeps them together and separates texts that only share a common
passage. Within a group, compact signatures give an upper bound on each pair's k-mer overlap.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.batches import offsets_to_parent_indices, slice_texts_by_bytes
from tallymill.llm.order_minhash import Settings, hash_kmers
from tallymill.operators.aggregates import summarize
from tallymill.operators.joins import join
from tallymill.plans.scratch import materialize
from tallymill.plans.sizing import shuffle_partitions

# Signature length in 64-bit words. Each shared k-mer of a text flips one bit.
SIGNATURE_WORDS = 32
# Target members per block when joining a group to its pivots, capped at one block per task.
BLOCK_MEMBERS = 128


class Groups(NamedTuple):
    """`members` has `group`, `node` and `rest`, the node's k-mer count from that group onward.

    `signatures` has each `node` with its `size`, `shared` k-mer count and signature `bits`.
    """

    members: DataFrame
    signatures: DataFrame


def _shared_kmers(texts: DataFrame, k: int) -> DataFrame:
    """Return each node's labelled k-mers shared with other clusters, with `holders` and `group`."""

    def extract_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[span] for span in slice_texts_by_bytes(batch["text"], 2**20)
            ):
                kmers = hash_kmers(chunk["text"], k)
                nodes = chunk.drop_columns("text").append_column(
                    "size", np.diff(kmers.bounds)
                )
                hashes = kmers.labelled().view(np.int64)
                yield nodes.take(offsets_to_parent_indices(kmers.bounds)).append_column(
                    "kmer", hashes
                )

    schema = "node long, root long, size long, kmer long"
    all_kmers = materialize(
        texts.select("node", "root", "text").mapInArrow(extract_kmers, schema), "kmers"
    )
    # K-mers found in nearly the same nodes usually have the same minimum node, so share a group.
    cross_cluster = summarize(
        all_kmers,
        "kmer",
        holders=F.count("*"),
        group=F.xxhash64(F.min("node"), F.floor(F.log2(F.count("*")))),
        is_bridge=F.min("root") < F.max("root"),
    )
    cross_cluster = materialize(
        cross_cluster.filter("is_bridge").drop("is_bridge"), "bridging-kmers"
    )
    bit = F.pmod("kmer", F.lit(64 * SIGNATURE_WORDS)).cast("int").alias("bit")
    shared = join(all_kmers, cross_cluster, "kmer", unique_right=True)
    by_node = shared.select("node", "size", "holders", "group", bit).repartition("node")
    return materialize(by_node, "shared-kmers")


def group_by_rare_kmers(texts: DataFrame, settings: Settings) -> Groups:
    """Group (`node`, `root`, `text`) rows so similar texts with different roots share a group."""
    shared = _shared_kmers(texts, settings.k)
    kmer_counts = summarize(
        shared, ["node", "size", "holders", "group"], length=F.count("*")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "group")
    rare = kmer_counts.withColumn(
        "rest", F.sum("length").over(frequency_window)
    ).filter(F.col("size") - F.col("rest") <= settings.allowed_edits(F.col("size")))
    members = materialize(
        summarize(rare, ["group", "node"], rest=F.max("rest")), "rare-kmers"
    )

    words = summarize(
        shared.withColumn("word", F.shiftright("bit", 6)),
        ["node", "size", "word"],
        shared=F.count("*"),
        flips=F.expr("bit_xor(shiftleft(1L, bit % 64))"),
    )
    word_map = F.map_from_entries(F.collect_list(F.struct("word", "flips")))
    signatures = summarize(
        words, ["node", "size"], shared=F.sum("shared"), filled=word_map
    )
    bits = f"transform(sequence(0, {SIGNATURE_WORDS - 1}), word -> coalesce(filled[word], 0L))"
    return Groups(members, signatures.withColumn("bits", F.expr(bits)).drop("filled"))


def find_candidate_pairs(
    pivots: DataFrame, members: DataFrame, signatures: DataFrame, settings: Settings
) -> DataFrame:
    """Pair each `pivot` with every possibly similar `node` in its groups with a different `root`.

    `pivots` and `members` have the columns of `Groups.members` plus `root`, `is_pivot` and the
    group size `total`. `least_edits` is a lower bound on the pair's edit distance.
    """
    n_partitions = shuffle_partitions(members.sparkSession)
    n_blocks = F.least(F.ceil(F.col("total") / BLOCK_MEMBERS), F.lit(n_partitions))
    block_ids = F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("block")
    join_sides = (
        members.join(signatures, "node").withColumn(
            "block", F.pmod(F.xxhash64("node"), n_blocks)
        ),
        pivots.join(signatures, "node").select(
            "group", F.struct("*").alias("other"), block_ids
        ),
    )
    salted_members, replicated_pivots = (
        df.repartition(n_partitions, "group", "block") for df in join_sides
    )

    popcounts = (
        f"bit_count(bits[{word}] ^ other.bits[{word}])"
        for word in range(SIGNATURE_WORDS)
    )
    hamming_distance = F.expr(" + ".join(popcounts))
    signature_bound = (F.col("shared") + F.col("other.shared") - hamming_distance) / 2
    max_overlap = F.least("rest", "other.rest", signature_bound)
    max_size = F.greatest("size", "other.size")
    return (
        replicated_pivots.join(salted_members, ["group", "block"])
        .filter("root != other.root AND (NOT is_pivot OR other.node < node)")
        .filter(max_size - max_overlap <= settings.allowed_edits(max_size))
        .withColumns(
            {"pivot": F.col("other.node"), "least_edits": max_size - max_overlap}
        )
        .select("pivot", "node", "root", "least_edits")
    )
