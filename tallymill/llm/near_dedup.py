"""Near-duplicate detection with Order MinHash, verified by banded alignment.

The similarity of two texts is 1 - d / n, where d is the edit distance between their sequences of
five-word k-mers and n is the length of the longer sequence. Texts that meet the threshold share an
edge, and each connected component is a cluster.

1. Collapse exact duplicates into one node and assign each node to its Order MinHash buckets.
2. Align each node with one or two of its bucket centers, and with the other member of any
   two-member bucket. This resolves most buckets, regardless of size.
3. If a larger bucket still spans multiple clusters, regroup its members with `rare_kmers`. Nodes
   outside a group's largest cluster serve as pivots, with more selected in each iteration. Align
   each pivot with its best candidate in every other cluster, and fall back to the remaining
   candidates only if that fails.

A text without words, including null and empty text, matches only identical texts, and null is
treated as empty. A text of one to four words is a single k-mer. Texts are never truncated. Each
cluster keeps the row with the smallest `doc_id` (nulls last); if that row is duplicated, exactly
one copy is kept. Empty input produces empty output.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.alignment import is_within_edit_distance
from tallymill.llm.batches import (
    SLICE_BYTES,
    map_texts,
    slice_by_size,
    limit_arrow_batch_bytes,
    struct_array,
)
from tallymill.llm.order_minhash import (
    Settings,
    compute_lsh_buckets,
    hash_kmers,
    compute_short_text_buckets,
)
from tallymill.llm.rare_kmers import find_candidate_pairs, group_by_rare_kmers
from tallymill.llm.rows import (
    fetch_rows,
    row_key,
    text_or_empty,
    with_group_totals,
    drop_rows_by_key,
)
from tallymill.operators.aggregates import summarize
from tallymill.operators.components import component_roots
from tallymill.operators.joins import join
from tallymill.plans.scratch import materialize

# Approximate limit on alignments per member when selecting a group's first-iteration pivots.
FIRST_ALIGNMENTS = 8
# Growth factor for the pivot count per iteration. Groups up to this size finish in one iteration.
PIVOT_GROWTH = 64
DEFAULTS = Settings()


def _sketch(settings: Settings) -> Column:
    def compute_sketches(texts: pa.Array) -> pa.Array:
        kmers = hash_kmers(texts, settings.k)
        buckets = compute_lsh_buckets(kmers, settings.functions, settings.minima)
        short_text_buckets = compute_short_text_buckets(kmers, settings)
        return struct_array(
            size=np.diff(kmers.bounds), buckets=buckets, extra=short_text_buckets
        )

    schema = "size long, buckets array<long>, extra array<long>"
    return map_texts("text", schema, lambda: compute_sketches, 2**20)


def _verified(pairs: DataFrame, texts: DataFrame, settings: Settings) -> DataFrame:
    """Filter materialized (`pivot`, `node`) pairs to those that meet the similarity threshold."""

    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        return is_within_edit_distance(
            left, right, int(settings.allowed_edits(max(len(left), len(right))))
        )

    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        text_cols = "pivot_text", "text"
        for batch in batches:
            sizes = sum(pc.binary_length(batch[col]).to_numpy() for col in text_cols)
            for sub_batch in (
                batch[row_slice] for row_slice in slice_by_size(sizes, SLICE_BYTES)
            ):
                sequences = (
                    hash_kmers(sub_batch[col], settings.k).sequences()
                    for col in text_cols
                )
                yield sub_batch.select(["pivot", "node"]).filter(
                    list(map(is_similar, *sequences))
                )

    pairs = pairs.select("pivot", "node")
    with_pivot_text = join(
        pairs, texts.toDF("pivot", "pivot_text"), "pivot", unique_right=True
    )
    return with_pivot_text.join(texts, "node").mapInArrow(
        filter_similar_pairs, "pivot long, node long"
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return members of shared buckets, merging identical buckets and counting them in `repeats`."""
    bucket_ids = F.concat("sketch.buckets", "sketch.extra")
    entries = nodes.select("node", "sketch.size", F.explode(bucket_ids).alias("group"))
    shared_buckets = summarize(
        entries, "group", members=F.count("*"), membership=F.bit_xor(F.xxhash64("node"))
    ).filter("members > 1")
    dedup_keys = ["membership", "members"]
    shared_buckets = summarize(
        shared_buckets, dedup_keys, group=F.min("group"), repeats=F.count("*")
    )
    shared_buckets = materialize(shared_buckets.drop("membership"), "shared-buckets")
    return materialize(
        join(entries, shared_buckets, "group", unique_right=True), "bucket-members"
    )


def _center_candidate_pairs(members: DataFrame, settings: Settings) -> DataFrame:
    """Pair each node with the bucket centers most likely to be its original.

    A bucket's center is the member with the most collisions across all its buckets, which is
    typical of the source of edited copies. A node is paired with the center it collides with most,
    the center with the most collisions overall, and the center of each of its two-member buckets.
    """
    collisions = F.sum(F.col("repeats") * (F.col("members") - 1)).over(
        Window.partitionBy("node")
    )
    scored = members.withColumn(
        "rating", F.struct(collisions.alias("meetings"), "node", "size")
    )
    with_centers = with_group_totals(scored, "group", "node", centre=("max", "rating"))
    max_size = F.greatest("size", "centre.size")
    min_size = F.least("size", "centre.size")
    candidates = with_centers.filter("node != centre.node").filter(
        max_size - min_size <= settings.allowed_edits(max_size)
    )
    pair_counts = summarize(
        candidates.repartition("node"), ["node", "centre"], met=F.sum("repeats")
    )
    best_centers = F.array(
        F.max(F.struct("met", "centre")).centre.node, F.max("centre").node
    )
    best_pairs = summarize(pair_counts, "node", pivots=best_centers).select(
        F.explode("pivots"), "node"
    )
    two_member_pairs = candidates.filter("members = 2").selectExpr(
        "centre.node AS pivot", "node"
    )
    return materialize(two_member_pairs.union(best_pairs).distinct(), "central-pairs")


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return `node` and `root` for buckets with over two members that span multiple clusters."""
    clustered = _with_root(members.filter("members > 2").select("group", "node"), roots)
    with_root_range = with_group_totals(
        clustered, "group", "node", low=("min", "root"), high=("max", "root")
    )
    return with_root_range.filter("low != high").select("node", "root").distinct()


def _choose_pivots(members: DataFrame, roots: DataFrame, iteration: int) -> DataFrame:
    """Return members of multi-cluster groups, flagging this iteration's pivots with `is_pivot`."""
    clustered = materialize(
        _with_root(members.select("group", "node", "rest"), roots), "members"
    )
    mixed_groups = summarize(
        clustered.groupBy("group", "root").count(),
        "group",
        largest=F.max(F.struct("count", "root")).root,
        total=F.sum("count"),
        classes=F.count("*"),
        strays=F.sum("count") - F.max("count"),
    ).filter("strays > 0")
    members = join(
        clustered, materialize(mixed_groups, "mixed-groups"), "group", unique_right=True
    )
    alignment_budget = F.greatest(
        F.col("total") * FIRST_ALIGNMENTS, F.lit(PIVOT_GROWTH**2)
    )
    pivot_quota = alignment_budget / F.col("classes") * float(PIVOT_GROWTH) ** iteration
    is_outside_largest = F.col("root") != F.col("largest")
    is_sampled = F.pmod(F.xxhash64("node"), F.col("strays")) < pivot_quota
    flagged = members.withColumns(
        {"is_stray": is_outside_largest, "is_pivot": is_outside_largest & is_sampled}
    )
    return materialize(flagged.drop("largest", "classes", "strays"), "pivots")


def _find_pivot_edges(
    members: DataFrame, signatures: DataFrame, texts: DataFrame, settings: Settings
) -> DataFrame:
    """Find at least one edge from each pivot to every cluster in its groups with a similar text."""
    pivots = members.filter("is_pivot")
    best_pairs = summarize(
        find_candidate_pairs(pivots, members, signatures, settings),
        ["pivot", "root"],
        has_others=F.min("node") < F.max("node"),
        node=F.min_by("node", "least_edits"),
    )
    best_pairs = materialize(best_pairs, "promising-pairs")
    edges = materialize(_verified(best_pairs, texts, settings), "links")

    failed_pairs = best_pairs.filter("has_others").join(
        edges, ["pivot", "node"], "left_anti"
    )
    if failed_pairs.isEmpty():
        return edges
    pivots = pivots.join(failed_pairs.selectExpr("pivot AS node"), "node", "left_semi")
    fallback_pairs = find_candidate_pairs(pivots, members, signatures, settings)
    fallback_pairs = fallback_pairs.join(
        failed_pairs, ["pivot", "root"], "left_semi"
    ).select("pivot", "node")
    fallback_pairs = materialize(fallback_pairs.distinct(), "other-pairs")
    return edges.union(materialize(_verified(fallback_pairs, texts, settings), "links"))


def _find_cluster_roots(
    docs: DataFrame, nodes: DataFrame, settings: Settings
) -> DataFrame:
    """Return `node` and `root` for every node that is not the smallest in its cluster."""
    members = _bucket_members(nodes)
    candidate_keys = nodes.join(members, "node", "left_semi").select(
        "first.key", "node"
    )
    texts = fetch_rows(docs.select("doc_id", "text"), candidate_keys).select(
        "node", "row.text"
    )
    texts = materialize(texts, "candidate-texts")

    edges = _verified(_center_candidate_pairs(members, settings), texts, settings)
    roots = component_roots(edges, "pivot", "node")

    members, signatures = group_by_rare_kmers(
        texts.join(_unresolved_members(members, roots), "node"), settings
    )
    for iteration in count():
        if (members := _choose_pivots(members, roots, iteration)).isEmpty():
            break
        if not (
            edges := _find_pivot_edges(members, signatures, texts, settings)
        ).isEmpty():
            roots = component_roots(edges.union(roots), "pivot", "node")
        members = members.filter("NOT is_pivot")
        if members.filter("is_stray").isEmpty():
            break
    return roots


def _assign_clusters(docs: DataFrame, settings: Settings) -> DataFrame:
    """Return each row's `key`, `row_no`, `class_size` and `keeper` (the retained row's identifiers)."""
    rows = docs.select(
        row_key(),
        F.unhex(F.sha2(text_or_empty(), 256)).alias("digest"),
        _sketch(settings).alias("sketch"),
    )
    rows = materialize(
        rows.withColumn("row_no", F.monotonically_increasing_id()), "sketches"
    )
    first_row = F.min(
        F.struct(F.isnull("key.doc_id").alias("nameless"), "key", "row_no")
    )
    nodes = summarize(
        rows, "digest", first=first_row, copies=F.count("*"), sketch=F.first("sketch")
    )
    nodes = materialize(
        nodes.withColumn("node", F.col("first.row_no")), "distinct-texts"
    )

    roots = _find_cluster_roots(docs, nodes, settings)
    clusters = with_group_totals(
        _with_root(nodes.drop("sketch"), roots),
        "root",
        "node",
        keeper=("min", "first"),
        class_size=("sum", "copies"),
    ).filter("class_size > 1")
    clusters = materialize(clusters.select("digest", "keeper", "class_size"), "classes")
    return join(rows.drop("sketch"), clusters, "digest", "left", unique_right=True)


def near_duplicate_classes(docs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return `doc_id`, `class_id` (the retained row's ID), `class_size` and `kept` for each row."""
    with limit_arrow_batch_bytes(docs.sparkSession):
        clustered = _assign_clusters(docs, settings)
    return clustered.select(
        "key.doc_id",
        F.coalesce("keeper.key.doc_id", "key.doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce(F.col("row_no") == F.col("keeper.row_no"), F.lit(True)).alias(
            "kept"
        ),
    )


def drop_near_duplicates(docs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Keep one row per near-duplicate cluster, preserving all columns."""
    with limit_arrow_batch_bytes(docs.sparkSession):
        duplicates = _assign_clusters(docs, settings).filter("row_no != keeper.row_no")
    duplicates = duplicates.select(
        "key", (F.col("key") == F.col("keeper.key")).alias("repeats_keeper")
    )
    duplicates = materialize(duplicates, "near-duplicates")
    remaining_docs = drop_rows_by_key(docs, duplicates)
    keys_to_restore = duplicates.filter("repeats_keeper")
    if keys_to_restore.isEmpty():
        return remaining_docs
    return remaining_docs.union(
        fetch_rows(docs, keys_to_restore.distinct()).select("row.*")
    )
