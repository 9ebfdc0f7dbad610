"""Language model scoring with a probabilistic suffix tree trained on the full corpus in Spark.

Texts are tokenized on ASCII whitespace, with A-Z lowercased and an end token appended. Each pass
over the training texts adds one level to the tree. An n-gram becomes a candidate once it reaches a
fixed minimum count, regardless of corpus size or word length. The tree therefore grows with the
corpus, so its levels remain DataFrames and are pruned and queried in Spark.

A null or empty text is a single end token. Texts are never truncated, every duplicate row is
counted, and `doc_id` is only passed through. Without training texts every score is 0, and empty
input produces empty output.
"""

import math
from contextlib import closing
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import limit_arrow_batch_bytes
from tallymill.llm.suffix_tree import prune, root, with_probabilities, with_gains
from tallymill.llm.token_streams import LEVEL_WRITE_OPTIONS, MinCounts, Walk
from tallymill.plans.scratch import ScratchStore, materialize
from tallymill.session import overridden

# Inputs with at least this many tokens are scored in two sequential halves. This nearly halves
# peak shuffle file usage, at the cost of reading the tree twice.
HALVES_FROM_TOKENS = 2**25

# Every step materializes its result, so Spark does not need to retain its shuffle files.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Use shuffled hash joins for levels if the advisory partition size and all partitions are within
# this limit. A hash table cannot spill and is many times larger than its shuffled rows.
_HASH_JOIN_CONF = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m"}


@dataclass(frozen=True)
class Settings:
    """Maximum context length and thresholds for adding a context or successor to the tree."""

    max_depth: int = 3
    min_divergence: float = 0.05
    min_context_count: int = 10
    min_successor_count: int = 3


DEFAULTS = Settings()


@dataclass(frozen=True)
class Model:
    """A fitted suffix tree: its levels, key encoding sizes, retained contexts and token counts.

    Partitioning any level into `n_buckets` buckets makes each bucket small enough for one task.
    """

    levels: list[DataFrame]
    sizes: list[int]
    contexts: list[DataFrame]
    n_tokens: int
    n_types: int
    n_buckets: int


def fit(docs: DataFrame, settings: Settings = DEFAULTS) -> Model:
    """Build and prune a suffix tree from the `text` column of all rows."""
    spark = docs.sparkSession
    conf_overrides = _SHUFFLE_CLEANUP_CONF | _HASH_JOIN_CONF
    with limit_arrow_batch_bytes(spark), overridden(spark, conf_overrides), closing(
        ScratchStore()
    ) as scratch:
        return _build_context_tree(docs, settings, scratch)


def _build_context_tree(
    docs: DataFrame, settings: Settings, scratch: ScratchStore
) -> Model:
    min_counts = MinCounts(settings.min_successor_count, settings.min_context_count)
    walk = Walk(docs.select(F.lit(0).alias("doc_id"), "text"), scratch)
    words = walk.words(min_counts)
    max_id_expr = F.shiftright(F.max("mark"), 1)
    n_types, max_id = words.agg(F.count("*"), max_id_expr).first()
    levels = [root(words, walk.n_tokens + n_types + 1)]
    sizes = []

    while len(levels) <= settings.max_depth and max_id:
        if (max_id + 1) ** 2 >= 2**63:
            raise OverflowError("a level has too many runs for 64-bit keys")
        sizes.append(max_id + 1)
        ngrams = walk.frequent_extensions(sizes[-1], min_counts)
        level = with_probabilities(ngrams, levels[-1])
        levels.append(
            scratch.store(level, f"chances-{len(levels)}", **LEVEL_WRITE_OPTIONS)
        )
        max_id = ngrams.agg(max_id_expr).first()[0]

    contexts = prune(levels, settings.min_divergence)
    weighted_levels = with_gains(levels, contexts)
    levels = [
        materialize(level, "tree-level", **LEVEL_WRITE_OPTIONS)
        for level in weighted_levels
    ]
    return Model(levels, sizes, contexts, walk.n_tokens, n_types, walk.n_buckets)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row.

    `n_known` counts the tokens seen in training. `score` is the text's log10 probability under the
    full tree, and `base_score` is its log10 probability under the root (unigram) level alone.
    """
    spark = docs.sparkSession
    with limit_arrow_batch_bytes(spark), overridden(
        spark, _SHUFFLE_CLEANUP_CONF
    ), closing(ScratchStore()) as scratch:
        full_walk = Walk(docs, scratch, model.n_buckets)
        walks = full_walk.split(2 if full_walk.n_tokens >= HALVES_FROM_TOKENS else 1)
        for walk in walks:
            walk.start(model.levels[0])
            for level, size in zip(model.levels[1:], model.sizes, strict=True):
                walk.descend(level, size)

    base_score = F.col("log_counts") - F.col("n_tokens") * math.log10(
        model.n_tokens + model.n_types + 1
    )
    return reduce(DataFrame.union, (walk.sums() for walk in walks)).select(
        "doc_id",
        "n_tokens",
        "n_known",
        base_score.alias("base_score"),
        (base_score + F.col("gain")).alias("score"),
    )
