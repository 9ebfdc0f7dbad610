"""A word-level probabilistic suffix tree (Ron, Singer and Tishby, "The Power of Amnesia").

The tree is stored as one table per level. Level 0 holds unigrams and level d holds frequent
(d + 1)-grams. An n-gram is both a context and a continuation of its prefix. It has a `key`, a
`count` and a `mark`: twice its id within the level, plus one if it is frequent enough to be a
context. Words too rare to appear in any longer n-gram have mark 0. Above level 0, `prefix` and
`suffix` are the ids of the n-gram without its last and first word, respectively.

The root uses add-one smoothing. A longer context applies absolute discounting to its frequent
successors and backs off to its suffix to distribute the remaining probability mass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.aggregates import summarize
from tallymill.operators.skew import salted_join
from tallymill.plans.scratch import materialize
from tallymill.plans.sizing import fits_broadcast

DISCOUNT = 0.75


def _number() -> Column:
    return F.shiftright("mark", 1)


def _is_context() -> Column:
    return F.col("mark") % 2 == 1


def _join_run_values(
    ngrams: DataFrame, lookup: DataFrame, key: str, materialized: DataFrame
) -> DataFrame:
    """Left join `lookup` on `key`. Detects hot keys in `materialized` to avoid rerunning joins."""
    if fits_broadcast(lookup):
        return ngrams.join(lookup, key, "left")
    return salted_join(
        ngrams, lookup, key, "left", unique_right=True, left_keys=materialized
    )


def root(unigrams: DataFrame, total: int) -> DataFrame:
    """Build level 0, with each word's smoothed probability in `chance`."""
    return unigrams.withColumns(
        {"chance": (F.col("count") + 1) / total, "suffix": F.lit(0)}
    )


def with_probabilities(ngrams: DataFrame, lower_order: DataFrame) -> DataFrame:
    """Add each n-gram's conditional probability (`chance`) and that of its suffix (`inherited`)."""
    contexts = lower_order.filter(_is_context()).select(_number(), "count", "suffix")
    suffixes = lower_order.filter(F.col("mark") > 0).select(_number(), "chance")
    level = _join_run_values(
        ngrams, suffixes.toDF("suffix", "inherited"), "suffix", ngrams
    )
    level = _join_run_values(
        level, contexts.toDF("prefix", "seen", "parent"), "prefix", ngrams
    )
    return level.withColumn("chance", (F.col("count") - DISCOUNT) / F.col("seen"))


def prune(levels: Sequence[DataFrame], min_divergence: float) -> list[DataFrame]:
    """Prune contexts by KL divergence from their suffix and return those retained at each length.

    A context is retained if its divergence is at least `min_divergence` nats and, multiplied by its
    occurrence count, exceeds its number of successors. Suffixes of a retained context are also
    retained. `prefix` holds the context's id and `other` its log10 backoff weight, which applies to
    words that are not among its successors.
    """
    probability = F.col("chance")
    backoff_mass = F.col("left")
    retained = []
    backoff_weight = backoff_mass / F.col("left_before")
    divergence = F.col("own") + backoff_mass * F.log(backoff_weight)
    is_informative = (divergence >= min_divergence) & (
        divergence * F.col("seen") > F.col("successors")
    )
    for ngrams in reversed(levels[1:]):
        stats = summarize(
            ngrams,
            ["prefix", "parent", "seen"],
            successors=F.count("*"),
            own=F.sum(probability * F.log(probability / F.col("inherited"))),
            left=1 - F.sum(probability),
            left_before=1 - F.sum("inherited"),
        )
        if retained:
            parents = (
                retained[-1]
                .select("parent", F.lit(True))
                .toDF("prefix", "needed")
                .distinct()
            )
            contexts = stats.join(parents, "prefix", "left").filter(
                is_informative | F.col("needed")
            )
        else:
            contexts = stats.filter(is_informative)
        contexts = contexts.select(
            "prefix", "parent", F.log10(backoff_weight).alias("other")
        )
        retained.append(materialize(contexts, "contexts"))
    return retained[::-1]


def with_gains(
    levels: Sequence[DataFrame], retained: Sequence[DataFrame]
) -> list[DataFrame]:
    """Return the levels with each n-gram's `gain` in log10 probability over the unigram model.

    A retained context adds its backoff weight (`other`) regardless of the next word. Each of its
    successors cancels that weight and adds its own log ratio, so the gains of a text's n-grams sum
    to the text's total gain.
    """
    scored_levels = []
    for depth, level in enumerate(levels):
        ngrams, gain = level, F.lit(0.0)
        if depth < len(retained):
            backoffs = (
                retained[depth]
                .select(F.col("prefix") * 2 + 1, "other")
                .toDF("mark", "ahead")
            )
            ngrams = level.filter(_is_context()).join(backoffs, "mark", "left")
            ngrams = ngrams.unionByName(
                level.filter(~_is_context()), allowMissingColumns=True
            )
            gain += F.coalesce("ahead", F.lit(0.0))
        if depth:
            ngrams = _join_run_values(
                ngrams, retained[depth - 1].select("prefix", "other"), "prefix", level
            )
            successor_gain = F.log10(F.col("chance") / F.col("inherited")) - F.col(
                "other"
            )
            gain += F.coalesce(successor_gain, F.lit(0.0))
        scored_levels.append(ngrams.select("key", "count", "mark", gain.alias("gain")))
    return scored_levels
