"""Estimate the probability of a binary outcome using hierarchical smoothing.

The estimate starts at the global positive rate. It is then updated with the rate among examples
that share the first feature, then the first two, and so on, weighted by the sample size at each
level. Rare and unseen values therefore back off to the parent level's estimate. Fitting is a single
aggregation, and scoring uses only built-in expressions.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns, default, make_struct
from tallymill.operators.aggregates import summarize
from tallymill.operators.joins import join
from tallymill.plans.scratch import materialize

# Sample size at which a group's observed rate has the same weight as the parent level's estimate.
PRIOR_WEIGHT = 100


@dataclass(frozen=True)
class LikelihoodModel:
    """Feature expressions, most predictive first, with `trials` and `hits` per value combination.

    `counts` holds all fitted state: persist it to save the model, or append to it to train
    incrementally.
    """

    features: Mapping[str, Column]
    counts: DataFrame

    def score(self, df: DataFrame, name: str) -> DataFrame:
        """Add each row's predicted probability, which is always strictly between 0 and 1."""
        successes = default(F.sum("hits"), 0)
        trials = default(F.sum("trials"), 0)
        estimate = self.counts.agg((successes + 1) / (trials + 2)).scalar()
        scored_df, level_features = df, {}
        for feature, expression in self.features.items():
            level_features[feature] = expression
            counts_col = f"_evidence_{feature}"
            level_counts_df = self.counts.groupBy(
                F.struct(*level_features).alias("_group")
            ).agg(make_struct(hits=successes, trials=trials).alias(counts_col))
            keyed_df = scored_df.withColumn("_group", make_struct(**level_features))
            scored_df = join(
                keyed_df, level_counts_df, "_group", "left", unique_right=True
            )
            estimate = (default(f"{counts_col}.hits", 0) + PRIOR_WEIGHT * estimate) / (
                default(f"{counts_col}.trials", 0) + PRIOR_WEIGHT
            )
        return scored_df.select(*df.columns, estimate.alias(name))


def fit_likelihood(
    df: DataFrame, features: Mapping[str, Column], outcome: Column
) -> LikelihoodModel:
    """Fit on rows with a non-null boolean `outcome`. A null feature value is its own category."""
    training_df = df.filter(outcome.isNotNull()).select(
        *alias_columns(features), outcome.alias("_hit")
    )
    counts_df = summarize(
        training_df, features, trials=F.count("*"), hits=F.count_if("_hit")
    )
    return LikelihoodModel(features, materialize(counts_df, "outcome-counts"))
