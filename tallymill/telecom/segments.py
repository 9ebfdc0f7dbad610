"""Subscriber segmentation by data, voice and SMS usage, to support plan design."""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import default
from tallymill.models.clusters import add_clusters
from tallymill.operators.aggregates import summarize
from tallymill.plans.reports import Reports
from tallymill.sources.files import Source
from tallymill.telecom.usage import load_data

USAGE_FEATURES = {
    "data_level": "data_mb",
    "voice_level": "voice_minutes",
    "sms_level": "sms_count",
}


def build_usage_features(events: DataFrame) -> DataFrame:
    """Compute ln(1 + mean usage per event) for each user and usage type.

    Features are always finite and default to 0 when there are no valid values. Negative values
    are excluded because they are billing corrections rather than real usage. The log transform
    prevents a few very heavy users from forming their own clusters.
    """
    max_double = F.lit(sys.float_info.max)
    feature_exprs = {}
    for feature_name, source_col in USAGE_FEATURES.items():
        amount = F.col(source_col)
        mean = default(F.avg(F.when(amount.between(0, max_double), amount)), 0.0)
        feature_exprs[feature_name] = F.log1p(F.least(mean, max_double))
    return summarize(events.filter("user_id IS NOT NULL"), "user_id", **feature_exprs)


def segment_subscribers(events: DataFrame, segments: int = 4) -> DataFrame:
    """Return each user's features and `segment`, numbered in ascending order of data usage."""
    return add_clusters(
        build_usage_features(events),
        "user_id",
        list(USAGE_FEATURES),
        segments,
        name="segment",
    )


def run(spark: SparkSession, usage: Source, *, segments: int = 4) -> Reports:
    """Cluster subscribers into segments with similar usage patterns."""
    events = load_data(spark, usage)
    return Reports(segments=lambda: segment_subscribers(events, segments))
