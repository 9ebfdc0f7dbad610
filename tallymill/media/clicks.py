"""Click probability prediction for delivered ads, based on viewer engagement."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.dates import date_of
from tallymill.functions.parsing import to_boolean
from tallymill.media.ads import (
    add_engagement_metrics,
    is_delivered,
    load_ad_impressions,
)
from tallymill.models.likelihood import LikelihoodModel, fit_likelihood
from tallymill.plans.reports import Reports
from tallymill.sources.files import Source


def _features() -> dict[str, Column]:
    watch_pct = F.col("watch_pct")
    ad_length = F.col("ad_length_seconds")
    # Watch times well beyond the ad length (replays or faulty timers) share a single bucket.
    watch_bucket = F.floor(F.least(watch_pct, F.lit(110)) / 10)
    return {
        "band": F.col("engagement_band"),
        "tenth_watched": F.when((ad_length > 0) & (watch_pct >= 0), watch_bucket),
    }


def fit_click_model(engagement_df: DataFrame) -> LikelihoodModel:
    """Fit a click model on impressions whose `clicked` label is `Y` or `N`."""
    return fit_likelihood(engagement_df, _features(), to_boolean("clicked"))


def score_later_impressions(impressions: DataFrame, cutoff: dt.date) -> DataFrame:
    """Add `click_probability` to delivered impressions from `cutoff` on, training on earlier ones."""
    engagement_df = add_engagement_metrics(impressions.filter(is_delivered()))
    impression_date = date_of("impression_ts")
    model = fit_click_model(engagement_df.filter(impression_date < cutoff))
    return model.score(
        engagement_df.filter(impression_date >= cutoff), "click_probability"
    )


def run(
    spark: SparkSession, impressions: Source, *, cutoff: dt.date = dt.date(2025, 3, 1)
) -> Reports:
    """Train a click model on impressions before `cutoff` and score those on or after it."""
    impressions_df = load_ad_impressions(spark, impressions)
    return Reports(
        scored_impressions=lambda: score_later_impressions(impressions_df, cutoff)
    )
