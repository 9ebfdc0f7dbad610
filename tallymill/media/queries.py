"""Advertising reports with default parameters, read from a directory of input feeds."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.media import ads, clicks
from tallymill.plans.reports import Reports
from tallymill.sources.files import feed_path

IMPRESSIONS = "ad_impressions"
CAMPAIGNS = "ad_campaigns"


def _ad_reports(spark: SparkSession, data_dir: str) -> Reports:
    return ads.run(
        spark, feed_path(data_dir, IMPRESSIONS), feed_path(data_dir, CAMPAIGNS)
    )


def campaign_performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered impressions, spend and clicks per campaign."""
    return _ad_reports(spark, data_dir)["performance"]


def top_campaigns_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five campaigns by delivered spend."""
    return _ad_reports(spark, data_dir)["top_campaigns"]


def impression_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return impressions of known campaigns with their watch percentage and engagement band."""
    return _ad_reports(spark, data_dir)["banded_impressions"].select(
        "impression_id",
        "campaign_id",
        "campaign_name",
        "impression_ts",
        "watch_pct",
        "engagement_band",
    )


def campaign_daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engagement, click-through rate and cost per click by campaign and day."""
    return ads.daily_engagement(
        ads.load_ad_impressions(spark, feed_path(data_dir, IMPRESSIONS))
    )


def ad_click_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict click probability for impressions from March 2025 on, training on earlier ones."""
    scored_df = clicks.run(spark, feed_path(data_dir, IMPRESSIONS))[
        "scored_impressions"
    ]
    return scored_df.select(
        "impression_id", "campaign_id", "clicked", "click_probability"
    )
