"""Video advertising: viewer engagement, campaign spend and campaign performance."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import classify_by_rules
from tallymill.functions.dates import date_of
from tallymill.functions.numbers import safe_ratio, fraction_where
from tallymill.operators.aggregates import summarize, summarize_joined
from tallymill.operators.joins import join
from tallymill.operators.ordering import top_rows
from tallymill.plans.reports import Reports
from tallymill.sources.files import Source, read_source, read_typed

# Impression log schema, for readers without schema inference.
IMPRESSION_SCHEMA = """
    impression_id string, campaign_id string, impression_ts string, watched_seconds double,
    ad_length_seconds double, spend_amount double, delivery_status string, clicked string
"""
IMPRESSION_TYPES = {
    "impression_ts": "timestamp",
    "watched_seconds": "double",
    "ad_length_seconds": "double",
    "spend_amount": "double",
}
IMPRESSION_LABELS = ("impression_id", "campaign_id", "delivery_status", "clicked")

# Minimum watch percentage for each band, in descending order.
ENGAGEMENT_BANDS = {"High": 80, "Medium": 40}
LOWEST_BAND = "Low"

_CAMPAIGN = ["campaign_id", "campaign_name"]


def load_ad_impressions(spark: SparkSession, path: Source) -> DataFrame:
    """Load impressions, parsing the timestamp and casting durations and spend to double."""
    return read_typed(spark, path, IMPRESSION_TYPES, IMPRESSION_LABELS)


def is_delivered() -> Column:
    """Return whether the ad was delivered. Undelivered ads may still have spend and clicks."""
    return F.col("delivery_status") == "DELIVERED"


def is_clicked() -> Column:
    """Return whether the ad was clicked."""
    return F.col("clicked") == "Y"


def performance_measures() -> dict[str, Column]:
    """Return additive aggregates for impressions, spend and clicks."""
    return {
        "impression_count": F.count("impression_id"),
        "total_spend": F.sum("spend_amount"),
        "click_count": F.count_if(is_clicked()),
    }


def join_campaign_metadata(
    impressions_df: DataFrame, campaigns_df: DataFrame
) -> DataFrame:
    """Inner join impressions to campaign metadata on `campaign_id`."""
    return join(impressions_df, campaigns_df, "campaign_id")


def add_engagement_metrics(df: DataFrame) -> DataFrame:
    """Add `watch_pct` (uncapped, and 0 if the ad has no length) and `engagement_band`."""
    band_rules = {
        name: F.col("watch_pct") >= threshold
        for name, threshold in ENGAGEMENT_BANDS.items()
    }
    watch_pct_df = df.withColumn(
        "watch_pct", safe_ratio("watched_seconds", "ad_length_seconds") * 100
    )
    return watch_pct_df.withColumn(
        "engagement_band", classify_by_rules(band_rules, LOWEST_BAND)
    )


def campaign_performance_summary(df: DataFrame) -> DataFrame:
    """Aggregate delivered impressions, spend and clicks per campaign. Requires `campaign_name`."""
    return summarize(df.filter(is_delivered()), _CAMPAIGN, **performance_measures())


def campaign_performance(impressions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute the campaign performance summary, aggregating impressions before the join."""
    delivered_df = impressions.filter(is_delivered())
    return summarize_joined(
        delivered_df, campaigns, "campaign_id", _CAMPAIGN, **performance_measures()
    )


def top_n_campaigns_by_spend(
    df: DataFrame, n: int, rank_col: str | None = None
) -> DataFrame:
    """Return a summary's top `n` campaigns by spend, with their rank in `rank_col` if given.

    Spend is rounded to the billing precision of four decimals so that equal totals stay tied.
    """
    rounded_spend = F.round("total_spend", 4).alias("total_spend")
    summary_df = df.select(*_CAMPAIGN, rounded_spend, "impression_count", "click_count")
    return top_rows(summary_df, ["total_spend desc", *_CAMPAIGN], n, rank_col)


def daily_engagement(impressions: DataFrame) -> DataFrame:
    """Compute delivered impressions by band, click rate and cost per click per campaign and day."""
    engagement_df = add_engagement_metrics(impressions.filter(is_delivered()))
    band_counts = {
        f"{name.lower()}_count": F.count_if(F.col("engagement_band") == name)
        for name in [*ENGAGEMENT_BANDS, LOWEST_BAND]
    }
    return summarize(
        engagement_df.withColumn("day", date_of("impression_ts")),
        ["campaign_id", "day"],
        impressions=F.count("*"),
        **band_counts,
        click_rate=fraction_where(is_clicked()),
        cost_per_click=safe_ratio(F.sum("spend_amount"), F.count_if(is_clicked())),
    )


def run(
    spark: SparkSession, impressions: Source, campaigns: Source, *, top_n: int = 5
) -> Reports:
    """Build reports on campaign performance, top campaigns by spend and engagement."""
    impressions_df = load_ad_impressions(spark, impressions)
    campaigns_df = read_source(spark, campaigns, text=_CAMPAIGN)
    reports = Reports(
        performance=lambda: campaign_performance(impressions_df, campaigns_df),
        top_campaigns=lambda: top_n_campaigns_by_spend(
            reports["performance"], top_n, "position"
        ),
        banded_impressions=lambda: add_engagement_metrics(
            join_campaign_metadata(impressions_df, campaigns_df)
        ),
        daily_engagement=lambda: daily_engagement(impressions_df),
    )
    return reports
