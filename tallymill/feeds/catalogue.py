"""Catalogue of the feeds in a data directory: schemas, type casts and master tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallymill.banking import kyc, settlements
from tallymill.healthcare import monitoring
from tallymill.media import ads
from tallymill.operators.conform import cast_columns
from tallymill.retail import commerce
from tallymill.sources.files import feed_path, read_source
from tallymill.sources.lines import LINE_SCHEMA
from tallymill.telecom import subscribers, usage
from tallymill.transport import deliveries


class MasterTable(NamedTuple):
    """The name and join key of the dimension table that a feed references."""

    name: str
    key: str


@dataclass(frozen=True)
class Feed:
    """A feed's raw schema, in file order, and the type casts that its jobs apply on load."""

    schema: str
    types: Mapping[str, str] = field(default_factory=dict)
    master: MasterTable | None = None


ORDER_LINES = "order_file_lines"

FEEDS = {
    "commerce_txns": Feed(commerce.ORDER_SCHEMA, commerce.ORDER_TYPES),
    ORDER_LINES: Feed(LINE_SCHEMA),
    "telecom_usage": Feed(
        usage.USAGE_SCHEMA,
        usage.USAGE_TYPES,
        MasterTable("subscriber_profiles", "user_id"),
    ),
    "subscriber_profiles": Feed(subscribers.PROFILE_SCHEMA),
    "kyc_customers": Feed(kyc.CUSTOMER_SCHEMA, kyc.CUSTOMER_TYPES),
    "settlements": Feed(
        settlements.SETTLEMENT_SCHEMA,
        settlements.SETTLEMENT_TYPES,
        MasterTable("merchants", "merchant_id"),
    ),
    "merchants": Feed(settlements.MERCHANT_SCHEMA, settlements.MERCHANT_TYPES),
    "vital_readings": Feed(
        monitoring.READING_SCHEMA,
        monitoring.READING_TYPES,
        MasterTable("patients", "patient_id"),
    ),
    "patients": Feed("patient_id string, care_team string"),
    "ad_impressions": Feed(
        ads.IMPRESSION_SCHEMA,
        ads.IMPRESSION_TYPES,
        MasterTable("ad_campaigns", "campaign_id"),
    ),
    "ad_campaigns": Feed("campaign_id string, campaign_name string"),
    "delivery_trips": Feed(deliveries.TRIP_SCHEMA, deliveries.TRIP_TYPES),
}


def get_feed(name: str) -> Feed:
    """Look up a user-supplied feed name, raising `ValueError` if it is not in the catalogue."""
    if name not in FEEDS:
        raise ValueError(f"no feed named {name}; there are {', '.join(FEEDS)}")
    return FEEDS[name]


def load_raw_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a feed as stored, without casting any columns."""
    return read_source(spark, feed_path(data_dir, name))


def load_typed_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a feed and parse its date, timestamp and numeric columns."""
    types = get_feed(name).types
    return cast_columns(load_raw_feed(spark, data_dir, name), types)
