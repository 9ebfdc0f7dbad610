"""Banking reports run with default parameters over a directory of feeds."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.banking import identities, kyc, settlements
from tallymill.plans.reports import Reports
from tallymill.sources.files import feed_path

CUSTOMERS = "kyc_customers"
SETTLEMENTS = "settlements"
MERCHANTS = "merchants"


def _settlement_reports(spark: SparkSession, data_dir: str) -> Reports:
    return settlements.run(
        spark, feed_path(data_dir, SETTLEMENTS), feed_path(data_dir, MERCHANTS)
    )


def kyc_risk_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with an open KYC status, a valid email and a risk score from 50 to 85."""
    return kyc.run(spark, feed_path(data_dir, CUSTOMERS))["review_queue"]


def kyc_email_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each email with its validity flags for the default, loose and strict rules."""
    flagged_df = kyc.run(spark, feed_path(data_dir, CUSTOMERS))["email_verdicts"]
    return flagged_df.select(
        "customer_id", "email", "valid_default", "valid_loose", "valid_strict"
    )


def kyc_risk_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with overall risk score statistics and the highest-risk city."""
    return kyc.run(spark, feed_path(data_dir, CUSTOMERS))["risk_overview"]


def kyc_linked_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer with their linked group, based on shared email addresses."""
    return identities.run(spark, feed_path(data_dir, CUSTOMERS))["linked_groups"]


def merchant_settlement_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchants globally by the net amount of their successful settlements."""
    return _settlement_reports(spark, data_dir)["ranking"]


def settlement_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return settlements of known merchants, enriched with the merchant label and net amount."""
    return _settlement_reports(spark, data_dir)["enriched"].select(
        "settlement_id",
        "merchant_id",
        "settlement_ts",
        "settlement_status",
        "city",
        "risk_score",
        "merchant_label",
        "net_amount",
    )


def merchants_without_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merchants with no successful settlement."""
    never_paid_df = _settlement_reports(spark, data_dir)["never_paid"]
    return never_paid_df.select("merchant_id", "merchant_name", "city")


def payment_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete payment records with their status, date, year and month."""
    settlements_df = settlements.load_settlements(
        spark, feed_path(data_dir, SETTLEMENTS)
    )
    return settlements.clean_payments(settlements_df).select(
        "settlement_id",
        "merchant_id",
        "gross_amount",
        "payment_status",
        "payment_date",
        "payment_year",
        "payment_month",
    )
