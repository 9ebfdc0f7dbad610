"""Identity linking: assess risk across customers connected directly or transitively by email."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.banking.kyc import load_kyc_data, remove_invalid_emails
from tallymill.functions.text import ascii_lower
from tallymill.operators.aggregates import summarize
from tallymill.operators.components import component_roots
from tallymill.operators.joins import join
from tallymill.plans.reports import Reports
from tallymill.plans.scratch import materialize
from tallymill.sources.files import Source


def build_email_edges(kyc_df: DataFrame) -> DataFrame:
    """Build edges from each customer to the smallest id (`first_holder`) per shared valid email.

    This gives the same connected components as linking all pairs, but needs only one edge per
    customer and address, even for a placeholder address shared by many customers.
    """
    valid_df = remove_invalid_emails(kyc_df.filter("customer_id IS NOT NULL"))
    emails_df = valid_df.select("customer_id", ascii_lower("email").alias("address"))
    emails_df = materialize(emails_df.distinct(), "address-holders")
    email_stats_df = summarize(
        emails_df,
        "address",
        first_holder=F.min("customer_id"),
        holder_count=F.count("*"),
    )
    shared_df = email_stats_df.filter("holder_count > 1")
    return join(emails_df, shared_df, "address", unique_right=True).select(
        "customer_id", "first_holder"
    )


def find_linked_groups(kyc_df: DataFrame) -> DataFrame:
    """Return each customer with their group's id (smallest member id), size and max risk score."""
    roots_df = component_roots(build_email_edges(kyc_df), "customer_id", "first_holder")
    customers_df = summarize(
        kyc_df.filter("customer_id IS NOT NULL"),
        "customer_id",
        risk=F.max("risk_score"),
    )
    members_df = customers_df.join(
        roots_df.toDF("customer_id", "group_id"), "customer_id", "left"
    )
    members_df = members_df.withColumn(
        "group_id", F.coalesce("group_id", "customer_id")
    )
    members_df = materialize(members_df, "group-members")
    groups_df = summarize(
        members_df, "group_id", group_size=F.count("*"), group_max_risk=F.max("risk")
    )
    return join(members_df, groups_df, "group_id", unique_right=True).select(
        "customer_id", *groups_df.columns
    )


def run(spark: SparkSession, customers: Source) -> Reports:
    """Group customers who are linked by chains of shared email addresses."""
    kyc_df = load_kyc_data(spark, customers)
    return Reports(linked_groups=lambda: find_linked_groups(kyc_df))
