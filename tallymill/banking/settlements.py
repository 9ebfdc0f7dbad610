"""Merchant settlements: net payouts per merchant, and merchants with no successful settlement."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.functions.columns import default
from tallymill.functions.dates import calendar_columns, date_of
from tallymill.functions.numbers import to_cents, checked_sum
from tallymill.operators.aggregates import summarize, summarize_joined
from tallymill.operators.conform import column_type, cast_columns
from tallymill.operators.joins import prepare_dimension, join, anti_join
from tallymill.operators.ranking import rank_by_cents
from tallymill.plans.reports import Reports
from tallymill.sources.files import Schema, Source, read_source, read_typed

# Schema of the settlement export, with columns in file order.
SETTLEMENT_SCHEMA = """
    settlement_id string, merchant_id string, settlement_ts string, gross_amount double,
    fee_amount double, settlement_status string
"""
SETTLEMENT_TYPES = {"settlement_ts": "timestamp"}
# Schema of the merchant table, for readers that do not use schema inference.
MERCHANT_SCHEMA = (
    "merchant_id string, merchant_name string, city string, risk_score string"
)
MERCHANT_TYPES = {"risk_score": "int"}
MERCHANT_STRING_COLUMNS = ("merchant_id", "merchant_name", "city")

_MERCHANT_KEYS = ["merchant_id", "merchant_label"]


def define_settlement_schema() -> StructType:
    """Return the settlement export schema as a `StructType`."""
    return StructType.fromDDL(SETTLEMENT_SCHEMA)


def load_settlements(
    spark: SparkSession, path: Source, schema: Schema = SETTLEMENT_SCHEMA
) -> DataFrame:
    """Load settlement status reports, parsing the timestamp."""
    return cast_columns(read_source(spark, path, schema), SETTLEMENT_TYPES)


def load_settlement_data(
    spark: SparkSession,
    settlements_path: Source,
    merchants_path: Source,
    schema: Schema = SETTLEMENT_SCHEMA,
) -> tuple[DataFrame, DataFrame]:
    """Load settlements and merchants with their columns cast to the expected types."""
    merchants_df = read_typed(
        spark, merchants_path, MERCHANT_TYPES, MERCHANT_STRING_COLUMNS
    )
    return load_settlements(spark, settlements_path, schema), merchants_df


def is_successful() -> Column:
    """Check whether the settlement status is `SUCCESS`, meaning the merchant was paid."""
    return F.col("settlement_status") == "SUCCESS"


def net_cents() -> Column:
    """Return gross amount minus fee, each converted to whole cents; null if either is null."""
    return to_cents("gross_amount") - to_cents("fee_amount")


def label_merchants(merchants: DataFrame) -> DataFrame:
    """Fill missing cities with `Unknown` and add `merchant_label`, built from name and city."""
    return prepare_dimension(
        merchants, {"city": "Unknown"}, {"merchant_label": ["merchant_name", "city"]}
    )


def enrich_settlements(settlements_df: DataFrame, merchants_df: DataFrame) -> DataFrame:
    """Inner join settlements to labeled merchants and add `net_amount`."""
    joined_df = join(settlements_df, label_merchants(merchants_df), "merchant_id")
    return joined_df.withColumn(
        "net_amount", F.col("gross_amount") - F.col("fee_amount")
    )


def merchants_without_successful_settlement(
    merchants_df: DataFrame, settlements_df: DataFrame
) -> DataFrame:
    """Return merchants with no successful settlement, whether or not a payment was attempted."""
    return anti_join(merchants_df, settlements_df, "merchant_id", is_successful())


def _settlement_aggregates(net: Column) -> dict[str, Column]:
    return {
        "total_net_amount": checked_sum(net),
        "settlement_count": F.count("settlement_id"),
    }


def rank_merchants_by_net_amount(df: DataFrame) -> DataFrame:
    """Rank merchants by successfully settled net amount, given already enriched settlements.

    Gross amount and fee are each converted to whole cents. If either column is missing,
    `net_amount` is converted instead.
    """
    has_gross_and_fee = column_type(df, "gross_amount") and column_type(
        df, "fee_amount"
    )
    net = net_cents() if has_gross_and_fee else to_cents("net_amount")
    totals_df = summarize(
        df.filter(is_successful()), _MERCHANT_KEYS, **_settlement_aggregates(net)
    )
    return rank_by_cents(totals_df, "total_net_amount", name="settlement_rank")


def merchant_ranking(settlements: DataFrame, merchants: DataFrame) -> DataFrame:
    """Rank as in `rank_merchants_by_net_amount`, but pre-aggregate per merchant before the join."""
    totals_df = summarize_joined(
        settlements.filter(is_successful()),
        label_merchants(merchants),
        "merchant_id",
        _MERCHANT_KEYS,
        **_settlement_aggregates(net_cents()),
    )
    return rank_by_cents(totals_df, "total_net_amount", name="settlement_rank")


def clean_payments(settlements: DataFrame) -> DataFrame:
    """Drop incomplete records and add the payment status (default `Pending`) and date columns."""
    complete_df = settlements.dropna(
        subset=["settlement_id", "merchant_id", "gross_amount"]
    )
    payments_df = complete_df.withColumns(
        {
            "payment_status": default("settlement_status", "Pending"),
            "payment_date": date_of("settlement_ts"),
        }
    )
    return payments_df.withColumns(calendar_columns("payment_date", "payment"))


def run(spark: SparkSession, settlements: Source, merchants: Source) -> Reports:
    """Rank merchants by net payout and list those with no successful settlement."""
    settlements_df, merchants_df = load_settlement_data(spark, settlements, merchants)
    return Reports(
        ranking=lambda: merchant_ranking(settlements_df, merchants_df),
        enriched=lambda: enrich_settlements(settlements_df, merchants_df),
        never_paid=lambda: merchants_without_successful_settlement(
            merchants_df, settlements_df
        ),
        payments=lambda: clean_payments(settlements_df),
    )
