"""Settlement ledger: the current state of each settlement and the derived merchant balances."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.banking.settlements import is_successful, load_settlements, net_cents
from tallymill.functions.columns import default
from tallymill.operators.aggregates import roll_up, latest
from tallymill.plans.reports import Reports
from tallymill.sinks.tables import BatchTable
from tallymill.sources.files import Source

LEDGER_SCHEMA = """
    settlement_id string, merchant_id string, settlement_ts timestamp, gross_amount double,
    fee_amount double, settlement_status string
"""
# Break timestamp ties on the remaining columns so the result does not depend on arrival order.
REPORT_ORDER = (
    "settlement_ts",
    "settlement_status",
    "merchant_id",
    "gross_amount",
    "fee_amount",
)

POSTING_SCHEMA = """
    merchant_id string, settlements bigint, settled_count bigint, pending_count bigint,
    settled_cents bigint
"""


def latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest status report for each settlement, dropping rows with a null id."""
    valid_df = reports.filter("settlement_id IS NOT NULL")
    return latest(valid_df, "settlement_id", REPORT_ORDER)


def ledger_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the ledger at `path`. Batches are upserted, keeping the latest row per settlement."""
    return BatchTable(spark, path, LEDGER_SCHEMA, latest_reports)


def build_postings(entries_df: DataFrame, sign: int = 1) -> DataFrame:
    """Convert ledger entries to merchant balance postings, or to reversals if `sign` is -1."""

    def signed_amount_if(condition: Column, amount: Column) -> Column:
        return default(F.when(condition, amount * sign), 0)

    return entries_df.select(
        "merchant_id",
        F.lit(sign).alias("settlements"),
        signed_amount_if(is_successful(), F.lit(1)).alias("settled_count"),
        signed_amount_if(F.col("settlement_status") == "PENDING", F.lit(1)).alias(
            "pending_count"
        ),
        signed_amount_if(is_successful(), net_cents()).alias("settled_cents"),
    )


def sum_postings(rows: DataFrame) -> DataFrame:
    """Sum postings per merchant."""
    measures = ["settlements", "settled_count", "pending_count", "settled_cents"]
    return roll_up(rows, "merchant_id", measures)


def filter_open_balances(totals_df: DataFrame) -> DataFrame:
    """Return the balances of merchants with at least one remaining settlement."""
    settled_net = (F.col("settled_cents") / 100).alias("settled_net")
    open_df = totals_df.filter("settlements > 0")
    return open_df.select("merchant_id", "settled_count", "pending_count", settled_net)


def merchant_balances(ledger_df: DataFrame) -> DataFrame:
    """Compute the settled count, pending count and net settled amount per merchant."""
    return filter_open_balances(sum_postings(build_postings(ledger_df)))


def run(
    spark: SparkSession,
    settlements: Source,
    *,
    table: str,
    batch_id: str,
    compact: bool = False
) -> Reports:
    """Upsert a batch of status reports into the ledger table.

    `compact` then rewrites the ledger with one row per settlement, which makes reads cheaper.
    """
    ledger = ledger_table(spark, table)
    ledger.add(load_settlements(spark, settlements), batch_id)
    if compact:
        ledger.compact()
    return Reports(
        ledger=ledger.read, balances=lambda: merchant_balances(ledger.read())
    )
