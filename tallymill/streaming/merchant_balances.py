"""Streaming merchant balances as settlements move from pending to successful or reversed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.banking.ledger import (
    POSTING_SCHEMA,
    latest_reports,
    ledger_table,
    filter_open_balances,
    build_postings,
    sum_postings,
)
from tallymill.banking.settlements import SETTLEMENT_SCHEMA, load_settlements
from tallymill.operators.joins import semi_join
from tallymill.plans.reports import Reports
from tallymill.sinks.tables import BatchTable
from tallymill.streaming.runner import LandingZone


def balance_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the table of summed postings at `path`. Use `filter_open_balances` to report on it."""
    return BatchTable(spark, path, POSTING_SCHEMA, sum_postings)


def post_batch(
    ledger: BatchTable, balances: BatchTable, batch_df: DataFrame, batch_id: str
) -> None:
    """Apply settlement updates by reversing their previous postings and adding the new ones.

    The ledger is committed last, so after a partial failure the postings are either already in
    the balances or can be recomputed from the unchanged ledger.
    """
    updates = batch_df.persist()
    try:
        if not balances.holds(batch_id):
            before = _read_ledger_entries(ledger, updates)
            after = latest_reports(before.unionByName(updates))
            balances.add(
                build_postings(after).unionByName(build_postings(before, sign=-1)),
                batch_id,
            )
        ledger.add(updates, batch_id)
    finally:
        updates.unpersist()


def _read_ledger_entries(ledger: BatchTable, updates: DataFrame) -> DataFrame:
    """Read the ledger entries for the settlements in `updates`.

    When IDs are issued in order, filtering on the batch's ID range lets the scan skip older files.
    """
    min_id, max_id = updates.agg(F.min("settlement_id"), F.max("settlement_id")).first()
    in_range = F.col("settlement_id").between(min_id, max_id)
    return ledger.read(
        lambda df: semi_join(df.filter(in_range), updates, "settlement_id")
    )


def run(spark: SparkSession, settlements: LandingZone, *, table: str) -> Reports:
    """Incrementally update the settlement ledger and each merchant's balance."""
    ledger = ledger_table(spark, f"{table}/ledger")
    balances = balance_table(spark, f"{table}/balances")
    stream = load_settlements(spark, settlements.read(spark, SETTLEMENT_SCHEMA))
    settlements.for_each_batch(
        stream,
        table,
        lambda batch_df, batch_id: post_batch(ledger, balances, batch_df, batch_id),
    )
    return Reports(
        balances=lambda: filter_open_balances(balances.read()), ledger=ledger.read
    )
