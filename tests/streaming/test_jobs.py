"""Test streaming jobs with late data, restarts and replayed batches. All rows are synthetic."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallymill.banking.settlements import SETTLEMENT_SCHEMA
from tallymill.healthcare.monitoring import READING_SCHEMA
from tallymill.media.ads import IMPRESSION_SCHEMA
from tallymill.session import overridden
from tallymill.sinks.tables import BatchTable
from tallymill.sources.lines import LINE_SCHEMA
from tallymill.streaming import (
    campaign_spend,
    daily_usage,
    latest_vitals,
    merchant_balances,
    order_ingest,
    team_alerts,
)
from tallymill.streaming.runner import LandingZone
from tallymill.telecom.usage import USAGE_SCHEMA
from tests.support import assert_rows, day, rows, utc


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return LandingZone(str(tmp_path / "landing"), files_per_batch=1)


@pytest.fixture
def table(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def land(frame, landing):
    """Return a function that appends records to the landing zone as a single Parquet file."""
    return lambda schema, records: (
        frame(schema, *records).coalesce(1).write.mode("append").parquet(landing.folder)
    )


@pytest.fixture
def stream(spark, landing, table, land):
    """Run a job after each input batch lands, replaying the first to simulate crash recovery."""

    def run(job, schema, batches, *inputs):
        for batch_index, records in enumerate(batches):
            land(schema, records)
            reports = job.run(spark, landing, *inputs, table=table)
            if batch_index == 0:
                # Simulate a crash after the batch is written but before the checkpoint commit.
                for commit_file in Path(table, "_checkpoint", "commits").iterdir():
                    commit_file.unlink()
        return reports

    return run


def test_ingests_out_of_order_lines_across_batches(stream):
    order = "7,03/05/2025,c1,Ada,Toys,Kite,Zed,2000000000,2,Card,Ely"
    batches = [[("a", 3, order), ("a", 4, " ")], [("a", 1, "header"), ("a", 2, order)]]
    batches[1].append(("a", 5, "END OF BATCH"))
    orders = stream(order_ingest, LINE_SCHEMA, batches)["orders"]
    parsed_order = (7, day("2025-03-05"), 4_000_000_000)
    assert_rows(
        orders.select("line_no", "order_id", "order_date", "total_amount"),
        [(2, *parsed_order), (3, *parsed_order), (5, None, None, None)],
    )


def test_assigns_line_numbers_to_raw_order_files(spark, csv_file, tmp_path, table):
    inbox = LandingZone(str(tmp_path / "inbox"), "csv")
    # Each order ID equals its line number, and each file is read in multiple splits.
    text = "header\n" + "".join(f"{line_no},03/05/2025\n" for line_no in range(2, 500))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "1024"}):
        for name in ("a.csv", "b.csv"):
            csv_file(text, f"inbox/{name}")
            orders = order_ingest.run(spark, inbox, table=table)["orders"]
    expected = [(name, n, n) for name in ("a.csv", "b.csv") for n in range(2, 500)]
    assert_rows(orders.select("file_name", "line_no", "order_id"), expected)


READINGS = [
    [
        ("o2", "p1", "2025-03-01 10:59:59", "185", "70", "ONLINE"),
        ("o3", "p2", "2025-03-01 10:00:00", "150", "70", "ONLINE"),
        ("o4", None, "2025-03-01 10:00:00", "150", "70", "ONLINE"),
    ],
    [
        ("o1", "p1", "2025-01-01 00:00:00", "141.5", "70", "ONLINE"),
        ("o0", "p1", "2025-03-01 10:00:00", "120", "100", "ONLINE"),
        ("o5", "p2", "2025-03-01 11:00:00", "ERR", "70", "ONLINE"),
        ("o6", "p3", "never", "200", "70", "ONLINE"),
    ],
]


def test_late_reading_does_not_overwrite_newer_reading(stream):
    assert_rows(
        stream(latest_vitals, READING_SCHEMA, READINGS)["latest_vitals"],
        [
            ("p1", "o2", utc("2025-03-01 10:59:59"), 185, 70, "Critical"),
            ("p2", "o5", utc("2025-03-01 11:00:00"), None, 70, "Normal"),
            ("p3", "o6", None, 200, 70, "Critical"),
        ],
    )


def test_late_alerts_are_aggregated_by_event_hour(stream, frame):
    assignments = [
        ("p1", "Heart"),
        ("p2", None),
        ("p2", None),
        ("p3", "Heart"),
        (None, "Heart"),
    ]
    patients = frame("patient_id string, care_team string", *assignments)
    assert_rows(
        stream(team_alerts, READING_SCHEMA, READINGS, patients)["hourly_alerts"],
        [
            ("Heart", utc("2025-03-01 10:00"), 1, 1),
            ("Heart", utc("2025-01-01 00:00"), 0, 1),
            (None, utc("2025-03-01 10:00"), 0, 2),
        ],
    )


def test_deduplicates_redelivered_records_but_not_reused_ids(stream, table):
    def make_event(date, data_mb):
        return ("e1", 1, "Sprout", None, date, data_mb, None, 0, "N", "Phone", 0, 40)

    event = make_event("2025-03-01", 5.0)
    batches = [
        [event, event],
        [make_event("2025-03-01", -1.0)],
        [event, make_event("n/a", None)],
    ]
    assert_rows(
        stream(daily_usage, USAGE_SCHEMA, batches)["daily_usage"],
        [(day("2025-03-01"), "Sprout", 2, 4.0), (None, "Sprout", 1, None)],
    )
    assert len(list(Path(table).glob("*-batch-*/*.parquet"))) == len(batches)
    assert any(Path(table).rglob("*.changelog")), "the state is kept by RocksDB"


def test_impression_is_counted_in_four_sliding_windows(stream):
    batches = [
        [
            ("i1", "c1", "2025-03-01 10:15:00", 1.0, 1.0, 2.0, "DELIVERED", "Y"),
            ("i2", "c1", "2025-03-01 10:15:00", 1.0, 1.0, 9.0, "FAILED", "Y"),
        ],
        [
            (None, "c1", "2025-03-01 10:14:59", 1.0, 1.0, None, "DELIVERED", "Y"),
            ("i4", None, "2025-03-01 10:15:00", 1.0, 1.0, 9.0, "DELIVERED", "Y"),
            ("i5", "c1", "never", 1.0, 1.0, 9.0, "DELIVERED", "Y"),
        ],
    ]
    windows = {"09:15": (0, 1, None), "10:15": (1, 1, 2.0)}
    windows |= dict.fromkeys(["09:30", "09:45", "10:00"], (1, 2, 2.0))
    assert_rows(
        stream(campaign_spend, IMPRESSION_SCHEMA, batches)["campaign_spend"],
        [
            ("c1", utc(f"2025-03-01 {start}"), *totals)
            for start, totals in windows.items()
        ],
    )


REPORTS = [
    [
        ("s1", "m1", "2025-03-01 10:00:00", 10.0, 1.0, "SUCCESS"),
        ("s2", "m1", "2025-03-01 10:00:00", 5.0, 0.5, "PENDING"),
        ("s3", "wrong", "2025-03-01 10:00:00", 3.0, None, "SUCCESS"),
    ],
    [
        ("s1", "m1", "2025-03-02 10:00:00", 10.0, 1.0, "REVERSED"),
        ("s2", "m1", "2025-03-01 10:00:00", 5.0, 0.5, "SUCCESS"),
        ("s2", "m1", "2025-02-01 10:00:00", 5.0, 0.5, "FAILED"),
        ("s3", None, "2025-03-02 10:00:00", 3.0, None, "SUCCESS"),
        (None, "m9", "2025-03-02 10:00:00", 3.0, 1.0, "SUCCESS"),
    ],
]
BALANCES = [("m1", 1, 0, 4.5), (None, 1, 0, 0.0)]


def test_reversal_or_merchant_correction_retracts_amount(stream):
    assert_rows(
        stream(merchant_balances, SETTLEMENT_SCHEMA, REPORTS)["balances"], BALANCES
    )


def test_recovers_from_crash_between_balance_and_ledger_writes(
    spark, landing, table, land, monkeypatch
):
    original_add = BatchTable.add

    def fail_on_ledger_write(self, batch, batch_id):
        if self.path.endswith("ledger") and batch_id == "stream-1":
            raise OSError("storage went away")
        original_add(self, batch, batch_id)

    for records in [*REPORTS, REPORTS[1]]:
        land(SETTLEMENT_SCHEMA, records)
    with monkeypatch.context() as patch:
        patch.setattr(BatchTable, "add", fail_on_ledger_write)
        with pytest.raises(StreamingQueryException, match="storage went away"):
            merchant_balances.run(spark, landing, table=table)
    assert_rows(
        merchant_balances.run(spark, landing, table=table)["balances"], BALANCES
    )


def test_ingests_csv_files_regardless_of_modification_time(
    spark, csv_file, tmp_path, table
):
    inbox = LandingZone(str(tmp_path / "inbox"), "csv")
    csv_file("header\no1,p1,2025-03-01 10:00:00,120,70,ONLINE\n", "inbox/today.csv")
    latest_vitals.run(spark, inbox, table=table)
    restored = csv_file(
        "header\no0,p2,2020-03-01 10:00:00,150,70,ONLINE\n", "inbox/restored.csv"
    )
    os.utime(restored, (utc("2020-03-01").timestamp(),) * 2)
    vitals = latest_vitals.run(spark, inbox, table=table)["latest_vitals"]
    assert_rows(
        vitals.select("patient_id", "alert_level"),
        [("p1", "Normal"), ("p2", "Warning")],
    )


@pytest.mark.parametrize("job", [order_ingest, daily_usage])
def test_empty_landing_zone_produces_empty_table(spark, landing, table, job):
    (report,) = job.run(spark, landing, table=table).values()
    assert rows(report) == []


def test_usage_state_partitions_scale_with_input_size():
    partition_counts = [
        daily_usage.estimate_state_partitions(n_bytes, 10)
        for n_bytes in (0, 2**30, 2**40)
    ]
    assert partition_counts == [8, 40, 40_960]
