"""Tests that jobs produce the same reports from CSV and Parquet inputs."""

import duckdb
import pytest
from pyspark.sql.types import StructType

from tallymill.feeds.catalogue import FEEDS, load_raw_feed
from tallymill.jobs import JOBS
from tallymill.sources.files import feed_path
from tests.support import assert_rows, duckdb_rows, rows


@pytest.fixture(scope="module")
def small_feeds(data_root):
    return data_root / "sf0.001"


@pytest.mark.parametrize(
    ("job", "report", "feeds"),
    [
        ("commerce", "enriched_orders", ["commerce_txns"]),
        ("usage", "scored_events", ["telecom_usage"]),
        ("subscribers", "statements", ["subscriber_profiles", "telecom_usage"]),
        ("kyc", "valid_customers", ["kyc_customers"]),
        ("settlements", "enriched", ["settlements", "merchants"]),
        ("monitoring", "team_status", ["vital_readings", "patients"]),
        ("ads", "banded_impressions", ["ad_impressions", "ad_campaigns"]),
        ("deliveries", "trips", ["delivery_trips"]),
    ],
)
def test_csv_and_parquet_reports_match(
    spark, small_feeds, tmp_path, job, report, feeds
):
    sources = [feed_path(small_feeds, feed) for feed in feeds]
    exports = [str(tmp_path / f"{feed}.csv") for feed in feeds]
    for source, export in zip(sources, exports, strict=True):
        duckdb.read_parquet(source).write_csv(export)
    assert_rows(
        JOBS[job](spark, *exports)[report], rows(JOBS[job](spark, *sources)[report])
    )


# Synthetic values that permissive schema inference would alter.
AMBIGUOUS_VALUES = {
    "label": ["007", "7", "7.0"],
    "date": ["2025-3-1", "2025-03-01", "2025-03-02"],
    "time": ["2025-03-01T12:00", "2025-03-01 10:00:00", "2025-03-01 11:00:00"],
    "number": ["1e2", "98", "99"],
}
INFERRED_INPUTS = {
    "kyc": ("customer_id email kyc_status city", "onboarding_date", "", "risk_score"),
    "deliveries": (
        "trip_id partner delay_reason status",
        "",
        "dispatch_ts promised_ts actual_ts",
        "distance_km fare_amount",
    ),
    "rides": (
        "RideId CustomerID DriverID source destination",
        "",
        "",
        "distance earnings",
    ),
    "vaccines": (
        "batch_id product_name release_status",
        "manufacture_date expiry_date",
        "",
        "potency_pct",
    ),
    "music": ("artist_name genre status", "release_date", "", "stream_count"),
    "circulation": ("category", "borrow_date return_date", "", ""),
    "battery-swaps": ("battery_type", "swap_date", "", "energy_kwh"),
    "irrigation": ("crop_type", "irrigation_date", "", "liters_used"),
    "inspections": (
        "inspection_id field_id inspector_name crop_type",
        "inspection_date",
        "",
        "moisture_level",
    ),
    "players": ("player_name country role", "", "", "age runs wickets"),
}


@pytest.mark.parametrize("junk", [[], ["n/a"]], ids=["alone", "beside junk"])
@pytest.mark.parametrize("job", INFERRED_INPUTS)
def test_csv_schema_inference_preserves_ids_and_timestamps(
    spark, frame, csv_file, job, junk
):
    column_groups = zip(INFERRED_INPUTS[job], AMBIGUOUS_VALUES.values(), strict=True)
    columns = {
        name: samples + junk
        for names, samples in column_groups
        for name in names.split()
    }
    records = list(zip(*columns.values(), strict=True))
    from_csv = JOBS[job](spark, csv_file("\n".join(map(",".join, [columns, *records]))))
    from_df = JOBS[job](
        spark, frame(", ".join(f"{name} string" for name in columns), *records)
    )
    for report in list(from_df)[:2]:
        assert_rows(from_csv[report], rows(from_df[report]))


def test_merchant_ids_differing_by_leading_zeros_remain_distinct(spark, csv_file):
    settlements = csv_file(
        "header\ns1,007,,10,1,SUCCESS\ns2,7,,100,1,SUCCESS\n", "paid.csv"
    )
    merchants = csv_file(
        "merchant_id,merchant_name,city,risk_score\n007,a,b,1\n7,a,b,1\n"
    )
    ranking_df = JOBS["settlements"](spark, settlements, merchants)["ranking"]
    assert_rows(
        ranking_df.select("merchant_id", "total_net_amount"),
        [("007", 9.0), ("7", 99.0)],
    )


@pytest.mark.parametrize(
    ("job", "report"), [("order-files", "orders"), ("file-profiles", "inventory")]
)
def test_order_file_directory_matches_file_lines_feed(
    spark, data_dir, tmp_path, job, report
):
    sql = """
        SELECT file_name, string_agg(line_text || chr(10), '' ORDER BY line_no)
        FROM order_file_lines GROUP BY file_name
    """
    for name, text in duckdb_rows(sql, data_dir):
        (tmp_path / name).write_text(text, encoding="utf-8")
    from_lines = JOBS[job](spark, feed_path(data_dir, "order_file_lines"))[report]
    assert_rows(JOBS[job](spark, tmp_path)[report], rows(from_lines))


@pytest.mark.parametrize("feed", FEEDS)
def test_stored_feed_schema_matches_catalogue(spark, small_feeds, feed):
    assert load_raw_feed(spark, small_feeds, feed).schema == StructType.fromDDL(
        FEEDS[feed].schema
    )
