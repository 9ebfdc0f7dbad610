"""Tests for deliveries, food orders, rides, battery swaps and aircraft."""

import datetime as dt

import pytest

from tallymill.transport import (
    aircraft,
    battery_swaps,
    deliveries,
    food_orders,
    partners,
    rides,
)
from tests.support import assert_rows, day, rows, utc, values

TRIPS = """\
trip_id,partner,dispatch_ts,promised_ts,actual_ts,distance_km,fare_amount,delay_reason,status
t1,Fox,2025-01-01 00:00:00,2025-01-01 01:00:00,2025-01-01 03:00:00,12,10,Traffic,Completed
t2,Fox,2025-01-01 00:00:00,2025-01-01 01:00:00,2025-01-01 03:00:00,9,20,Snow,Completed
,Fox,2025-01-01 01:00:00,2025-01-01 01:00:00,2025-01-01 00:30:00,10,0,,Completed
t4,Owl,2025-01-01 00:00:00,2025-01-01 01:00:00,2025-01-01 02:00:00,10,8,,Completed
t5,Elk,2025-01-01 00:00:00,2025-01-01 01:00:00,,10,,Strike,Completed
t6,Owl,2025-01-01 00:00:00,2025-01-01 01:00:00,2025-01-01 05:00:00,10,8,Traffic,Refused
"""


@pytest.mark.usefixtures("either_ansi_mode")
def test_trip_metrics(spark, csv_file):
    trips_df = deliveries.run(spark, csv_file(TRIPS))["trips"]
    assert {dict(trips_df.dtypes)[name] for name in ("distance_km", "fare_amount")} == {
        "double"
    }
    assert rows(trips_df, "delay_hours", "trip_hours", "avg_speed_kmph") == [
        (2.0, 3.0, 4.0),
        (2.0, 3.0, 3.0),
        (0.0, 0.0, 0.0),
        (1.0, 2.0, 5.0),
        (None, None, 0.0),
        (4.0, 5.0, 2.0),
    ]


def test_delivery_reports(spark, csv_file):
    reports = deliveries.run(spark, csv_file(TRIPS))
    expected_summary = [
        ("Fox", 4.0, 10.0, 2),
        ("Owl", 1.0, 8.0, 1),
        ("Elk", None, None, 1),
    ]
    assert_rows(reports["partner_summary"], expected_summary)
    assert values(reports["late_trips"], "trip_id") == ["t1", "t6"]
    assert deliveries.highest_average_delay_reason(reports["trips"]) == ("Traffic", 3.0)
    null_delay_df = reports["trips"].filter("partner = 'Elk'")
    assert deliveries.highest_average_delay_reason(null_delay_df) == ("", 0.0)


def test_partner_ranking_reports_top_non_null_delay_reason(spark, csv_file):
    assert_rows(
        partners.run(spark, csv_file(TRIPS))["league"],
        [
            (day("2025-01-01"), "Fox", 3, 1 / 3, 4 / 3, "Snow", 1),
            (day("2025-01-01"), "Owl", 1, 0.0, 1.0, None, 2),
        ],
    )


@pytest.mark.usefixtures("either_ansi_mode")
def test_duration_regression_requires_min_trips_and_two_distinct_distances(frame):
    start = utc("2025-01-01")
    samples_by_partner = {
        "noisy": [(km, 10 + 2 * km + noise) for km in range(1, 6) for noise in (-3, 3)],
        "exact": [(km, 5 + km) for km in range(1, 11)] + [(0, 99), (5, 0), (5, -1)],
        "too few": [(km, 5 + km) for km in range(1, 10)],
        "one distance": [(0.1, minutes) for minutes in range(1, 20)],
    }
    trips_df = frame(
        "partner string, status string, distance_km double, dispatch_ts timestamp, "
        "actual_ts timestamp",
        *(
            (
                partner,
                "Completed",
                float(km),
                start,
                start + dt.timedelta(minutes=minutes),
            )
            for partner, samples in samples_by_partner.items()
            for km, minutes in samples
        ),
    )
    fits = {
        partner: tuple(fit)
        for partner, *fit in rows(partners.fit_trip_durations(trips_df))
    }
    assert fits == {
        "noisy": pytest.approx((10, 10.0, 2.0, 3.0)),
        "exact": pytest.approx((10, 5.0, 1.0, 0.0), abs=1e-6),
    }


def test_infrequent_food_order_delay_reason_can_rank_first(spark, frame):
    promised_ts = "2025-01-01 10:00:00"
    orders_df = frame(
        food_orders.FOOD_ORDER_SCHEMA,
        ("o1", "Fox", promised_ts, "2025-01-01 11:00:00", "Traffic"),
        ("o2", "Fox", promised_ts, "2025-01-01 12:00:00", "Traffic"),
        ("o3", "Owl", promised_ts, "2025-01-01 13:00:00", None),
        ("o4", "Owl", promised_ts, "2025-01-01 09:00:00", "Traffic"),
        ("o5", "Elk", promised_ts, "never", "Snow"),
    )
    reports = food_orders.run(spark, orders_df)
    assert values(reports["delayed_orders"], "order_id") == ["o2", "o3"]
    assert rows(reports["most_delayed_partner"]) == [("Fox", 3.0)]
    assert rows(reports["worst_reason"]) == [(None, 3.0)]
    delayed_rows = [("delayed_order", "o2", 2.0), ("delayed_order", "o3", 3.0)]
    summary_rows = [("most_delayed_partner", "Fox", 3.0), ("worst_reason", None, 3.0)]
    assert_rows(reports["overview"], delayed_rows + summary_rows)
    assert rows(food_orders.build_delay_overview(orders_df.limit(0), 1.0)) == []


def test_ride_reports(spark, csv_file):
    csv_path = csv_file("""
        RideId,CustomerID,DriverID,source,destination,distance,earnings
        10,7,d1,Ely,Rye,30,1
        9,7,d2,Rye,Wem,30,5
        3,007,d3,Wem,Ely,,5
        4,,d4,Ely,Wem,40,4
        5,,d4,Ely,Rye,5,4
    """)
    reports = rides.run(spark, csv_path, min_rides=2)
    assert rows(reports["loyal_customers"]) == [("7",)]
    discounts = rows(reports["discounts"], "Is_loyal", "discount")
    assert discounts == [(True, 0.10)] * 2 + [(None, 0.07)] * 3
    assert rows(reports["longest_trips"])[0] == ("4", "Ely", "Wem", 40.0)
    assert rows(reports["top_earners"]) == [("d4", 8.0), ("d2", 5.0), ("d3", 5.0)]
    longest_trips_df = (
        reports["leaderboards"].filter("board = 'longest_trips'").drop("board")
    )
    assert_rows(longest_trips_df, [(1, "4", 40.0), (2, "10", 30.0), (3, "9", 30.0)])


def test_top_battery_type_uses_total_energy_across_months(spark, csv_file):
    csv_path = csv_file("""
        battery_type,energy_kwh,swap_date
        Iron,30,2025-01-31
        Iron,20,unknown
        Nickel,45,2025-01-01
        Nickel,0,2025-01-02
        Nickel,-9,2025-02-01
        ,99,2025-01-01
    """)
    monthly_df = battery_swaps.run(spark, csv_path)["monthly_energy"]
    january = utc("2025-01-01")
    iron_rows = [("Iron", january, 30.0, True), ("Iron", None, 20.0, True)]
    assert_rows(monthly_df, [*iron_rows, ("Nickel", january, 45.0, False)])
    assert battery_swaps.top_battery_type(monthly_df) == ("Iron", 50.0)
    assert battery_swaps.top_battery_type(monthly_df.limit(0)) == ("", 0.0)


def test_job_and_individual_transforms_rank_aircraft_within_model(
    spark, frame, csv_file
):
    models = {"a1": "Jet", "a2": "Jet", "a3": "Jet", "a4": None, "a5": "Jet"}
    fleet_df = frame("aircraft_id string, aircraft_model string", *models.items())
    csv_path = csv_file("""
        id,aircraft,date,cost,status
        m1,a1,2025-01-01,0.1,Done
        m2,a1,soon,0.2,Open
        m3,a2,2025-01-01,0.3,Done
        m4,a3,2025-01-01,unknown,Done
        m5,a4,2025-01-01,0.1,Done
        m6,a9,2025-01-01,9.0,Done
    """)
    expected = [("Jet", "a1", 0.3, 1), ("Jet", "a2", 0.3, 1), ("Jet", "a3", None, 3)]
    expected.append((None, "a4", 0.1, 1))
    reports = aircraft.run(spark, fleet_df, csv_path)
    assert_rows(reports["ranking"], expected)
    assert rows(reports["never_maintained"]) == [("a5", "Jet")]

    log_df = aircraft.load_maintenance_data(
        spark, csv_path, aircraft.define_maintenance_schema()
    )
    assert values(log_df, "maintenance_date")[:2] == [day("2025-01-01"), None]
    joined_df = aircraft.join_aircraft_with_maintenance(fleet_df, log_df)
    assert_rows(aircraft.rank_aircraft_by_maintenance_cost(joined_df), expected)
