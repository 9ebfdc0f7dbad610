"""Tests for usage, subscribers, network quality, reach and segments. All data is synthetic."""

import math

import pytest
from pyspark.sql import functions as F

from tallymill.telecom import network, reach, segments, subscribers, usage
from tests.support import assert_rows, day, rows, utc, values

EXPORT = """\
event,user,plan,city,date,data,voice,sms,roaming,device,dropped,latency
e1,9,Sprout,Ely,2025-01-01,10.0,2.0,10,Y,Phone,0,100
e2,9,Stride,Ely,2025-01-01,20.0,,0,y,Phone,3,
e3,10,Stride,Rye,2025-01-31,30.0,4.0,0,N,Slate,,101
e4,7000000001,Stride,Ely,2025-02-01,-5.0,0.0,0,N,Phone,,50
e5,,Sprout,,pending,oops,1.0,1,Y,,2,80
"""
PROFILES = """\
user,first,last,full,plan
9,Ada,Quill,,T10
10,,Reed,,T77
10,Bo,Reed,"Reed, Bo",T20
11,,,,
,Cy,Null,,T10
"""


@pytest.fixture
def export(csv_file):
    return csv_file(EXPORT)


@pytest.fixture
def events(spark, export):
    return usage.parse_event_date(usage.load_data(spark, export, usage.define_schema()))


@pytest.mark.usefixtures("either_ansi_mode")
def test_event_scores_and_nullable_risk_flag(spark, export):
    scored_df = usage.run(spark, export)["scored_events"]
    assert rows(scored_df, *scored_df.columns[-5:]) == [
        (12.0, 12.0, False, 1_735_689_600, utc("2025-01-01")),
        (None, None, True, 1_735_689_600, utc("2025-01-01")),
        (4.0, 32.0, True, 1_738_281_600, utc("2025-01-31")),
        (0.0, -5.0, None, 1_738_368_000, utc("2025-02-01")),
        (2.0, None, False, None, None),
    ]


def test_individual_extracts_match_combined_extracts(spark, export):
    reports = usage.run(spark, export)
    tagged_rows = rows(reports["extracts"], "extract_name", "event_id")
    expected = {
        "roaming": ["e1", "e5"],
        "high_latency": ["e3"],
        "date_range": ["e1", "e2", "e3"],
    }
    for name, ids in expected.items():
        assert [event_id for tag, event_id in tagged_rows if tag == name] == ids
        assert values(reports[f"{name}_events"], "event_id") == ids


def test_reports_match_overview_sections(spark, export):
    reports = usage.run(spark, export, top_n=3)
    dates = [day("2025-01-01"), day("2025-01-31"), day("2025-02-01")]
    expected = {
        "top_users": [(9, 30.0), (10, 30.0), (7_000_000_001, -5.0)],
        "heaviest_user": [(9, 30.0)],
        "risky_users": [(9, 1), (10, 1)],
        "city_latency": [("Ely", 75.0), ("Rye", 101.0), (None, 80.0)],
        "city_users": [("Ely", 2), ("Rye", 1), (None, 0)],
        "top_plan": [("Stride", 3)],
        "plan_drop_rate": [("Sprout", 1.0), ("Stride", 1.0)],
        "plan_data": [("Sprout", 10.0), ("Stride", 15.0)],
        "daily_data": [(None, None), *zip(dates, [30.0, 30.0, -5.0], strict=True)],
        "top_device": [("Slate", 32.0)],
    }
    overview = []
    for name, expected_rows in expected.items():
        assert_rows(reports[name], expected_rows)
        for label, value in expected_rows:
            overview.append(
                (name, label and str(label), None if value is None else float(value))
            )
    assert_rows(reports["overview"], overview)
    for sorted_report in ["top_users", "risky_users", "daily_data"]:
        assert rows(reports[sorted_report]) == expected[sorted_report]


def test_usage_summary_helpers(events):
    assert usage.most_used_plan(events) == "Stride"
    assert usage.top_device_by_usage_score(events) == "Slate"
    assert usage.get_heaviest_user(events) == (9, 30.0)
    assert usage.list_cities(events) == [None, "Ely", "Rye"]
    assert usage.get_heaviest_user(events.limit(0)) is None


def test_subscriber_reports(spark, export, csv_file):
    reports = subscribers.run(spark, csv_file(PROFILES, "profiles.csv"), export)
    schema_cols = (
        subscribers.define_profile_schema().names
        + subscribers.define_plan_schema().names
    )
    assert reports["profiles"].columns == list(dict.fromkeys(schema_cols))
    assert rows(reports["profiles"], "full_name", "plan_name") == [
        ("Ada Quill", "Sprout"),
        ("Reed", None),
        ("Reed, Bo", "Stride"),
        ("", None),
        ("Cy Null", "Sprout"),
    ]
    assert values(reports["active_profiles"], "user_id") == [9, 10, 10]
    assert_rows(
        reports["named_events"].select("event_id", "plan_differs"),
        [
            ("e1", False),
            ("e2", True),
            ("e3", None),
            ("e3", False),
            ("e4", None),
            ("e5", None),
        ],
    )
    assert_rows(
        reports["statements"].drop("plan_id"),
        [
            (9, 2, 1, day("2025-01-01"), 30.0, 1, 1),
            *[(10, 1, 1, day("2025-01-31"), 30.0, 0, 1)] * 2,
            (11, 0, 0, None, None, 0, 0),
            (None, 0, 0, None, None, 0, 0),
        ],
    )


def test_cities_are_ranked_within_each_month(events):
    assert_rows(
        network.city_quality(events),
        [
            (day("2025-01-01"), "Rye", 1, 1, 101.0, None, 1.0, 1),
            (day("2025-01-01"), "Ely", 2, 1, 100.0, 1.5, 0.5, 2),
            (day("2025-02-01"), "Ely", 1, 1, 50.0, None, 0.0, 1),
        ],
    )


@pytest.mark.usefixtures("as_if_large")
def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    num_events = 1_000_000
    bucket = F.col("id") % 10_000
    heavy_hitter_id = (
        F.when(bucket < 3_000, -1).when(bucket < 3_010, -2).when(bucket < 3_014, -3)
    )
    user_id = heavy_hitter_id.otherwise(F.col("id"))
    events_df = spark.range(num_events).select(
        user_id.alias("user_id"),
        F.lit(500).alias("latency_ms"),
        F.lit(0).alias("dropped_calls"),
    )
    estimates = dict(rows(network.frequent_risky_users(events_df)))
    assert estimates == pytest.approx(
        {-1: 300_000, -2: 1_000}, abs=num_events * 0.00025
    )


def test_frequent_risky_users_is_empty_without_risky_events(events):
    assert rows(network.frequent_risky_users(events.filter("event_id = 'e1'"))) == []


def test_reach_counts_distinct_users_across_months_and_batches(spark, frame, tmp_path):
    schema = "user_id bigint, city string, event_date string"
    first_batch = [(user_id, None, "2025-01-05") for user_id in range(30_000)]
    second_batch = [(user_id, None, "2025-02-05") for user_id in range(20_000, 50_000)]
    second_batch += [
        (1, None, "2025-01-06"),
        (None, "Ely", "2025-01-06"),
        (1, "Rye", "n/a"),
    ]
    for batch_id, batch in {"first": first_batch, "second": second_batch}.items():
        reports = reach.run(
            spark, frame(schema, *batch), table=str(tmp_path), batch_id=batch_id
        )
    estimates = {
        (city, period): n for city, period, n in rows(reports["user_estimates"])
    }
    exact_counts = {
        (None, "2025-01"): 30_000,
        (None, "2025-02"): 30_000,
        (None, "all"): 50_000,
    }
    assert estimates == pytest.approx(exact_counts, rel=0.03)


def test_usage_features_ignore_negative_and_null_values(events):
    assert_rows(
        segments.build_usage_features(events),
        [
            (9, math.log(16), math.log(3), math.log(6)),
            (10, math.log(31), math.log(5), 0.0),
            (7_000_000_001, 0.0, 0.0, 0.0),
        ],
    )
