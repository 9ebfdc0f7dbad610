"""Tests for monitoring, triage, vaccines and bioreactors. All patients and readings are synthetic."""

import pytest

from tallymill.healthcare import bioreactors, monitoring, triage, vaccines
from tests.support import assert_rows, day, rows, utc, values

READINGS = """\
id,patient,time,sys,pulse,device
o1,p1,2025-01-01 09:00:00,180.9, 70 ,ONLINE
o2,p1,2025-01-01 10:00:00,120,100,ONLINE
o3,p1,2025-01-01 10:00:00,118/76,72 bpm,DETACHED
,p2,never,140,,ONLINE
o5,stranger,2025-01-01 10:00:00,200,200,ONLINE
"""
PATIENTS = (
    "patient_id,care_team\np1,Heart\np2,Heart\np2,Heart\np2,Renal\np3,Renal\n,Renal\n"
)

CASES = """\
case,department,arrived,seen,priority,status
c1,Burns,2025-01-01 10:00:00,2025-01-01 10:30:00,Critical,CLOSED
c2,Burns,2025-01-01 10:00:00,2025-01-01 09:50:00,Low,CLOSED
c3,Burns,2025-01-01 10:00:00,,High,ACTIVE
c4,Acute,2025-01-01 10:00:00,later,High,ACTIVE
c5,Minor,2025-01-01 10:00:00,2025-01-01 10:00:30,High,
"""


@pytest.fixture
def monitoring_reports(spark, csv_file):
    return monitoring.run(spark, csv_file(READINGS), csv_file(PATIENTS, "patients.csv"))


def test_alert_thresholds_are_inclusive(frame):
    expected = {
        (180, 60): "Critical",
        (None, 130): "Critical",
        (179, 129): "Warning",
        (140, None): "Warning",
        (100, 100): "Warning",
        (139, 99): "Normal",
        (None, None): "Normal",
    }
    classified_df = monitoring.classify_readings(
        frame("systolic int, heart_rate int", *expected)
    )
    assert values(classified_df, "alert_level") == list(expected.values())


@pytest.mark.usefixtures("either_ansi_mode")
def test_casts_string_vitals_to_integers(monitoring_reports):
    classified_df = monitoring_reports["classified_readings"]
    assert classified_df.columns[:6] == monitoring.define_observation_schema().names
    assert rows(classified_df, "systolic", "heart_rate")[:3] == [
        (180, 70),
        (120, 100),
        (None, None),
    ]


def test_latest_reading_breaks_timestamp_ties_by_observation_id(monitoring_reports):
    latest_df = monitoring_reports["latest_readings"].select(
        "patient_id", "observation_id"
    )
    assert_rows(latest_df, [("p1", "o3"), ("p2", None), ("stranger", "o5")])


def test_latest_reading_does_not_require_vitals_columns(frame):
    records = [("p", utc("2025-01-02")), ("p", utc("2025-01-01"))]
    readings_df = frame("patient_id string, reading_ts timestamp", *records)
    assert rows(monitoring.latest_reading_per_patient(readings_df)) == records[:1]


def test_duplicate_assignments_inflate_alert_counts_but_not_patient_counts(
    monitoring_reports,
):
    assert_rows(
        monitoring_reports["alert_summary"], [("Heart", 2, 85.0), ("Renal", 0, None)]
    )
    expected_status = [("Heart", 2, 0, 1, 1, 0), ("Renal", 2, 0, 1, 0, 1)]
    assert_rows(monitoring_reports["team_status"], expected_status)
    assert values(monitoring_reports["silent_patients"], "patient_id") == ["p3", None]


@pytest.mark.usefixtures("either_ansi_mode")
def test_triage_wait_reports_exclude_departments_with_only_null_waits(spark, csv_file):
    reports = triage.run(spark, csv_file(CASES))
    assert_rows(
        reports["departments"], [("Burns", 15.0, 1, True), ("Minor", 0.5, 1, False)]
    )
    assert rows(reports["priority_cases"], "case_id", "wait_minutes") == [
        ("c1", 30.0),
        ("c5", 0.5),
    ]
    assert values(reports["active_departments"], "department") == ["Acute", "Burns"]


def test_triage_transforms_require_only_referenced_columns(frame):
    waits_df = frame(
        "department string, wait_minutes double", ("a", 9.0), ("a", None), ("b", None)
    )
    assert rows(triage.average_wait_by_department(waits_df)) == [("a", 9.0)]
    statuses_df = frame(
        "department string, status string", ("b", "ACTIVE"), ("a", "active")
    )
    assert triage.list_active_departments(statuses_df) == ["b"]


def test_vaccine_batches(spark, csv_file):
    path = csv_file("""
        batch_id,product_name,manufacture_date,expiry_date,potency_pct,release_status
        b1,Flu,2024-02-01,2025-02-01,96,RELEASED
        b2,Flu,2026-01-02,2026-01-01,99,HOLD
        b3,Flu,2024-02-01,2025-02-01,99.1,HOLD
        b4,Flu,2024-02-01,unknown,97,RELEASED
        b5,,2024-02-01,2025-02-01,97,HOLD
        b6,Flu,2024-02-01,2025-02-01,,RELEASED
        b7,Flu,2024-02-01,2025-02-01,NaN,HOLD
    """)
    stable_df = vaccines.run(spark, path, as_of=day("2026-01-01"))["stable_batches"]
    assert rows(stable_df, "batch_id", *stable_df.columns[-3:]) == [
        ("b1", 366, day("2024-03-02"), 700),
        ("b2", -1, day("2026-02-01"), -1),
    ]
    batches_df = vaccines.load_vaccine_batches(spark, path)
    assert values(vaccines.drop_incomplete_batches(batches_df), "batch_id") == [
        "b1",
        "b2",
        "b3",
    ]
    assert vaccines.count_release_ready_batches(batches_df) == 2


@pytest.mark.usefixtures("either_ansi_mode")
def test_bioreactor_runs(spark, csv_file):
    header = ",".join(bioreactors.define_run_schema().names)
    runs_path = csv_file(f"""
        {header}
        r1,t1,Fed,2025-01-01 08:00:00,2025-01-01 10:00:00,100,90,COMPLETED
        r2,t2,Fed,2025-01-01 08:00:00,2025-01-01 07:00:00,50,45,COMPLETED
        r3,t1,Fed,2025-01-01 08:00:00,,100,-5,COMPLETED
        r4,t1,,,,100,10,COMPLETED
        r5,t1,Fed,,,0,10,COMPLETED
        r6,t1,Fed,,,100,100,FAILED
        r7,t9,Fed,,,100,100,COMPLETED
    """)
    reactors_path = csv_file(
        "reactor_id,reactor_name,facility\nt1,Alpha,\nt2,Beta,Ely\n", "tanks.csv"
    )
    assert_rows(
        bioreactors.run(spark, runs_path, reactors_path)["yield_ranking"],
        [
            ("r1", "Fed", "Alpha - Unknown", 120.0, 90.0, 1),
            ("r2", "Fed", "Beta - Ely", 0.0, 90.0, 1),
            ("r3", "Fed", "Alpha - Unknown", None, 0.0, 2),
            ("r4", None, "Alpha - Unknown", None, 10.0, 1),
        ],
    )
