"""Tests for cohort, active-user and episode jobs against Python references on synthetic data."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from tallymill.healthcare.episodes import alert_episodes
from tallymill.retail.cohorts import cohort_retention
from tallymill.telecom.activity import active_user_trend
from tests.support import assert_rows, day, utc

READINGS = "patient_id string, reading_ts timestamp, alert_level string"


def test_cohort_retention_counts_distinct_customers_by_calendar_month(frame):
    orders_df = frame(
        "customer_id string, order_date date, net_amount double",
        ("ann", day("2024-12-31"), 1.0),
        ("ann", day("2025-01-01"), 2.0),
        ("ann", day("2025-01-01"), 2.0),
        ("bob", day("2024-12-01"), None),
        ("bob", day("2025-03-31"), None),
        ("bob", None, 9.0),
        (None, day("2024-11-01"), 9.0),
    )
    expected = [(0, 2, 2, 1.0, 1.0), (1, 2, 1, 0.5, 4.0), (3, 2, 1, 0.5, None)]
    assert_rows(
        cohort_retention(orders_df), [(day("2024-12-01"), *row) for row in expected]
    )
    assert cohort_retention(orders_df.limit(0)).isEmpty()


def test_rolling_active_users_match_distinct_users_per_window(frame):
    rng = random.Random(1)
    visits = [(rng.randrange(40), rng.randrange(200)) for _ in range(250)]

    def to_date(offset):
        return day("2024-12-01") + dt.timedelta(offset)

    def get_users(end_day, window_days):
        return {
            user
            for user, visit_day in visits
            if end_day - window_days < visit_day <= end_day
        }

    expected = [
        (
            to_date(n),
            len(get_users(n, 1) - get_users(n - 1, n)),
            *(len(get_users(n, days)) for days in (1, 7, 30)),
        )
        for n in {visit_day for _, visit_day in visits}
    ]
    records = [(user, to_date(visit_day)) for user, visit_day in visits * 2] + [
        (None, to_date(300)),
        (99, None),
    ]
    assert_rows(
        active_user_trend(frame("user_id long, event_date date", *records)), expected
    )


def _reference_episodes(patient_id, levels_by_ts):
    open_alerts = []
    for ts in [*sorted(levels_by_ts), None]:
        alerts = [
            (ts, level) for level in levels_by_ts.get(ts, []) if level != "Normal"
        ]
        if open_alerts and not alerts:
            peak_level = (
                "Critical"
                if any(level == "Critical" for _, level in open_alerts)
                else "Warning"
            )
            yield patient_id, open_alerts[0][0], open_alerts[-1][0], ts, len(
                open_alerts
            ), peak_level
            open_alerts = []
        open_alerts += alerts


@pytest.mark.parametrize("period_seconds", [1, 7, 60, 10**9])
def test_episodes_are_independent_of_time_bucket_size(frame, period_seconds):
    rng = random.Random(2)
    histories = defaultdict(lambda: defaultdict(list))
    records = []
    for patient_id, normal_weight in [
        ("steady", 9),
        ("poorly", 1),
        ("never clear", 0),
    ] * 150:
        ts = utc("2025-01-01") + dt.timedelta(seconds=rng.randrange(300))
        (level,) = rng.choices(
            ["Normal", "Warning", "Critical"], [normal_weight, 3, 0.5]
        )
        histories[patient_id][ts].append(level)
        records.append((patient_id, ts, level))
    records += [(None, utc("2025-01-01"), "Critical"), ("steady", None, "Critical")]
    expected = [
        episode for item in histories.items() for episode in _reference_episodes(*item)
    ]
    assert_rows(alert_episodes(frame(READINGS, *records), period_seconds), expected)
