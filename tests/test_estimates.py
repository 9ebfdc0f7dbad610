"""Validate approximate and model-based reports against exact counts and held-out data.

Each report runs on the stored feeds and on small synthetic feeds covering edge cases.
"""

import bisect
import math
import random
from collections import Counter, defaultdict

import pytest

from tallymill.media import queries as media
from tallymill.media.ads import IMPRESSION_SCHEMA
from tallymill.retail import queries as retail
from tallymill.retail.commerce import ORDER_SCHEMA
from tallymill.sources.files import feed_path
from tallymill.telecom import queries as telecom
from tallymill.telecom.usage import USAGE_SCHEMA
from tests.quality import assert_good_clusters, log_loss
from tests.support import assert_rows, duckdb_rows, rows


@pytest.fixture(scope="module")
def write_feed(frame):
    def write(feed_dir, name, schema, records):
        frame(schema, *records).write.parquet(feed_path(feed_dir, name))

    return write


@pytest.fixture(scope="module", params=["stored", "made up"])
def usage_dir(request, data_dir, write_feed, tmp_path_factory):
    if request.param == "stored":
        return data_dir
    rng = random.Random(7)
    column_values = [
        ["e1", "", None],
        [*range(300), *[2**40] * 150, -1, None],
        ["Sprout", None],
        ["Ely", "Ely", "Ely ", "", None],
        ["2025-01-31", " 2025-02-01 ", "2025-02-30", None],
        [0.0, 0.5, 40.0, 9_000.0, -3.0, None],
        [0.0, 2.5, 60.0, None],
        [0, 1, 30, -1, None],
        ["Y", None],
        ["Phone", None],
        [0, 2, 3, None],
        [*range(40, 140), -5, 2**31 - 1, None],
    ]
    records = [tuple(map(rng.choice, column_values)) for _ in range(3_000)]
    feed_dir = tmp_path_factory.mktemp("feeds")
    write_feed(
        feed_dir, "telecom_usage", USAGE_SCHEMA, [*records, *records[:99], (None,) * 12]
    )
    return feed_dir


def test_usage_preview_is_subset_of_input(spark, usage_dir):
    input_rows = duckdb_rows(
        "SELECT event_id, user_id, event_date, data_mb FROM telecom_usage", usage_dir
    )
    preview = rows(telecom.usage_preview(spark, str(usage_dir)))
    assert len(preview) == 20
    assert Counter(preview) <= Counter(input_rows)


def test_approx_distinct_user_counts_are_within_tolerance(spark, usage_dir):
    sql = """
        SELECT city, coalesce(month, 'all'), count(DISTINCT user_id)
        FROM (
            SELECT *, strftime(try_strptime(trim(event_date), '%Y-%m-%d'), '%Y-%m') AS month
            FROM telecom_usage
        )
        WHERE user_id IS NOT NULL AND month IS NOT NULL
        GROUP BY city, ROLLUP (month)
    """
    exact_counts = {row[:2]: row[2] for row in duckdb_rows(sql, usage_dir)}
    estimates = rows(telecom.approx_users_per_city(spark, str(usage_dir)))
    assert {row[:2]: row[2] for row in estimates} == pytest.approx(
        exact_counts, rel=0.03, abs=1
    )


def test_approx_latency_percentiles_are_within_rank_error_bound(spark, usage_dir):
    sql = """
        SELECT city, list_sort(list(latency_ms)) FROM telecom_usage
        WHERE latency_ms IS NOT NULL GROUP BY city
    """
    latencies = dict(duckdb_rows(sql, usage_dir))
    result = rows(telecom.approx_latency_percentiles(spark, str(usage_dir)))
    assert {row[0]: row[1] for row in result} == {
        city: len(ms) for city, ms in latencies.items()
    }
    for city, count, *estimates in result:
        for estimate, quantile in zip(estimates, [0.5, 0.95, 0.99], strict=True):
            min_rank = bisect.bisect_left(latencies[city], estimate) + 1
            ranks = range(min_rank, bisect.bisect_right(latencies[city], estimate) + 1)
            assert any(
                abs(rank - quantile * count) <= count / 10_000 + 1 for rank in ranks
            )


def test_approx_risky_users_finds_heavy_hitters(spark, usage_dir):
    sql = """
        SELECT user_id, count(*) FROM telecom_usage
        WHERE user_id IS NOT NULL AND (latency_ms > 100 OR dropped_calls > 2) GROUP BY user_id
    """
    exact_counts = dict(duckdb_rows(sql, usage_dir))
    threshold = sum(exact_counts.values()) / 1000
    estimates = dict(rows(telecom.approx_risky_users(spark, str(usage_dir))))
    assert {user for user, count in exact_counts.items() if count >= threshold} <= set(
        estimates
    )
    for user, estimate in estimates.items():
        assert exact_counts[user] >= threshold / 2
        assert abs(estimate - exact_counts[user]) <= threshold / 4


def test_usage_segments_form_compact_stable_clusters(spark, usage_dir):
    sql = """
        SELECT user_id,
               coalesce(ln(1 + avg(data_mb) FILTER (data_mb >= 0)), 0),
               coalesce(ln(1 + avg(voice_minutes) FILTER (voice_minutes >= 0)), 0),
               coalesce(ln(1 + avg(sms_count) FILTER (sms_count >= 0)), 0)
        FROM telecom_usage WHERE user_id IS NOT NULL GROUP BY user_id
    """
    segments_df = telecom.subscriber_usage_segments(spark, str(usage_dir))
    assert_rows(segments_df.drop("segment"), duckdb_rows(sql, usage_dir))
    assert_good_clusters(rows(segments_df), 4)


# Each query returns the model's three string columns, a baseline grouping key and a held-out flag.
CLICK_EXAMPLES_SQL = """
    SELECT impression_id, campaign_id, clicked,
           CASE WHEN ad_length_seconds <= 0 THEN 0
                WHEN watched_seconds / ad_length_seconds >= 0.8 THEN 2
                WHEN watched_seconds / ad_length_seconds >= 0.4 THEN 1 ELSE 0 END,
           try_strptime(trim(impression_ts), '%Y-%m-%d %H:%M:%S') >= '2025-03-01' AS held_out
    FROM ad_impressions WHERE delivery_status = 'DELIVERED' AND held_out IS NOT NULL
"""
RETURN_EXAMPLES_SQL = """
    SELECT txn_id, category, returned, category AS grouping_key,
           try_strptime(trim(order_date), '%Y-%m-%d') >= '2025-09-01' AS held_out
    FROM commerce_txns WHERE held_out IS NOT NULL
"""


def _loss_ratio_to_baseline(predictions, examples):
    """Return the model's held-out log loss divided by that of a smoothed group-rate baseline."""
    held_out = [example for example in examples if example[-1]]
    assert Counter(row[:3] for row in predictions) == Counter(
        row[:3] for row in held_out
    )
    assert all(0 < row[3] < 1 for row in predictions)

    counts = defaultdict(lambda: Counter("YN"))
    for _, _, label, group, is_held_out in examples:
        if not is_held_out and label in ("Y", "N"):
            counts[group][label] += 1
    baseline = [
        (*row[:3], counts[row[3]]["Y"] / counts[row[3]].total()) for row in held_out
    ]

    def compute_loss(scored_rows):
        return log_loss(
            (label == "Y", p) for _, _, label, p in scored_rows if label in ("Y", "N")
        )

    return compute_loss(predictions) / compute_loss(baseline)


MODELS = {
    "clicks": (media.ad_click_model, CLICK_EXAMPLES_SQL),
    "returns": (retail.return_risk_model, RETURN_EXAMPLES_SQL),
}


@pytest.mark.parametrize(("scale", "allowed"), [("sf0.01", 1.02), ("sf0.1", 1.0)])
@pytest.mark.parametrize("model", MODELS)
def test_held_out_loss_is_within_tolerance_of_baseline(
    spark, data_root, model, scale, allowed
):
    query, sql = MODELS[model]
    predictions = rows(query(spark, str(data_root / scale)))
    assert (
        _loss_ratio_to_baseline(predictions, duckdb_rows(sql, data_root / scale))
        <= allowed
    )


def _write_labelled_feeds(write_feed, feed_dir, later_label=None):
    """Write synthetic orders and impressions with a signal the baseline cannot capture."""
    rng = random.Random(8)
    orders, impressions = [], []
    for row_id in range(4_000):
        date = rng.choice(
            ["2025-02-28"] * 6 + [" 2025-09-01"] * 3 + ["2025-02-30", None]
        )
        has_signal = rng.random() < 0.5
        label = "Y" if rng.random() < (0.7 if has_signal else 0.05) else "N"
        label = rng.choice([label] * 18 + ["y", None])
        is_held_out = date == " 2025-09-01"
        if is_held_out and later_label:
            label = later_label
        category = rng.choice(
            ["Toys", "Toys", None, "Novel" if is_held_out else "Toys"]
        )
        channel = "Web" if has_signal else None
        discount = rng.choice([0.0, 1.5, None, math.nan])
        orders.append(
            (str(row_id), date, None, None, channel, category, None, 1, 1.0, discount)
        )
        orders[-1] += (label, None, None)
        watched = 3.0 if has_signal else rng.choice([0.5, None])
        ad_length = rng.choice([10.0] * 18 + [0.0, None])
        timestamp = date and f"{date} 23:59:59"
        status = rng.choice(["DELIVERED"] * 9 + [None])
        impressions.append(
            (str(row_id), None, timestamp, watched, ad_length, 0.1, status, label)
        )
    write_feed(feed_dir, "commerce_txns", ORDER_SCHEMA, orders + orders[:50])
    write_feed(
        feed_dir, "ad_impressions", IMPRESSION_SCHEMA, impressions + impressions[:50]
    )
    return feed_dir


@pytest.mark.parametrize("model", MODELS)
def test_models_outperform_baseline_without_label_leakage(
    spark, write_feed, tmp_path, model
):
    query, sql = MODELS[model]
    original_dir = _write_labelled_feeds(write_feed, tmp_path / "truthful")
    predictions = rows(query(spark, str(original_dir)))
    assert _loss_ratio_to_baseline(predictions, duckdb_rows(sql, original_dir)) < 0.8

    relabelled_dir = _write_labelled_feeds(
        write_feed, tmp_path / "relabelled", later_label="Y"
    )
    assert_rows(
        query(spark, str(relabelled_dir)),
        [(*row[:2], "Y", row[3]) for row in predictions],
    )
