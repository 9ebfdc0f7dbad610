"""Tests for the physical plans of standard reports with exact results."""

import re

import pytest

from tallymill.banking import queries as banking
from tallymill.feeds import queries as feeds
from tallymill.healthcare import queries as healthcare
from tallymill.jobs import JOBS
from tallymill.media import queries as media
from tallymill.plans.scratch import materialize
from tallymill.retail import queries as retail
from tallymill.sources.files import feed_path
from tallymill.telecom import queries as telecom
from tallymill.transport import queries as transport
from tests.support import (
    physical_plan,
    public_functions,
    find_plan_violations,
)

QUERIES = [
    query
    for module in (banking, feeds, healthcare, media, retail, telecom, transport)
    for query in public_functions(module)
]
# These are checked in test_estimates.py.
APPROXIMATE_QUERIES = {
    media.ad_click_model,
    retail.return_risk_model,
    telecom.approx_latency_percentiles,
    telecom.approx_risky_users,
    telecom.approx_users_per_city,
    telecom.subscriber_usage_segments,
    telecom.usage_preview,
}


def test_detects_cross_join_upstream_of_write(spark, written_plans):
    materialized_df = materialize(
        spark.range(2).crossJoin(spark.range(2).toDF("other")), "pairs"
    )
    assert find_plan_violations(physical_plan(materialized_df), *written_plans)


@pytest.mark.parametrize(
    ("job", "feed"), [("commerce", retail.ORDERS), ("usage", telecom.USAGE)]
)
def test_large_top_n_avoids_single_partition_sort(spark, data_dir, job, feed):
    plan = physical_plan(
        JOBS[job](spark, feed_path(data_dir, feed), top_n=1001)["overview"]
    )
    assert "TakeOrderedAndProject(limit=1001" in plan
    assert not re.search("Window.*(customer_id|product_id|user_id)", plan)


@pytest.mark.parametrize(
    ("query", "scans", "shuffles"),
    [
        (retail.commerce_operations_report, 4, 5),
        (retail.commerce_order_extracts, 1, 0),
        (retail.order_sales_summaries, 1, 1),
        (telecom.telecom_usage_report, 6, 8),
        (healthcare.latest_reading_per_patient, 1, 1),
        (transport.trip_duration_model, 1, 1),
    ],
)
def test_no_redundant_scans_or_shuffles(spark, data_dir, query, scans, shuffles):
    plan = physical_plan(query(spark, str(data_dir)))
    assert (plan.count("FileScan"), plan.count("- Exchange")) == (scans, shuffles)


def test_pushes_down_predicates_and_parses_timestamps_once(spark, data_dir):
    plan = physical_plan(transport.significant_trip_delays(spark, str(data_dir)))
    assert "GreaterThanOrEqual(distance_km,10.0)" in plan
    assert "dispatch_ts" not in plan
    assert plan.count("RLIKE") == 2
