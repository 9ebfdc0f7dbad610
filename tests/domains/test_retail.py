"""Tests for commerce, scorecards, daily revenue and store orders. All orders are synthetic."""

import datetime as dt

import pytest

from tallymill.retail import commerce, daily_revenue, scorecards, store_orders
from tests.support import assert_rows, day, rows, values

EXPORT = """\
txn,ordered,who,region,channel,category,product,qty,price,discount,returned,shipped,delivered
t1,2025-01-01,ann,South,Web,Toys,kite,2,50.0,0.5,Y,2025-01-02,2025-01-07
t2, 2025-01-31 ,bob,south,App,Toys,ball,5,10.0,0.0,N,2025-02-01,2025-02-07
t3,2025-02-01,cy,North,Web,Garden,rake,3,40.0,0.25,y,2025-02-05,2025-02-04
t4,2025-02-30,,South,,,kite,3,20.0,,Y,2025-03-01,
t5,2025-01-01,dee,North,App,Toys,ball,many,10.0,0.1,N,n/a,2025-01-09
"""


@pytest.fixture
def export(csv_file):
    return csv_file(EXPORT)


@pytest.fixture
def orders(spark, export):
    return commerce.load_data(spark, export, commerce.define_schema())


@pytest.mark.usefixtures("either_ansi_mode")
def test_nulls_propagate_to_derived_columns(spark, export):
    derived_cols = ["gross_amount", "net_amount", "delivery_days", "is_on_time"]
    assert rows(commerce.load_orders(spark, export), "order_date", *derived_cols) == [
        (day("2025-01-01"), 100.0, 50.0, 5, True),
        (day("2025-01-31"), 50.0, 50.0, 6, False),
        (day("2025-02-01"), 120.0, 90.0, -1, True),
        (None, 60.0, None, None, None),
        (day("2025-01-01"), None, None, None, None),
    ]


def test_reuses_existing_gross_amount_and_delivery_days(frame):
    input_df = frame(
        "gross_amount double, discount_rate double, delivery_days int", (80.0, 0.5, 9)
    )
    flagged_df = commerce.flag_on_time_delivery(commerce.add_net_amount(input_df), 9)
    assert rows(flagged_df, "net_amount", "is_on_time") == [(40.0, True)]


def test_individual_transforms_accept_unparsed_orders(orders):
    enriched_df = commerce.add_delivery_days(commerce.add_gross_amount(orders))
    assert rows(enriched_df, "gross_amount", "delivery_days")[0] == (100.0, 5)


def test_individual_extracts_match_combined_extracts(spark, export):
    reports = commerce.run(spark, export, high_value=50.0)
    tagged_rows = rows(reports["extracts"], "extract_name", "txn_id")
    expected = {
        "returned": ["t1", "t4"],
        "region": ["t1", "t4"],
        "high_value": ["t3"],
        "date_range": ["t1", "t2", "t5"],
    }
    for name, ids in expected.items():
        assert [txn_id for tag, txn_id in tagged_rows if tag == name] == ids
        assert values(reports[f"{name}_orders"], "txn_id") == ids
        assert reports[f"{name}_orders"].columns[:13] == commerce.define_schema().names


def test_reports_match_overview_sections(spark, export):
    reports = commerce.run(spark, export, top_n=2)
    dates = [day("2025-01-01"), day("2025-01-31"), day("2025-02-01")]
    expected = {
        "top_customers": [("cy", 90.0), ("ann", 50.0)],
        "category_revenue": [("Toys", 100.0), ("Garden", 90.0), (None, None)],
        "top_category": [("Toys", 100.0)],
        "channel_discount": [("Web", 0.375), ("App", 0.05), (None, None)],
        "daily_revenue": [(None, None), *zip(dates, [50.0, 50.0, 90.0], strict=True)],
        "return_rate": [
            ("Toys", 3, 1, 1 / 3),
            ("Garden", 1, 0, 0.0),
            (None, 1, 1, 1.0),
        ],
        "best_product": [("ball", 5)],
    }
    expected_overview = [("late_deliveries", None, 1.0)]
    for name, expected_rows in expected.items():
        assert_rows(reports[name], expected_rows)
        for label, *_, value in expected_rows:
            expected_overview.append(
                (name, label and str(label), value and float(value))
            )
    assert_rows(reports["overview"], expected_overview)
    for sorted_report in ["top_customers", "daily_revenue"]:
        assert rows(reports[sorted_report]) == expected[sorted_report]


def test_order_summary_helpers(orders):
    assert commerce.top_category_by_revenue(orders) == "Toys"
    assert commerce.best_selling_product(orders) == ("ball", 5)
    assert commerce.count_late_deliveries(orders, 4) == 2
    assert commerce.list_channels(orders) == [None, "App", "Web"]


def test_empty_orders(orders):
    empty_df = orders.limit(0)
    assert commerce.top_category_by_revenue(empty_df) is None
    assert commerce.best_selling_product(empty_df) is None
    assert rows(commerce.operations_overview(empty_df)) == [
        ("late_deliveries", None, 0.0)
    ]


def test_spend_rank_ignores_floating_point_error_and_puts_nulls_last(frame):
    spend_rows = [
        ("a", 0.1),
        ("a", 0.2),
        ("b", 0.3),
        (None, 0.2),
        ("c", None),
        ("d", None),
    ]
    orders_df = frame("customer_id string, net_amount double", *spend_rows)
    ranked_df = scorecards.rank_customers_by_spend(orders_df)
    expected = [("a", 1), ("b", 1), (None, 3), ("c", 4), ("d", 4)]
    assert_rows(ranked_df.select("customer_id", "spend_rank"), expected)


def test_scorecards(spark, export):
    reports = scorecards.run(
        spark, export, places=1, order=["unit_price desc", "txn_id"]
    )
    top_products = [("Toys", "ball", 5, 0.0, 1), ("Garden", "rake", 3, 0.0, 1)]
    assert_rows(reports["product_leaders"], [*top_products, (None, "kite", 3, 1.0, 1)])
    listing_df = reports["order_listing"].orderBy("position")
    assert values(listing_df, "txn_id") == ["t1", "t3", "t4", "t2", "t5"]
    assert_rows(
        reports["regional_scorecard"].filter("region = 'South'"),
        [
            ("South", day("2025-01-01"), 1, 1, 50.0, 1.0, 1.0),
            ("South", None, 1, 0, None, 1.0, None),
        ],
    )


def test_daily_revenue_merges_late_arriving_orders_idempotently(
    spark, orders, tmp_path
):
    batches = {
        "early": orders.filter("txn_id < 't4'"),
        "late": orders.filter("txn_id <> 't2'"),
    }
    for name in ["early", "late", "late"]:
        reports = daily_revenue.run(
            spark, batches[name], table=str(tmp_path), batch_id=name
        )
    assert_rows(
        reports["daily_revenue"],
        [
            (day("2025-01-01"), "Toys", 3, 100.0),
            (day("2025-01-31"), "Toys", 1, 50.0),
            (day("2025-02-01"), "Garden", 2, 180.0),
            (None, None, 1, None),
        ],
    )


def test_store_order_date_columns_use_as_of_date(spark, csv_file):
    csv_path = csv_file("header\n4000000001,2025-03-05,c\n2,2026-01-03,c\nx,soon,c\n")
    dated_df = store_orders.run(spark, csv_path, as_of=day("2026-01-01"))[
        "dated_orders"
    ]
    assert rows(dated_df, "order_id", *dated_df.columns[-5:]) == [
        (4_000_000_001, 2025, 3, 2026, "05-Mar-2025", 302),
        (2, 2026, 1, 2026, "03-Jan-2026", -2),
        (None, None, None, 2026, None, None),
    ]


def test_store_order_as_of_date_defaults_to_today(spark, frame):
    df = frame("order_date date", dt.datetime.now(dt.timezone.utc).date())
    assert values(store_orders.run(spark, df)["dated_orders"], "days_since_order") in (
        [0],
        [1],
    )
