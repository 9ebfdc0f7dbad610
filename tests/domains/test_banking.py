"""Tests for KYC, identity resolution, settlements and the ledger. All personal data is synthetic."""

import pytest

from tallymill.banking import identities, kyc, ledger, settlements
from tests.support import assert_rows, day, rows, utc, values

CUSTOMERS = """\
customer_id,email,risk_score,kyc_status,city,onboarding_date
k1, ada@bank.example ,50,PENDING,Ely,2025-01-05
k2,bo@bank.example,85,REVIEW,Rye,soon
k3,cy@localhost,60,REVIEW,Ely,2025-01-07
k4,di@bank.example,86,PENDING,,2025-01-08
k5,ed@bank.example,25,review,Rye,
k6,,,PENDING,Wem,2025-01-09
"""
SETTLEMENTS = """\
id,merchant,time,gross,fee,status
s1,m1,2025-01-31 23:59:59,0.1,0.0,SUCCESS
,m1,never,0.2,0.0,SUCCESS
s2,m2,2025-02-01 00:00:00,0.35,0.05,SUCCESS
s3,m3,2025-02-01 00:00:00,0.05,0.0,SUCCESS
s4,m4,2025-02-01 00:00:00,lots,1.0,SUCCESS
s5,m5,never,9.0,1.0,
s6,unknown,2025-02-01 00:00:00,9.0,1.0,SUCCESS
"""
MERCHANTS = """\
merchant_id,merchant_name,city,risk_score
m1,Deli,,37.5
m2,,Ely,unrated
m3,Bar,Rye, 42
m3,Bar,Rye,42
m4,Inn,Rye,1
m5,Spa,Wem,1
m6,Gym,Wem,1
"""


@pytest.mark.parametrize(
    ("email", "passed"),
    [
        (" a.b+c@mail.example ", {"default", "loose", "strict"}),
        ("a b@mäil.example", {"default", "loose"}),
        ("a@mail.example\t", {"default", "loose"}),
        ("a@mail.example\n", {"default", "loose"}),
        ("a@mail.", {"loose"}),
        ("a@.example", {"loose"}),
        ("a@b@mail.example", set()),
        ("@mail.example", set()),
        ("  ", set()),
        (None, set()),
    ],
)
def test_email_validation_rules(frame, email, passed):
    flags = kyc.add_email_validity_flags(frame("email string", email)).first()
    assert {
        rule for rule in kyc.EMAIL_RULES if flags[f"valid_{rule}"] is not False
    } == passed


def test_email_rule_must_be_known_name_or_regex(frame):
    emails_df = frame("email string", "a@bank.example", "a@mail.example")
    assert values(kyc.remove_invalid_emails(emails_df, r".+@bank\..+"), "email") == [
        "a@bank.example"
    ]
    with pytest.raises(ValueError, match="strct"):
        kyc.remove_invalid_emails(emails_df, "strct")


def test_review_queue_risk_score_bounds_are_inclusive(spark, csv_file):
    queue_df = kyc.run(spark, csv_file(CUSTOMERS))["review_queue"]
    expected = [("ada@bank.example", day("2025-01-05")), ("bo@bank.example", None)]
    assert rows(queue_df, "email", "onboarding_date") == expected
    loose_queue_df = kyc.run(spark, csv_file(CUSTOMERS), email_rule="loose")[
        "review_queue"
    ]
    assert values(loose_queue_df, "customer_id") == ["k1", "k2", "k3"]


def test_highest_risk_city_excludes_nulls_and_breaks_ties_by_name(spark, csv_file):
    customers_df = kyc.load_kyc_data(spark, csv_file(CUSTOMERS))
    expected_stats = {
        "min_score": 25,
        "max_score": 86,
        "avg_score": 61.2,
        "total_customers": 5,
    }
    assert kyc.risk_score_statistics(customers_df) == expected_stats
    assert kyc.city_highest_average_risk(customers_df) == ("Ely", 55.0)
    assert rows(kyc.risk_overview(customers_df)) == [(25, 86, 61.2, 5, "Ely", 55.0)]


def test_risk_reports_handle_all_null_scores(frame):
    unscored_df = frame("city string, risk_score int", ("Ely", None))
    assert kyc.city_highest_average_risk(unscored_df) == ("", 0.0)
    assert rows(kyc.risk_overview(unscored_df)) == [(None, None, None, 0, "", 0.0)]


def test_links_customers_transitively_by_valid_email(frame):
    customers_df = frame(
        "customer_id string, email string, risk_score int",
        ("d", "one@x.example", 10),
        ("b", " ONE@x.example ", None),
        ("b", "two@x.example", 20),
        ("c", "two@x.example", 5),
        ("c", "broken", 90),
        ("e", "broken", None),
        (None, "two@x.example", 99),
        ("f", "é@x.example", 1),
        ("g", "É@x.example", 2),
    )
    singletons = [("e", "e", 1, None), ("f", "f", 1, 1), ("g", "g", 1, 2)]
    assert_rows(
        identities.find_linked_groups(customers_df),
        [(c, "b", 3, 90) for c in "bcd"] + singletons,
    )


@pytest.fixture
def exports(csv_file):
    return csv_file(SETTLEMENTS), csv_file(MERCHANTS, "merchants.csv")


@pytest.mark.usefixtures("either_ansi_mode")
def test_settlements_are_enriched_with_typed_merchants(spark, exports):
    schema = settlements.define_settlement_schema()
    input_dfs = settlements.load_settlement_data(spark, *exports, schema)
    enriched_df = settlements.enrich_settlements(*input_dfs).filter(
        "settlement_id IN ('s1', 's2', 's6')"
    )
    assert_rows(
        enriched_df.select(
            "settlement_ts", "city", "risk_score", "merchant_label", "net_amount"
        ),
        [
            (utc("2025-01-31 23:59:59"), "Unknown", 37, "Deli - Unknown", 0.1),
            (utc("2025-02-01"), "Ely", None, "Ely", 0.3),
        ],
    )


def test_both_merchant_rankings_tie_on_equal_rounded_amounts(spark, exports):
    reports = settlements.run(spark, *exports)
    expected = [
        ("m1", "Deli - Unknown", 0.3, 1, 1),
        ("m2", "Ely", 0.3, 1, 1),
        ("m3", "Bar - Rye", 0.1, 2, 3),
        ("m4", "Inn - Rye", None, 1, 4),
    ]
    assert_rows(reports["ranking"], expected)
    assert_rows(settlements.rank_merchants_by_net_amount(reports["enriched"]), expected)


def test_both_merchant_rankings_round_gross_and_fee_separately(spark, frame):
    settlements_df = frame(
        settlements.SETTLEMENT_SCHEMA, ("s1", "m1", None, 1.005, 0.004, "SUCCESS")
    )
    merchants_df = frame(settlements.MERCHANT_SCHEMA, ("m1", "a", "b", "1"))
    reports = settlements.run(spark, settlements_df, merchants_df)
    ranked_df = settlements.rank_merchants_by_net_amount(reports["enriched"])
    assert rows(ranked_df) == rows(reports["ranking"]) == [("m1", "a - b", 1.01, 1, 1)]


def test_unpaid_merchants_and_cleaned_payments(spark, exports):
    reports = settlements.run(spark, *exports)
    assert values(reports["never_paid"], "merchant_name") == ["Spa", "Gym"]
    payments_df = reports["payments"].filter("merchant_id IN ('m1', 'm4', 'm5')")
    expected = [("SUCCESS", day("2025-01-31"), 2025, 1), ("Pending", None, None, None)]
    assert rows(payments_df, *payments_df.columns[-4:]) == expected


@pytest.mark.parametrize("arrival", ["ab", "bab"])
def test_ledger_keeps_latest_record_regardless_of_arrival_order(
    spark, frame, tmp_path, arrival
):
    batches = {
        "a": [
            ("s1", "m1", "2025-01-02 00:00:00", 5.0, 1.0, "SUCCESS"),
            ("s2", "m1", "2025-01-01 00:00:00", 7.0, 1.0, "SUCCESS"),
            ("s3", "m2", "2025-01-01 00:00:00", 3.0, 1.0, "FAILED"),
        ],
        "b": [
            ("s1", "m1", "2025-01-01 00:00:00", 5.0, 1.0, "PENDING"),
            ("s1", "m1", "never", 5.0, 1.0, "REVERSED"),
            ("s2", "m1", "2025-01-03 00:00:00", 7.0, 1.0, "REVERSED"),
            ("s3", "m2", "2025-01-01 00:00:00", 3.0, 1.0, "PENDING"),
            (None, "m3", "2025-01-01 00:00:00", 3.0, 1.0, "SUCCESS"),
        ],
    }
    for batch_number, batch_name in enumerate(arrival):
        batch_df = frame(settlements.SETTLEMENT_SCHEMA, *batches[batch_name])
        reports = ledger.run(
            spark, batch_df, table=str(tmp_path), batch_id=str(batch_number)
        )
    statuses_df = reports["ledger"].select("settlement_id", "settlement_status")
    assert_rows(statuses_df, [("s1", "SUCCESS"), ("s2", "REVERSED"), ("s3", "PENDING")])
    assert_rows(reports["balances"], [("m1", 1, 0, 4.0), ("m2", 0, 1, 0.0)])
