"""Tests for column expressions. The malformed inputs are synthetic."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallymill.functions import dates, numbers, parsing, text
from tallymill.functions.columns import classify_by_rules
from tests.support import day, rows, utc, values

pytestmark = pytest.mark.usefixtures("either_ansi_mode")


@pytest.fixture
def check(frame):
    """Assert that an expression over the column `x` maps each input to its expected output."""

    def assert_cases(data_type, expression, cases):
        results = values(
            frame(f"x {data_type}", *cases).select(expression.alias("y")), "y"
        )
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


def test_to_date_requires_full_iso_format(check):
    valid = {"2024-02-29": day("2024-02-29"), "  2025-03-05 ": day("2025-03-05")}
    invalid = [
        "2025-02-30",
        "0000-00-00",
        "2025",
        "2025-3-5",
        "27/03/2025",
        "\t2025-03-05",
    ]
    invalid += ["2025-03-05 10:00:00", "2025-03-05\n", "0000-01-01", "n/a", "", None]
    check("string", parsing.to_date("x"), valid | dict.fromkeys(invalid))


def test_to_date_requires_exact_match_for_custom_format(check):
    invalid = [
        "02/30/2025",
        "3/5/2025",
        " 03/05/2025",
        "03/05/25",
        "2025-03-05",
        "13/01/2025",
    ]
    invalid += ["03/05/0000", "03/05/-2025", "03/05/+12025"]
    cases = {"03/05/2025": day("2025-03-05")} | dict.fromkeys(invalid)
    check("string", parsing.to_date("x", "MM/dd/yyyy"), cases)
    check(
        "string", parsing.to_date("x", "d MMM yyyy"), {"5 Mar 2025": day("2025-03-05")}
    )


def test_to_timestamp_parses_as_utc(check):
    # This time falls in a daylight saving gap in the session time zone.
    valid = {" 2025-03-09 02:30:00 ": utc("2025-03-09 02:30:00")}
    invalid = [
        "2025-03-09",
        "2025-03-09 24:00:00",
        "2025-03-09 10:00:60",
        "#####",
        None,
    ]
    invalid += ["2025-03-09T02:30:00", "2025-03-09 02:30:00.5", "2025-02-30 10:00:00"]
    check("string", parsing.to_timestamp("x"), valid | dict.fromkeys(invalid))


def test_to_integer_accepts_only_digits_with_optional_sign(check):
    valid = {"7": 7, "+7": 7, "-007": -7, "2147483647": 2**31 - 1}
    invalid = ["2147483648", "7.0", " 7", "1,250", "$5", "1e3", "", None]
    check("string", parsing.to_integer("x"), valid | dict.fromkeys(invalid))


def test_to_truncated_integer_drops_fractional_part(check):
    valid = {"120.5": 120, " 83 ": 83, "-1.9": -1, ".5": 0, "-.5": 0, "7.": 7}
    valid |= {"119.99999999999999999999": 119, "-2147483648.9": -(2**31)}
    invalid = [
        "118/76",
        "72 bpm",
        "NaN",
        "Infinity",
        "12d",
        ".",
        "-",
        "",
        "2147483648",
        None,
    ]
    check("string", parsing.to_truncated_integer("x"), valid | dict.fromkeys(invalid))


def test_to_truncated_integer_preserves_bigint_precision(check):
    check(
        "string",
        parsing.to_truncated_integer("x", "bigint"),
        {"9007199254740993.0": 2**53 + 1},
    )


def test_to_boolean_requires_exact_match(check):
    check(
        "string",
        parsing.to_boolean("x"),
        {"Y": True, "N": False, "y": None, "Y ": None},
    )


def test_date_of_returns_utc_date(check):
    cases = {
        utc("2025-01-01 00:00:00"): day("2025-01-01"),
        utc("2024-12-31 23:59:59"): day("2024-12-31"),
        utc("1969-12-31 23:59:59"): day("1969-12-31"),
    }
    check("timestamp", dates.date_of("x"), cases)


def test_month_start_returns_date_or_timestamp(check):
    check(
        "date",
        dates.month_start("x"),
        {day("2025-03-31"): day("2025-03-01"), None: None},
    )
    check(
        "date",
        dates.month_start("x", as_date=False),
        {day("2025-03-31"): utc("2025-03-01")},
    )


def test_epoch_seconds_do_not_overflow(check):
    cases = {day("1970-01-02"): 86_400, day("2100-01-01"): 4_102_444_800}
    check("date", dates.epoch_seconds("x"), cases)


def test_age_days_uses_reference_date_or_today(check, frame):
    cases = {day("2025-12-30"): 2, day("2026-01-04"): -3}
    check("date", dates.age_days("x", day("2026-01-01")), cases)
    last_week = dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(7)
    assert rows(frame("x date", last_week).select(dates.age_days("x"))) in (
        [(7,)],
        [(8,)],
    )


def test_elapsed_clamps_negatives_to_zero_and_preserves_nulls(check):
    noon = F.lit(utc("2025-01-01 12:00"))
    cases = {utc("2025-01-01 13:30"): 1.5, utc("2025-01-01 11:00"): 0.0, None: None}
    check("timestamp", dates.elapsed(noon, "x", "hours"), cases)


def test_safe_ratio_returns_zero_unless_divisor_is_positive(check):
    check(
        "double",
        numbers.safe_ratio(F.lit(6), "x"),
        {4.0: 1.5, 0.0: 0.0, -2.0: 0.0, None: 0.0},
    )


def test_to_cents_rounds_half_up(check):
    cases = {1.005: 101, -1.005: -101, 0.1 + 0.2: 30, 0.29: 29, 0.004: 0}
    invalid = [float("inf"), float("nan"), None]
    check("double", numbers.to_cents("x"), cases | dict.fromkeys(invalid))


@pytest.mark.usefixtures("either_ansi_mode")
@pytest.mark.parametrize("amounts", [[1e30, 1.0], [9e16, 9e16]])
def test_summing_cents_raises_on_bigint_overflow(frame, amounts):
    with pytest.raises(PySparkException, match="too large|does not fit"):
        frame("x double", *amounts).agg(
            numbers.checked_sum(numbers.to_cents("x"))
        ).collect()


@pytest.mark.parametrize(
    ("amounts", "total", "mean"),
    [
        ([0.1, 0.2, 0.3, None], 0.6, 0.2),
        ([-0.1, -0.2], -0.3, -0.15),
        ([1 / 3600, 5 / 3600], 6 / 3600, 3 / 3600),
        ([2e18, 1.0], 2e18, 1e18),
        ([float("-inf"), 1.0], float("-inf"), float("-inf")),
        ([None], None, None),
    ],
)
def test_exact_sum_and_mean_avoid_float_error_and_skip_only_nulls(
    frame, amounts, total, mean
):
    result_df = frame("x double", *amounts).agg(
        numbers.exact_sum("x"), numbers.exact_mean("x")
    )
    assert tuple(result_df.first()) == (total, mean)


@pytest.mark.parametrize("start", [-200_000, 10**14])
def test_to_cents_matches_decimal_cast(spark, start):
    amounts_df = spark.range(start, start + 400_000).select(
        (F.col("id") / 1000).alias("x")
    )
    assert amounts_df.filter(
        numbers.to_cents("x") != F.col("x").cast("decimal(20,2)") * 100
    ).isEmpty()


def test_classify_by_rules_uses_first_matching_rule(check):
    rules = {"high": F.col("x") >= 10, "low": F.col("x") >= 1}
    check(
        "int",
        classify_by_rules(rules, "none"),
        {10: "high", 9: "low", 0: "none", None: "none"},
    )


def test_ascii_lower_preserves_non_ascii_characters(check):
    check("string", text.ascii_lower("x"), {"ÉVA@Mail.Example": "Éva@mail.example"})


def test_fill_missing_name_replaces_only_nulls(frame):
    people_df = frame(
        "name string, first string, last string",
        (None, "Ada", "Quill"),
        (None, None, "Quill"),
        (None, None, None),
        (" ", "Ada", "Quill"),
    )
    names_df = people_df.select(
        text.fill_missing_name("name", "first", "last").alias("name")
    )
    assert values(names_df, "name") == ["Ada Quill", "Quill", "", " "]
