"""Tests for schema conformance, filtering, aggregation, sorting and sectioned reports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallymill.functions.numbers import exact_sum
from tallymill.operators import aggregates, answers, ordering
from tallymill.operators.conform import (
    cast_columns,
    add_column_if_missing,
    with_datetime_formats,
)
from tallymill.operators.filters import is_in_date_range, tag_extracts, where_all
from tallymill.operators.sections import (
    Section,
    sectioned_report,
    summarize_by_dimension,
)
from tests.support import assert_rows, day, physical_plan, rows, utc, values


@pytest.fixture
def sales(frame):
    return frame(
        "shop string, till int, sold string, amount int",
        ("b", 9, "2025-01-31", 5),
        ("a", 10, "2025-02-01", 2),
        ("a", 10, "2025-01-01", 3),
        (None, 2, "junk", 1),
        ("c", 2, "2025-01-01", None),
    )


@pytest.mark.usefixtures("either_ansi_mode")
@pytest.mark.parametrize(
    ("target", "expected"),
    [("date", day("2025-03-01")), ("timestamp", utc("2025-03-01"))],
)
def test_cast_columns_accepts_all_temporal_types(frame, target, expected):
    typed_df = frame(
        "a date, b timestamp, c timestamp_ntz",
        (day("2025-03-01"), utc("2025-03-01"), dt.datetime(2025, 3, 1)),
    )
    assert rows(cast_columns(typed_df, dict.fromkeys("abc", target))) == [
        (expected,) * 3
    ]


@pytest.mark.usefixtures("either_ansi_mode")
def test_cast_columns_is_idempotent(frame):
    types = {"d": "date", "t": "timestamp", "n": "int", "x": "double", "big": "int"}
    raw_df = frame(
        "D string, t string, n string, x string, big double",
        ("2025-03-01", "2025-03-01 01:00:00", "7.9", "free", 1e12),
    )
    expected = [(day("2025-03-01"), utc("2025-03-01 01:00"), 7, None, None)]
    assert (
        rows(cast_columns(raw_df, types))
        == rows(cast_columns(cast_columns(raw_df, types), types))
        == expected
    )


@pytest.mark.usefixtures("either_ansi_mode")
def test_cast_columns_uses_first_matching_datetime_format(frame):
    date_formats = ["dd/MM/yyyy", "MM/dd/yyyy", "d MMM yyyy"]
    timestamp_formats = [
        "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
        "dd/MM/yyyy HH:mm",
        "yyyy-MM-dd HH:mmXXX",
    ]
    cases = [
        (
            "03/04/2025",
            " 2025-03-01T12:00:01.5 ",
            day("2025-04-03"),
            utc("2025-03-01 12:00:01.5"),
        ),
        (
            " 03/14/2025 ",
            "2025-03-01T12:00:01",
            day("2025-03-14"),
            utc("2025-03-01 12:00:01"),
        ),
        ("5 Mar 2025", "01/03/2025 12:30", day("2025-03-05"), utc("2025-03-01 12:30")),
        ("2025-03-01", "2025-03-01 12:00+02:00", None, utc("2025-03-01 10:00")),
        ("31/02/2025", "2025-03-01T12:00:01.1234567", None, None),
        ("3/4/2025", "01/03/2025 24:00", None, None),
        (None, "2025-03-01T12:00:01.", None, None),
    ]
    raw_df = with_datetime_formats(
        frame("d string, t string", *(case[:2] for case in cases)),
        date_formats,
        timestamp_formats,
    )
    assert rows(cast_columns(raw_df, {"d": "date", "t": "timestamp"})) == [
        case[2:] for case in cases
    ]


def test_add_column_if_missing_preserves_existing_columns(frame):
    df = add_column_if_missing(
        add_column_if_missing(frame("Given int", 1), "given", F.lit(2)),
        "derived",
        F.lit(3),
    )
    assert rows(df) == [(1, 3)]


def test_where_all_combines_sql_and_column_predicates(sales):
    assert values(where_all(sales, "shop = 'a'", F.col("amount") > 2), "amount") == [3]


def test_date_range_bounds_are_inclusive(sales):
    january_df = sales.filter(
        is_in_date_range(sales, "sold", "2025-01-01", day("2025-01-31"))
    )
    assert values(january_df, "shop") == ["b", "a", "c"]


def test_tag_extracts_emits_one_row_per_matching_extract(sales):
    tagged_df = tag_extracts(
        sales, {"a": F.col("shop") == "a", "big": F.col("amount") >= 3}
    )
    expected = [("a", 2), ("a", 3), ("big", 3), ("big", 5)]
    assert_rows(tagged_df.select("extract_name", "amount"), expected)


def test_column_stats_skip_nulls(sales):
    assert rows(aggregates.column_stats(sales, "amount")) == [(1, 5, 2.75, 4)]
    assert rows(aggregates.column_stats(sales.limit(0), "amount")) == [
        (None, None, None, 0)
    ]


def test_trend_sorts_by_date_with_invalid_dates_first(sales):
    monthly_df = aggregates.trend(sales, "sold", "month", total=F.sum("amount"))
    assert rows(monthly_df) == [
        (None, 1),
        (day("2025-01-01"), 8),
        (day("2025-02-01"), 2),
    ]
    with pytest.raises(ValueError, match="grain"):
        aggregates.trend(sales, "sold", "week", total=F.sum("amount"))


def test_pre_aggregation_matches_aggregation_after_join(sales, frame):
    towns_df = frame(
        "shop string, town string", ("a", "x"), ("a", "x"), ("b", "x"), ("c", None)
    )
    measures = {"total": F.sum("amount"), "receipts": F.count("*")}
    expected_df = aggregates.summarize(sales.join(towns_df, "shop"), "town", **measures)
    assert_rows(expected_df, [("x", 15, 5), (None, None, 1)])
    assert_rows(
        aggregates.summarize_joined(sales, towns_df, "shop", "town", **measures),
        rows(expected_df),
    )


def test_latest_returns_one_full_row_per_key_with_nulls_last(frame):
    log_df = frame(
        "note string, key string, time int",
        ("z", "a", 1),
        ("m", "a", 2),
        ("n", "a", 2),
        ("z", "a", None),
        ("only", None, None),
    )
    assert_rows(
        aggregates.latest(log_df, "key", "time"), [("n", "a", 2), ("only", None, None)]
    )


def test_sort_supports_mixed_directions(sales):
    sorted_df = ordering.sort(sales, "till ASC", "amount desc")
    assert values(sorted_df, "amount") == [1, None, 5, 3, 2]


def test_parse_sort_keys_allows_spaces_in_column_names():
    keys = ordering.parse_sort_keys(["unit price", "unit price desc", "desc"])
    assert keys == [("unit price", False), ("unit price", True), ("desc", False)]


def test_top_groups_break_ties_by_key_and_put_null_totals_last(sales):
    top_df = ordering.top_groups(sales, "shop", 9, total=F.sum("amount"))
    assert rows(top_df) == [("a", 5), ("b", 5), (None, 1), ("c", None)]


@pytest.mark.parametrize(
    ("total", "amounts", "winner"),
    [
        (exact_sum, [("b", 0.1), ("b", 0.2), ("a", 0.3)], "a"),
        (exact_sum, [("a", 50_000_000_000.00), ("b", 50_000_000_000.02)], "b"),
        (exact_sum, [("b", 1e15 + 1), ("a", 1e15)], "b"),
        (F.sum, [("b", 2e-15), ("a", 1e-15), ("c", float("-inf"))], "b"),
    ],
)
def test_groups_tie_only_on_exactly_equal_totals(frame, total, amounts, winner):
    df = frame("shop string, amount double", *amounts)
    assert values(ordering.top_group(df, "shop", total=total("amount")), "shop") == [
        winner
    ]
    report_df = sectioned_report(
        df, [Section("best", "shop", total("amount"), best_only=True)]
    )
    assert values(report_df, "label") == [winner]


def test_top_rows_adds_row_numbers(sales):
    top_df = ordering.top_rows(sales, "amount desc", 2, position="place")
    assert rows(top_df, "place", "amount") == [(1, 5), (2, 3)]


def test_flag_top_group_matches_null_key_and_flags_nothing_when_empty(sales):
    flagged_df = ordering.flag_top_group(
        sales, sales.filter("shop IS NULL"), "shop", "won"
    )
    assert values(flagged_df, "won") == [False, False, False, True, False]
    assert not any(
        values(ordering.flag_top_group(sales, sales.limit(0), "shop", "won"), "won")
    )


def test_collecting_empty_result_returns_none_or_default(sales):
    empty_df = ordering.top_group(sales.limit(0), "shop", total=F.avg("amount"))
    assert answers.collect_row(empty_df) is None
    assert answers.collect_scalar(empty_df) is None
    assert answers.collect_row(
        ordering.or_default(empty_df, *answers.DEFAULT_TOP_RESULT)
    ) == ("", 0.0)


def test_collect_values_raises_instead_of_truncating(sales):
    shops_df = ordering.distinct_values(sales, "shop")
    assert answers.collect_values(shops_df, max_length=4) == [None, "a", "b", "c"]
    with pytest.raises(ValueError, match="more than 3"):
        answers.collect_values(shops_df, max_length=3)


def _sections():
    return [
        Section("shops", "shop", F.sum("amount")),
        Section("best_till", "till", F.sum("amount"), best_only=True),
    ]


def test_sections_break_ties_by_typed_key_not_string_label(sales):
    expected_shops = [
        ("shops", "a", 5.0),
        ("shops", "b", 5.0),
        ("shops", "c", None),
        ("shops", None, 1.0),
    ]
    expected_tills = [
        ("best_till", "9", 5.0),
        ("busy_tills", "2", 2.0),
        ("busy_tills", "10", 2.0),
    ]
    busy_tills_df = sales.groupBy("till").count().filter("count > 1")
    assert_rows(
        sectioned_report(sales, _sections(), busy_tills=busy_tills_df),
        expected_shops + expected_tills,
    )


def test_sections_share_one_scan(spark, sales, tmp_path):
    sales.write.parquet(str(tmp_path / "sales"))
    report_df = sectioned_report(
        spark.read.parquet(str(tmp_path / "sales")), _sections()
    )
    report_df.collect()
    plan = physical_plan(report_df)
    assert plan.count("FileScan") == 1
    assert "WindowGroupLimit" in plan


def test_summarize_by_dimension_applies_measures_to_each_dimension(sales):
    summary_df = summarize_by_dimension(
        sales.filter("shop = 'a'"), ["shop", "till"], total=F.sum("amount")
    )
    assert_rows(summary_df, [("shop", "a", 5), ("till", "10", 5)])
