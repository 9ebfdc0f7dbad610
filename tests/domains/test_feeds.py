"""Tests for feed conversion, audits, file profiling and ad-hoc SQL. Malformed data is synthetic."""

import pytest

from tallymill.feeds import adhoc, audits, conversion, file_profiles
from tallymill.sources.files import feed_path
from tallymill.sources.lines import BYTE_ORDER_MARK, LINE_SCHEMA
from tests.support import assert_rows, duckdb_rows, rows


def test_counts_parse_failures_separately_from_nulls(frame):
    records = [(" 2025-01-01", "1.5"), ("", None), ("2025-02-30", "9" * 10)]
    feed_df = frame("day string, n string", *records)
    failures_df = audits.count_parse_failures(feed_df, {"day": "date", "n": "int"})
    assert rows(failures_df) == [("day", 3, 0, 2), ("n", 3, 1, 1)]


def test_join_key_stats_predict_join_row_count(frame):
    feed_df = frame("id int", 1, 1, 2, 3, None)
    master_df = frame("id int", 1, 1, 1, 2, 4, 4, None, None)
    assert feed_df.join(master_df, "id").count() == 7
    assert rows(audits.compute_join_key_stats(feed_df, master_df, "id")) == [
        (5, 1, 1, 7, 2, 1)
    ]
    assert rows(
        audits.compute_join_key_stats(feed_df.limit(0), master_df.limit(0), "id")
    ) == [(0,) * 6]


@pytest.mark.usefixtures("either_ansi_mode")
def test_infers_narrowest_compatible_type_per_column(frame):
    expected = {
        ("+1", ""): "int",
        ("1", "2147483648"): "bigint",
        ("1", "9" * 20): "double",
        ("1", "-.5"): "double",
        ("2025-01-01", '"2024-02-29"'): "date",
        ("2025-01-01", "2025-01-01 10:00:00"): "timestamp",
        ("2025-01-01", "2025-02-30"): "string",
        ("2025-01-01", "7"): "string",
        ("2025-01-01 ", ""): "string",
        ("1", '"1,250"'): "string",
        ("1", " 2"): "string",
        ("", ""): "string",
    }
    columns = [f"c{index}" for index in range(len(expected))]
    first_row, second_row = (",".join(fields) for fields in zip(*expected, strict=True))
    lines = [
        BYTE_ORDER_MARK + ",".join(columns),
        first_row + ",beyond the header",
        "  ",
        second_row,
    ]
    numbered_lines = [("a", *line) for line in enumerate(lines, 1)]
    lines_df = frame(LINE_SCHEMA, *numbered_lines, ("headless", 2, "1"))
    assert_rows(
        file_profiles.infer_column_types(lines_df),
        [
            ("a", index + 1, columns[index], dtype)
            for index, dtype in enumerate(expected.values())
        ],
    )


def test_directory_profile_shows_schema_drift_between_files(spark, tmp_path):
    (tmp_path / "old.csv").write_text(
        f"{BYTE_ORDER_MARK}price\n1\n1\n \n", encoding="utf-8"
    )
    (tmp_path / "new.csv").write_text('PRICE\n1.5," x ",extra\n', encoding="utf-8")
    reports = file_profiles.run(spark, tmp_path, width=2)
    expected_inventory = [
        ("old.csv", 4, 1, 3, 6, True),
        ("new.csv", 2, 0, 2, 15, False),
    ]
    assert_rows(reports["inventory"], expected_inventory)
    expected_types = [("old.csv", 1, "price", "int"), ("new.csv", 1, "PRICE", "double")]
    assert_rows(reports["column_types"], expected_types)
    assert_rows(
        reports["cells"].drop("file_name"),
        [
            (1, "price", None),
            (2, "1", None),
            (3, "1", None),
            (1, "PRICE", None),
            (2, "1.5", " x "),
        ],
    )


def test_converted_feeds_can_be_audited_and_queried(spark, csv_file, tmp_path):
    path = csv_file("id,name,town,risk\nm1,Deli,,37.5\nm2,Bar,Ely,unrated\n")
    feeds_dir = str(tmp_path / "feeds")
    for feed in ["order_file_lines", "merchants"]:
        reports = conversion.run(
            spark, path, feed=feed, table=feed_path(feeds_dir, feed)
        )
    assert rows(reports["losses"])[2:] == [("city", 2, 1, 0), ("risk_score", 2, 0, 1)]

    audit_reports = audits.run(
        spark, feeds_dir, feeds=["merchants", "order_file_lines"]
    )
    assert rows(audit_reports["parsing"]) == [("merchants", "risk_score", 2, 0, 1)]
    with pytest.raises(ValueError, match="no feed"):
        audit_reports["joins"]
    query = "SELECT max(line_no) FROM order_file_lines"
    assert rows(adhoc.query_feeds(spark, feeds_dir, query, ["order_file_lines"])) == [
        (3,)
    ]


def test_sql_filter_is_applied_to_typed_columns(spark, data_dir):
    reports = adhoc.run(
        spark, str(data_dir), feeds=["merchants"], condition="risk_score >= 70"
    )
    reference_query = (
        "SELECT count(*) FROM merchants WHERE try_cast(risk_score AS DOUBLE) >= 70"
    )
    assert [(reports["answer"].count(),)] == duckdb_rows(reference_query, data_dir)


def test_adhoc_requires_either_query_or_feed_filter(spark):
    with pytest.raises(ValueError, match="either"):
        adhoc.run(spark, "unused", condition="true")
