"""Tests for source readers. The malformed files and lines are synthetic."""

import csv
import gzip
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymill.plans.sizing import fits_broadcast
from tallymill.session import overridden
from tallymill.sources.files import read_csv, read_source
from tallymill.sources.lines import (
    BYTE_ORDER_MARK,
    get_field,
    read_lines,
    split_fields,
    unescape,
)
from tallymill.sources.literals import lookup_table
from tallymill.sources.views import sql
from tests.support import assert_rows, day, rows, utc, values


@pytest.mark.usefixtures("either_ansi_mode")
def test_explicit_schema_binds_by_position_and_nulls_malformed_fields(spark, csv_file):
    path = csv_file("WRONG,HEADER,NAMES\n1,a,2.5\nx,b,free\n3\n4,d,1,extra\n")
    df = read_csv(spark, path, "id int, name string, price double")
    assert rows(df) == [
        (1, "a", 2.5),
        (None, "b", None),
        (3, None, None),
        (4, "d", 1.0),
    ]


def test_infers_schema_with_utc_timestamps(spark, csv_file):
    path = csv_file(
        f'{BYTE_ORDER_MARK}id,on,at,note\n1,2025-03-01,2025-03-01 01:00:00,"a, b"\n'
    )
    df = read_csv(spark, path)
    assert df.columns == ["id", "on", "at", "note"]
    assert rows(df) == [(1, day("2025-03-01"), utc("2025-03-01 01:00"), "a, b")]


def test_schema_inference_is_lossless(spark, csv_file):
    path = csv_file("""
        zip,long.id,at,wide,mixed,flag,none,code
        007,123456789012345678901,2025-03-01T12:00,4000000000,1,true,,1
        7,1,2025-03-01T13:00,1,2.5e3,false,,2
        """)
    assert rows(read_csv(spark, path, text=["CODE"])) == [
        (
            "007",
            "123456789012345678901",
            "2025-03-01T12:00",
            4_000_000_000,
            1.0,
            True,
            None,
            "1",
        ),
        ("7", "1", "2025-03-01T13:00", 1, 2500.0, False, None, "2"),
    ]


def test_quoted_fields_preserve_escaped_quotes_and_empty_strings(spark, csv_file):
    path = csv_file('h\n"Joe ""Big"", Ltd",,40\n"",c:\\,""\n')
    expected = [('Joe "Big", Ltd', None, 40), ("", "c:\\", None)]
    assert (
        rows(read_csv(spark, path, "name string, city string, score int")) == expected
    )


def test_headerless_csv_reads_all_columns_as_strings(spark, csv_file):
    df = read_csv(spark, csv_file("id,n\n1,2\n"), header=False)
    assert df.dtypes == [("_c0", "string"), ("_c1", "string")]
    assert rows(df) == [("id", "n"), ("1", "2")]


def test_detects_parquet_in_partitioned_directory(spark, frame, tmp_path):
    frame("id int, part int", (1, 7)).write.partitionBy("part").parquet(
        str(tmp_path / "feed")
    )
    assert rows(read_source(spark, tmp_path / "feed", "ignored string")) == [(1, 7)]


def test_lookup_table_is_broadcastable_and_rejects_schema_mismatch(spark):
    assert fits_broadcast(lookup_table(spark, [("a", 1)], "code string, n int"))
    with pytest.raises(ValueError):
        lookup_table(spark, [("a",)], "code string, n int")


def test_replacing_view_does_not_change_earlier_results(spark, frame):
    query = "SELECT n FROM numbers WHERE n > :least"
    first_df = sql(spark, query, {"least": 1}, numbers=frame("n int", 1, 2))
    second_df = sql(spark, query, {"least": 0}, numbers=frame("n int", 9))
    assert (values(first_df, "n"), values(second_df, "n")) == ([2], [9])


def test_read_lines_returns_file_name_line_number_and_text(spark, tmp_path):
    files = {
        "plain.csv": ["head", "", "  ", "é"],
        "a+b 100%.csv": [BYTE_ORDER_MARK + "head", "row"],
        "unterminated.csv": [BYTE_ORDER_MARK + "head"],
        "windows.csv": ["one", "two", "three"],
        "packed.csv.gz": ["head", BYTE_ORDER_MARK + "row"],
        "north/marked.csv.gz": [BYTE_ORDER_MARK + '"head', "row"],
        "north/plain.csv": ["other head"],
    }
    for name, lines in files.items():
        line_ending = {"unterminated.csv": "", "windows.csv": "\r\n"}.get(name, "\n")
        content = "".join(line + line_ending for line in lines).encode()
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert_rows(read_lines(spark, tmp_path), expected)


def test_file_names_are_relative_to_glob_base_path(spark, csv_file, tmp_path):
    north_path, _ = (
        csv_file(store, f"stores/{store}/orders.csv") for store in ("north", "south")
    )
    expected = [(f"{store}/orders.csv", 1, store) for store in ("north", "south")]
    assert_rows(read_lines(spark, f"{tmp_path}/stores/*/orders.csv"), expected)
    assert_rows(read_lines(spark, north_path), [("orders.csv", 1, "north")])


def test_line_numbers_are_contiguous_across_input_splits(spark, tmp_path):
    lines = [BYTE_ORDER_MARK + "head"] + [
        f"{n}," + "x" * (n % 50) for n in range(2_000)
    ]
    (tmp_path / "long.csv").write_text("\n".join(lines), encoding="utf-8")
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        lines_df = read_lines(spark, tmp_path)
    assert_rows(lines_df.select("line_no", "line_text"), enumerate(lines, 1))


@settings(max_examples=20)
@given(
    st.lists(
        st.lists(st.text('a ,"é', max_size=5), min_size=2, max_size=6), max_size=40
    )
)
def test_fields_round_trip_through_csv_writer(frame, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines_df = frame("line string", *buffer.getvalue().splitlines())
    fields_col = F.transform(split_fields("line"), unescape).alias("cells")
    assert values(lines_df.select(fields_col), "cells") == records


def test_malformed_quotes_are_literal_and_long_fields_are_not_truncated(frame):
    long_field = "x, " * 50_000
    lines_df = frame(
        "line string", '12" ruler,b', '"open,b', ' "a",', f'"{long_field}",""'
    )
    fields_df = lines_df.select(
        *(get_field(split_fields("line"), index).alias(str(index)) for index in (0, 1))
    )
    assert rows(fields_df) == [
        ('12" ruler', "b"),
        ('"open', "b"),
        (' "a"', None),
        (long_field, None),
    ]
