"""Tests for batch tables and report writers."""

from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from tallymill.operators.aggregates import roll_up
from tallymill.sinks.manifests import ManifestLog
from tallymill.sinks.reports import write_reports
from tallymill.sinks.tables import BatchTable
from tallymill.sources.files import SourceSpec, read_source
from tests.support import assert_rows, day, rows, utc

SCHEMA = "key string, n bigint"


def _sum_by_key(df):
    return roll_up(df, "key", "n")


@pytest.fixture
def table(spark, tmp_path):
    return BatchTable(
        spark, str(tmp_path / "totals"), SCHEMA, _sum_by_key, max_folders=2
    )


def test_new_table_is_empty(table):
    assert table.read().dtypes == [("key", "string"), ("n", "bigint")]
    assert rows(table.read()) == []


def test_add_is_idempotent_per_batch_id(table, frame):
    for batch_id in ["a", "a-1", "a"]:
        table.add(frame(SCHEMA, ("x", 1), ("x", 2), (None, None)), batch_id)
    assert_rows(table.read(), [("x", 6), (None, None)])


def _basenames(paths):
    return {path.rpartition("/")[2] for path in paths}


def _input_dirs(table):
    return _basenames(file.rpartition("/")[0] for file in table.read().inputFiles())


def test_compaction_supersedes_batches_but_retains_their_ids(table, frame):
    for batch_id in "abcda":
        table.add(frame(SCHEMA, ("x", 1)), batch_id)
    assert _input_dirs(table) == {"00000004-merged-1", "00000005-batch-d"}
    assert len(_basenames(table.superseded_folders())) == 3
    assert rows(table.read()) == [("x", 4)]


def test_compacts_small_batches_without_rewriting_large_batch(spark, table, frame):
    table.add(spark.range(50_000).selectExpr("string(id) AS key", "1 AS n"), "history")
    for batch_id in "abc":
        table.add(frame(SCHEMA, ("7", 1)), batch_id)
    assert _input_dirs(table) == {"00000001-batch-history", "00000006-merged-2"}
    assert rows(table.read().filter("n > 1")) == [("7", 4)]


def test_compacted_table_is_plain_parquet_with_one_row_per_key(spark, table, frame):
    for batch_id in "ab":
        table.add(frame(SCHEMA, ("x", 1)), batch_id)
        table.compact()
    table.compact()
    assert _input_dirs(table) == {"00000003-merged-1"}
    assert rows(spark.read.parquet(f"{table.path}/00000003-merged-1")) == [("x", 2)]


def test_failed_write_is_not_committed_and_retry_succeeds(table, frame):
    table.add(frame(SCHEMA, ("x", 1)), "first")
    second_batch_df = frame(SCHEMA, ("x", 10)).repartition(2)
    with pytest.raises(PySparkException):
        table.add(second_batch_df.filter(F.raise_error("key").isNull()), "second")
    assert rows(table.read()) == [("x", 1)]
    table.add(second_batch_df, "second")
    assert rows(table.read()) == [("x", 11)]


def test_ignores_files_without_success_marker(table, frame):
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    frame(SCHEMA, ("x", 99)).write.options(**no_marker_options).parquet(
        f"{table.path}/00000001-batch-a"
    )
    assert not table.holds("a")
    table.add(frame(SCHEMA, ("x", 1)), "a")
    assert rows(table.read()) == [("x", 1)]


def test_unkeyed_table_compacts_without_listing_history(spark, frame, tmp_path):
    table = BatchTable(spark, str(tmp_path / "events"), SCHEMA, max_folders=3)
    table.add(frame(SCHEMA, ("x", 0)), "0")
    with patch("tallymill.sinks.tables.matching_paths", side_effect=AssertionError):
        for batch_number in [*range(12), 3, 11]:
            table.add(frame(SCHEMA, ("x", batch_number)), str(batch_number))
        assert len(_input_dirs(table)) <= 3
        assert_rows(table.read(), [("x", batch_number) for batch_number in range(12)])


def test_retry_recovers_from_failure_between_write_and_manifest_commit(table, frame):
    for batch_id in "ab":
        with patch.object(ManifestLog, "append", side_effect=OSError), pytest.raises(
            OSError
        ):
            table.add(frame(SCHEMA, ("x", 1)), batch_id)
        table.add(frame(SCHEMA, ("x", 1)), batch_id)
        table.add(frame(SCHEMA, ("x", 10)), f"after-{batch_id}")
    table.add(frame(SCHEMA, ("x", 1)), "a")
    assert rows(table.read()) == [("x", 22)]


def test_read_snapshot_is_isolated_from_later_batches(table, frame):
    table.add(frame(SCHEMA, ("x", 1)), "a")
    snapshot_df = table.read()
    for batch_id in "bc":
        table.add(frame(SCHEMA, ("x", 1)), batch_id)
    assert rows(snapshot_df) == [("x", 1)]


@pytest.mark.parametrize("batch_id", ["", "a/b", "*"])
def test_rejects_invalid_batch_ids(table, frame, batch_id):
    with pytest.raises(ValueError, match="batch id"):
        table.add(frame(SCHEMA), batch_id)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_reports_round_trip(spark, frame, tmp_path, file_format):
    row = (' a, "b" ', day("2025-03-01"), utc("2025-03-01 01:02:03"), 1.5)
    report_df = frame("note string, day date, at timestamp, x double", row)
    (path,) = write_reports(
        {"notes": report_df}, str(tmp_path), file_format=file_format
    )
    assert rows(read_source(spark, path)) == [row]


def test_csv_round_trip_preserves_special_characters_and_nulls(spark, frame, tmp_path):
    texts = ["", None, '""', 'a "b", c', "two\nlines", "ends in \\", '\\", ', " ", "#"]
    report_df = frame("n int, note string", *enumerate(texts))
    (path,) = write_reports({"notes": report_df}, str(tmp_path), file_format="csv")
    assert_rows(read_source(spark, SourceSpec(path, multiline=True)), enumerate(texts))


def test_write_reports_rejects_existing_paths_and_unknown_names(frame, tmp_path):
    reports = {"counts": frame(SCHEMA, ("x", 1))}
    write_reports(reports, str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        write_reports(reports, str(tmp_path))
    with pytest.raises(ValueError, match="there are counts"):
        write_reports(reports, str(tmp_path), ["totals"])
