"""Tests for exact deduplication and its Bloom filters."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tallymill.llm import bloom, queries
from tallymill.llm.exact_dedup import drop_exact_duplicates, duplicate_groups
from tests.llm.support import with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows, physical_plan, sql_file_path

LONG_TEXT = "x" * 2_000_000
# doc_id, text, keep_id, group_size, kept
CASES = [
    (1, "a", 3, 3, False),
    (3, "a", 3, 3, True),
    (None, "a", 3, 3, False),
    (4, "A", 4, 1, True),
    (5, "a ", 5, 1, True),
    (6, None, 7, 2, False),
    (7, "", 7, 2, True),
    (8, "twice", 8, 2, True),
    (8, "twice", 8, 2, False),
    (8, "same id", 8, 1, True),
    (None, "no id", None, 2, True),
    (None, "no id", None, 2, False),
    (9, LONG_TEXT + "a", 9, 1, True),
    (10, LONG_TEXT + "b", 10, 1, True),
]


@pytest.fixture
def docs(corpus):
    return with_conflicting_columns(corpus(case[:2] for case in CASES))


def test_duplicate_groups_handles_edge_cases(docs):
    expected = [
        (i, *rest, sha256((text or "").encode()).hexdigest())
        for i, text, *rest in CASES
    ]
    assert_rows(duplicate_groups(docs), expected)


def test_dedup_keeps_one_row_per_text_and_preserves_columns(docs):
    deduped = drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns
    assert_rows(
        deduped.select("doc_id", "text", "key"),
        [(*c[:2], "key") for c in CASES if c[-1]],
    )


def test_empty_table(corpus):
    assert (
        duplicate_groups(corpus([])).isEmpty()
        and drop_exact_duplicates(corpus([])).isEmpty()
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    value_col = F.expr(
        "CASE WHEN id < 5001 THEN 0 WHEN id < 6000 THEN id DIV 3 ELSE id END"
    )
    df = (
        spark.range(30_000)
        .union(spark.range(6000, 7000))
        .select(value_col.alias("value"))
    )
    unique_df, candidates_df = bloom.build_duplicate_filter(
        df, F.xxhash64("value")
    ).split(df, F.xxhash64("value"))
    assert unique_df.where("value < 7000").isEmpty()
    assert candidates_df.where("value >= 7000").count() < 0.03 * 23_000
    assert "hashpartitioning" not in physical_plan(unique_df)


def test_dedup_is_correct_with_saturated_bloom_filter(corpus):
    deduped = drop_exact_duplicates(
        corpus((i, str(i % 300)) for i in range(400)), max_blocks=1
    )
    assert_rows(deduped.select("doc_id"), [(i,) for i in range(100, 400)])


def test_query_matches_reference_sql_without_python_udfs(spark, any_data_dir):
    df = queries.exact_duplicate_groups(spark, str(any_data_dir))
    assert_matches_sql(
        df, sql_file_path(queries.exact_duplicate_groups).read_text(), any_data_dir
    )
    assert not any(
        operator in physical_plan(df) for operator in ("Python", "Arrow", "Pandas")
    )
