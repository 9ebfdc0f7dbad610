"""Tests for decontamination, comparing the positional index with a brute-force search."""

import random

import pyarrow.parquet as pq
import pytest

from tallymill.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_matches,
    materialize_index,
)
from tallymill.llm.postings import build_index
from tests.llm.support import reference_words, random_words, with_conflicting_columns
from tests.support import assert_rows, rows

PASSAGE = "one two three four five six seven eight nine ten eleven"


def reference_matches(docs, items, window, slop):
    for item_id, item_text in items:
        item_words = reference_words(item_text)
        n = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)
        } - {()}
        for doc_id, words in ((doc_id, reference_words(text)) for doc_id, text in docs):
            for ngram in ngrams:
                for start in (i for i, word in enumerate(words) if word == ngram[0]):
                    span = iter(enumerate(words[start : start + n + slop], start + 1))
                    ends = [
                        next((i for i, word in span if word == term), None)
                        for term in ngram
                    ]
                    if ends[-1]:
                        yield doc_id, str(item_id), start, ends[-1], ends[
                            -1
                        ] - start == n


@pytest.fixture
def benchmark(corpus):
    return lambda items: corpus(items).toDF("item_id", "text")


@pytest.mark.parametrize("slop", [0, 2])
def test_matches_equal_brute_force_across_segments_and_blocks(corpus, benchmark, slop):
    rng = random.Random(slop)
    docs = [(i, " ".join(random_words(rng, rng.randrange(60), 5))) for i in range(60)]
    items = [(i, " ".join(random_words(rng, i, 6))) for i in range(12)]
    df = find_matches(
        build_index(corpus(docs), 500), benchmark(items), 4, slop, block_bytes=120
    )
    actual = set(rows(df, "key.doc_id", "item_id", "start", "end", "exact"))
    assert actual == set(reference_matches(docs, items, 4, slop))


def test_benchmark_is_not_collected_or_broadcast(
    corpus, benchmark, monkeypatch, written_plans
):
    index_df = build_index(corpus([(1, PASSAGE)]))
    items_df = benchmark(enumerate(PASSAGE.split()))
    with monkeypatch.context() as patch:
        for method in ("toLocalIterator", "toArrow", "toPandas"):
            patch.setattr(
                type(items_df), method, lambda *_: pytest.fail("the items were fetched")
            )
        matches_df = find_matches(index_df, items_df, block_bytes=20)
    assert_rows(matches_df.select("item_id", "start"), [(str(i), i) for i in range(11)])
    assert "Broadcast" not in "".join(written_plans)


def test_large_partition_is_stored_and_searched_in_segments(spark, benchmark):
    filler_sql = "array_join(sequence(id * 50000, id * 50000 + 49999), ' ')"
    text = f"concat_ws(' ', {filler_sql}, '{PASSAGE}') AS text"
    index_df = materialize_index(
        spark.range(40, numPartitions=1).selectExpr("id AS doc_id", text)
    )
    (index_file,) = index_df.inputFiles()
    metadata = pq.read_metadata(index_file)
    assert metadata.num_row_groups == metadata.num_rows > 2
    matches_df = find_matches(index_df, benchmark([(1, PASSAGE)]), window=11)
    assert_rows(
        matches_df.select("key.doc_id", "start"), [(i, 50_000) for i in range(40)]
    )


def test_report_and_filter_handle_edge_cases(corpus, benchmark):
    items = [
        (9, PASSAGE),
        (9, PASSAGE),
        (10, "Eleven!"),
        (11, None),
        (12, "?"),
        (None, "Été"),
    ]
    cases = [
        (1, f"so: {PASSAGE.upper().replace(' ', ', ')}.", 12, 11, ["10", "9"], []),
        (2, "one two three four five and six seven eight nine ten", 11, 0, [], ["9"]),
        (3, "one two three four five", 5, 0, [], []),
        (3, "one two three four five", 5, 0, [], []),
        (4, "six seven eight nine ten", 5, 0, [], []),
        (5, None, 0, 0, [], []),
        (6, "", 0, 0, [], []),
        (7, "filler " * 400_000 + PASSAGE, 400_011, 11, ["10", "9"], []),
        (None, "Été", 1, 1, [""], []),
        (None, "été", 1, 0, [], []),
    ]
    docs_df = with_conflicting_columns(corpus(case[:2] for case in cases))
    items = with_conflicting_columns(benchmark(items))
    assert_rows(
        contamination_report(docs_df, items), [(case[0], *case[2:]) for case in cases]
    )
    clean_df = drop_contaminated(docs_df, items)
    assert clean_df.columns == docs_df.columns
    assert_rows(
        clean_df.select("doc_id", "text"), [case[:2] for case in cases if not case[3]]
    )


def test_empty_tables(corpus, benchmark):
    assert contamination_report(corpus([]), benchmark([(1, PASSAGE)])).isEmpty()
    assert_rows(
        contamination_report(corpus([(1, "a b")]), benchmark([])), [(1, 2, 0, [], [])]
    )
    assert_rows(
        drop_contaminated(corpus([(1, None)]), benchmark([(1, "a")])), [(1, None)]
    )
