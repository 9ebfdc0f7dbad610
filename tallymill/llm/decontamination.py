"""Detect benchmark contamination in a training corpus using a positional inverted index.

A benchmark has the columns `item_id` and `text`. Each item is split into phrases: n-grams of
`window` words, or the whole item if it is shorter. An exact match has the same words consecutively
in a document; a proximity match allows up to `slop` other words between them. Matching ignores
case (A-Z) and ASCII punctuation.

Null and empty texts have no words and never match; long texts are not truncated. Each document row
is evaluated on its own text, even if its id is null or duplicated. Benchmark rows with the same id
form one item, and a null item id is treated as an empty string. An empty benchmark flags no
documents, and an empty corpus produces an empty result.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.batches import slice_by_size, concat_ranges, limit_arrow_batch_bytes
from tallymill.llm.postings import Segment, build_index
from tallymill.llm.rows import text_or_empty, drop_rows_by_key
from tallymill.llm.words import ALPHANUMERIC, split_words
from tallymill.operators.joins import join
from tallymill.plans.scratch import LARGE_ROW_WRITE_OPTIONS, materialize
from tallymill.session import overridden

WINDOW, SLOP = 10, 2
# Approximate size of a benchmark block. Every index segment is searched against every block.
BLOCK_BYTES = 16 * 2**20
PHRASES_PER_BATCH = 2**17
# Spark's Parquet reader batches by row count, regardless of text size.
DOCUMENTS_PER_BATCH = 128

_READER_BATCH_SIZE_SETTING = "spark.sql.parquet.columnarReaderBatchSize"
_PHRASE_BATCH_TYPE = pa.struct({"width": pa.int64(), "places": pa.binary()})


def _iter_distinct_phrases(
    codes: np.ndarray, n_terms: int, item_offsets: np.ndarray, window: int
) -> Iterator[dict]:
    """Yield batches of equal-width phrases as a width plus packed item indices and starts."""
    lengths = np.diff(item_offsets)
    widths = np.minimum(lengths, window)
    for width in np.unique(widths[widths > 0]):
        item_idx = np.flatnonzero(widths == width)
        counts = lengths[item_idx] - width + 1
        starts = concat_ranges(item_offsets[item_idx], counts)
        item_idx = np.repeat(item_idx, counts)
        phrase_ids = item_idx
        for offset in range(width):
            phrase_ids = pd.factorize(phrase_ids * n_terms + codes[starts + offset])[0]
        unique_idx = np.unique(phrase_ids, return_index=True)[1]
        for batch in np.split(
            unique_idx, range(PHRASES_PER_BATCH, len(unique_idx), PHRASES_PER_BATCH)
        ):
            positions = np.array([item_idx[batch], starts[batch]], "<i4")
            yield {"width": int(width), "places": positions.tobytes()}


def _build_benchmark_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Materialize one row per block of items, with words dictionary-encoded per block."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        partition = pa.Table.from_batches(batches)
        for block_slice in slice_by_size(partition["size"].to_numpy(), block_bytes):
            words = split_words(
                partition["text"][block_slice].combine_chunks(), ALPHANUMERIC
            )
            encoded = words.values.dictionary_encode()
            terms = encoded.dictionary.cast(pa.binary())
            codes = encoded.indices.to_numpy()
            if phrases := list(
                _iter_distinct_phrases(codes, len(terms), words.bounds, window)
            ):
                yield pa.record_batch(
                    {
                        "ids": [partition["item_id"][block_slice].to_pylist()],
                        "terms": pa.ListArray.from_arrays([0, len(terms)], terms),
                        "codes": [codes.astype("<i4").tobytes()],
                        "phrases": pa.array([phrases], pa.list_(_PHRASE_BATCH_TYPE)),
                    }
                )

    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items = benchmark.select(
        item_id, text_or_empty().cast("binary").alias("text")
    ).distinct()
    items = items.withColumn("size", F.octet_length("item_id") + F.octet_length("text"))
    n_blocks = (items.agg(F.sum("size")).first()[0] or 0) // block_bytes + 1
    blocks = items.repartition(n_blocks).mapInArrow(
        encode_partition,
        "ids array<string>, terms array<binary>, codes binary, "
        "phrases array<struct<width: long, places: binary>>",
    )
    with overridden(benchmark.sparkSession, {"spark.sql.files.maxRecordsPerFile": "1"}):
        return materialize(blocks, "phrase-blocks")


def _iter_segment_matches(
    segment: Segment, block: pa.StructScalar, slop: int
) -> Iterator[pa.RecordBatch]:
    codes = np.frombuffer(block["codes"].as_buffer(), "<i4")
    term_ids = segment.term_numbers(block["terms"].values)[codes]
    for phrases in block["phrases"].values:
        width = phrases["width"].as_py()
        item_idx, starts = np.frombuffer(phrases["places"].as_buffer(), "<i4").reshape(
            2, -1
        )
        for matches in segment.search(
            term_ids[starts[:, None] + np.arange(width)], slop
        ):
            doc_starts = segment.document_bounds[matches.document]
            yield pa.record_batch(
                {
                    "key": segment.keys.take(matches.document),
                    "item_id": block["ids"].values.take(item_idx[matches.phrase]),
                    "start": matches.start - doc_starts,
                    "end": matches.end - doc_starts,
                    "exact": matches.end - matches.start == width,
                }
            )


def _search_index(index: DataFrame, blocks: DataFrame, slop: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                yield from _iter_segment_matches(Segment(row), row["block"], slop)

    # This hint lets tasks read the blocks directly; a broadcast would collect them on the driver.
    blocks = blocks.select(F.struct("*").alias("block")).hint("shuffle_replicate_nl")
    key_type = index.schema["keys"].dataType.elementType.simpleString()
    schema = f"key {key_type}, item_id string, start long, end long, exact boolean"
    with limit_arrow_batch_bytes(index.sparkSession), overridden(
        index.sparkSession, {_READER_BATCH_SIZE_SETTING: "1"}
    ):
        return materialize(
            index.crossJoin(blocks).mapInArrow(search_partition, schema),
            "phrase-matches",
        )


def materialize_index(docs: DataFrame) -> DataFrame:
    """Build the document index and materialize it for the lifetime of the application.

    Tasks write and read one segment at a time, so memory usage does not grow with input size.
    """
    spark = docs.sparkSession
    with limit_arrow_batch_bytes(spark), overridden(
        spark, {_READER_BATCH_SIZE_SETTING: str(DOCUMENTS_PER_BATCH)}
    ):
        return materialize(
            build_index(docs), "positional-index", **LARGE_ROW_WRITE_OPTIONS
        )


def find_matches(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    slop: int = SLOP,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per benchmark phrase occurrence in an index from `postings.build_index`.

    `key` contains the `doc_id`, and `item_id` is cast to string. The match spans the zero-based
    word positions `[start, end)`. `exact` is false for a proximity match.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be positive and slop must not be negative")
    return _search_index(
        index, _build_benchmark_blocks(benchmark, window, block_bytes), slop
    )


def compute_coverage(index: DataFrame, matches: DataFrame) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `items` and `near_items` for each indexed row.

    `n_hit` counts the words covered by any exact match. `items` lists the item ids with an exact
    match and `near_items` those with only proximity matches, both sorted lexicographically.
    """
    # Duplicate rows have identical matches. Deduplicate first to avoid skewed window partitions.
    matches = matches.distinct()
    is_exact = F.col("exact")
    preceding_rows = (
        Window.partitionBy("key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    uncovered_start = F.greatest(
        "start", F.max(F.when(is_exact, F.col("end"))).over(preceding_rows)
    )
    new_words = F.when(is_exact, F.greatest(F.col("end") - uncovered_start, F.lit(0)))
    match_stats = (
        matches.withColumn("new_words", new_words)
        .groupBy("key")
        .agg(
            F.sum("new_words").alias("n_hit"),
            F.collect_set(F.when(is_exact, F.col("item_id"))).alias("items"),
            F.collect_set("item_id").alias("all_items"),
        )
    )

    doc_lengths = index.select(F.inline(F.arrays_zip("keys", "lengths"))).toDF(
        "key", "n_words"
    )
    empty_array = F.array().cast("array<string>")
    return join(doc_lengths, match_stats, "key", "left", unique_right=True).select(
        "key.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.sort_array(F.coalesce("items", empty_array)).alias("items"),
        F.sort_array(
            F.coalesce(F.array_except("all_items", "items"), empty_array)
        ).alias("near_items"),
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = SLOP
) -> DataFrame:
    """Index the documents and report their benchmark overlap; see `compute_coverage`."""
    index = materialize_index(docs)
    return compute_coverage(index, find_matches(index, benchmark, window, slop))


def drop_matched(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop documents that appear in `matches`, preserving all columns."""
    return drop_rows_by_key(docs, matches.select("key").distinct())


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = 0
) -> DataFrame:
    """Drop documents with a benchmark match (exact only by default), preserving all columns."""
    return drop_matched(
        docs, find_matches(materialize_index(docs), benchmark, window, slop)
    )
