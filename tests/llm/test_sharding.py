"""Compare extendible hashing with a recursive bucket split in pure Python."""

import random

import pytest
from pyspark.sql import functions as F

from tallymill.llm.sharding import build_directory, write_shards
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows, rows


def split(items, max_bytes, prefix=""):
    if sum(size for _, _, size in items) <= max_bytes:
        return [(doc_id, f"s{prefix}") for doc_id, _, _ in items]
    buckets = {
        bit: [item for item in items if item[1][len(prefix)] == bit] for bit in "01"
    }
    return [
        row
        for bit, bucket in buckets.items()
        for row in split(bucket, max_bytes, prefix + bit)
    ]


def test_only_oversized_buckets_split(corpus):
    rng = random.Random(1)
    docs = corpus((i, "é" * rng.choice([0, 1, 5, 20, 20, 480])) for i in range(400))
    hashed = rows(docs.select("doc_id", F.xxhash64("doc_id"), F.octet_length("text")))
    directory = build_directory(docs, 1000)
    assert len(directory.levels) > 1
    expected = split([(i, f"{h % 2**64:064b}", size) for i, h, size in hashed], 1000)
    assert_rows(directory.assign(docs).select("doc_id", "shard"), expected)


def test_writes_all_edge_case_rows_to_size_limited_shards(corpus, tmp_path):
    pairs = [(7, "x" * size) for size in (10, 30, 50, 51, 90, 100) * 4]
    pairs += [(None, "no id" * 8)] * 5 + [
        (1, None),
        (2, ""),
        (3, "y" * 500_000),
        (4, "z"),
    ]
    docs = with_conflicting_columns(corpus(pairs)).withColumn("shard", F.lit(0))
    sharded_df = write_shards(docs, str(tmp_path / "shards"), 100)
    assert_rows(
        sharded_df.select("doc_id", "text", "slot"), [(*pair, "slot") for pair in pairs]
    )
    shards = rows(
        sharded_df.groupBy("shard").agg(F.sum(F.length("text")), F.count("*"))
    )
    assert all((size or 0) <= 100 or count == 1 for _, size, count in shards)
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == len(shards)


def test_small_and_empty_tables(corpus, tmp_path):
    docs = corpus([(1, "a"), (2, "b")])
    assert_rows(build_directory(docs).assign(docs), [(1, "a", "s"), (2, "b", "s")])
    assert write_shards(corpus([]), str(tmp_path / "none")).isEmpty()
    with pytest.raises(ValueError):
        build_directory(docs, 0)
