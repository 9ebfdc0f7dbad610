"""Compare the standard corpus reports with pure Python references over the full stored tables."""

import math
import re
import struct
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations

import numpy as np
import pytest

from tallymill.llm import queries
from tallymill.llm.alignment import is_within_edit_distance
from tests.llm.support import (
    connected_components,
    reference_encoding,
    reference_words,
    word_ngrams,
)
from tests.support import assert_rows, duckdb_rows


@pytest.fixture
def texts(any_data_dir):
    return dict(
        duckdb_rows("SELECT doc_id, coalesce(text, '') FROM documents", any_data_dir)
    )


def digest(data):
    return sha256(data).hexdigest()


def test_contamination(spark, any_data_dir, texts):
    items_by_ngram = defaultdict(set)
    for item_id, text in duckdb_rows(
        "SELECT item_id, text FROM benchmark", any_data_dir
    ):
        for ngram in word_ngrams(reference_words(text), 10):
            items_by_ngram[ngram].add(str(item_id))
    ngram_sizes = set(map(len, items_by_ngram))

    def build_expected_row(doc_id, words):
        matched_positions, item_ids = set(), set()
        for size in ngram_sizes:
            for start, doc_ngram in enumerate(word_ngrams(words, size)):
                if doc_ngram in items_by_ngram:
                    matched_positions.update(range(start, start + len(doc_ngram)))
                    item_ids |= items_by_ngram[doc_ngram]
        ids_digest = digest(",".join(sorted(item_ids)).encode())
        return (
            doc_id,
            len(words),
            len(matched_positions),
            len(item_ids),
            ids_digest,
            bool(matched_positions),
        )

    result = queries.benchmark_contamination(spark, str(any_data_dir)).drop(
        "n_near_items"
    )
    assert_rows(
        result,
        [
            build_expected_row(doc_id, reference_words(text))
            for doc_id, text in texts.items()
        ],
    )


def test_tokens(spark, any_data_dir, texts):
    encoded = map(reference_encoding().encode_ordinary, texts.values())
    expected = [
        (
            doc_id,
            len(ids),
            digest(struct.pack(f"<{len(ids)}I", *ids)),
            digest(text.encode()),
        )
        for (doc_id, text), ids in zip(texts.items(), encoded, strict=True)
    ]
    assert_rows(queries.token_digests(spark, str(any_data_dir)), expected)


def test_shards_contain_all_documents(spark, any_data_dir, texts):
    result = queries.document_shards(spark, str(any_data_dir)).select(
        "doc_id", "text_sha256"
    )
    assert_rows(
        result, [(doc_id, digest(text.encode())) for doc_id, text in texts.items()]
    )


def test_unigram_scores(spark, any_data_dir, texts):
    tokens_by_doc = {
        i: [*reference_words(text, rb"[^\x20\x09-\x0D]+"), "end"]
        for i, text in texts.items()
    }
    held_out_ids = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(
        token for i in texts.keys() - held_out_ids for token in tokens_by_doc[i]
    )
    total = counts.total()
    expected = [
        (
            *(
                i,
                i in held_out_ids,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
            ),
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for i, tokens in tokens_by_doc.items()
    ]
    assert_rows(
        queries.language_model_scores(spark, str(any_data_dir)).drop("score"), expected
    )


def test_near_duplicates_match_alignment_of_all_overlapping_pairs(
    spark, any_data_dir, texts, written_plans
):
    kmer_ids = {}
    docs_by_kmer = defaultdict(set)
    sequences = {}
    for doc_id, text in texts.items():
        kmers = word_ngrams(reference_words(text), 5) or [text]
        sequences[doc_id] = np.array(
            [kmer_ids.setdefault(kmer, len(kmer_ids)) for kmer in kmers]
        )
        for kmer in kmers:
            docs_by_kmer[kmer].add(doc_id)

    def is_similar(pair):
        left, right = (sequences[doc_id] for doc_id in pair)
        return is_within_edit_distance(left, right, max(len(left), len(right)) // 5)

    pairs = {
        pair for ids in docs_by_kmer.values() for pair in combinations(sorted(ids), 2)
    }
    result = queries.near_duplicate_classes(spark, str(any_data_dir)).select(
        "doc_id", "class_id"
    )
    assert_rows(result, connected_components(texts, filter(is_similar, pairs)).items())
    assert not re.search("CartesianProduct|NestedLoop", "".join(written_plans))
