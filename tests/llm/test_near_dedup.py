"""Compare near-duplicate detection with brute-force pairwise alignment."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from tallymill.llm import alignment, near_dedup
from tallymill.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from tallymill.llm.order_minhash import compute_lsh_buckets, hash_kmers
from tests.llm.support import (
    connected_components,
    random_words,
    word_ngrams,
    with_conflicting_columns,
)
from tests.support import assert_rows


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, left in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(target):
            row.append(
                min(prev_row[j + 1] + 1, row[j] + 1, prev_row[j] + (left != right))
            )
    return row[-1]


def brute_force_clusters(texts):
    edges = (
        (i, j)
        for (i, left), (j, right) in combinations(
            enumerate(word_ngrams(text, 5) for text in texts), 2
        )
        if set(left) & set(right)
        and 5 * edit_distance(left, right) <= max(len(left), len(right))
    )
    return list(connected_components(range(len(texts)), edges).values())


def test_banded_alignment_matches_full_edit_distance(monkeypatch):
    monkeypatch.setattr(alignment, "_FIRST_BAND", 1)
    monkeypatch.setattr(alignment, "_CELLS_AT_ONCE", 50)
    rng = np.random.default_rng(1)
    for _ in range(500):
        left, right = (rng.integers(3, size=rng.integers(50)) for _ in range(2))
        distance = edit_distance(left, right)
        assert alignment.is_within_edit_distance(left, right, int(distance))
        assert not alignment.is_within_edit_distance(left, right, int(distance) - 1)


def test_lsh_buckets_are_sensitive_to_order_and_repetition():
    rng = random.Random(1)
    parts = [" ".join(random_words(rng, 100)) for _ in range(8)]
    texts = [
        " ".join(variant) for variant in (parts, [*parts, "x"], parts[::-1], parts * 4)
    ]
    original, *variants = map(
        set, compute_lsh_buckets(hash_kmers(pa.array(texts), 5), 200, 4).to_pylist()
    )
    edited, reordered, repeated = (len(original & variant) for variant in variants)
    assert edited > 190 and reordered < 5 and repeated < 5
    assert (
        set(
            compute_lsh_buckets(hash_kmers(pa.array(texts[::-1]), 5), 200, 4)[3].as_py()
        )
        == original
    )


def test_clusters_match_brute_force(corpus, as_if_large, monkeypatch):
    monkeypatch.setattr(near_dedup, "PIVOT_GROWTH", 4)
    monkeypatch.setattr(near_dedup, "FIRST_ALIGNMENTS", 2)
    rng = random.Random(2)
    passage = random_words(rng, 40)
    stream = random_words(rng, 400)
    texts = [
        random_words(rng, rng.randrange(25))
        + passage
        + random_words(rng, rng.randrange(9))
        for _ in range(60)
    ]
    texts += [stream[start : start + 50] for start in rng.sample(range(350), 90)]
    for _ in range(15):
        words = random_words(rng, rng.randrange(20, 70), rng.choice([2, 5000]))
        for _ in range(5):
            pos = rng.randrange(len(words))
            words = (
                words[:pos]
                + random_words(rng, rng.randrange(6))
                + words[pos + rng.randrange(3) :]
            )
            texts.append(words)
    rng.shuffle(texts)
    clusters = brute_force_clusters(texts)
    expected = [
        (i, label, clusters.count(label), i == label)
        for i, label in enumerate(clusters)
    ]
    assert_rows(
        near_duplicate_classes(corpus(enumerate(map(" ".join, texts)))), expected
    )


def test_finds_all_short_text_pairs_at_similarity_threshold(corpus):
    rng, texts = random.Random(5), []
    for length in [9] * 200 + [*range(9, 24)] * 40:
        words = random_words(rng, length)
        n_edits = (length - 4) // 5
        texts += [" ".join(words), " ".join(words[:-n_edits] + ["other"] * n_edits)]
    result = near_duplicate_classes(corpus(enumerate(texts)))
    assert_rows(
        result.select("doc_id", "class_id"), [(i, i - i % 2) for i in range(len(texts))]
    )


def test_many_borderline_variants_require_few_alignments(corpus, monkeypatch):
    rng = random.Random(4)
    pair_counts = []
    original_verify = near_dedup._verified
    base_words = random_words(rng, 204)
    edits = [set(rng.sample(range(204), rng.randrange(3, 11))) for _ in range(900)]
    texts = [
        " ".join(
            f"own{doc_id}" if pos in positions else word
            for pos, word in enumerate(base_words)
        )
        for doc_id, positions in enumerate(edits)
    ]
    changed_kmers = [
        {pos - offset for pos in positions for offset in range(5)} & {*range(200)}
        for positions in edits
    ]
    edges = [
        (i, j)
        for i, j in combinations(range(900), 2)
        if len(changed_kmers[i] | changed_kmers[j]) <= 40
    ]

    def spy_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_dedup, "_verified", spy_verify)
    result = near_duplicate_classes(corpus(enumerate(texts)))
    assert_rows(
        result.select("doc_id", "class_id"),
        connected_components(range(900), edges).items(),
    )
    assert sum(pair_counts) < 5 * len(texts)


def test_edge_case_rows(corpus):
    long_doc = random_words(random.Random(3), 150_000)
    cases = [
        (1, None, 1, 2, True),
        (2, "", 1, 2, False),
        (3, "?!", 3, 1, True),
        (4, "Hello, world", 4, 4, True),
        (4, "Hello, world", 4, 4, False),
        (5, "hello world!", 4, 4, False),
        (None, "HELLO WORLD", 4, 4, False),
        (5, "world hello", 5, 1, True),
        (None, "no id", None, 1, True),
        (6, " ".join(["first", *long_doc]), 6, 2, True),
        (7, " ".join([*long_doc, "last"]), 6, 2, False),
        (8, " ".join(long_doc[:100_000] + long_doc[:99_999:-1]), 8, 1, True),
    ]
    docs = with_conflicting_columns(corpus(case[:2] for case in cases))
    assert_rows(near_duplicate_classes(docs), [(case[0], *case[2:]) for case in cases])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [case[:2] for case in cases if case[-1]],
    )


def test_empty_table(corpus):
    assert drop_near_duplicates(corpus([])).isEmpty()
