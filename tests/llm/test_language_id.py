"""Tests for language ID: the forward algorithm against brute force, and held-out accuracy."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm import language_id, queries
from tallymill.llm.lattice import Lattice, Trie
from tallymill.llm.tables import read_table
from tallymill.llm.vocabulary import read_pieces
from tallymill.llm.words import NON_SPACE, split_words
from tests.llm.support import with_conflicting_columns
from tests.support import rows

PIECES = [bytes([byte]) for byte in range(256)] + [
    b" a",
    b"ab",
    b"ba",
    b"aa",
    b" abab",
    b"bab",
]


def segmentations(text):
    if not text:
        return [[]]
    prefix_ids = [
        piece_id for piece_id, piece in enumerate(PIECES) if text.startswith(piece)
    ]
    return [
        [i, *rest] for i in prefix_ids for rest in segmentations(text[len(PIECES[i]) :])
    ]


def test_lattice_likelihoods_and_expected_counts_match_brute_force():
    piece_probs = np.random.default_rng(1).random(len(PIECES))
    words = [b"abab", b"a", b"bababaab", b"\x00\xffab", b"aba", b"aaaaaaa"]
    likelihoods, expected_counts = [], Counter()
    for word in words:
        paths = [
            (path, math.prod(piece_probs[path])) for path in segmentations(b" " + word)
        ]
        likelihoods.append(sum(weight for _, weight in paths))
        for path, weight in paths:
            for piece_id in path:
                expected_counts[piece_id] += weight / likelihoods[-1]

    lattice = Lattice(Trie(PIECES), pa.array(words))
    log_probs = np.log(piece_probs)[lattice.piece]
    assert np.exp(lattice.word_totals(log_probs)) == pytest.approx(likelihoods)
    actual = np.bincount(lattice.piece, lattice.edge_shares(log_probs), len(PIECES))
    assert actual == pytest.approx(
        [expected_counts[piece_id] for piece_id in range(len(PIECES))]
    )


def test_held_out_accuracy(spark, data_dir):
    docs_df = read_table(spark, str(data_dir), "documents")
    predictions_df = queries.predicted_languages(spark, str(data_dir)).join(
        docs_df, "doc_id"
    )
    held_out_rows = rows(
        predictions_df.filter("held_out"), "lang", "lang_pred", "score"
    )
    assert np.mean([lang == lang_pred for lang, lang_pred, _ in held_out_rows]) > 0.97
    assert all(0 <= score <= 1 for *_, score in held_out_rows)


def predict_languages(spark, model, df):
    return rows(
        df.select(language_id.predict_language(spark, model).alias("guess")), "guess.*"
    )


def test_fit_and_predict_handle_edge_cases(spark, corpus, frame):
    examples = [
        ("en", "the cat and the dog"),
        ("twin", "the cat and the dog"),
        (None, "猫 猫"),
    ]
    examples += [
        ("ja", "猫と犬がいます"),
        ("ja", "猫と犬がいます"),
        ("ja", None),
        ("ja", ""),
    ]
    examples = with_conflicting_columns(frame("lang string, text string", *examples))
    model = language_id.fit(examples, read_pieces())
    texts = [None, "", "12 + 34!", "THE DOG", "THE DOG", "犬と猫" * 500_000]
    texts.append("the " * 99 + "犬 " * 300_000)
    actual = predict_languages(
        spark, model, with_conflicting_columns(corpus((None, text) for text in texts))
    )
    assert [lang for lang, _ in actual] == ["und", "und", "und", "en", "en", "ja", "ja"]
    assert [score for _, score in actual] == pytest.approx(
        [0, 0, 0, 0.5, 0.5, 1, 1], abs=0.01
    )
    assert predict_languages(spark, model, corpus([])) == []
    assert predict_languages(spark, model, corpus([(1, None)])) == [("und", 0.0)]


def test_split_words_chunks_long_words_without_data_loss():
    words = split_words(pa.array(["ABcdefg hij", None, "k lmno"]), NON_SPACE, 3)
    assert words.values.to_pylist() == b"abc def g hij k lmn o".split()
    assert words.bounds.tolist() == [0, 4, 4, 7]


def test_predicts_undetermined_with_empty_training_set(spark, corpus, frame):
    model = language_id.fit(frame("lang string, text string"), PIECES)
    assert predict_languages(spark, model, corpus([(1, "word")])) == [("und", 0.0)]
