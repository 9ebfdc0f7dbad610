"""Compare the suffix tree model with a reference that stores full distributions in dictionaries."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallymill.llm import lm_scoring, queries, token_streams
from tallymill.llm.lm_scoring import Settings, fit, score
from tallymill.llm.suffix_tree import DISCOUNT
from tallymill.session import overridden
from tests.llm.support import reference_words, random_words, with_conflicting_columns
from tests.support import assert_rows, rows

END, UNKNOWN = "end", "unknown"
SETTINGS = Settings(min_context_count=8)


def tokenize(text):
    return [*reference_words(text, rb"[^\x20\x09-\x0D]+"), END]


def context_token_pairs(text):
    tokens = [END, *tokenize(text)]
    return [
        (tuple(tokens[max(i - 3, 0) : i]), tokens[i]) for i in range(1, len(tokens))
    ]


def reference_context_tree(texts):
    successor_counts = defaultdict(Counter)
    for history, token in (
        pair for text in texts for pair in context_token_pairs(text)
    ):
        for start in range(len(history) + 1):
            successor_counts[history[start:]][token] += 1
    root = successor_counts.pop(())
    smoothed_total = root.total() + len(root) + 1
    min_count = SETTINGS.min_successor_count
    probs = {(): {t: (root[t] + 1) / smoothed_total for t in [*root, UNKNOWN]}}
    retained = {()}
    for context, counts in sorted(
        successor_counts.items(), key=lambda item: len(item[0])
    ):
        if (total := counts.total()) >= SETTINGS.min_context_count:
            parent = probs[context[1:]]
            discounted = {
                t: (n - DISCOUNT) / total for t, n in counts.items() if n >= min_count
            }
            backoff = (1 - sum(discounted.values())) / (
                1 - sum(parent[t] for t in discounted)
            )
            probs[context] = {
                t: discounted.get(t, backoff * p) for t, p in parent.items()
            }
            assert sum(probs[context].values()) == pytest.approx(1)
            divergence = sum(
                p * math.log(p / parent[t]) for t, p in probs[context].items()
            )
            if divergence >= SETTINGS.min_divergence and divergence * total > len(
                discounted
            ):
                retained.update(context[start:] for start in range(len(context)))
    assert len(retained) < len(probs) and max(map(len, retained)) == 3
    return {context: probs[context] for context in retained}


def reference_scores(tree, text):
    n_known, base_score, context_score = 0, 0.0, 0.0
    for history, token in context_token_pairs(text):
        context = next(history[start:] for start in range(4) if history[start:] in tree)
        token = token if token in tree[()] else UNKNOWN
        n_known += token != UNKNOWN
        base_score += math.log10(tree[()][token])
        context_score += math.log10(tree[context][token])
    return len(tokenize(text)), n_known, base_score, context_score


def test_scores_match_reference_tree_including_edge_cases(corpus, as_if_large):
    rng = random.Random(1)
    phrases = ["a b c d", "e b c f", "A\tb", "É, é", "g\r\n"]

    def make_text():
        return " ".join(
            rng.choices(phrases + random_words(rng, 3, 600), k=rng.randrange(30))
        )

    training = [make_text() for _ in range(150)] + [
        None,
        "",
        "y" * 99 + " a",
        "y" * 99 + " a",
    ]
    docs = [
        *enumerate(
            training + [make_text() for _ in range(20)] + ["a b c new " * 50_000]
        )
    ]
    docs += [(None, "e b"), (None, "e b")]
    model = fit(with_conflicting_columns(corpus(enumerate(training))), SETTINGS)
    tree = reference_context_tree(training)
    assert model.n_tokens == sum(len(tokenize(text)) for text in training)
    assert sum(contexts.count() for contexts in model.contexts) == len(tree) - 1
    expected = [(doc_id, *reference_scores(tree, text)) for doc_id, text in docs]
    assert_rows(score(with_conflicting_columns(corpus(docs)), model), expected)


def test_learns_rare_contexts_and_long_words_in_large_corpus(corpus):
    phrases = ["open sesame", "y" * 99 + " z"]
    model = fit(
        corpus(enumerate(["a " * 100_000] * 32 + phrases * 10)), Settings(max_depth=1)
    )
    expected = math.log10((10 - DISCOUNT) / 52 * ((10 - DISCOUNT) / 10) ** 2)
    scores = score(corpus(enumerate(phrases)), model).select("doc_id", "score")
    assert_rows(scores, [(0, expected), (1, expected)])


def test_retains_only_model_and_score_checkpoints(spark, corpus, tmp_path):
    docs = corpus(enumerate(["a b c d", "e b c f"] * 10))
    with overridden(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with overridden(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            model = fit(docs, Settings(max_depth=1))
            scores = score(docs, model)
    expected = {
        file
        for df in (*model.levels, *model.contexts, scores)
        for file in df.inputFiles()
    }
    assert {file.as_uri() for file in tmp_path.rglob("*.parquet")} == expected
    assert_rows(scores.select("doc_id", "n_known"), [(i, 5) for i in range(20)])


def test_long_words_increase_bucket_count(corpus, monkeypatch):
    monkeypatch.setattr(token_streams, "WORD_BYTES_PER_BUCKET", 1000)
    model = fit(corpus((i, f"{i:04}" * 250) for i in range(300)), Settings(max_depth=0))
    assert model.n_buckets >= 300
    scores = score(corpus([(1, "0007" * 250 + " new")]), model)
    expected = math.log10(2 * 1 * 301 / 902**3)
    assert_rows(scores, [(1, 3, 2, expected, expected)])


def test_scoring_in_halves_returns_each_row_once(corpus, monkeypatch):
    monkeypatch.setattr(lm_scoring, "HALVES_FROM_TOKENS", 1)
    docs = corpus(enumerate(["open sesame"] * 10)).repartition(10)
    expected = math.log10(((10 - DISCOUNT) / 10) ** 3)
    scores = score(docs, fit(docs, Settings(max_depth=1))).select("doc_id", "score")
    assert_rows(scores, [(i, expected) for i in range(10)])


def test_training_emits_ngrams_once_per_level(corpus, written_plans):
    model = fit(corpus(enumerate(["a b c d", "e b c f"] * 10)), Settings(max_depth=2))
    n_passes = sum(plan.count("MapInArrow requests") for plan in written_plans)
    assert n_passes == len(model.levels) == 3


def test_ngram_keys_with_same_high_bits_do_not_collide(corpus, monkeypatch):
    monkeypatch.setattr(token_streams, "_SCATTER", np.uint64(1))
    docs = corpus(enumerate(["open sesame"] * 10))
    expected = math.log10(((10 - DISCOUNT) / 10) ** 3)
    scores = score(docs, fit(docs, Settings(max_depth=1))).select("doc_id", "score")
    assert_rows(scores, [(i, expected) for i in range(10)])


def test_word_bucket_is_independent_of_surrounding_words(corpus):
    texts = [" ".join(map(str, range(0, 6000, step))) for step in (1, 2, 3, 5, 7, 1000)]
    model = fit(corpus(enumerate(texts)), Settings(max_depth=0))
    counts = Counter(" ".join(texts).encode().split()) | Counter(
        {token_streams.END: len(texts)}
    )
    actual = [
        (bytes(key), n) for key, n in model.levels[0].select("key", "count").collect()
    ]
    assert sorted(actual) == sorted(counts.items())


def test_empty_and_tiny_tables(corpus):
    model = fit(corpus([]))
    assert_rows(score(corpus([(1, "a b")]), model), [(1, 3, 0, 0.0, 0.0)])
    assert score(corpus([]), fit(corpus((i, str(i)) for i in range(20)))).isEmpty()


def test_contexts_improve_held_out_scores(spark, data_dir):
    held_out_df = queries.language_model_scores(spark, str(data_dir)).filter("held_out")
    ((context_score, base_score),) = rows(
        held_out_df.groupBy().sum("score", "base_score")
    )
    assert base_score < context_score < 0
