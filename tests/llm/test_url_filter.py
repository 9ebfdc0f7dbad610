"""Test site rules and compare mined rules with a brute-force search. All URLs are synthetic."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallymill.llm import url_filter
from tallymill.llm.url_filter import SiteRule, classify_pages, mine_rules
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows, values

LABELLED = "url string, blocked boolean"
PAGES = "page_id long, url string"


def reference_rules(examples, min_support, min_confidence):
    n_blocked = sum(blocked for _, blocked in examples)
    rules = {}
    itemsets = {
        c
        for tokens, _ in examples
        for n in range(1, 5)
        for c in combinations(tokens, n)
    }
    for itemset in itemsets:
        labels = [
            blocked for tokens, blocked in examples if set(itemset) <= set(tokens)
        ]
        support, confidence = sum(labels) / n_blocked, sum(labels) / len(labels)
        if support >= min_support and confidence >= min_confidence:
            rules[itemset] = support, confidence
    return [
        (list(itemset), support, confidence)
        for itemset, (support, confidence) in rules.items()
        if not any(
            set(other) < set(itemset) and rules[other][1] >= confidence
            for other in rules
        )
    ]


@pytest.mark.usefixtures("as_if_large")
def test_rules_and_verdicts_match_brute_force(frame):
    rng, urls, examples = random.Random(1), [], []
    for page_id in range(800):
        a, b, c, d = map(
            rng.choice, (["free", "my", "a"], ["bets", "mail", "b"], "cd", "ef")
        )
        blocked = (
            (a, b) == ("free", "bets")
            or (b, c, d) == ("b", "c", "e")
            or rng.random() < 0.03
        )
        urls.append(f"http://{a.upper()}-{b}/{c}/{page_id}?{d}=1#ignored")
        examples.append(
            (sorted([f"host:{a}", f"host:{b}", f"path:{c}", f"query:{d}"]), blocked)
        )
    labelled = [
        *zip(urls, (b for _, b in examples), strict=True),
        (None, False),
        (urls[0], None),
    ]
    rules = mine_rules(with_conflicting_columns(frame(LABELLED, *labelled)), 0.05, 0.9)
    expected = reference_rules(examples, 0.05, 0.9)
    assert ["host:bets", "host:free"] in [tokens for tokens, *_ in expected]
    assert_rows(rules.select("tokens", "support", "confidence"), expected)

    matches = [
        any(set(rule) <= set(tokens) for rule, *_ in expected) for tokens, _ in examples
    ]
    verdicts = classify_pages(frame(PAGES, *enumerate(urls)), rules).select(
        "page_id", "verdict"
    )
    assert_rows(
        verdicts, enumerate("block" if is_match else "allow" for is_match in matches)
    )


def test_site_rules_and_edge_case_rows(frame):
    long_path = (
        "/" + "/".join(map("".join, combinations("abcdefghijklmnop", 5))) + "/zz"
    )
    labelled = frame(LABELLED, *[(f"x://bad{long_path}", True)] * 3, ("x://bad/", True))
    site_rules = [
        SiteRule("block", "net", "/"),
        SiteRule("allow", "example.net", "/en/"),
    ]
    cases = [
        (
            1,
            "X://Bad.Example.NET/en/?b#c",
            "bad.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        (2, "http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        (3, "http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        (4, "http://a.net?to=http://b.org/", "a.net", "", None, "allow"),
        (5, "http://Énet/\n", "Énet", "/\n", None, "allow"),
        (6, "bad.net/", "", "", None, "allow"),
        (7, None, "", "", None, "allow"),
        (7, "", "", "", None, "allow"),
        (8, f"x://a{long_path}", "a", long_path, None, "block"),
        (None, "http://bad.org/", "bad.org", "/", None, "block"),
        (None, "http://bad.org/", "bad.org", "/", None, "block"),
    ]
    pages = with_conflicting_columns(frame(PAGES, *(case[:2] for case in cases)))
    classified_df = classify_pages(pages, mine_rules(labelled), site_rules).drop(
        "mined_rule", "confidence"
    )
    assert_rows(classified_df, [(case[0], *case[2:]) for case in cases])


@pytest.mark.usefixtures("as_if_large")
def test_duplicate_pages_are_spread_across_partitions(spark, frame):
    rules = mine_rules(frame(LABELLED, *[("x://bad/", True)] * 2))
    pages = spark.range(0, 30_000, 1, 16).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS page_id",
        "IF(id % 3 = 0, 'x://bad/', 'x://good/') AS url",
    )
    partition_counts = (
        classify_pages(pages, rules).groupBy("verdict", F.spark_partition_id()).count()
    )
    blocked_counts = values(partition_counts.filter("verdict = 'block'"), "count")
    assert sum(blocked_counts) == 10_000 and max(blocked_counts) < 6_000


def test_empty_tables(frame):
    rules = mine_rules(frame(LABELLED))
    assert rules.isEmpty() and classify_pages(frame(PAGES), rules).isEmpty()


def test_finds_pair_of_weak_tokens_among_more_predictive_tokens(frame):
    padding = "/".join("abcdefghijkl")
    labelled = [(f"x://free.bets/{padding}", True)] * 4 + [
        (f"x://other/{padding}", False)
    ] * 2
    labelled += [(f"x://{host}/{padding}", False) for host in ("free", "bets")]
    labelled += [("x://free/", False), ("x://bets/", False)] * 20
    rules = mine_rules(frame(LABELLED, *labelled))
    assert_rows(
        rules.select("tokens", "confidence"), [(["host:bets", "host:free"], 1.0)]
    )


@pytest.mark.parametrize("basket_tokens", [1, 3])
def test_rules_are_independent_of_basket_size(frame, monkeypatch, basket_tokens):
    monkeypatch.setattr(url_filter, "BASKET_TOKENS", basket_tokens)
    rng, labelled, examples = random.Random(2), [], []
    for _ in range(400):
        words = sorted(rng.sample("abcdefghi", rng.randrange(1, 8)))
        blocked = {*"ab"} <= {*words} or {*"cdef"} <= {*words} or rng.random() < 0.1
        labelled.append((f"x:///{'/'.join(words)}", blocked))
        examples.append(([f"path:{word}" for word in words], blocked))
    rules = mine_rules(frame(LABELLED, *labelled), 0.05, 0.7, max_tokens=4)
    assert_rows(
        rules.select("tokens", "support", "confidence"),
        reference_rules(examples, 0.05, 0.7),
    )
