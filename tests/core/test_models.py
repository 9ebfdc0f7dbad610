"""Tests for sigma clipping, quantiles, clustering and likelihood models.

Results are checked against pure Python reference implementations and holdout data.
"""

import math
import random
import statistics
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallymill.models.clipping import clipped_statistics
from tallymill.models.clusters import add_clusters
from tallymill.models.likelihood import fit_likelihood
from tallymill.models.quantiles import integer_quantiles
from tests.quality import assert_good_clusters, log_loss
from tests.support import assert_rows, rows, values


def _reference_sigma_clip(samples):
    remaining = list(samples)
    while True:
        mean = Fraction(sum(remaining), len(remaining))
        variance = sum((x - mean) ** 2 for x in remaining) / len(remaining)
        inliers = [x for x in remaining if (x - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(remaining):
            return (
                len(remaining),
                len(samples) - len(remaining),
                float(mean),
                statistics.pstdev(remaining),
            )
        remaining = inliers


def test_clipping_iterates_until_convergence(frame):
    groups = {
        "cascade": [*range(40, 60)] * 3 + [100, 1_000, 10_000, 100_000, -5_000],
        "on the limit": [50] * 9 + [61],
        "just beyond": [50] * 10 + [61],
        "constant": [7] * 5,
        "far from zero": [2_000_000_000 + x for x in [0, 1, 2] * 20 + [30]],
        None: [3],
    }
    records = [(name, x) for name, samples in groups.items() for x in [*samples, None]]
    df = frame("city string, ms int", *records, ("no values", None))
    expected = [
        (name, *_reference_sigma_clip(samples)) for name, samples in groups.items()
    ]
    assert_rows(clipped_statistics(df, "city", "ms"), expected)


@pytest.mark.usefixtures("as_if_large")
def test_clipping_handles_high_cardinality_group(frame):
    samples = [*range(70_000), 150_000, 10**9]
    df = frame("city string, ms int", *(("wide", x) for x in samples))
    expected = ("wide", 70_000, 2, 34_999.5, statistics.pstdev(range(70_000)))
    assert_rows(clipped_statistics(df, "city", "ms"), [expected])


def test_quantiles_are_exact_across_full_integer_range(frame):
    rng = random.Random(6)
    groups = {
        "wide": [rng.randrange(-(2**31), 2**31) for _ in range(500)]
        + [-(2**31), 2**31 - 1],
        "straddling": [rng.randrange(65_500, 65_600) for _ in range(1_001)],
        None: [7],
    }
    probabilities = {"least": 0.0, "median": 0.5, "tail": 0.99, "most": 1.0}
    records = [(name, x) for name, samples in groups.items() for x in [*samples, None]]
    df = frame("city string, ms int", *records, ("no values", None))

    def quantile(samples, q):
        return sorted(samples)[max(math.ceil(q * len(samples)) - 1, 0)]

    expected = [
        (name, len(samples), *(quantile(samples, q) for q in probabilities.values()))
        for name, samples in groups.items()
    ]
    assert_rows(integer_quantiles(df, "city", "ms", probabilities), expected)


def _cluster(frame, points, k=4):
    df = frame(
        "id int, x double, y double", *((i, *point) for i, point in enumerate(points))
    )
    return rows(add_clusters(df, "id", ["x", "y"], k))


def test_clustering_recovers_imbalanced_blobs_with_ordered_labels(frame):
    rng = random.Random(4)
    blobs = {(0, 0): 150, (10, 9): 90, (20, 0): 110, (30, 9): 60}
    points = [
        (rng.gauss(x, 1), rng.gauss(y, 1))
        for (x, y), n in blobs.items()
        for _ in range(n)
    ]
    clustered_rows = _cluster(frame, points)
    assert all(cluster == round(x / 10) + 1 for _, x, _, cluster in clustered_rows)
    assert_good_clusters(clustered_rows, 4)


def test_no_empty_clusters_when_most_points_are_duplicates(frame):
    clustered_rows = _cluster(
        frame, [(0.1, 0.1)] * 400 + [(0.1, 5.0), (0.1, 5.5), (3.0, 0.0)]
    )
    assert len({row[1:] for row in clustered_rows}) == 4
    assert_good_clusters(clustered_rows, 4)


@pytest.mark.parametrize(
    "points", [[], [(0.1, 0.7)] * 30, [(0.1, 0.7)] * 30 + [(0.3, 0.7)] * 7]
)
def test_fewer_distinct_points_than_clusters(frame, points):
    clustered_rows = _cluster(frame, points)
    assert len(clustered_rows) == len(points)
    assert {row[-1] for row in clustered_rows} == set(range(1, len(set(points)) + 1))


@pytest.mark.parametrize("value", [None, math.nan, math.inf])
def test_clustering_rejects_null_and_non_finite_features(frame, value):
    with pytest.raises(ValueError, match="1 rows"):
        _cluster(frame, [(0.0, 0.0), (1.0, value)])


def _fit(df):
    return fit_likelihood(
        df, {"kind": F.col("kind"), "size": F.col("size")}, F.col("hit")
    )


@pytest.mark.usefixtures("as_if_large")
def test_holdout_log_loss_is_near_optimal(frame):
    rng = random.Random(5)
    true_rates = {("a", 0): 0.05, ("a", 1): 0.4, (None, 0): 0.7, (None, 1): 0.2}
    feature_rows = [rng.choice(list(true_rates)) for _ in range(12_000)]
    records = [
        (*features, rng.random() < true_rates[features]) for features in feature_rows
    ]
    schema = "kind string, size int, hit boolean"
    scored_rows = rows(
        _fit(frame(schema, *records[:8_000])).score(
            frame(schema, *records[8_000:]), "p"
        )
    )
    assert len(scored_rows) == 4_000
    optimal_loss = log_loss(
        (hit, true_rates[kind, size]) for kind, size, hit, _ in scored_rows
    )
    assert log_loss((hit, p) for *_, hit, p in scored_rows) < 1.01 * optimal_loss


def test_unseen_categories_use_base_rate_and_unlabelled_rows_are_ignored(frame):
    schema = "kind string, size int, hit boolean"
    model = _fit(frame(schema, *[("a", 0, False)] * 8, *[("new", 1, None)] * 50))
    (probability,) = values(model.score(frame(schema, ("new", 1, True)), "p"), "p")
    assert math.isclose(probability, 1 / 10)


def test_empty_training_set_predicts_uniform_probability(frame):
    schema = "kind string, size int, hit boolean"
    assert values(
        _fit(frame(schema)).score(frame(schema, (None, None, None)), "p"), "p"
    ) == [0.5]
