"""Quality metrics and assertions for results that have no single expected value."""

import math
import statistics
from collections.abc import Iterable

import numpy as np


def log_loss(predictions: Iterable[tuple[bool, float]]) -> float:
    """Return the mean negative log-likelihood of (label, predicted probability) pairs."""
    return statistics.fmean(
        -math.log(p if label else 1 - p) for label, p in predictions
    )


def assert_good_clusters(assignments: list[tuple], k: int) -> None:
    """Assert that (id, *features, cluster) rows form `k` ordered, converged, compact clusters."""
    sorted_rows = sorted(assignments, key=lambda row: (row[1], row[0]))
    points = np.array([row[1:-1] for row in sorted_rows])
    clusters = np.array([row[-1] for row in sorted_rows]) - 1
    assert set(clusters) == set(range(k))

    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(k)]
    )
    assert np.all(np.diff(centroids[:, 0]) >= -1e-12)

    distances = ((points[:, None, :] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), clusters]
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.99

    baseline_sse = sum(
        ((part - part.mean(axis=0)) ** 2).sum() for part in np.array_split(points, k)
    )
    assert assigned_distances.sum() <= baseline_sse
