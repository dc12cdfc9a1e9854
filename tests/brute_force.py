"""Brute-force reference implementations that the tests compare results against."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np


def ranks(values: Sequence[float | None]) -> list[tuple]:
    """Return the descending rank, ascending average rank and percentile of each value."""
    sorted_values = sorted(value for value in values if value is not None)

    def compute_ranks(value: float) -> tuple:
        n_below = bisect_left(sorted_values, value)
        n_at_or_below = bisect_right(sorted_values, value)
        avg_rank = (n_below + 1 + n_at_or_below) / 2
        return (
            len(sorted_values) - n_at_or_below + 1,
            avg_rank,
            100 * avg_rank / len(sorted_values),
        )

    return [
        (None, None, None) if value is None else compute_ranks(value)
        for value in values
    ]


def exhaustive_breaks(values: Sequence[int], classes: int = 4) -> list[int] | None:
    """Find natural breaks by exhaustive search in exact arithmetic. Ties prefer lower breaks, from last to first."""

    def compute_cost(breaks: Sequence[int]) -> Fraction:
        bins = [
            [v for v in values if low < v <= high]
            for low, high in pairwise([-math.inf, *breaks, math.inf])
        ]
        return -sum(Fraction(sum(members)) ** 2 / len(members) for members in bins)

    splits = list(combinations(sorted(set(values))[:-1], classes - 1))
    return (
        list(min(splits, key=lambda breaks: (compute_cost(breaks), breaks[::-1])))
        if splits
        else None
    )


def natural_breaks(values: Sequence[float], classes: int = 4) -> list[float] | None:
    """Find natural breaks by quadratic-time dynamic programming."""
    distinct, counts = np.unique(values, return_counts=True)
    if len(distinct) < classes:
        return None
    n = np.cumsum(counts)
    prefix_sum = np.cumsum(
        (distinct.astype(np.longdouble) - np.median(values)) * counts
    )
    best = prefix_sum**2 / n
    breaks = [[] for _ in distinct]
    for _ in range(classes - 1):
        next_best = np.full_like(best, -np.inf)
        next_breaks = [[] for _ in distinct]
        for j in range(1, len(distinct)):
            scores = best[:j] + (prefix_sum[j] - prefix_sum[:j]) ** 2 / (n[j] - n[:j])
            i = scores.argmax()
            next_best[j], next_breaks[j] = scores[i], [*breaks[i], float(distinct[i])]
        best, breaks = next_best, next_breaks
    return breaks[-1]


def tier_number(score: float | None, breaks: Sequence[float] | None) -> int | None:
    return (
        None
        if score is None or breaks is None
        else sum(score > threshold for threshold in breaks)
    )


def principal_component(rows: np.ndarray) -> tuple[np.ndarray, float]:
    _, singular_values, axes = np.linalg.svd(
        rows - rows.mean(axis=0), full_matrices=False
    )
    return axes[0] * np.sign(axes[0].sum()), float(
        singular_values[0] ** 2 / (singular_values**2).sum()
    )


def nearest(points: Mapping[str, tuple[float, float]], k: int) -> dict[str, list[str]]:
    names = sorted(points)
    coordinates = np.array([points[name] for name in names])
    neighbours = {}
    for name, point in zip(names, coordinates):
        order = np.argsort(
            np.sqrt(((coordinates - point) ** 2).sum(axis=1)), kind="stable"
        )
        neighbours[name] = [names[i] for i in order[: k + 1] if names[i] != name][:k]
    return neighbours


def weight_matrix(neighbours: Mapping[str, Sequence[str]]) -> np.ndarray:
    index_by_name = {name: i for i, name in enumerate(sorted(neighbours))}
    weights = np.zeros((len(index_by_name), len(index_by_name)))
    for name, adjacent in neighbours.items():
        weights[
            index_by_name[name], [index_by_name[neighbour] for neighbour in adjacent]
        ] = 1 / max(1, len(adjacent))
    return weights


def moran(z: np.ndarray, weights: np.ndarray) -> float:
    return float(len(z) / weights.sum() * (z @ weights @ z) / (z @ z))


def moran_variances(z: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Return the variance of Moran's I under normality and under randomisation (Cliff and Ord 1981)."""
    n = len(z)
    s0 = weights.sum()
    s1 = ((weights + weights.T) ** 2).sum() / 2
    s2 = ((weights.sum(0) + weights.sum(1)) ** 2).sum()
    kurtosis = n * (z**4).sum() / (z @ z) ** 2
    normal_moment = (n * n * s1 - n * s2 + 3 * s0**2) / ((n * n - 1) * s0**2)
    randomisation_moment = n * ((n * n - 3 * n + 3) * s1 - n * s2 + 3 * s0**2)
    randomisation_moment -= kurtosis * ((n * n - n) * s1 - 2 * n * s2 + 6 * s0**2)
    randomisation_moment /= (n - 1) * (n - 2) * (n - 3) * s0**2
    return normal_moment - 1 / (n - 1) ** 2, randomisation_moment - 1 / (n - 1) ** 2


def reference_local_p_values(
    z: np.ndarray, weights: np.ndarray, n_draws: int = 20_000
) -> np.ndarray:
    """Estimate two-sided conditional permutation p-values from many independent draws per area."""
    rng, p_values = np.random.default_rng(1), []
    for i, row in enumerate(weights):
        samples = np.sort(
            rng.integers(0, len(z) - 1, (n_draws, np.count_nonzero(row))), axis=1
        )
        lags = np.delete(z, i)[samples[(np.diff(samples) > 0).all(axis=1)]].mean(axis=1)
        p_values.append(
            min(
                1,
                2
                * min(
                    np.mean(lags >= row @ z - 1e-12), np.mean(lags <= row @ z + 1e-12)
                ),
            )
        )
    return np.array(p_values)


def ring_moments(ring: Sequence) -> tuple[Fraction, Fraction, Fraction]:
    """Return a ring's signed area and first moments in exact arithmetic."""
    area = mx = my = Fraction(0)
    for (x0, y0), (x1, y1) in pairwise(
        (Fraction(vertex[0]), Fraction(vertex[1])) for vertex in ring
    ):
        cross = x0 * y1 - x1 * y0
        area = area + cross / 2
        mx = mx + (x0 + x1) * cross / 6
        my = my + (y0 + y1) * cross / 6
    return area, mx, my


def surface_and_centroid(geometry: Sequence) -> tuple[float, tuple[float, float]]:
    totals = np.zeros(3, object)
    for polygon in geometry:
        for ring_index, ring in enumerate(polygon):
            moments = np.array(ring_moments(ring))
            totals += moments * (1 if (moments[0] > 0) == (ring_index == 0) else -1)
    return float(totals[0]), (
        float(totals[1] / totals[0]),
        float(totals[2] / totals[0]),
    )


def is_valid_outline(geometry: Sequence) -> bool:
    """Return whether all the closed rings have non-zero area and no two of their segments cross."""
    rings = [ring for polygon in geometry for ring in polygon]
    x0, y0, x1, y1 = np.array(
        [[*a[:2], *b[:2]] for ring in rings for a, b in pairwise(ring)]
    ).T[:, :, None]
    orientations = [
        np.sign((x1 - x0) * (y.T - y0) - (y1 - y0) * (x.T - x0))
        for x, y in ((x0, y0), (x1, y1))
    ]
    straddles = orientations[0] * orientations[1] < 0
    return not (straddles & straddles.T).any() and all(
        abs(ring_moments(ring)[0]) >= 1e-12 for ring in rings
    )


def simplify_outline(geometry: Sequence, tolerance: float) -> tuple[list, bool]:
    """Simplify with Douglas-Peucker, one vertex at a time. Also return whether it fell back to the original."""

    def squared_distance(*points: Sequence[float]) -> Fraction:
        (x, y), (x0, y0), (x1, y1) = (
            (Fraction(point[0]), Fraction(point[1])) for point in points
        )
        length_sq = (x1 - x0) ** 2 + (y1 - y0) ** 2
        t = (
            min(1, max(0, ((x - x0) * (x1 - x0) + (y - y0) * (y1 - y0)) / length_sq))
            if length_sq
            else 0
        )
        return (x - x0 - t * (x1 - x0)) ** 2 + (y - y0 - t * (y1 - y0)) ** 2

    def simplify_ring(ring: Sequence) -> list:
        kept_indices = [0, len(ring) - 1]
        while candidates := [
            (i, a, b) for a, b in pairwise(kept_indices) for i in range(a + 1, b)
        ]:
            distance_sq, neg_index = max(
                (squared_distance(ring[i], ring[a], ring[b]), -i)
                for i, a, b in candidates
            )
            if math.sqrt(distance_sq) <= tolerance and len(kept_indices) >= 4:
                break
            kept_indices = sorted([*kept_indices, -neg_index])
        return [list(ring[i][:2]) for i in kept_indices]

    simplified = [[simplify_ring(ring) for ring in polygon] for polygon in geometry]
    return (simplified, False) if is_valid_outline(simplified) else (geometry, True)
