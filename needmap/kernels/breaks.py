"""Find quantiles, bucket boundaries and natural breaks by iterative histogram refinement.

Each search step takes a histogram of bounded size and returns either the result or the bins to refine next.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

BINS_PER_PASS = 2048
MIN_BUCKET_ROWS = 256
# Splits whose scores differ by less than this relative tolerance are treated as tied, to allow for rounding error.
TIE_TOLERANCE = 4e-15
_MAX_DENSE_CELLS = 8192


class Histogram(NamedTuple):
    """Non-empty bins in ascending order, one array per field. ``searched`` is false for ranges already pruned."""

    low: np.ndarray
    high: np.ndarray
    size: np.ndarray
    total: np.ndarray
    variance: np.ndarray
    searched: np.ndarray


class SearchStep(NamedTuple):
    """Result of a search step: the final ``answer``, or in ``zoom`` the lows, highs and bin counts to refine next."""

    answer: list | None = None
    zoom: list[list[float]] | None = None


def build_histogram(bins: Sequence[Sequence[float]]) -> Histogram:
    """Build a ``Histogram`` from rows of its field values, sorted by lower bound."""
    table = np.array(bins, dtype=float).reshape(-1, len(Histogram._fields))
    *fields, searched = table[np.argsort(table[:, 0])].T
    return Histogram(*fields, searched > 0)


def quantile_step(bins: Histogram, shares: Sequence[Fraction]) -> SearchStep:
    """Search for exact quantiles at position (n - 1) * share, linearly interpolated. Empty input has no answer."""
    if not len(bins.size):
        return SearchStep()
    cum_counts = np.cumsum(bins.size)
    positions = [(int(cum_counts[-1]) - 1) * share for share in shares]
    lower_idx = np.searchsorted(
        cum_counts, [position // 1 for position in positions], side="right"
    )
    upper_idx = np.searchsorted(
        cum_counts, [-(-position // 1) for position in positions], side="right"
    )
    required_idx = np.union1d(lower_idx, upper_idx)
    if np.any(bins.low[required_idx] < bins.high[required_idx]):
        return _plan_refinement(bins, required_idx)
    fractions = np.array([float(position % 1) for position in positions])
    return SearchStep(
        (
            bins.low[lower_idx]
            + (bins.low[upper_idx] - bins.low[lower_idx]) * fractions
        ).tolist()
    )


def bucket_step(bins: Histogram, buckets: int) -> SearchStep:
    """Partition the values into about ``buckets`` ranges with equal row counts, and at most three times that many.

    The answer holds the lower bounds, the cumulative row counts from 0 to the total, and the number of tasks needed
    per range. Only a single-value range can need more than one task.
    """
    if not len(bins.size):
        return SearchStep()
    target_size = max(MIN_BUCKET_ROWS, bins.size.sum() / buckets)
    cum_counts = np.append(0, np.cumsum(bins.size))
    # Bins are merged only up to the target size, so a merged range is never split again and the search terminates.
    merge_ends = np.searchsorted(cum_counts, cum_counts + target_size, side="right") - 1
    starts = [0]
    while (next_start := max(merge_ends[starts[-1]], starts[-1] + 1)) < len(bins.size):
        starts.append(next_start)
    low = bins.low[starts]
    high = np.maximum.reduceat(bins.high, starts)
    size = np.add.reduceat(bins.size, starts)
    if (weights := np.where((size > target_size) & (low < high), size, 0)).any():
        num_bins = 1 + np.ceil(
            max(BINS_PER_PASS, 4 * buckets) * weights / weights.sum()
        )
        return SearchStep(zoom=[low.tolist(), high.tolist(), num_bins.tolist()])
    return SearchStep(
        [
            low.tolist(),
            cum_counts[[*starts, -1]].tolist(),
            np.ceil(size / target_size).tolist(),
        ]
    )


def natural_breaks_step(
    bins: Histogram, classes: int, slack: float = 0.0
) -> SearchStep:
    """Search for the least-squares split into ``classes`` (Fisher 1958) using branch and bound.

    The answer is the overall minimum followed by the maximum of each class. There is no answer if there are fewer
    distinct values than classes.

    Cutting only at bin boundaries gives a feasible split. Moving each bin's values to its two endpoints while
    preserving their sum can only improve a split, which gives an upper bound for any cut inside that bin. Bins whose
    bound is below the feasible score are pruned. The search stops when no candidate cut remains inside a bin, or when
    the current split is provably within ``slack`` of the optimum.

    Accuracy is limited by double precision. Splits within ``TIE_TOLERANCE`` of the best are treated as tied, and the
    lowest is chosen. For n smoothly distributed values, tied splits lie within about n / 10^7 rows of the exact
    optimum, and the final histogram has a few bins for each such row.
    """
    splittable_idx = np.flatnonzero(bins.searched & (bins.low < bins.high))
    if len(bins.size) < classes:
        return (
            _plan_refinement(bins, np.flatnonzero(bins.searched))
            if len(splittable_idx)
            else SearchStep()
        )
    mean = bins.total.sum() / bins.size.sum()
    counts = np.append(0, np.cumsum(bins.size))
    sums = np.append(
        0, np.cumsum(bins.total - bins.size * mean, dtype=np.longdouble)
    ).astype(float)
    best_score, cuts = _find_best_split(counts, sums, classes)
    result = SearchStep(np.r_[bins.low[0], bins.high[cuts - 1], bins.high[-1]].tolist())
    if not len(splittable_idx):
        return result

    low, high, size, total = (field[splittable_idx] for field in bins[:4])
    count_at_low = np.clip((size * high - total) / (high - low), 1, size - 1)
    is_interior = np.insert(np.zeros(len(counts), bool), splittable_idx + 1, True)
    upper_bounds = _best_scores_by_cut(
        np.insert(counts, splittable_idx + 1, counts[splittable_idx] + count_at_low),
        np.insert(
            sums, splittable_idx + 1, sums[splittable_idx] + count_at_low * (low - mean)
        ),
        classes,
    )
    is_candidate = upper_bounds >= best_score * (1 - 2 * TIE_TOLERANCE)
    is_active = bins.searched & (
        is_candidate[~is_interior][:-1] | is_candidate[~is_interior][1:]
    )
    is_active[splittable_idx] |= is_candidate[is_interior]

    optimality_gap = upper_bounds.max() - best_score
    min_error = (
        np.sum(bins.size * (bins.variance + (bins.total / bins.size - mean) ** 2))
        - upper_bounds.max()
    )
    within_tolerance = slack > 0 and optimality_gap <= slack * min_error
    if within_tolerance or not is_candidate[is_interior].any():
        return result
    return _plan_refinement(bins, np.flatnonzero(is_active))


def _plan_refinement(bins: Histogram, selected_idx: np.ndarray) -> SearchStep:
    """Allocate the next pass's bins to the selected bins by row count. The budget is large enough to split them all."""
    low = bins.low[selected_idx]
    high = bins.high[selected_idx]
    weights = np.where(low < high, bins.size[selected_idx], 0)
    num_bins = 1 + np.floor(
        max(BINS_PER_PASS, 4 * np.count_nonzero(weights)) * weights / weights.sum()
    )
    num_bins[np.argmax(weights)] += 1
    return SearchStep(zoom=[low.tolist(), high.tolist(), num_bins.tolist()])


def _find_best_split(
    counts: np.ndarray, sums: np.ndarray, classes: int
) -> tuple[float, np.ndarray]:
    """Return the maximum between-class sum of squares and its cuts. Ties go to the lowest cuts, from last to first."""
    layers = _compute_dp_layers(counts, sums, classes - 1)
    cuts = [len(counts) - 1]
    best_scores = []
    score_loss = 0.0
    for layer in reversed(layers):
        scores = layer + _class_score(counts[cuts[0]] - counts, sums[cuts[0]] - sums)
        best_scores.append(scores.max())
        cuts.insert(
            0,
            np.argmax(
                best_scores[-1] - scores
                <= max(TIE_TOLERANCE * best_scores[0] - score_loss, 0)
            ),
        )
        score_loss += best_scores[-1] - scores[cuts[0]]
    return best_scores[0], np.array(cuts[:-1], dtype=int)


def _best_scores_by_cut(
    counts: np.ndarray, sums: np.ndarray, classes: int
) -> np.ndarray:
    """For each position, return the best score of a split into at most ``classes`` that has a cut there."""
    prefix_scores = np.maximum.accumulate(_compute_dp_layers(counts, sums, classes - 1))
    suffix_scores = np.maximum.accumulate(
        _compute_dp_layers(-counts[::-1], -sums[::-1], classes - 1)
    )
    return (
        np.maximum(prefix_scores, 0) + np.maximum(suffix_scores, 0)[::-1, ::-1]
    ).max(axis=0)


def _class_score(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    return np.divide(
        total * total, count, out=np.full(count.shape, -np.inf), where=count > 0
    )


def _compute_dp_layers(
    counts: np.ndarray, sums: np.ndarray, depth: int
) -> list[np.ndarray]:
    """Compute the best score for splitting each prefix into 1, 2, ... ``depth`` classes.

    Uses divide-and-conquer dynamic programming: the optimal last cut never moves left as the prefix grows, so solving
    the middle prefix narrows the search range for both halves.
    """
    layers = [_class_score(counts - counts[0], sums - sums[0])]
    while len(layers) < depth:
        layer = np.empty(len(counts))
        stack = [(0, len(counts), 0, len(counts))]
        while stack:
            start, stop, cut_start, cut_stop = stack.pop()
            is_small = (
                stop - start < 3
                or (stop - start) * (cut_stop - cut_start) <= _MAX_DENSE_CELLS
            )
            middle = (start + stop) // 2
            ends = slice(start, stop) if is_small else slice(middle, middle + 1)
            cuts = slice(cut_start, cut_stop)
            scores = layers[-1][cuts] + _class_score(
                counts[ends, None] - counts[cuts], sums[ends, None] - sums[cuts]
            )
            layer[ends] = scores.max(axis=1)
            if not is_small:
                best_cut = cut_start + int(scores.argmax())
                stack += [
                    (start, middle, cut_start, best_cut + 1),
                    (middle + 1, stop, best_cut, cut_stop),
                ]
        layers.append(layer)
    return layers
