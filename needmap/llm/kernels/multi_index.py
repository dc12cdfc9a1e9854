"""The inverted multi-index (Babenko and Lempitsky, 2012): a cell is a pair of centroids, one per half of a vector."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from needmap.llm.kernels.arrays import lists_to_matrix, lengths_to_offsets, ranges, runs

ROWS_AT_ONCE, QUERIES_AT_ONCE = 4096, 48
POWER_ITERATIONS = 8
# Distances or cosines within this tolerance may be ties, since floating-point rounding can vary between executors.
TIE_TOLERANCE = 1e-12


def normalise_embeddings(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Return L2-normalised float64 rows, pre-scaled by a power of two so that squaring cannot overflow or underflow."""
    vectors = lists_to_matrix(embeddings, dimensions).astype(np.float64)
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def split_halves(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.split(points, range(ROWS_AT_ONCE, len(points), ROWS_AT_ONCE))
    return np.concatenate(
        [
            ((centroids**2).sum(axis=1) - 2 * batch @ centroids.T).argmin(axis=1)
            for batch in batches
        ]
    )


def fit_codebook(points: np.ndarray, size: int, iterations: int = 20) -> np.ndarray:
    """Run Lloyd's k-means on pre-shuffled points. Return ``size`` centroids, or fewer if too few points are distinct."""
    centroids = points[
        np.sort(np.unique(points, axis=0, return_index=True)[1])[:size]
    ].copy()
    for _ in range(iterations):
        assignments = nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.add.at(sums, assignments, points)
        np.divide(sums, counts, out=centroids, where=counts > 0)
    return centroids


def assign_cells(
    unit_vectors: np.ndarray, codebooks: Sequence[np.ndarray]
) -> np.ndarray:
    first, second = map(nearest_centroids, split_halves(unit_vectors), codebooks)
    return (first * len(codebooks[1]) + second).astype(np.int32)


def centroid_distances(
    unit_vectors: np.ndarray, codebooks: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Return the squared distances from each half of a vector (or of each matrix row) to that half's centroids."""
    return [
        (half**2).sum(axis=-1, keepdims=True)
        - 2 * half @ centroids.T
        + (centroids**2).sum(axis=1)
        for half, centroids in zip(split_halves(unit_vectors), codebooks)
    ]


def cells_by_distance(
    unit: np.ndarray, codebooks: Sequence[np.ndarray]
) -> Iterator[tuple[int, float]]:
    """Yield each cell and its squared distance to a vector, nearest first, using a heap over both sorted distance lists."""
    distances = centroid_distances(unit, codebooks)
    rows, columns = (values.argsort(kind="stable").tolist() for values in distances)
    first, second = (np.sort(values).tolist() for values in distances)
    heap = [(first[0] + second[0], 0, 0)]
    width = len(columns)
    while heap:
        distance, i, j = heap[0]
        yield rows[i] * width + columns[j], distance
        if j + 1 < width:
            heapq.heapreplace(heap, (first[i] + second[j + 1], i, j + 1))
        else:
            heapq.heappop(heap)
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (first[i + 1] + second[0], i + 1, 0))


def probe_cells(
    unit: np.ndarray, codebooks: Sequence[np.ndarray], sizes: Sequence[int], budget: int
) -> tuple[np.ndarray, float]:
    """Select the nearest non-empty cells until they hold ``budget`` entries. Return them and the search radius.

    Cells tied with the last one are included, so any shard can determine its probed cells from the radius alone.
    """
    probed, radius = [], np.inf
    for cell, distance in cells_by_distance(unit, codebooks):
        if distance > radius:
            break
        if size := sizes[cell]:
            probed.append(cell)
            if 0 < budget <= size:
                radius = distance + TIE_TOLERANCE
            budget -= size
    return np.array(probed, np.int32), radius


def best(
    ids: np.ndarray,
    unit_vectors: np.ndarray,
    queries: np.ndarray,
    k: int,
    allowed: np.ndarray | bool = True,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query, row, cosine) for each query's top ``k`` ``allowed[query, row]`` entries; ties go to the smaller id.

    A single matrix product selects the candidates. Their dot products are then recomputed individually, so that a
    cosine does not depend on where its entry is stored.
    """
    # Adding 3 shifts allowed cosines to 2 or more, while all others stay at 1 or less.
    approx_scores = queries @ unit_vectors.T
    approx_scores += np.int8(3) * allowed
    kth_score = np.partition(approx_scores, -k, axis=1)[:, [-k]] if len(ids) > k else 2
    query, row = np.unravel_index(
        np.flatnonzero(approx_scores >= np.maximum(kth_score, 2) - TIE_TOLERANCE),
        approx_scores.shape,
    )
    batches = np.split(np.arange(len(row)), range(ROWS_AT_ONCE, len(row), ROWS_AT_ONCE))
    cosines = np.concatenate(
        [
            (unit_vectors[row[batch]] * queries[query[batch]]).sum(axis=1)
            for batch in batches
        ]
    )
    starts, sizes = runs(query)
    top_k = np.lexsort((ids[row], -cosines, query))[
        ranges(starts, np.minimum(sizes, k))
    ]
    return query[top_k], row[top_k], cosines[top_k]


def split_query_blocks(count: int) -> list[np.ndarray]:
    """Split ``count`` query indices into blocks to limit the memory used by each matrix product with a shard."""
    return np.split(np.arange(count), range(QUERIES_AT_ONCE, count, QUERIES_AT_ONCE))


class ShardMap:
    """Maps each cell to the shards of ``shard_size`` entries that store it. A large cell spans several shards.

    Cells are recursively bisected at a shard boundary, each time along the vector half whose centroids vary more.
    Each shard therefore holds cells that are close in both halves, so a query only needs to read a few shards.
    """

    def __init__(
        self, codebooks: Sequence[np.ndarray], sizes: np.ndarray, shard_size: int
    ):
        self.starts = np.zeros_like(sizes)
        self.sizes = sizes
        self.shard_size = shard_size
        self.count = math.ceil(sizes.sum() / shard_size)
        stack = [(0, np.flatnonzero(sizes))]
        while stack:
            start, cells = stack.pop()
            first_shard = start // shard_size
            last_shard = (start + sizes[cells].sum() - 1) // shard_size
            if first_shard >= last_shard or len(cells) == 1:
                self.starts[cells] = start + lengths_to_offsets(sizes[cells])[:-1]
                continue
            cells = cells[
                _project_on_principal_axis(codebooks, cells, sizes[cells]).argsort(
                    kind="stable"
                )
            ]
            ends = start + sizes[cells].cumsum()
            split_idx = (
                1
                + np.abs(
                    ends[:-1] - (first_shard + last_shard + 1) // 2 * shard_size
                ).argmin()
            )
            stack += [
                (start, cells[:split_idx]),
                (ends[split_idx - 1], cells[split_idx:]),
            ]

    def of_entries(self, cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return (
            (self.starts[cells] + hashes % self.sizes[cells]) // self.shard_size
        ).astype(np.int32)

    def of_cells(self, cells: np.ndarray) -> np.ndarray:
        """Return the distinct shards that store entries of the given cells, which must be non-empty."""
        first_shard = self.starts[cells] // self.shard_size
        last_shard = (self.starts[cells] + self.sizes[cells] - 1) // self.shard_size
        return np.unique(ranges(first_shard, last_shard - first_shard + 1))


def _project_on_principal_axis(
    codebooks: Sequence[np.ndarray], cells: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Project each cell onto the principal axis of the vector half with the higher size-weighted variance."""
    candidates = []
    for centroids, centroid_idx in zip(codebooks, np.divmod(cells, len(codebooks[1]))):
        used, centroid_idx = np.unique_inverse(centroid_idx)
        weights = np.bincount(centroid_idx, sizes)
        centred = centroids[used] - np.average(centroids[used], axis=0, weights=weights)
        candidates.append((np.sqrt(weights)[:, None] * centred, centred, centroid_idx))
    weighted, centred, centroid_idx = max(
        candidates, key=lambda candidate: np.linalg.norm(candidate[0])
    )
    axis = weighted[np.linalg.norm(weighted, axis=1).argmax()]
    for _ in range(POWER_ITERATIONS):
        axis = weighted @ axis @ weighted / (np.linalg.norm(axis) or 1)
    return (centred @ axis)[centroid_idx]


class Shard:
    """One partition of the index entries (``vec_id``, ``embedding``, ``cell``), sorted by cell."""

    def __init__(
        self, entries: pa.Table, codebooks: Sequence[np.ndarray], dimensions: int
    ):
        entries = entries.sort_by("cell")
        cells = entries["cell"].to_numpy()
        self.codebooks = codebooks
        self.ids = entries["vec_id"].to_numpy()
        self.units = normalise_embeddings(entries["embedding"], dimensions)
        self.starts, self.sizes = runs(cells)
        self.centroids = np.divmod(cells[self.starts], len(codebooks[1]))

    def nearest(self, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return the top ``k`` entries for each query (``key``, ``embedding``, ``reach``) from cells within ``reach``.

        Queries are sorted by cell and processed in blocks. Each block scans only the cells that its queries probe.
        """
        results = []
        query_vectors = normalise_embeddings(queries["embedding"], self.units.shape[1])
        order = assign_cells(query_vectors, self.codebooks).argsort()
        radii = queries["reach"].to_numpy()
        for block in map(order.take, split_query_blocks(len(order))):
            first, second = centroid_distances(query_vectors[block], self.codebooks)
            distances = first.take(self.centroids[0], axis=1) + second.take(
                self.centroids[1], axis=1
            )
            is_probed = distances <= radii[block, None]
            cells = np.flatnonzero(is_probed.any(axis=0))
            rows = ranges(self.starts[cells], self.sizes[cells])
            allowed = is_probed.take(cells.repeat(self.sizes[cells]), axis=1)
            query, top_k, cosines = best(
                self.ids[rows],
                self.units.take(rows, axis=0),
                query_vectors[block],
                k,
                allowed,
            )
            results.append((block[query], self.ids[rows[top_k]], cosines))
        query_idx, ids, cosines = map(np.concatenate, zip(*results))
        return pa.record_batch(
            {"key": queries["key"].take(query_idx), "vec_id": ids, "score": cosines}
        )
