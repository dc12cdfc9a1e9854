"""SimHash fingerprinting and near-duplicate search using a pivot distance table."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import xxhash

from needmap.llm.kernels.arrays import slice_by_size, mix64, ranges

HASH_SEED = 42
SHINGLE_BATCH_SIZE = 65_535
PAIR_BATCH_SIZE = 1 << 20


def simhash(text: bytes, shingle_size: int) -> int:
    """Return the signed 64-bit SimHash. Each bit is set if it is set in more than half of the word shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_size, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def find_close_pairs(
    bucket_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int, n_pivots: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of same-bucket row pairs whose unsigned fingerprints are within Hamming distance ``max_distance``.

    By the triangle inequality, the distance between two fingerprints is at least the difference of their distances to
    any pivot. Rows are sorted by distance to the first pivot, so only rows within a band are paired. The other pivots
    prune those candidates, and the remaining pairs are verified exactly.
    """
    pivots = mix64(np.arange(1, n_pivots + 1, dtype=np.uint64))
    sort_keys = np.unique_inverse(bucket_ids).inverse_indices * 256 + np.bitwise_count(
        fingerprints ^ pivots[0]
    )
    order = sort_keys.argsort()
    sort_keys, fingerprints = sort_keys[order], fingerprints[order]
    pivot_table = [
        np.bitwise_count(fingerprints ^ pivot).astype(np.int8) for pivot in pivots[1:]
    ]
    rows = np.arange(len(order))
    n_candidates = sort_keys.searchsorted(sort_keys + max_distance, "right") - rows - 1
    for batch in slice_by_size(n_candidates, PAIR_BATCH_SIZE):
        left = rows[batch].repeat(n_candidates[batch])
        right = ranges(rows[batch] + 1, n_candidates[batch])
        for distances in pivot_table:
            is_candidate = np.abs(distances[left] - distances[right]) <= max_distance
            left = left[is_candidate]
            right = right[is_candidate]
        is_close = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield order[left[is_close]], order[right[is_close]]


def find_spanning_edges(
    bucket_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int, n_pivots: int
) -> list[np.ndarray]:
    """Return at most one fingerprint edge per row, preserving the connected components formed by the close pairs."""
    root = np.arange(len(fingerprints))
    for pairs in find_close_pairs(
        bucket_ids, fingerprints.view(np.uint64), max_distance, n_pivots
    ):
        endpoints = root[np.stack(pairs)]
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(root, grandparent := root[root]):
                root = grandparent
            endpoints = root[endpoints]
    has_edge = fingerprints[root] != fingerprints
    return [fingerprints[root][has_edge], fingerprints[has_edge]]
