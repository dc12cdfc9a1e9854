"""Locality-sensitive digests from bucket count quartiles (based on Oliver, Cheng and Chen, "TLSH", 2013).

A digest consists of a checksum byte, a log-length byte, a byte holding two quartile ratios, and two bits for each of
128 buckets.
"""

from __future__ import annotations

import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa

from needmap.llm.kernels.arrays import byte_view

N_BUCKETS, WINDOW, HEADER_BYTES = 128, 5, 3
DIGEST_BYTES = HEADER_BYTES + N_BUCKETS // 4
TILE_BYTES = 1 << 15


def bucket_counts(texts: pa.Array) -> np.ndarray:
    """Count each text's triplets per hash bucket. A triplet is a byte and two of the four before it (zero-padded)."""
    data, offsets = byte_view(texts)
    lookback = WINDOW - 1
    padded = np.insert(data, offsets[:-1].repeat(lookback), 0)
    # The padding before each text is counted in a separate row, which is discarded.
    boundaries = np.append(
        np.add.outer(offsets[:-1] + lookback * np.arange(len(texts)), [0, lookback]),
        len(padded),
    )
    counts = np.zeros((len(boundaries) - 1, N_BUCKETS), np.int64)
    for start in range(lookback, len(padded), TILE_BYTES):
        stop = min(start + TILE_BYTES, len(padded))
        first = boundaries.searchsorted(start, "right") - 1
        last = boundaries.searchsorted(stop)
        row_offsets = (np.arange(last - first) * N_BUCKETS).repeat(
            np.diff(boundaries[first : last + 1].clip(start, stop))
        )
        tile = padded[start - lookback : stop].astype(np.uint32)
        mid_bytes, high_bytes = tile << 8, tile << 16
        for salt, (near, far) in enumerate(combinations(range(1, WINDOW), 2)):
            hashes = (
                tile[lookback:]
                | mid_bytes[lookback - near : -near]
                | high_bytes[lookback - far : -far]
                | salt << 24
            ) * 0x9E3779B1
            hashes = (hashes ^ hashes >> 15) * 0x85EBCA6B >> 25
            counts[first:last] += np.bincount(
                row_offsets + hashes, minlength=counts[first:last].size
            ).reshape(-1, N_BUCKETS)
    return counts[1::2]


def compute_digests(texts: pa.Array) -> list[str]:
    """Return the hex digest of each text."""
    counts = bucket_counts(texts)
    quartiles = np.sort(counts, axis=1)[:, N_BUCKETS // 4 - 1 : -1 : N_BUCKETS // 4]
    codes = (counts[:, :, None] > quartiles[:, None]).sum(axis=2)
    ratios = 15 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    log_length = np.ceil(2 * np.log2(np.diff(byte_view(texts)[1]) + 1))
    checksum = [zlib.crc32(text) & 0xFF for text in texts.to_pylist()]
    body = codes.reshape(len(counts), -1, 4) @ [64, 16, 4, 1]
    return [
        row.tobytes().hex()
        for row in np.column_stack(
            [checksum, log_length, ratios @ [16, 1], body]
        ).astype(np.uint8)
    ]
