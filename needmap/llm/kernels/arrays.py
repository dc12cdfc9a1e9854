"""Utilities for ragged arrays stored as flat values with offsets."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    ends = lengths.cumsum(dtype=np.int64)
    shifts = (starts - ends + lengths).repeat(lengths)
    return shifts + np.arange(len(shifts))


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal keys."""
    boundaries = np.ones(len(keys) + 1, bool)
    np.not_equal(keys[1:], keys[:-1], out=boundaries[1:-1])
    boundaries = boundaries.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices whose total size, excluding each slice's last element, is less than ``limit``."""
    return [
        slice(start, start + count)
        for start, count in zip(*runs(lengths_to_offsets(sizes)[:-1] // limit))
    ]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def merge_counts(
    partial_counts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge (sorted keys, counts) pairs into the distinct keys and their total counts."""
    keys, counts = map(np.concatenate, zip(np.zeros((2, 0), np.int64), *partial_counts))
    order = keys.argsort(kind="stable")
    run_starts = runs(keys[order])[0]
    return keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the raw bytes and value offsets of a string or binary array. The array must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_long_texts(
    texts: pa.Array, max_bytes: int, find_split: Callable[[np.ndarray], int]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts longer than ``max_bytes`` into chunks, returning all chunks and the source row index of each.

    ``find_split`` takes the remaining bytes of a text and returns the next chunk's length. The text is not copied.
    """
    (data, offsets), split_offsets, rows = byte_view(texts), [], []
    for row in np.flatnonzero(np.diff(offsets) > max_bytes):
        pos, stop = offsets[row : row + 2]
        while (
            stop - pos > max_bytes and (pos := pos + find_split(data[pos:stop])) < stop
        ):
            split_offsets.append(pos)
            rows.append(row)
    insert_indices = np.array(rows, np.int64) + 1
    return binary_array(
        data, np.insert(offsets, insert_indices, split_offsets)
    ), np.insert(np.arange(len(texts)), insert_indices, rows)


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(len(lists), width)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
