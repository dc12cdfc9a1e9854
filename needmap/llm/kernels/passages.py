"""Partition texts into pieces so that identical windows end up in the same suffix array.

A window is ``width`` bytes, and its anchor (minimizer) is the substring with the smallest hash. Consecutive windows
with the same anchor form a piece. Identical windows have identical anchors at the same offset, so pieces can be
partitioned by anchor. They can also be split by that offset: the fewer offsets a sub-piece covers, the longer its core,
the substring shared by all of its windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from needmap.llm.kernels.arrays import (
    binary_array,
    slice_by_size,
    byte_view,
    merge_spans,
    mix64,
    lengths_to_offsets,
    ranges,
    runs,
)
from needmap.llm.kernels.suffix_groups import build_suffix_arrays

TILE_BYTES = 1 << 15
PIECE_BATCH_SIZE = 1 << 19
LANE_BYTES = 1 << 8
SORT_BATCH_SIZE = 1 << 18
PIECES_PER_CORE = 16

_POSITION_FIELDS = [("doc_id", "<i8"), ("version", "<i8"), ("start", "<i4")]
SPAN_DTYPE = np.dtype([*_POSITION_FIELDS, ("end", "<i4")])
# A piece's location and its bucket within the shuffle block. Size 0 means it has the same text as the previous record.
LOCATION_DTYPE = np.dtype(
    [*_POSITION_FIELDS, ("lead", "<u2"), ("size", "<u2"), ("bucket", "<u4")]
)


class Pieces(NamedTuple):
    """Runs of ``count`` windows starting at byte ``at``, with anchor offset ``lead`` and core hash ``key``."""

    at: np.ndarray
    count: np.ndarray
    lead: np.ndarray
    key: np.ndarray
    owner: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> Pieces:
        return Pieces(*(field[indexer] for field in self))


class Windows:
    """Sliding windows over the texts ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, texts: pa.Array, width: int, anchor_size: int):
        data, self.offsets = byte_view(texts)
        self.width = width
        self.anchor = anchor_size
        self.reach = width - anchor_size + 1
        self.half = (self.reach + 1) // 2
        self.data = np.concatenate([data, np.zeros(2 * width, np.uint8)])
        self.words = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)

    def pieces(self) -> Pieces:
        """Group all windows that lie within a single text into pieces, with ``owner`` set to that text's index."""
        tiles = [
            self._anchors(start) for start in range(0, self.offsets[-1] + 1, TILE_BYTES)
        ]
        starts, anchors = (np.concatenate(column) for column in zip(*tiles))
        changes = runs(anchors)[0]
        starts = starts[changes]
        anchors = anchors[changes]
        text_idx = self.offsets[:-1].searchsorted(anchors, "right") - 1
        stops = np.minimum(
            np.append(starts[1:], self.offsets[-1]),
            self.offsets[text_idx + 1] - self.width + 1,
        )
        starts = np.maximum(starts, self.offsets[text_idx])
        return Pieces(
            starts,
            stops - starts,
            anchors - starts,
            self.hashed(anchors, self.anchor),
            text_idx,
        ).take(stops > starts)

    def _anchors(self, start: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows of a tile where the anchor changes, and the new anchors. Ties go to the leftmost hash."""
        stop = min(start + TILE_BYTES, self.offsets[-1] + 1) + self.reach - 1
        min_hashes = np.zeros(stop - start, np.uint64)
        for shift in _word_offsets(self.anchor):
            min_hashes = (
                min_hashes + self.words[start + shift : stop + shift]
            ) * 0x9E3779B97F4A7C15
        min_hashes = min_hashes >> 32 << 32 | np.arange(
            len(min_hashes), dtype=np.uint64
        )
        covered = 1
        while step := min(covered, self.reach - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        changes = runs(min_hashes)[0]
        return start + changes, start + (min_hashes[changes] & 0xFFFFFFFF).astype(
            np.int64
        )

    def hashed(self, starts: np.ndarray, size: int) -> np.ndarray:
        key = np.full(len(starts), size, np.uint64)
        for shift in _word_offsets(size):
            key = mix64(key + self.words[starts + shift])
        return key

    def split(
        self, pieces: Pieces, step: int, mask: np.ndarray | None = None
    ) -> Pieces:
        """Split the pieces selected by ``mask`` (default: all) at anchor offsets that are multiples of ``step``."""
        if mask is not None:
            return Pieces(
                *map(
                    np.concatenate,
                    zip(pieces.take(~mask), self.split(pieces.take(mask), step)),
                )
            )
        min_lead = pieces.lead - pieces.count + 1
        n_parts = pieces.lead // step - min_lead // step + 1
        lower_bounds = ranges(min_lead // step, n_parts) * step
        anchors = (pieces.at + pieces.lead).repeat(n_parts)
        lead = np.minimum(pieces.lead.repeat(n_parts), lower_bounds + step - 1)
        count = lead - np.maximum(min_lead.repeat(n_parts), lower_bounds) + 1
        key = self.hashed(anchors - lower_bounds, self.width - step + 1)
        return Pieces(anchors - lead, count, lead, key, pieces.owner.repeat(n_parts))

    def texts(self, pieces: Pieces) -> pa.Array:
        sizes = pieces.count + self.width - 1
        max_size = self.width + self.reach - 1
        rows = sliding_window_view(self.data, max_size)
        prefix_masks = np.tri(max_size + 1, max_size, -1, bool)
        offsets = lengths_to_offsets(sizes)
        data = np.empty(offsets[-1], np.uint8)
        for tile in slice_by_size(sizes, 8 * TILE_BYTES):
            data[offsets[tile.start] : offsets[tile.stop]] = rows[pieces.at[tile]][
                prefix_masks[sizes[tile]]
            ]
        return binary_array(data, offsets)


def build_shuffle_blocks(
    batch: pa.RecordBatch,
    width: int,
    anchor_size: int,
    hot_keys: np.ndarray,
    n_groups: int,
    group_size: int,
) -> Iterator[tuple[int, bytes, bytes | None]]:
    """Partition documents into compressed (group, locations, texts) blocks, by groups of ``group_size`` buckets.

    Pieces whose key is in ``hot_keys`` are split to reduce skew. Identical pieces are combined map-side, and only those
    from the document with the smallest id are shuffled. The others are duplicates regardless of the rest of the corpus,
    so they are emitted as final spans in a block without texts.
    """
    windows = Windows(batch["text"], width, anchor_size)
    doc_ids = batch["doc_id"].to_numpy()
    versions = batch["version"].to_numpy()
    all_pieces = windows.pieces()
    for chunk in slice_by_size(
        np.where(np.isin(all_pieces.key, hot_keys), all_pieces.count, 1),
        PIECE_BATCH_SIZE,
    ):
        pieces = all_pieces.take(chunk)
        for step in (windows.half, 1):
            if (is_hot := np.isin(pieces.key, hot_keys)).any():
                pieces = windows.split(pieces, step, is_hot)
        encoded = windows.texts(pieces).dictionary_encode()
        text_ids = encoded.indices.to_numpy()
        piece_doc_ids = doc_ids[pieces.owner]
        is_duplicate = (
            piece_doc_ids
            > _reduce_by_group(np.minimum, text_ids, piece_doc_ids)[text_ids]
        )

        # Shift each text by its index so that spans from adjacent texts are not merged.
        shifted = windows.offsets + np.arange(len(windows.offsets))
        starts = (pieces.at + pieces.owner)[is_duplicate]
        starts, ends = merge_spans(
            starts, starts + pieces.count[is_duplicate] + width - 1
        )
        doc_idx = shifted.searchsorted(starts, "right") - 1
        spans = _pack_records(
            SPAN_DTYPE,
            doc_ids[doc_idx],
            versions[doc_idx],
            starts - shifted[doc_idx],
            ends - shifted[doc_idx],
        )
        yield int(pieces.key.sum() % n_groups), spans, None

        shuffle_idx = np.flatnonzero(~is_duplicate)
        shuffle_idx = shuffle_idx[
            (
                pieces.key[shuffle_idx] >> 32 << 32
                | text_ids[shuffle_idx].astype(np.uint64)
            ).argsort()
        ]
        pieces = pieces.take(shuffle_idx)
        text_ids = text_ids[shuffle_idx]
        run_starts = runs(text_ids)[0]
        sizes = np.zeros(len(shuffle_idx), np.int64)
        sizes[run_starts] = pieces.count[run_starts] + width - 1
        data = byte_view(encoded.dictionary.take(text_ids[run_starts]))[0]
        doc_idx = pieces.owner
        del encoded
        group, bucket = np.divmod(
            (pieces.key >> 32) * (n_groups * group_size) >> 32, group_size
        )
        locations = (
            doc_ids[doc_idx],
            versions[doc_idx],
            pieces.at - windows.offsets[doc_idx],
            pieces.lead,
            sizes,
            bucket,
        )
        yield from _serialise_blocks(group, locations, data, lengths_to_offsets(sizes))


def repartition_blocks(
    blocks: Sequence[tuple[bytes, bytes | None]], n_groups: int, group_size: int
) -> Iterator[tuple[int, bytes, bytes | None]]:
    """Repartition shuffle blocks from one bucket group into a block for each of its ``n_groups`` subgroups."""
    yield from (
        (len(spans) % n_groups, spans, None) for spans, texts in blocks if texts is None
    )
    locations, texts = _deserialise_blocks(blocks)
    order = locations["bucket"].argsort(kind="stable")
    has_text = locations["size"] > 0
    data, locations = (
        byte_view(texts.take((has_text.cumsum() - 1)[order[has_text[order]]]))[0],
        locations[order],
    )
    groups, locations["bucket"] = np.divmod(locations["bucket"], group_size)
    yield from _serialise_blocks(
        groups,
        [locations[name] for name in LOCATION_DTYPE.names],
        data,
        lengths_to_offsets(locations["size"]),
    )


def find_repeated_spans(
    blocks: Sequence[tuple[bytes, bytes | None]], width: int, anchor_size: int
) -> Iterator[np.ndarray]:
    """Yield spans covering the windows in one bucket that also occur in a document with a smaller id."""
    yield from (
        _unpack_records(SPAN_DTYPE, spans) for spans, texts in blocks if texts is None
    )
    locations, texts = _deserialise_blocks(blocks)
    encoded = texts.dictionary_encode()
    del texts
    text_ids = encoded.indices.to_numpy()[np.cumsum(locations["size"] > 0) - 1]
    windows = Windows(encoded.dictionary, width, anchor_size)
    del encoded
    min_doc_ids, max_doc_ids = (
        _reduce_by_group(ufunc, text_ids, locations["doc_id"])
        for ufunc in (np.minimum, np.maximum)
    )
    lead = _reduce_by_group(np.maximum, text_ids, locations["lead"].astype(np.int64))
    starts = windows.offsets[:-1]
    counts = np.diff(windows.offsets) - width + 1
    all_pieces = Pieces(
        starts,
        counts,
        lead,
        windows.hashed(starts + lead, anchor_size),
        np.arange(len(starts)),
    )

    # A piece can duplicate a window from another document only if one of its halves shares a core with that document.
    halves, _ = _filter_shared_cores(
        windows.split(all_pieces, windows.half), min_doc_ids, max_doc_ids
    )
    pieces, sizes = _filter_shared_cores(
        all_pieces.take(np.flatnonzero(np.bincount(halves.owner))),
        min_doc_ids,
        max_doc_ids,
    )
    for step in (windows.half, 1):
        pieces = windows.split(pieces, step, (sizes > PIECES_PER_CORE).repeat(sizes))
        pieces, sizes = _filter_shared_cores(pieces, min_doc_ids, max_doc_ids)
    core_start = lengths_to_offsets(pieces.count + width - 1)[
        lengths_to_offsets(sizes)[:-1]
    ].repeat(sizes)

    text_order = text_ids.argsort()
    n_locations = np.bincount(text_ids)
    location_offsets = lengths_to_offsets(n_locations)
    for start, count in zip(*runs(core_start // SORT_BATCH_SIZE)):
        batch = pieces.take(slice(start, start + count))
        lanes = core_start[start : start + count] // LANE_BYTES
        window_min_ids = _min_doc_id_per_window(
            Windows(windows.texts(batch), width, anchor_size),
            lanes,
            min_doc_ids[batch.owner],
        )
        piece_idx = np.arange(count).repeat(n_locations[batch.owner])
        location_idx = text_order[
            ranges(location_offsets[batch.owner], n_locations[batch.owner])
        ]
        window_offsets = lengths_to_offsets(batch.count)
        relative_starts = batch.at - windows.offsets[batch.owner]
        for chunk in slice_by_size(batch.count[piece_idx], SORT_BATCH_SIZE):
            selected = piece_idx[chunk]
            chunk_min_ids = window_min_ids[
                ranges(window_offsets[selected], batch.count[selected])
            ]
            yield _duplicate_window_spans(
                locations[location_idx[chunk]],
                relative_starts[selected],
                batch.count[selected],
                chunk_min_ids,
                width,
            )


def coalesce_spans(span_batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Merge overlapping or adjacent spans of the same text, in batches of about ``PIECE_BATCH_SIZE`` spans."""
    buffer, n_buffered = [np.zeros(0, SPAN_DTYPE)], 0
    for spans in span_batches:
        if n_buffered >= PIECE_BATCH_SIZE:
            yield _coalesce_span_batch(np.concatenate(buffer))
            buffer, n_buffered = [], 0
        buffer.append(spans)
        n_buffered += len(spans)
    yield _coalesce_span_batch(np.concatenate(buffer))


def _coalesce_span_batch(spans: np.ndarray) -> np.ndarray:
    spans = spans[np.lexsort((spans["version"], spans["doc_id"]))]
    run_starts = np.union1d(runs(spans["doc_id"])[0], runs(spans["version"])[0])
    text_keys = run_starts.repeat(np.diff(run_starts, append=len(spans))) << 32
    starts, ends = merge_spans(text_keys | spans["start"], text_keys | spans["end"])
    spans = spans[starts >> 32]
    spans["start"], spans["end"] = starts & 0xFFFFFFFF, ends & 0xFFFFFFFF
    return spans


def _filter_shared_cores(
    pieces: Pieces, min_doc_ids: np.ndarray, max_doc_ids: np.ndarray
) -> tuple[Pieces, np.ndarray]:
    """Return pieces whose core occurs in multiple documents, grouped by core (rarest first), and the group sizes."""
    order = pieces.key.argsort()
    run_starts, sizes = runs(pieces.key[order])
    text_idx = pieces.owner[order]
    is_shared = np.minimum.reduceat(
        min_doc_ids[text_idx], run_starts
    ) < np.maximum.reduceat(max_doc_ids[text_idx], run_starts)
    selected = np.flatnonzero(is_shared)[sizes[is_shared].argsort()]
    return (
        pieces.take(order[ranges(run_starts[selected], sizes[selected])]),
        sizes[selected],
    )


def _min_doc_id_per_window(
    windows: Windows, lanes: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Return the minimum document id in each window's suffix array interval (the suffixes that start with it)."""
    order = build_suffix_arrays(
        windows.data[: windows.offsets[-1]],
        windows.offsets[np.append(runs(lanes)[0], len(lanes))],
    )
    counts = np.diff(windows.offsets) - windows.width + 1
    window_idx = np.full(len(order), -1)
    window_idx[ranges(windows.offsets[:-1], counts)] = np.arange(counts.sum())
    order = order[window_idx[order] >= 0]
    is_boundary = np.zeros(len(order), bool)
    for shift in _word_offsets(windows.width):
        word = windows.words[order + shift]
        is_boundary[1:] |= word[1:] != word[:-1]
    interval_ids = np.empty(len(order), np.int64)
    interval_ids[window_idx[order]] = is_boundary.cumsum()
    return _reduce_by_group(np.minimum, interval_ids, doc_ids.repeat(counts))[
        interval_ids
    ]


def _duplicate_window_spans(
    locations: np.ndarray,
    relative_starts: np.ndarray,
    counts: np.ndarray,
    min_doc_ids: np.ndarray,
    width: int,
):
    """Return spans covering the runs of windows whose minimum document id is less than their location's."""
    location_idx = np.arange(len(locations)).repeat(counts)
    is_duplicate = min_doc_ids < locations["doc_id"][location_idx]
    windows = (
        location_idx << 32 | ranges(locations["start"] + relative_starts, counts)
    )[is_duplicate]
    starts, stops = merge_spans(windows, windows + 1)
    matches = locations[starts >> 32]
    fields = (
        matches["doc_id"],
        matches["version"],
        starts & 0xFFFFFFFF,
        (stops & 0xFFFFFFFF) + width - 1,
    )
    return np.rec.fromarrays(fields, SPAN_DTYPE)


def _reduce_by_group(
    ufunc: np.ufunc, groups: np.ndarray, values: np.ndarray
) -> np.ndarray:
    result = np.empty(groups.max(initial=-1) + 1, values.dtype)
    result[groups] = values
    ufunc.at(result, groups, np.ascontiguousarray(values))
    return result


def _word_offsets(size: int) -> list[int]:
    """Return the offsets of the eight-byte words that cover exactly ``size`` bytes."""
    return [*range(0, size - 8, 8), size - 8]


def _serialise_blocks(
    group_ids: np.ndarray,
    locations: Sequence[np.ndarray],
    data: np.ndarray,
    offsets: np.ndarray,
) -> Iterator[tuple]:
    for start, count in zip(*runs(group_ids)):
        texts = zstandard.compress(data[offsets[start] : offsets[start + count]])
        yield int(group_ids[start]), _pack_records(
            LOCATION_DTYPE, *(field[start : start + count] for field in locations)
        ), texts


def _deserialise_blocks(
    blocks: Sequence[tuple[bytes, bytes | None]],
) -> tuple[np.ndarray, pa.Array]:
    """Return the locations from blocks that contain texts, and the text of each location with a non-zero size."""
    blocks = [block for block in blocks if block[1] is not None]
    locations = np.concatenate(
        [
            np.zeros(0, LOCATION_DTYPE),
            *(_unpack_records(LOCATION_DTYPE, packed) for packed, _ in blocks),
        ]
    )
    data = np.frombuffer(
        b"".join(zstandard.decompress(texts) for _, texts in blocks), np.uint8
    )
    return locations, binary_array(
        data, lengths_to_offsets(locations["size"][locations["size"] > 0])
    )


def _pack_records(dtype: np.dtype, *fields: np.ndarray) -> bytes:
    """Compress records in byte-plane order, since most planes are nearly constant."""
    columns = (
        field.astype(dtype[i])[:, None].view(np.uint8) for i, field in enumerate(fields)
    )
    return zstandard.compress(np.concatenate([column.T.ravel() for column in columns]))


def _unpack_records(dtype: np.dtype, packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        dtype.itemsize, -1
    )
    return planes.T.ravel().view(dtype)
