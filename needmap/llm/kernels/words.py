"""Tokenize a block of texts into word offsets and hashes, without creating a Python object per word."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

from needmap.llm.kernels.arrays import (
    byte_view,
    split_long_texts,
    mix64,
    lengths_to_offsets,
    runs,
)

SPACE, BREAK, PUNCTUATION, EMPHASIS, SYMBOL, DIGIT, UPPER, LETTER = range(8)
HASH_BASE = 0x9E3779B97F4A7C15
# Tokenizing uses about 50 bytes of memory per character, so at most two tiles of text are processed at a time.
TILE_BYTES = 1 << 19

# Either one tile of several whole texts, or the consecutive tiles of one long text.
Tiles = Sequence[pa.Array]


def _classify_char(character: str) -> int:
    if character.isspace():
        return BREAK if character in "\r\n" else SPACE
    if character in "!?":
        return EMPHASIS
    if character in ".,;:'\"()-‘’“”–—«»":
        return PUNCTUATION
    category = unicodedata.category(character)
    return (
        UPPER
        if category == "Lu"
        else {"L": LETTER, "M": LETTER, "N": DIGIT}.get(category[0], SYMBOL)
    )


# Character class and lowercase lookup tables for the Basic Multilingual Plane. Characters outside it count as symbols.
CHAR_CLASSES = np.array(
    [_classify_char(chr(code)) for code in range(1 << 16)], np.uint8
)
LOWERCASE_TABLE = np.array(
    [ord(chr(code).lower()[0]) for code in range(1 << 16)], np.uint16
)


class Words:
    """The alphanumeric runs in UTF-8 texts, which are concatenated with a newline after each text.

    ``starts`` and ``ends`` are code point positions in the concatenated string, ``offsets`` delimits the texts, and
    ``owner`` holds each word's text index.
    """

    def __init__(self, texts: pa.Array):
        strings = [
            text.decode(errors="replace") + "\n"
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        self.offsets = lengths_to_offsets(np.fromiter(map(len, strings), np.int64))
        self.kinds = CHAR_CLASSES.take(code_points, mode="clip")
        boundaries = np.flatnonzero(np.diff(self.kinds >= DIGIT, prepend=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.counts = np.diff(self.starts.searchsorted(self.offsets))
        self.owner = np.arange(len(strings)).repeat(self.counts)

        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(
            _powers(HASH_BASE, len(code_points))
            * LOWERCASE_TABLE.take(code_points, mode="clip"),
            out=self._sums[1:],
        )
        self._inverses = _powers(pow(HASH_BASE, -1, 1 << 64), len(code_points))

    def hashed(
        self, starts: np.ndarray, ends: np.ndarray, namespace: int = 0
    ) -> np.ndarray:
        """Hash each lowercased span, salted with the feature ``namespace``."""
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
            + (namespace << 32)
        )

    @cached_property
    def forms(self) -> np.ndarray:
        """The dictionary-encoded id of each word's lowercased form."""
        return (
            pa.array(self.hashed(self.starts, self.ends))
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )

    @cached_property
    def examples(self) -> np.ndarray:
        """The index of one representative word for each distinct form."""
        examples = np.empty(self.forms.max(initial=-1) + 1, np.int64)
        examples[self.forms] = np.arange(len(self.forms))
        return examples

    def least_shingles(self, size: int = 5) -> np.ndarray:
        """Return each text's MinHash over ``size``-word shingles (all words if fewer). Near-duplicates tend to share it."""
        first, stop = (
            bounds[self.owner]
            for bounds in (lengths_to_offsets(self.counts), self.counts.cumsum())
        )
        shingle_starts = np.minimum(
            np.arange(len(self.owner)), np.maximum(stop - size, first)
        )
        hashes = self.hashed(
            self.starts[shingle_starts],
            self.ends[np.minimum(shingle_starts + size, stop) - 1],
        )
        min_hashes = np.full(len(self.counts), np.iinfo(np.int64).max)
        np.minimum.at(min_hashes, self.owner, hashes.view(np.int64))
        return min_hashes


def by_tiles(
    texts: pa.Array, compute: Callable[[Tiles], Sequence[pa.Array]]
) -> list[pa.Array]:
    """Split the texts into ``Tiles``, apply ``compute`` to each, and concatenate the resulting columns.

    Tiles end at word boundaries. An alphanumeric run is split only if it fills a whole tile, and then counts as several
    words.
    """
    return [
        pa.chunked_array(column).combine_chunks()
        for column in zip(*map(compute, _iter_tiles(texts)))
    ]


def _iter_tiles(texts: pa.Array) -> Iterator[Tiles]:
    sizes = np.diff(byte_view(texts)[1])
    group_ids = np.where(
        sizes > TILE_BYTES,
        ~np.arange(len(texts)),
        lengths_to_offsets(sizes + 256)[:-1] // TILE_BYTES,
    )
    for start, count in zip(*runs(group_ids)):
        segments, _ = split_long_texts(
            texts.slice(start, count), TILE_BYTES, _find_tile_boundary
        )
        yield [
            segments.slice(offset, count) for offset in range(0, len(segments), count)
        ]


def _find_tile_boundary(data: np.ndarray) -> int:
    """Return the byte length of a tile that ends on a character boundary and, if possible, outside a word."""
    size = TILE_BYTES - np.argmax(data[TILE_BYTES : TILE_BYTES - 4 : -1] & 0xC0 != 0x80)
    text = data[:size].tobytes().decode(errors="surrogateescape")
    char_classes = CHAR_CLASSES.take(
        np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), mode="clip"
    )
    return size - len(
        text[len(text) - np.argmax(char_classes[::-1] < DIGIT) :].encode()
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()
