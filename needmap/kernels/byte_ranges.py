"""Scan a byte range of a GeoJSON file for offsets where its ``features`` array can be split."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

_DEPTH_DELTAS = np.zeros(256, np.int8)
_DEPTH_DELTAS[list(b"[{")], _DEPTH_DELTAS[list(b"]}")] = 1, -1
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'[]{},"'))

# Matches the "features" key, in which any letter may be Unicode-escaped, through its array's opening bracket.
_FEATURES_KEY = b"".join(
    rb"(?:%c|\\u%04x)" % (letter, letter) for letter in b"features"
)
_FEATURES_ARRAY_START = re.compile(rb'[{,]\s*"%b"\s*:\s*\[' % _FEATURES_KEY)
# Upper bound on the length of a match of that pattern, excluding whitespace and backslashes.
_CONTEXT_BYTES = 64


def nesting(stream: pa.NativeFile, start: int, stop: int) -> tuple[int, int, int]:
    """Return a range's unescaped quote count and its net depth change if it starts outside and inside a string."""
    _, codes, quote_parity = _scan_punctuation(*_read_with_context(stream, start, stop))
    deltas = _DEPTH_DELTAS[codes]
    return (
        int(np.sum(codes == ord('"'))),
        int(deltas[~quote_parity].sum()),
        int(deltas[quote_parity].sum()),
    )


def landmarks(
    stream: pa.NativeFile, start: int, stop: int, in_string: bool, depth: int
) -> tuple[int | None, ...]:
    """Return the file offsets of three delimiters in a range, with None for any that is not found.

    They are the last opening bracket of a top-level ``features`` array, the first closing bracket of a top-level array
    after it, and the last comma directly inside a top-level member.
    """
    context, content = _read_with_context(stream, start, stop)
    offsets, codes, quote_parity = _scan_punctuation(context, content)
    offsets = offsets[quote_parity == in_string]
    codes = codes[quote_parity == in_string]
    depths = depth + np.cumsum(_DEPTH_DELTAS[codes])
    array_starts = [
        match.end() - 1 - len(context)
        for match in _FEATURES_ARRAY_START.finditer(context + content)
    ]
    opening = np.intersect1d(
        offsets[(codes == ord("[")) & (depths == 2)], array_starts
    )[-1:]
    closing = offsets[
        (codes == ord("]")) & (depths == 1) & (offsets > opening.max(initial=-1))
    ][:1]
    comma = offsets[(codes == ord(",")) & (depths == 2)][-1:]
    return tuple(
        start + int(found[0]) if len(found) else None
        for found in (opening, closing, comma)
    )


def excerpt(
    stream: pa.NativeFile, opening: int, cut: int, until: int, closing: int | None
) -> tuple[bytes | None]:
    """Read the file, keeping only the features between offsets ``cut`` and ``until``; None if the array is unclosed."""
    if closing is None:
        return (None,)
    spans = (0, opening + 1), (cut + 1, until), (closing, stream.size())
    return (b"".join(stream.read_at(stop - start, start) for start, stop in spans),)


def _read_with_context(
    stream: pa.NativeFile, start: int, stop: int
) -> tuple[bytes, bytes]:
    """Return a range's preceding context and its content.

    The context is long enough to cover a key or a run of backslashes that crosses the start of the range.
    """
    context = b""
    while (
        len(context) < start
        and len(context.translate(None, b" \t\r\n\\")) < _CONTEXT_BYTES
    ):
        size = min(start, 4 * max(len(context), _CONTEXT_BYTES))
        context = stream.read_at(size, start - size)
    return context, stream.read_at(stop - start, start)


def _scan_punctuation(
    context: bytes, content: bytes
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offsets and byte codes of unescaped punctuation, and whether the quote count up to each is odd."""
    pending_escape = b"\\" * ((len(context) - len(context.rstrip(b"\\"))) % 2)
    codes = np.frombuffer(
        re.sub(rb"(?s)\\.", b"  ", pending_escape + content), np.uint8
    )[len(pending_escape) :]
    offsets = np.flatnonzero(_IS_PUNCTUATION[codes])
    return (
        offsets,
        codes[offsets],
        np.logical_xor.accumulate(codes[offsets] == ord('"')),
    )
