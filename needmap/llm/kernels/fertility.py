"""Batch text metrics for the quality rules: word counts, repetition, script detection and token statistics."""

from __future__ import annotations

import math
import re
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from needmap.llm.kernels.arrays import (
    slice_by_size,
    byte_view,
    split_long_texts,
    mix64,
    lengths_to_offsets,
    merge_counts,
)
from needmap.llm.kernels.two_tokenizers import TokenBatch, EncoderPair

BLOCK_BYTES, WINDOWS_AT_ONCE = 1 << 17, 1 << 20
SHINGLE_TOKENS = 12
WHITE_SPACE, SYMBOLS = re.compile(rb"\s"), b"#*$%&|<>"
# A letter's script is the first word of its Unicode name. Japanese mixes three scripts, so they all count as "cjk".
SCRIPTS = (
    "none",
    "other",
    "latin",
    "greek",
    "cyrillic",
    "armenian",
    "hebrew",
    "arabic",
    "devanagari",
    "bengali",
)
SCRIPTS += ("tamil", "telugu", "thai", "georgian", "ethiopic", "hangul", "cjk")
KANA = ("hiragana", "katakana")


def build_script_table() -> np.ndarray:
    """Map each character of the Basic Multilingual Plane to its index in ``SCRIPTS``. Non-letters map to 0."""
    script_ids = {name: i for i, name in enumerate(SCRIPTS)} | dict.fromkeys(
        KANA, SCRIPTS.index("cjk")
    )
    names = (
        unicodedata.name(char, "other") if char.isalpha() else "none"
        for char in map(chr, range(1 << 16))
    )
    return np.array(
        [
            script_ids.get(name.split()[0].lower(), script_ids["other"])
            for name in names
        ],
        np.uint8,
    )


def compute_word_stats(texts: pa.Array) -> np.ndarray:
    """Return five rows of per-text counts: words, word code points, symbols, repeated lines, words in repeated trigrams."""
    texts = texts.cast(pa.large_string())
    return np.hstack(
        [
            _compute_block_word_stats(texts[block])
            for block in slice_by_size(np.diff(byte_view(texts)[1]), BLOCK_BYTES)
        ]
    )


def compute_token_metrics(
    texts: pa.Array, encoders: EncoderPair, script_table: np.ndarray
) -> list[pa.Array]:
    """Return each text's dominant script, token count, MinHash signature, characters per token and per piece,
    byte-fallback rate and token entropy.
    """
    # Line feeds and tabs have no piece of their own but do not indicate low quality, so they don't count as fallback.
    is_fallback = encoders.b.is_byte & [
        not piece.isspace() for piece in encoders.b.spellings.to_pylist()
    ]
    totals = np.zeros((len(texts), 3), np.int64)
    script_counts = np.zeros((len(texts), len(SCRIPTS)), np.int64)
    signatures = np.full(len(texts), np.iinfo(np.int64).max)
    partial_counts = []
    for segments, text_idx, a, b in encoders(texts):
        np.add.at(
            totals,
            text_idx,
            np.column_stack(
                [a.counts, b.counts, _count_per_segment(is_fallback[b.ids], b.offsets)]
            ),
        )
        np.minimum.at(signatures, text_idx[a.counts > 0], _min_shingle_hashes(a))
        partial_counts.append(np.unique_counts(text_idx.repeat(a.counts) << 32 | a.ids))
        for row, segment in zip(text_idx, segments.view(pa.large_string()).to_pylist()):
            code_points = np.frombuffer(segment.encode("utf-32-le"), "<u4")
            script_counts[row] += np.bincount(
                script_table.take(code_points, mode="clip"), minlength=len(SCRIPTS)
            )

    (n_tokens, n_pieces, n_fallback), (keys, counts) = totals.T, merge_counts(
        partial_counts
    )
    probs = counts / n_tokens[keys >> 32]
    entropy = np.bincount(keys >> 32, -probs * np.log2(probs), len(texts)).astype(float)
    # Exclude the prefix space added for the tokenizers from the character count.
    n_chars, script_counts[:, 0] = script_counts.sum(axis=1) - 1, 0
    ratios = np.array([n_chars, n_chars, n_fallback]) / np.maximum(
        [n_tokens, n_pieces, n_pieces], 1
    )
    metrics = (pa.array(values, mask=n_tokens == 0) for values in (*ratios, entropy))
    return [
        pa.array(SCRIPTS).take(script_counts.argmax(axis=1)),
        pa.array(n_tokens),
        pa.array(signatures),
        *metrics,
    ]


def _min_shingle_hashes(tokens: TokenBatch) -> np.ndarray:
    """Return the minimum hash of each non-empty segment's shingles: up to ``SHINGLE_TOKENS`` tokens from each position."""
    prefix_sums = lengths_to_offsets(mix64(tokens.ids.astype(np.uint64)).view(np.int64))
    stops = np.minimum(
        np.arange(len(tokens.ids)) + SHINGLE_TOKENS,
        tokens.offsets[1:].repeat(tokens.counts),
    )
    return np.minimum.reduceat(
        prefix_sums[stops] - prefix_sums[:-1], tokens.offsets[:-1][tokens.counts > 0]
    )


def _compute_block_word_stats(texts: pa.Array) -> np.ndarray:
    segments, text_idx = split_long_texts(texts, BLOCK_BYTES, _find_next_space)
    totals, words, is_symbol = (
        np.zeros((len(texts), 3), np.int64),
        [],
        np.isin(np.arange(256), list(SYMBOLS)),
    )
    for block in slice_by_size(np.diff(byte_view(segments)[1]), BLOCK_BYTES):
        data, offsets = byte_view(segments[block])
        parts = pc.ascii_split_whitespace(segments[block].view(pa.large_string()))
        sizes = pc.utf8_length(parts.values).to_numpy()
        bounds = parts.offsets.to_numpy()
        counts = [
            _count_per_segment(sizes > 0, bounds),
            np.diff(lengths_to_offsets(sizes)[bounds]),
            _count_per_segment(is_symbol[data], offsets),
        ]
        np.add.at(totals, text_idx[block], np.column_stack(counts))
        words.append(parts.values.filter(sizes > 0))
    words = pa.chunked_array(words).dictionary_encode().chunks
    words = np.concatenate([np.zeros(0, np.int32), *(chunk.indices for chunk in words)])
    return np.vstack(
        [
            totals.T,
            _count_repeated_lines(texts),
            _count_repeated_words(words, totals[:, 0]),
        ]
    )


def _count_repeated_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.values, r"[^\x20\x09-\x0D]")
    text_idx = pc.list_parent_indices(lines).filter(has_word)
    dict_array = lines.values.filter(has_word).dictionary_encode()
    keys, counts = np.unique_counts(
        text_idx.to_numpy() << 32 | dict_array.indices.to_numpy()
    )
    return np.bincount(keys >> 32, counts - 1, len(texts)).astype(np.int64)


def _count_repeated_words(word_ids: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Count the words of each text that belong to a trigram occurring more than once in that text.

    Equal trigrams have equal id sums, so long inputs are partitioned by that sum and compared one partition at a time.
    """
    text_idx = np.arange(len(n_words), dtype=np.int32).repeat(n_words)
    is_repeated = np.zeros(len(word_ids), bool)
    n_partitions = math.ceil(len(word_ids) / WINDOWS_AT_ONCE)
    partitions = np.where(
        text_idx[2:] == text_idx[:-2],
        (word_ids[:-2] + word_ids[1:-1] + word_ids[2:]) % max(n_partitions, 1),
        -1,
    )
    for partition in range(n_partitions):
        starts = np.flatnonzero(partitions == partition)
        prefix = text_idx[starts]
        for offset in range(3):
            prefix = (
                pa.array(prefix.astype(np.int64) << 32 | word_ids[starts + offset])
                .dictionary_encode()
                .indices.to_numpy()
            )
            duplicates = np.flatnonzero(np.bincount(prefix)[prefix] > 1)
            starts = starts[duplicates]
            prefix = prefix[duplicates]
        is_repeated[starts] = is_repeated[starts + 1] = is_repeated[starts + 2] = True
    return _count_per_segment(is_repeated, lengths_to_offsets(n_words))


def _count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(mask).searchsorted(offsets))


def _find_next_space(data: np.ndarray) -> int:
    match = WHITE_SPACE.search(data.data, BLOCK_BYTES)
    return match.end() if match else len(data)
