"""Byte-pair encoding by dynamic programming over prefixes.

A token sequence is the encoding of its text if and only if the same holds for every adjacent pair in it. Each prefix of
a word therefore has one possible last token: of the tokens ending there, the one compatible with the last token of the
preceding prefix.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from needmap.llm.kernels.arrays import (
    binary_array,
    slice_by_size,
    byte_view,
    lengths_to_offsets,
)

# A symbol is a byte value, plus WORD_END for the last byte of a word if the vocabulary has an end-of-word suffix.
WORD_END, N_SYMBOLS = 256, 512
# Words up to this length are vectorised, one byte position per step. A longer word would stall the whole batch.
LOCKSTEP_BYTES = 48
BYTES_AT_ONCE, TILE_BYTES = 1 << 20, 1 << 15
MAX_CACHED_PAIRS = 1 << 19

# Byte-level alphabet: printable Latin-1 bytes map to themselves, and the rest map to code points from U+0100 upwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + i): byte
    for i, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)))
}


class SuffixAutomaton:
    """Scans a prefix backwards and accepts the tokens that are suffixes of it.

    Transitions are stored in a bitmap and states are numbered in bit order, so the target state is found by popcount.
    """

    def __init__(self, token_symbols: Mapping[int, Sequence[int]]):
        tokens, remaining = np.array(list(token_symbols)), np.array(
            [len(symbols) for symbols in token_symbols.values()]
        )
        symbols, starts = (
            np.array(
                [symbol for symbols in token_symbols.values() for symbol in symbols]
            ),
            lengths_to_offsets(remaining)[:-1],
        )
        self.accepted = np.full(len(symbols) + 1, -1, np.int32)
        state, transitions = np.zeros(len(tokens), np.int64), np.zeros(0, np.int64)
        while len(tokens):
            remaining = remaining - 1
            new_transitions, target = np.unique_inverse(
                state * N_SYMBOLS + symbols[starts + remaining]
            )
            state, transitions = len(transitions) + 1 + target, np.append(
                transitions, new_transitions
            )
            self.accepted[state[remaining == 0]] = tokens[remaining == 0]
            tokens, state, starts, remaining = (
                values[remaining > 0] for values in (tokens, state, starts, remaining)
            )
        self.bits = np.zeros((len(transitions) + 1) * N_SYMBOLS // 64, np.uint64)
        np.bitwise_or.at(
            self.bits,
            transitions >> 6,
            np.uint64(1) << (transitions & 63).view(np.uint64),
        )
        self.bits_before = lengths_to_offsets(np.bitwise_count(self.bits)).astype(
            np.int32
        )

    def longest_tokens(
        self, symbols: np.ndarray, is_word_start: np.ndarray
    ) -> np.ndarray:
        """Return the longest token that ends at each symbol without extending past the start of its word."""
        longest = np.full(len(symbols), -1, np.int32)
        for start in range(0, len(symbols), TILE_BYTES):
            pos = np.arange(start, min(start + TILE_BYTES, len(symbols)))
            state, depth = np.zeros(len(pos), np.int64), 0
            while len(pos):
                transition = state * N_SYMBOLS + symbols[pos]
                word_idx = transition >> 6
                shifted_bits = self.bits[word_idx] << (~transition & 63).view(np.uint64)
                active = np.flatnonzero(shifted_bits.view(np.int64) < 0)
                pos = pos[active]
                state = self.bits_before[word_idx[active]].astype(
                    np.int64
                ) + np.bitwise_count(shifted_bits[active])
                token = self.accepted[state]
                matched = np.flatnonzero(token >= 0)
                extendable = np.flatnonzero(~is_word_start[pos])
                longest[pos[matched] + depth] = token[matched]
                pos = pos[extendable] - 1
                state = state[extendable]
                depth = depth + 1
        return longest


class PrefixEncoder:
    """Encodes words with the ``vocab`` and ``merges`` of a byte-level BPE model that has a token for every byte."""

    def __init__(self, model: Mapping):
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix")
        self.marks_word_ends = bool(suffix)
        token_symbols = {
            vocabulary[char]: (byte,) for char, byte in CHAR_TO_BYTE.items()
        }
        token_symbols |= {
            vocabulary[char + suffix]: (byte + WORD_END,)
            for char, byte in CHAR_TO_BYTE.items()
            if suffix
        }
        self.parts = [(-1, -1, -1)] * (max(vocabulary.values()) + 1)
        self.ranks = {}
        self.fits = {}
        for rank, merge in enumerate(model["merges"]):
            left_text, right_text = (
                merge.split(" ") if isinstance(merge, str) else merge
            )
            left = vocabulary[left_text]
            right = vocabulary[right_text]
            token = vocabulary[left_text + right_text]
            # A merge can never apply if either part is unreachable, or if an earlier merge crosses their boundary.
            if (
                left in token_symbols
                and right in token_symbols
                and self.compatible(left, right)
            ):
                self.parts[token], self.ranks[left << 32 | right] = (
                    rank,
                    left,
                    right,
                ), rank
                token_symbols[token] = token_symbols[left] + token_symbols[right]
        self.automaton = SuffixAutomaton(token_symbols)

        # Find each token's longest proper suffix that is also a token by matching it without its first symbol.
        self.lengths, self.shorter = np.zeros((2, len(self.parts)), np.int32)
        self.lengths[list(token_symbols)] = lengths = np.array(
            [len(symbols) for symbols in token_symbols.values()]
        )
        symbols = np.array(
            [symbol for symbols in token_symbols.values() for symbol in symbols]
        )
        offsets = lengths_to_offsets(lengths)
        is_start = np.isin(np.arange(len(symbols)), [offsets, offsets + 1])
        self.shorter[list(token_symbols)] = self.automaton.longest_tokens(
            symbols, is_start
        )[offsets[1:] - 1]

    def compatible(self, left: int, right: int) -> bool:
        """Check that two tokens stay separate: undo their merges in reverse, looking for an earlier one across them."""
        parts = self.parts
        ranks = self.ranks
        rank_limit = math.inf
        while ranks.get(left << 32 | right, math.inf) >= rank_limit:
            (left_rank, _, inner_left), (right_rank, inner_right, _) = (
                parts[left],
                parts[right],
            )
            if left_rank > right_rank:
                left, rank_limit = inner_left, left_rank
            elif right_rank >= 0:
                right, rank_limit = inner_right, right_rank + 1
            else:
                return True
        return False

    def encode(self, words: pa.Array) -> pa.Array:
        """Encode each word (a non-empty byte string) as token ids packed into 32-bit integers."""
        chunks = [
            self._encode_block(words[block])
            for block in slice_by_size(np.diff(byte_view(words)[1]), BYTES_AT_ONCE)
        ]
        return pa.chunked_array(chunks, pa.large_binary()).combine_chunks()

    def _encode_block(self, words: pa.Array) -> pa.Array:
        data, offsets = byte_view(words)
        symbols = data.astype(np.int16)
        is_word_start = np.zeros(len(data), bool)
        symbols[offsets[1:] - 1] += WORD_END * self.marks_word_ends
        is_word_start[offsets[:-1]] = True
        last_tokens = self.automaton.longest_tokens(symbols, is_word_start)
        is_token_end = np.zeros(len(data), bool)
        if len(self.fits) > MAX_CACHED_PAIRS:
            self.fits = {}
        is_short = np.diff(offsets) <= LOCKSTEP_BYTES
        self._solve_together(
            last_tokens,
            is_token_end,
            is_word_start,
            offsets[:-1][is_short],
            offsets[1:][is_short],
        )
        self._solve_singly(
            last_tokens, is_token_end, offsets[:-1][~is_short], offsets[1:][~is_short]
        )
        ends = np.flatnonzero(is_token_end)
        return binary_array(last_tokens[ends], 4 * ends.searchsorted(offsets))

    def _solve_together(
        self,
        last_tokens: np.ndarray,
        is_token_end: np.ndarray,
        is_word_start: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        """Shorten each prefix's last token until it is compatible, then backtrack to fill in ``is_token_end``."""
        for offset in range(1, (ends - starts).max(initial=0)):
            pos = starts[starts + offset < ends] + offset
            while len(
                pos := pos[~is_word_start[pos - self.lengths[last_tokens[pos]] + 1]]
            ):
                token = last_tokens[pos]
                pairs = pa.array(
                    last_tokens[pos - self.lengths[token]].astype(np.int64) << 32
                    | token
                ).dictionary_encode()
                is_compatible = np.fromiter(
                    map(self._fit, pairs.dictionary.to_numpy().tolist()), bool
                )
                pos = pos[~is_compatible[pairs.indices.to_numpy()]]
                last_tokens[pos] = self.shorter[last_tokens[pos]]
        pos = ends - 1
        while len(pos):
            is_token_end[pos] = True
            pos = pos - self.lengths[last_tokens[pos]]
            pos = pos[~is_word_start[pos + 1]]

    def _solve_singly(
        self,
        last_tokens: np.ndarray,
        is_token_end: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        lengths = self.lengths.tolist()
        shorter = self.shorter.tolist()
        for start, end in zip(starts.tolist(), ends.tolist()):
            word_tokens = last_tokens[start:end].tolist()
            for pos, token in enumerate(word_tokens):
                while lengths[token] <= pos and not self._fit(
                    word_tokens[pos - lengths[token]] << 32 | token
                ):
                    word_tokens[pos] = token = shorter[token]
            last_tokens[start:end], pos = word_tokens, len(word_tokens) - 1
            while pos >= 0:
                is_token_end[start + pos] = True
                pos -= lengths[word_tokens[pos]]

    def _fit(self, pair: int) -> bool:
        if (is_compatible := self.fits.get(pair)) is None:
            is_compatible = self.fits[pair] = self.compatible(
                pair >> 32, pair & 0xFFFFFFFF
            )
        return is_compatible
