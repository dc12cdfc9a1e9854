"""Align two tokenizations of the same bytes. A link is a token pair with the same end offset; each link ends a group."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from needmap.llm.kernels.arrays import binary_array, byte_view
from needmap.llm.kernels.two_tokenizers import TokenBatch, EncoderPair


class AlignedBlock(NamedTuple):
    """An encoded block, with the index of each group's last token in both tokenizations."""

    owner: np.ndarray
    a: TokenBatch
    b: TokenBatch
    last_a: np.ndarray
    last_b: np.ndarray

    @property
    def pairs(self) -> np.ndarray:
        """The two token ids of each link, packed into one 64-bit key."""
        return self.a.ids[self.last_a].astype(np.int64) << 32 | self.b.ids[self.last_b]

    @property
    def offsets(self) -> np.ndarray:
        """The offsets that delimit each segment's links."""
        return self.last_a.searchsorted(self.a.offsets)


class Aligner:
    def __init__(self, encoders: EncoderPair):
        self.encoders = encoders
        self.lengths = [
            np.diff(byte_view(token_bytes)[1]) for token_bytes in encoders.spellings
        ]

    def __call__(self, texts: pa.Array) -> Iterator[AlignedBlock]:
        """Yield alignments block by block. A text that fails to round-trip through either tokenizer gets no tokens."""
        blocks = list(self.encoders(texts))
        is_lossless = np.ones(len(texts), bool)
        for block in blocks:
            for tokens, token_bytes in zip((block.a, block.b), self.encoders.spellings):
                data, ends = byte_view(token_bytes.take(tokens.ids))
                is_mismatch = pc.not_equal(
                    binary_array(data, ends[tokens.offsets]), block.stretches
                )
                is_lossless[block.owner[is_mismatch.to_numpy(zero_copy_only=False)]] = (
                    False
                )
        for block in blocks:
            a, b = block.a.only(is_lossless[block.owner]), block.b.only(
                is_lossless[block.owner]
            )
            ends_a, ends_b = (
                lengths[tokens.ids].cumsum()
                for tokens, lengths in zip((a, b), self.lengths)
            )
            yield AlignedBlock(
                block.owner,
                a,
                b,
                _find_shared_ends(ends_a, ends_b),
                _find_shared_ends(ends_b, ends_a),
            )

    def written(self, block: AlignedBlock) -> tuple[np.ndarray, np.ndarray]:
        """Serialise a block's groups as ``a1,a2|b1;``. Return the bytes and the byte length of each segment."""
        sizes = np.column_stack(
            [np.diff(block.last_a, prepend=-1), np.diff(block.last_b, prepend=-1)]
        )
        is_b = np.tile([False, True], len(sizes)).repeat(sizes.ravel())
        codes_a = 3 * block.a.ids
        codes_b = 3 * block.b.ids
        codes = np.empty(len(is_b), np.int32)
        codes_a[block.last_a] += 1
        codes_b[block.last_b] += 2
        codes[np.flatnonzero(~is_b)], codes[np.flatnonzero(is_b)] = codes_a, codes_b
        data, ends = byte_view(self._numerals.take(codes))
        return data, np.diff(ends[block.a.offsets + block.b.offsets])

    @cached_property
    def _numerals(self) -> pa.Array:
        n_ids = max(map(len, self.lengths))
        return pa.array(
            [
                f"{token_id}{delimiter}"
                for token_id in range(n_ids)
                for delimiter in ",|;"
            ],
            pa.large_string(),
        )


def _find_shared_ends(ends: np.ndarray, other_ends: np.ndarray) -> np.ndarray:
    """Return the indices of ``ends`` that also occur in ``other_ends``. Both must be sorted and share their last value."""
    is_end = np.zeros(other_ends[-1] + 1 if len(other_ends) else 0, bool)
    is_end[other_ends] = True
    return np.flatnonzero(is_end[ends])
