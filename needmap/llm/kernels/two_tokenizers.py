"""Encode the same texts with both a byte-level BPE and a SentencePiece tokenizer, in blocks of bounded size."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from needmap.llm.kernels.arrays import (
    binary_array,
    slice_by_size,
    byte_view,
    split_long_texts,
    lengths_to_offsets,
)

# Large batches avoid re-encoding common words, while downstream processing is faster on small blocks.
ENCODED_AT_ONCE, BLOCK_BYTES = 8 << 20, 1 << 19
SPACE_MARK = "▁"
# Matches a known non-whitespace character before a space or line feed. Both tokenizers start a new token after it.
WORD_END = re.compile(
    rb"(?s)(?:[!-~]|[\xc3-\xdf].|(?!\xe3\x80\x80)[\xe0\xe3-\xef]..)(?=[ \n])"
)
# Serialised protobuf for normalizer_spec { add_dummy_prefix: false }. Appending it to a model overrides that setting.
NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"


class TokenBatch(NamedTuple):
    """The concatenated token ids of several texts, with the offsets that delimit each text."""

    ids: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def part(self, texts: slice) -> TokenBatch:
        offsets = self.offsets[texts.start : texts.stop + 1]
        return TokenBatch(self.ids[offsets[0] : offsets[-1]], offsets - offsets[0])

    def only(self, mask: np.ndarray) -> TokenBatch:
        """Keep token ids only for the texts selected by ``mask``. The other texts remain as empty entries."""
        return (
            self
            if mask.all()
            else TokenBatch(
                self.ids[mask.repeat(self.counts)],
                lengths_to_offsets(self.counts * mask),
            )
        )


class EncodedBlock(NamedTuple):
    """Text segments (short texts or parts of long ones), the index of each one's source text, and both encodings."""

    stretches: pa.Array
    owner: np.ndarray
    a: TokenBatch
    b: TokenBatch


class SentencePieceEncoder:
    """Encodes Arrow arrays of texts with a SentencePiece model, without adding the dummy space prefix.

    No token can span two bytes that are never adjacent in a vocabulary piece. Texts are split at those boundaries into
    roughly word-sized chunks, and each distinct chunk is encoded once.
    """

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model + NO_DUMMY_PREFIX)
        piece_ids = list(range(self.library.get_piece_size()))
        self.is_byte = np.array(self.library.is_byte(piece_ids))
        token_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if is_byte
                else piece.replace(SPACE_MARK, " ").encode()
            )
            for piece, is_byte in zip(self.library.id_to_piece(piece_ids), self.is_byte)
        ]
        self.spellings = pa.array(token_bytes, pa.large_binary())
        data, offsets = byte_view(self.spellings)
        inner_pos = np.delete(np.arange(len(data)), offsets[:-1])
        self.separates = np.ones((256, 256), bool)
        self.separates[data[inner_pos - 1], data[inner_pos]] = self.separates[
            :, 0x80:0xC0
        ] = False

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = byte_view(texts)
        if SPACE_MARK.encode() in data.tobytes():
            data, offsets = byte_view(pc.replace_substring(texts, SPACE_MARK, " "))
        is_boundary = np.zeros(len(data) + 1, bool)
        for start in range(0, len(data), BLOCK_BYTES):
            tile = data[start : start + BLOCK_BYTES + 1]
            is_boundary[start + 1 : start + len(tile)] = self.separates.take(
                tile[:-1].astype(np.uint16) << 8 | tile[1:]
            )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = binary_array(data, boundaries).dictionary_encode()
        encoded = (
            self.library.encode(chunks.dictionary.to_pylist(), num_threads=1)
            if len(chunks)
            else []
        )
        ids = pa.array(encoded, pa.large_list(pa.int32())).take(chunks.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[boundaries.searchsorted(offsets)],
        )


class EncoderPair:
    """Holds the byte-level encoder ``a``, the SentencePiece encoder ``b``, and the bytes of their tokens."""

    def __init__(
        self, encoder_a_factory: Callable, token_bytes_a: pa.Array, model_b: bytes
    ):
        self.a = encoder_a_factory()
        self.b = SentencePieceEncoder(model_b)
        self.spellings = token_bytes_a, self.b.spellings

    def __call__(self, texts: pa.Array) -> Iterator[EncodedBlock]:
        segments, text_idx = split_long_texts(texts, BLOCK_BYTES, _find_word_end)
        sizes = np.diff(byte_view(segments)[1])
        for batch in slice_by_size(sizes, ENCODED_AT_ONCE):
            tokens_a = TokenBatch(*self.a(segments[batch]))
            tokens_b = TokenBatch(*self.b(segments[batch]))
            for block in slice_by_size(sizes[batch], BLOCK_BYTES):
                yield EncodedBlock(
                    segments[batch][block],
                    text_idx[batch][block],
                    tokens_a.part(block),
                    tokens_b.part(block),
                )


def _find_word_end(data: np.ndarray) -> int:
    match = WORD_END.search(data.data, BLOCK_BYTES)
    return match.end() if match else len(data)
