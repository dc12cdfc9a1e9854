"""Encode batches of texts to token ids by running BPE on their distinct words, and decode ids back to text."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from needmap.llm.kernels.arrays import (
    binary_array,
    slice_by_size,
    byte_view,
    list_array,
    lengths_to_offsets,
)
from needmap.llm.kernels.prefix_bpe import CHAR_TO_BYTE, PrefixEncoder

# Delimiters that end an alphabetic word, and a pattern for words whose letters behave the same in all Unicode versions.
WORD_DELIMITERS = " \n.,;:!?"
PLAIN_WORD = r"\A ?[A-Za-zÀ-ÖØ-öø-ÿЀ-џ]+\z"
TILE_BYTES = 1 << 17


class SpacingRules(NamedTuple):
    """How a tokenizer that always splits at spaces normalises a plain word."""

    lowers_case: bool
    drops_spaces: bool


class TextEncoder:
    """Encodes Arrow arrays of valid UTF-8 texts to token ids.

    ``tokenizer_json`` defines a tokenizer without a vocabulary, used for normalisation and pre-tokenization. Calling
    the ``tokenizers`` library is slow, so if ``spacing`` is known, texts are first split into chunks that can be
    encoded independently. Chunks are deduplicated, and only those that do not match ``PLAIN_WORD`` go to the library.
    """

    def __init__(
        self,
        encoder: PrefixEncoder,
        tokenizer_json: str,
        added: Mapping[str, int],
        spacing: SpacingRules | None,
    ):
        self.encoder = encoder
        self.added = added
        self.spacing = spacing
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.normalize = (
            str if tokenizer.normalizer is None else tokenizer.normalizer.normalize_str
        )
        self.split_words = tokenizer.pre_tokenizer.pre_tokenize_str
        added_pattern = "|".join(map(re.escape, sorted(added, key=len, reverse=True)))
        self.split_added = re.compile(f"({added_pattern or '(?!)'})").split
        self.to_bytes = str.maketrans(CHAR_TO_BYTE)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        data, offsets = byte_view(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        for start in range(0, len(data) if self.spacing else 0, TILE_BYTES):
            tile_mask = _find_word_boundaries(data[start : start + TILE_BYTES + 4])
            is_boundary[start : start + len(tile_mask)] |= tile_mask
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        dict_array = binary_array(data, boundaries).dictionary_encode()
        ids, ends = byte_view(
            self._encode_chunks(dict_array.dictionary.view(pa.large_string())).take(
                dict_array.indices
            )
        )
        return ids.view(np.int32), ends[boundaries.searchsorted(offsets)] // 4

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(chunks, PLAIN_WORD).to_numpy(
            zero_copy_only=False
        ) & bool(self.spacing)
        plain = chunks.filter(is_plain)
        if self.spacing:
            plain = pc.utf8_lower(plain) if self.spacing.lowers_case else plain
            plain = pc.ascii_ltrim(plain, " ") if self.spacing.drops_spaces else plain

        other_words = []
        chunk_ends = []
        special_tokens = {}
        for chunk in chunks.filter(~is_plain).to_pylist():
            for position, part in enumerate(self.split_added(chunk)):
                if position % 2:
                    special_tokens[len(plain) + len(other_words)] = self.added[part]
                    other_words.append(b"?")
                else:
                    words = self.split_words(self.normalize(part))
                    other_words += [
                        word.translate(self.to_bytes).encode("latin-1")
                        for word, _ in words
                        if word
                    ]
            chunk_ends.append(len(plain) + len(other_words))

        words = pa.concat_arrays(
            [plain.view(pa.large_binary()), pa.array(other_words, pa.large_binary())]
        )
        dict_array = words.dictionary_encode()
        indices = dict_array.indices.to_numpy().copy()
        indices[list(special_tokens)] = len(dict_array.dictionary) + np.arange(
            len(special_tokens)
        )
        special_ids = binary_array(
            np.array(list(special_tokens.values()), np.int32),
            lengths_to_offsets(np.full(len(special_tokens), 4)),
        )
        ids, ends = byte_view(
            pa.concat_arrays(
                [self.encoder.encode(dict_array.dictionary), special_ids]
            ).take(indices)
        )
        position = (
            np.where(is_plain, is_plain.cumsum(), len(plain) + (~is_plain).cumsum()) - 1
        )
        return binary_array(
            ids, np.append(ends[: len(plain) + 1], ends[chunk_ends])
        ).take(position)


class TextDecoder:
    """Decodes token ids to their original bytes if ``restores_bytes`` is set, otherwise to space-separated tokens."""

    def __init__(self, vocabulary: Mapping[str, int], restores_bytes: bool):
        token_bytes = [None] * (max(vocabulary.values()) + 2)
        for token, token_id in vocabulary.items():
            is_bytes = restores_bytes and CHAR_TO_BYTE.keys() >= set(token)
            token_bytes[token_id] = (
                bytes(map(CHAR_TO_BYTE.get, token)) if is_bytes else token.encode()
            )
        self.spellings = pa.array(token_bytes, pa.binary())
        self.separator = b"" if restores_bytes else b" "

    def __call__(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode 32-bit ids into the texts delimited by ``offsets``, skipping negative and out-of-vocabulary ids."""
        parts = []
        for block in slice_by_size(np.diff(offsets), TILE_BYTES):
            bounds = offsets[block.start : block.stop + 1]
            tokens = self.spellings.take(
                np.minimum(
                    ids[bounds[0] : bounds[-1]].view("<u4"), len(self.spellings) - 1
                )
            )
            valid_offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[bounds - bounds[0]]
            joined = pc.binary_join(
                list_array(tokens.drop_null(), np.diff(valid_offsets)), self.separator
            )
            parts.append(
                pa.array(
                    [text.decode(errors="replace") for text in joined.to_pylist()],
                    pa.string(),
                )
            )
        return pa.concat_arrays(parts)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes guaranteed to start a word: a space after a visible character, a delimiter after a
    letter, and a letter after a single line feed. Visible means printable ASCII or a two-byte character from U+00C0 on.
    Only Latin-1 letters count as letters.
    """
    is_visible = data - np.uint8(0x21) < 0x5E
    is_visible[1:] |= data[:-1] - np.uint8(0xC3) < 0x1D
    ends_letter = (data | 0x20) - np.uint8(0x61) < 26
    begins_letter = ends_letter.copy()
    is_accented = (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    ends_letter[1:] |= is_accented
    begins_letter[:-1] |= is_accented
    is_delimiter = np.logical_or.reduce(
        [data == delimiter for delimiter in WORD_DELIMITERS.encode()]
    )
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = (
        is_visible[:-1] & (data[1:] == 0x20) | ends_letter[:-1] & is_delimiter[1:]
    )
    is_boundary[2:] |= is_visible[:-2] & (data[1:-1] == 0x0A) & begins_letter[2:]
    return is_boundary
