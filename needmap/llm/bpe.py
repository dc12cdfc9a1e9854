"""Encode text to token ids and decode it again using a public byte-level BPE vocabulary."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from needmap.llm.execution import (
    BatchFunction,
    require,
    text_or_empty,
    with_batch_columns,
)
from needmap.llm.kernels.arrays import (
    binary_array,
    byte_view,
    list_array,
    lengths_to_offsets,
)
from needmap.llm.kernels.chunks import (
    WORD_DELIMITERS,
    SpacingRules,
    TextDecoder,
    TextEncoder,
)
from needmap.llm.kernels.prefix_bpe import CHAR_TO_BYTE, PrefixEncoder

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# The two common pre-tokenizer configurations and the normalizers known to be compatible with each.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PRE_TOKENIZERS_KEEP_SPACES = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
PRE_TOKENIZERS_DROP_SPACES = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
COMPOSE = {"type": "NFC"}
LOWER = {"type": "Lowercase"}
COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition. It is read once and broadcast, so executors do not need access to the file."""

    definition: str

    @classmethod
    def load(cls, file_name: str, directory: str | None = None) -> Vocabulary:
        """Load a definition from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls(
            Path(
                directory or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), file_name
            ).read_text(encoding="utf-8")
        )

    @cached_property
    def settings(self) -> dict:
        return json.loads(self.definition)

    def steps(self, stage: str) -> list[dict]:
        """Return the steps of the ``normalizer`` or ``pre_tokenizer`` stage."""
        step = self.settings.get(stage)
        return (
            []
            if step is None
            else step.get("normalizers", step.get("pretokenizers", [step]))
        )

    @property
    def spacing(self) -> SpacingRules | None:
        """Case and whitespace rules for plain words, or None if text cannot safely be pre-split at word boundaries."""
        pre_tokenizers = [
            {key: step[key] for key in step.keys() - {"trim_offsets"}}
            for step in self.steps("pre_tokenizer")
        ]
        drops_spaces = pre_tokenizers == PRE_TOKENIZERS_DROP_SPACES
        normalizers = self.steps("normalizer")
        is_splittable = (
            (drops_spaces or pre_tokenizers == PRE_TOKENIZERS_KEEP_SPACES)
            and all(
                step in (COMPOSE, LOWER) or drops_spaces and step == COLLAPSE_WHITESPACE
                for step in normalizers
            )
            and not any(
                set(WORD_DELIMITERS) & set(token) or token.isalpha()
                for token in self.added
            )
        )
        return (
            SpacingRules(LOWER in normalizers, drops_spaces) if is_splittable else None
        )

    @property
    def added(self) -> dict[str, int]:
        return {
            token["content"]: token["id"] for token in self.settings["added_tokens"]
        }


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    packed: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Add ``ids``, exactly matching the tokenizers library's encoding of each full text without adding special tokens.

    An automaton finds the tokens ending at each position in a word, a compatibility check selects the only one that can
    follow the encoded prefix, and back-pointers recover the ids. This takes linear time even for very long words. Rows
    are processed independently, without a shuffle. Null or empty text produces no ids, and a special token that appears
    in the text is encoded as its id.

    ``ids`` is an array, or with ``packed`` a binary value of little-endian unsigned 32-bit integers. ``decoded`` also
    adds the output of ``decode_ids``, without needing a second Python worker per task.
    """
    model = vocabulary.settings["model"]
    added_tokens = vocabulary.settings["added_tokens"]
    require(
        model["type"] == "BPE"
        and CHAR_TO_BYTE.keys() <= model["vocab"].keys()
        and any(
            step["type"] == "ByteLevel" for step in vocabulary.steps("pre_tokenizer")
        )
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ),
        "only plain byte-level BPE vocabularies can be encoded",
    )
    preprocessor_json = json.dumps(
        {
            **vocabulary.settings,
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
    )
    encoder_factory = partial(
        TextEncoder,
        PrefixEncoder(model),
        preprocessor_json,
        vocabulary.added,
        vocabulary.spacing,
    )
    codec_broadcast = _broadcast_by_value(
        docs, (encoder_factory, _build_decoder(vocabulary) if decoded else None)
    )

    def make_batch_fn() -> BatchFunction:
        build_encoder, decoder = cloudpickle.loads(codec_broadcast.value)
        encoder = build_encoder()

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            ids, offsets = encoder(texts)
            ids_column = (
                binary_array(ids.astype("<u4"), 4 * offsets)
                if packed
                else list_array(ids, np.diff(offsets))
            )
            return [ids_column, decoder(ids, offsets)] if decoder else [ids_column]

        return encode_batch

    schema = (
        "ids binary" if packed else "ids array<int>"
    ) + ", decoded string" * decoded
    return with_batch_columns(
        docs, F.make_valid_utf8(text_or_empty()), schema, make_batch_fn
    )


def decode_ids(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the text of array or packed ``ids``, matching the tokenizers library with special tokens kept.

    A byte-level decoder restores the original bytes and replaces invalid UTF-8 with U+FFFD. If the vocabulary has no
    decoder, tokens are joined with spaces. Null and unknown ids are skipped, and a null value decodes to empty text.
    """
    decoder_broadcast = _broadcast_by_value(encoded_df, _build_decoder(vocabulary))
    packed = dict(encoded_df.dtypes)["ids"] == "binary"

    def make_batch_fn() -> BatchFunction:
        decoder = cloudpickle.loads(decoder_broadcast.value)

        def decode_batch(ids: pa.Array) -> list[pa.Array]:
            if packed:
                data, offsets = byte_view(ids.fill_null(b""))
                return [decoder(data.view("<i4"), offsets // 4)]
            lengths = ids.value_lengths().fill_null(0).to_numpy()
            return [
                decoder(
                    ids.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(lengths)
                )
            ]

        return decode_batch

    ids = F.expr(
        "substring(ids, 1, int(length(ids) div 4 * 4))"
        if packed
        else "try_cast(ids AS array<int>)"
    )
    return with_batch_columns(encoded_df, ids, "decoded string", make_batch_fn)


def _build_decoder(vocabulary: Vocabulary) -> TextDecoder:
    decoder_type = (vocabulary.settings.get("decoder") or {}).get("type")
    require(decoder_type in (None, "ByteLevel"), f"cannot decode with {decoder_type}")
    return TextDecoder(
        vocabulary.settings["model"]["vocab"] | vocabulary.added,
        restores_bytes=bool(decoder_type),
    )


def _broadcast_by_value(df: DataFrame, value: object) -> Broadcast:
    """Broadcast ``value`` pre-serialized with cloudpickle, since a plain broadcast does not pickle classes by value."""
    return df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(value))
