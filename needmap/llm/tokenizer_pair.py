"""A pair of public tokenizers (byte-level BPE and SentencePiece) for operators that measure or compare tokenization."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from needmap.llm.bpe import TOKENIZER_DIR_ENV_VAR, Vocabulary
from needmap.llm.execution import require, text_or_empty
from needmap.llm.kernels.chunks import SpacingRules, TextEncoder
from needmap.llm.kernels.prefix_bpe import CHAR_TO_BYTE, PrefixEncoder
from needmap.llm.kernels.two_tokenizers import (
    SPACE_MARK,
    SentencePieceEncoder,
    EncoderPair,
)

# Used to detect normalizers: any normalization would change this string.
_NORMALISATION_PROBE = "Ａ  ﬁ\té "


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level BPE vocabulary ``a`` and a serialized SentencePiece model ``b``. Neither may normalize its input.

    Both encode the text with a leading space, add no special tokens, and treat special-token strings in the input as
    plain text.
    """

    a: Vocabulary
    b: bytes

    @classmethod
    def load(cls, file_a: str, file_b: str, folder: str | None = None) -> TokenizerPair:
        """Load both tokenizers from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR, "")
        return cls(Vocabulary.load(file_a, folder), Path(folder, file_b).read_bytes())

    def shared(self, spark: SparkSession) -> Callable[[], EncoderPair]:
        """Broadcast the tokenizers and return an encoder factory to call in tasks. Executors do not need the files."""
        broadcast_factory = spark.sparkContext.broadcast(self._pickled)
        return lambda: cloudpickle.loads(broadcast_factory.value)()

    @cached_property
    def _pickled(self) -> bytes:
        settings = self.a.settings
        spacing = SpacingRules(lowers_case=False, drops_spaces=False)
        model = settings["model"]
        sp_encoder = SentencePieceEncoder(self.b)
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        require(
            self.a.spacing == spacing
            and not self.a.steps("normalizer")
            and not any(map(model.get, unsupported_options)),
            "the first vocabulary must be a plain byte-level BPE that keeps every byte",
        )
        require(
            sp_encoder.is_byte.sum() == 256
            and sp_encoder.library.normalize(_NORMALISATION_PROBE)
            == _NORMALISATION_PROBE.replace(" ", SPACE_MARK)
            and sp_encoder.separates[ord("!") :, list(b" \n")].all(),
            "the second vocabulary must fall back on bytes, keep its input as it is, and have no piece of two words",
        )
        token_bytes = [b""] * (max(model["vocab"].values()) + 1)
        for token, token_id in model["vocab"].items():
            token_bytes[token_id] = bytes(
                CHAR_TO_BYTE.get(character, 0) for character in token
            )
        pretokenizer_json = json.dumps(
            {
                **settings,
                "added_tokens": [],
                "model": {"type": "BPE", "vocab": {}, "merges": []},
            }
        )
        build_bpe_encoder = partial(
            TextEncoder, PrefixEncoder(model), pretokenizer_json, {}, spacing
        )
        return cloudpickle.dumps(
            partial(
                EncoderPair,
                build_bpe_encoder,
                pa.array(token_bytes, pa.large_binary()),
                self.b,
            )
        )


def space_prefixed_text() -> Column:
    """Return the tokenizer input: ``text`` with a leading space, or an empty string if it is null or empty."""
    return F.when(text_or_empty() == "", "").otherwise(
        F.concat(F.lit(" "), F.make_valid_utf8(text_or_empty()))
    )
