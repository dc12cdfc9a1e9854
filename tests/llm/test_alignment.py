"""Test cross-tokenizer alignment against a reference built on both tokenizer libraries. Garbled texts are synthetic."""

import hashlib
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from needmap.errors import SpecificationError
from needmap.llm import alignment, jobs
from needmap.llm.kernels import two_tokenizers
from needmap.llm.kernels.perfect_hash import PerfectHash
from needmap.llm.kernels.prefix_bpe import CHAR_TO_BYTE
from needmap.llm.tokenizer_pair import TokenizerPair
from tests.llm.support import (
    documents,
    preserves_other_columns,
    prose,
    with_stale_results,
)
from tests.support import assert_same_rows, read_input_rows, records


def reference_token_groups(tokenizers, texts):
    """Yield each text's token ids from both tokenizers, grouped at the byte offsets where both end a token."""
    a = Tokenizer.from_str(tokenizers.a.definition)
    b = SentencePieceProcessor(model_proto=tokenizers.b)
    a.encode_special_tokens = True

    def decode_b(token_id):
        piece = b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    for text in texts:
        ids = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text or "")
        decoded = [
            bytes(map(CHAR_TO_BYTE.get, a.id_to_token(token_id))) for token_id in ids[0]
        ], list(map(decode_b, ids[1]))
        if not text or {b"".join(side) for side in decoded} != {f" {text}".encode()}:
            yield []
            continue
        offset_maps = [
            {
                end: count
                for count, end in enumerate(accumulate(map(len, side), initial=0))
            }
            for side in decoded
        ]
        boundaries = sorted(offset_maps[0].keys() & offset_maps[1].keys())
        yield [
            [
                side_ids[index[start] : index[stop]]
                for side_ids, index in zip(ids, offset_maps)
            ]
            for start, stop in zip(boundaries, boundaries[1:])
        ]


def reference_alignment(tokenizers, texts):
    groups_per_text = list(reference_token_groups(tokenizers, texts))
    max_counts = Counter()
    rows = []
    counts = Counter((a[-1], b[-1]) for groups in groups_per_text for a, b in groups)
    for (_, id_b), count in counts.items():
        max_counts[id_b] = max(max_counts[id_b], count)
    for groups in groups_per_text:
        pair_counts = [counts[a[-1], b[-1]] for a, b in groups]
        n_best = sum(
            count == max_counts[b[-1]] for count, (_, b) in zip(pair_counts, groups)
        )
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        serialised = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        rows.append(
            (
                *token_counts,
                len(groups),
                len(groups),
                n_best,
                sum(pair_counts),
                serialised,
            )
        )
    return rows, [
        (*pair, count, count == max_counts[pair[1]]) for pair, count in counts.items()
    ]


@pytest.mark.parametrize("n_keys", [0, 1, 2, 63, 50_000])
def test_hash_is_minimal_perfect_and_detects_unknown_keys(n_keys):
    keys, unknown_keys = np.split(
        np.random.default_rng(n_keys).permutation(n_keys + 500) << 31, [n_keys]
    )
    table = PerfectHash(np.append(keys, keys))
    assert sorted(table.slots(keys)) == list(range(n_keys)) and np.array_equal(
        table.keys[table.slots(keys)], keys
    )
    assert set(table.slots(unknown_keys)) == {n_keys}


def test_alignment_matches_reference_on_edge_cases_and_long_texts(spark, monkeypatch):
    monkeypatch.setattr(two_tokenizers, "BLOCK_BYTES", 40)
    monkeypatch.setattr(two_tokenizers, "ENCODED_AT_ONCE", 9000)
    tokenizers = TokenizerPair.load(*jobs.TOKENIZER_PAIR_FILES)
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "　",
        "the",
        "The",
        "'s",
        "ing",
        "é",
        "é",
        "ß",
    ]
    fragments += [
        "12",
        ".",
        ";",
        "...",
        "😀",
        "日本語。",
        "при",
        "\0",
        "�",
        "<|endoftext|>",
        "<s>",
        "<unk>",
        "<0x41>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)]
    texts += [
        None,
        "",
        " ",
        "▁",
        prose(1, 900),
        prose(1, 900) + " a▁b",
        "x" * 3000,
        texts[3],
    ]
    expected, expected_pairs = reference_alignment(tokenizers, texts)

    docs = with_stale_results(
        documents(spark, [(None, text) for text in texts]),
        "groups",
        "n_a",
        "pair",
        "count",
    )
    counts = alignment.count_pairs(docs, tokenizers, fan_in=2)
    aligned_df = alignment.with_alignment(docs, tokenizers, counts)
    actual = records(aligned_df.withColumn("parsed", alignment.parse_groups("groups")))
    assert [
        tuple(row[name] for name in [*alignment.COUNT_COLUMNS, "groups"])
        for row in actual
    ] == expected
    assert [
        [list(group.values()) for group in row["parsed"]] for row in actual
    ] == list(reference_token_groups(tokenizers, texts))
    assert_same_rows(counts.table(spark), expected_pairs)
    assert (
        preserves_other_columns(actual) and [row[0] for row in expected].count(0) >= 4
    )


def test_empty_corpus_has_no_pairs_and_unseen_pairs_count_as_zero(spark):
    tokenizers = TokenizerPair.load(*jobs.TOKENIZER_PAIR_FILES)
    empty_df = documents(spark, [])
    counts = alignment.count_pairs(empty_df, tokenizers)
    assert (
        records(counts.table(spark))
        == records(alignment.with_alignment(empty_df, tokenizers, counts))
        == []
    )
    aligned_df = alignment.with_alignment(
        documents(spark, [(1, "two words"), (2, None)]).repartition(2),
        tokenizers,
        counts,
    )
    assert_same_rows(
        aligned_df.select(alignment.COUNT_COLUMNS), [(2, 2, 2, 2, 0, 0), (0,) * 6]
    )


def test_rejects_lossy_vocabulary(spark):
    with pytest.raises(SpecificationError, match="keeps every byte"):
        TokenizerPair.load("word_bpe_49k.json", "piece_bpe_32k.model").shared(spark)


def test_job_output_matches_hashed_reference_alignment(spark, small_dir):
    docs = read_input_rows(small_dir, "documents")
    rows, _ = reference_alignment(
        TokenizerPair.load(*jobs.TOKENIZER_PAIR_FILES), [doc["text"] for doc in docs]
    )
    expected = [
        (
            doc["doc_id"],
            *counts,
            serialised and hashlib.sha256(serialised.encode()).hexdigest(),
        )
        for doc, (*counts, serialised) in zip(docs, rows)
    ]
    assert_same_rows(jobs.tokenizer_alignment(spark, small_dir), expected)
