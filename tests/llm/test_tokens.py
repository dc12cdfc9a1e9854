"""Compare BPE with the tokenizers library, and sequence packing with a linear-scan first-fit reference."""

import hashlib
import json
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from needmap.errors import SpecificationError
from needmap.llm import jobs, packing
from needmap.llm.bpe import Vocabulary, decode_ids, encode_texts
from needmap.llm.kernels.bins import TournamentTree
from needmap.session import create_local_df
from tests.llm.support import documents, preserves_other_columns, prose
from tests.support import assert_same_rows, read_input_rows, records

FRAGMENTS = [
    "a",
    "aaaa",
    "The",
    " ",
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "'s",
    "'",
    "É",
    "é",
    "İ",
    "ß",
    "×",
    "Σ",
    "Я",
]
FRAGMENTS += [
    ".",
    "!",
    ",",
    "12",
    "<|endoftext|>",
    "<|startoftext|>",
    "</w>",
    "你好",
    "😀",
    " ",
    " ",
    "\x1c",
    "\0",
]


def make_edge_case_texts():
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(2500)
    ]
    long_word = "".join(rng.choices("abcdeé", k=30_000))
    return [
        None,
        "",
        *random_texts,
        "a" * 20_001,
        "=" * 777,
        " " * 500 + "x",
        long_word,
        prose(1, 30_000),
        "",
        None,
    ]


def pack_first_fit(sizes, capacity):
    bin_loads, placements = [], []
    for size in sizes:
        bin_index = next(
            (i for i, load in enumerate(bin_loads) if load + size <= capacity),
            len(bin_loads),
        )
        bin_loads += [0] * (bin_index == len(bin_loads))
        placements.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += size
    return placements


def serialize_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize(
    "file_name, changes",
    [
        ("word_bpe_49k.json", {}),
        ("byte_bpe_50k.json", {}),
        ("byte_bpe_50k.json", {"normalizer": {"type": "NFKC"}}),
    ],
)
def test_encode_and_decode_match_tokenizers_library(spark, file_name, changes):
    vocabulary = Vocabulary(json.dumps(Vocabulary.load(file_name).settings | changes))
    assert (vocabulary.spacing is None) == bool(changes)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    texts = make_edge_case_texts()
    actual = records(
        decode_ids(
            encode_texts(
                documents(spark, [(None, text) for text in texts]), vocabulary
            ),
            vocabulary,
        )
    )
    assert len(actual) == len(texts) and preserves_other_columns(actual)
    for row in actual:
        assert (
            row["ids"]
            == tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        ), repr(row["text"])
        assert row["decoded"] == tokenizer.decode(row["ids"], skip_special_tokens=False)
    if file_name.startswith("byte") and not changes:
        assert all(row["decoded"] == (row["text"] or "") for row in actual)


def test_decode_skips_unknown_ids_and_encode_rejects_unsupported_tokenizers(spark):
    vocabulary = Vocabulary.load("byte_bpe_50k.json")
    array_ids_df = create_local_df(
        spark,
        [(None,), ([],), ([64, None, -1, 10**12, 60_000, 65],), ([127],)],
        "ids array<long>",
    )
    assert [
        row["decoded"] for row in records(decode_ids(array_ids_df, vocabulary))
    ] == ["", "", "ab", "�"]
    binary_ids_df = create_local_df(
        spark,
        [(None,), (serialize_token_ids([64, 2**32 - 1, 65]) + b"cut",)],
        "ids binary",
    )
    assert [
        row["decoded"] for row in records(decode_ids(binary_ids_df, vocabulary))
    ] == ["", "ab"]
    assert (
        records(decode_ids(encode_texts(documents(spark, []), vocabulary), vocabulary))
        == []
    )
    with pytest.raises(SpecificationError):
        encode_texts(
            array_ids_df,
            Vocabulary(
                json.dumps(
                    vocabulary.settings | {"pre_tokenizer": {"type": "Whitespace"}}
                )
            ),
        )


def test_round_trip_job_checksums_match_tokenizers_library(spark, small_dir):
    tokenizer = Tokenizer.from_str(Vocabulary.load("word_bpe_49k.json").definition)
    expected = []
    for row in read_input_rows(small_dir, "documents"):
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        checksum_inputs = (
            serialize_token_ids(ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in checksum_inputs),
            )
        )
    assert_same_rows(jobs.token_round_trip(spark, small_dir), expected)


@pytest.mark.parametrize("seed", range(5))
def test_tournament_tree_matches_linear_first_fit(seed):
    sizes = random.Random(seed).choices(range(1, 33), k=400)
    tree = TournamentTree(32)
    assert list(map(tree.place, sizes)) == pack_first_fit(sizes, 32)


def test_chunking_packing_and_assembly_preserve_all_tokens_of_edge_case_rows(spark):
    vocabulary = Vocabulary.load("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    rows = [(n, prose(n, n % 23)) for n in range(300)] + [
        (300, None),
        (301, " a" * 63),
        (302, prose(0, 9000)),
    ]
    rows += [(None, "No id."), (5, prose(5, 5))]
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, start, len(ids), serialize_token_ids(ids[start : start + 64]))
            for start in range(0, len(ids), 64)
        ]

    chunks_df = packing.chunk_documents(
        documents(spark, rows), vocabulary, end_id=1, capacity=64
    )
    packed_df = spark.createDataFrame(
        packing.pack_pieces(chunks_df, 3, capacity=64).toArrow()
    )
    assert_same_rows(packed_df.select("doc_id", "start", "doc_tokens", "ids"), expected)
    sorted_rows = records(
        packed_df.orderBy(
            packed_df.length.desc(), "doc_id", "start", "sequence_id", "offset"
        )
    )
    for group in range(3):
        group_rows = [row for row in sorted_rows if row["sequence_id"] % 3 == group]
        placements = [(row["sequence_id"] // 3, row["offset"]) for row in group_rows]
        assert group_rows and placements == pack_first_fit(
            [row["length"] for row in group_rows], 64
        )

    ids_by_placement = {
        (row["sequence_id"], row["offset"]): row["ids"] for row in sorted_rows
    }
    for row in records(packing.assemble_sequences(packed_df, pad_id=9, capacity=64)):
        padding = (
            [] if row["n_tokens"].bit_count() == 1 else [9] * (64 - row["n_tokens"])
        )
        content = b"".join(
            ids_by_placement.pop((row["sequence_id"], chunk["offset"]))
            for chunk in row["pieces"]
        )
        assert row["ids"] == content + serialize_token_ids(padding)
    assert not ids_by_placement


def test_packing_job_produces_contiguous_sequences_with_low_padding(spark, small_dir):
    tokenizer = Tokenizer.from_str(Vocabulary.load("byte_bpe_50k.json").definition)
    ids_by_doc = {
        row["doc_id"]: [*tokenizer.encode(row["text"]).ids, 1]
        for row in read_input_rows(small_dir, "documents")
    }
    sequence_lengths = defaultdict(int)
    for row in jobs.packed_documents(spark, small_dir).orderBy("offset").collect():
        assert row.ids_crc32 == zlib.crc32(
            serialize_token_ids(
                ids_by_doc[row.doc_id][row.start : row.start + row.length]
            )
        )
        assert (row.offset, row.doc_tokens) == (
            sequence_lengths[row.sequence_id],
            len(ids_by_doc[row.doc_id]),
        )
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == 2048
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, ids_by_doc.values()))
        > 0.98 * 2048 * len(sequence_lengths)
    )
