"""Compare quartile bucket digests with a byte-by-byte reference implementation."""

import random
import zlib
from itertools import combinations, pairwise
from math import ceil, log2

import pyarrow as pa
from pyspark.sql import functions as F

from needmap.llm import digests
from needmap.llm.kernels import quartiles
from needmap.session import create_local_df
from tests.llm.support import documents, preserves_other_columns, prose
from tests.support import assert_same_rows, read_input_rows, records


def plain_digest(data):
    counts, padded = [0] * 128, bytes(4) + data
    for i in range(4, len(padded)):
        for salt, (near_offset, far_offset) in enumerate(combinations(range(1, 5), 2)):
            value = (
                int.from_bytes(
                    [salt, padded[i - far_offset], padded[i - near_offset], padded[i]]
                )
                * 0x9E3779B1
                % 2**32
            )
            counts[(value ^ value >> 15) * 0x85EBCA6B % 2**32 >> 25] += 1
    q1, q2, q3 = sorted(counts)[31:96:32]
    codes = "".join(str((count > q1) + (count > q2) + (count > q3)) for count in counts)
    ratios = f"{15 * q1 // max(q3, 1):x}{15 * q2 // max(q3, 1):x}"
    return f"{zlib.crc32(data) % 256:02x}{ceil(2 * log2(len(data) + 1)):02x}{ratios}{int(codes, 4):064x}"


def reference_digest_distance(left, right):
    header_diffs = [
        abs(int(left[field], 16) - int(right[field], 16))
        for field in (slice(2, 4), 4, 5)
    ]
    codes = [
        [int(digest, 16) >> shift & 3 for shift in range(0, 256, 2)]
        for digest in (left, right)
    ]
    header_distance = sum(
        diff if diff <= 1 else 12 * min(diff - 1, 8) for diff in header_diffs
    )
    return (
        (left[:2] != right[:2])
        + header_distance
        + sum([0, 1, 2, 6][abs(a - b)] for a, b in zip(*codes))
    )


def test_digests_are_independent_of_tile_boundaries_and_adjacent_rows(monkeypatch):
    monkeypatch.setattr(quartiles, "TILE_BYTES", 37)
    texts = [
        random.Random(size).randbytes(size)
        for size in [0, 1, 2, 0, 0, 5, 33, 300, 4, 0]
    ]
    assert quartiles.compute_digests(pa.array(texts)) == list(map(plain_digest, texts))


def test_with_digest_handles_edge_case_rows(spark):
    texts = [None, "", "a", "a" * 999, "😀é", prose(0, 9000), prose(0, 9000)]
    actual = records(
        digests.with_digest(documents(spark, [(None, text) for text in texts]))
    )
    assert [row["fingerprint"] for row in actual] == [
        plain_digest((text or "").encode()) for text in texts
    ]
    assert actual[0]["fingerprint"] == "0" * 70 and preserves_other_columns(actual)
    assert records(digests.with_digest(documents(spark, []))) == []


def test_distance_is_bounded_and_null_for_invalid_digests(spark):
    valid_digests = [
        "0" * 70,
        "f" * 70,
        *(random.Random(seed).randbytes(35).hex() for seed in range(8)),
    ]
    pairs = [(left, right) for left in valid_digests for right in valid_digests]
    pairs_df = create_local_df(
        spark,
        [*pairs, (None, valid_digests[0]), ("xyz", valid_digests[0])],
        "left string, right string",
    )
    result_df = pairs_df.select(
        *(
            metric(F.col("left"), F.col("right"))
            for metric in (digests.difference, digests.likeness)
        )
    )
    expected = [reference_digest_distance(*pair) for pair in pairs]
    assert result_df.collect() == [
        *((distance, max(0, 1 - distance / 400)) for distance in expected),
        (None, None),
        (None, None),
    ]
    assert max(expected) == digests.MAX_DIGEST_DISTANCE


def test_distance_increases_with_fraction_of_text_replaced():
    text = prose(0, 600).encode()
    noise = random.Random(1).randbytes(4000)
    edited_texts = [
        text[: len(text) - size] + noise[:size] for size in (0, 40, 800, len(text))
    ]
    original_digest, *_ = all_digests = quartiles.compute_digests(
        pa.array(edited_texts)
    )
    distances = [
        reference_digest_distance(original_digest, digest) for digest in all_digests
    ]
    assert distances[0] == 0 and distances == sorted(set(distances))


def test_similarity_to_edited_and_unrelated_texts_matches_reference(spark, small_dir):
    texts = [
        row["text"]
        for row in read_input_rows(small_dir, "documents")
        if len(row["text"]) < 600
    ] + [""]
    rows = [
        (text, text[: len(text) // 2] + other[: len(text) // 2], other)
        for text, other in pairwise(texts)
    ]
    df = create_local_df(spark, rows, "text string, edited string, other string")
    for column in ("text", "edited", "other"):
        df = digests.with_digest(df, text=column, name=column)
    result_df = df.select(
        *(
            digests.likeness(F.col("text"), F.col(column)).alias(column)
            for column in ("edited", "other")
        )
    )
    reference_digests = [[plain_digest(text.encode()) for text in row] for row in rows]
    expected = [
        [
            max(0.0, 1 - reference_digest_distance(original, other) / 400)
            for other in others
        ]
        for original, *others in reference_digests
    ]
    assert len(rows) > 20
    assert_same_rows(result_df, expected)
