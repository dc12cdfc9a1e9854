"""Similarity digests: locality-sensitive hashes that give similar texts similar fingerprints."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from needmap.llm.execution import require, with_text_blocks
from needmap.llm.kernels.quartiles import (
    DIGEST_BYTES,
    HEADER_BYTES,
    N_BUCKETS,
    compute_digests,
)

# Cost per step of difference in a header field beyond the first, and the maximum number of such steps counted.
STEP_COST, MAX_STEPS = 12, 8
MAX_DIGEST_DISTANCE = 1 + 3 * STEP_COST * MAX_STEPS + 6 * N_BUCKETS
UNRELATED_DISTANCE = 400


def with_digest(
    docs: DataFrame, *, text: str = "text", name: str = "fingerprint"
) -> DataFrame:
    """Add the quartile bucket digest of each full value in column ``text``, as 70 hexadecimal digits.

    Byte triplets from a sliding window are hashed into 128 buckets. The digest encodes the quartile of each bucket's
    count, the quartile ratios, the log-scaled length and a checksum. A count equal to a quartile boundary gets the
    lower code. There is no minimum text length; null or empty text gets an all-zero digest. Rows are processed
    independently, without a shuffle, and identical texts get identical digests. Very long texts are processed in
    tiles and use about twice their size in memory.
    """
    return with_text_blocks(
        docs,
        f"`{name}` string",
        lambda texts: [pa.array(compute_digests(texts), pa.string())],
        text,
    )


def difference(left: Column, right: Column) -> Column:
    """Return the distance between two digests, from 0 to ``MAX_DIGEST_DISTANCE``; null if either is null or malformed.

    Bucket codes that differ by 1, 2 or 3 cost 1, 2 or 6 respectively. A checksum mismatch costs 1, as does a one-step
    difference in the length or a quartile ratio; further steps cost more, up to a cap. The distance is symmetric.
    """

    def parse_hex_field(start: int, n_digits: int) -> list[Column]:
        return [
            F.conv(F.substring(digest, start + 1, n_digits), 16, 10).cast("long")
            for digest in (left, right)
        ]

    def header_distance(left_field: Column, right_field: Column) -> Column:
        steps = F.abs(left_field - right_field)
        return F.when(steps <= 1, steps).otherwise(
            STEP_COST * F.least(steps - 1, F.lit(MAX_STEPS))
        )

    def bucket_distance(left_codes: Column, right_codes: Column) -> Column:
        diff_bits = left_codes.bitwiseXOR(right_codes)
        low_diff = diff_bits.bitwiseAND(0x55555555)
        high_diff = F.shiftright(diff_bits, 1).bitwiseAND(0x55555555)
        is_min_or_max = F.bitwise_not(
            left_codes.bitwiseXOR(F.shiftright(left_codes, 1))
        )
        off_by_two = high_diff.bitwiseAND(F.bitwise_not(low_diff))
        off_by_three = high_diff.bitwiseAND(low_diff).bitwiseAND(is_min_or_max)
        return (
            F.bit_count(low_diff)
            + 2 * F.bit_count(off_by_two)
            + 5 * F.bit_count(off_by_three)
        )

    distance = (F.substring(left, 1, 2) != F.substring(right, 1, 2)).cast("int")
    distance += sum(
        header_distance(*parse_hex_field(*field)) for field in ((2, 2), (4, 1), (5, 1))
    )
    distance += sum(
        bucket_distance(*parse_hex_field(start, 8))
        for start in range(2 * HEADER_BYTES, 2 * DIGEST_BYTES, 8)
    )
    digest_pattern = rf"\A[0-9a-f]{{{2 * DIGEST_BYTES}}}\z"
    return F.when(left.rlike(digest_pattern) & right.rlike(digest_pattern), distance)


def likeness(
    left: Column, right: Column, *, unrelated: int = UNRELATED_DISTANCE
) -> Column:
    """Return a similarity score that decreases linearly from 1 for equal digests to 0 at a distance of ``unrelated``.

    The score is null when ``difference`` is null.
    """
    require(
        0 < unrelated <= MAX_DIGEST_DISTANCE,
        f"unrelated must be from 1 to {MAX_DIGEST_DISTANCE}",
    )
    normalized_distance = difference(left, right) / unrelated
    return F.when(normalized_distance > 1, 0.0).otherwise(1 - normalized_distance)
