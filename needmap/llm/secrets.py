"""Detect and redact credentials using known regex patterns and statistical randomness tests.

Everything is implemented as Spark SQL expressions, so document text never leaves the JVM and is never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from needmap.functions.nested import let, record
from needmap.llm.execution import require, text_or_empty, with_struct_fields
from needmap.llm.randomness import (
    NON_WORD_PATTERN,
    SYMBOL_CLASSES,
    run_test_battery,
    detect_encoding,
    evidence,
    total,
)
from needmap.operators.frames import nested_literal, with_column_once

# Known secret formats. An assignment only counts if its value (capture group 2) is long enough.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_KEY_PATTERN = "[0-9a-f]{24,}"
SECRET_KINDS = ("assign", "access", "hex", "random")

# A token is a run of characters from any supported encoding. Very long runs are split without leaving a short token.
# Characters are listed explicitly because Java matches them with a lookup table, which is faster than range checks.
_SYMBOL = f"[{re.escape(''.join(SYMBOL_CLASSES))}]"
_ALNUM = "[A-Za-z0-9]"
TOKEN_PATTERN = rf"{_SYMBOL}{{16,4096}}(?:{_SYMBOL}{{1,15}}(?!{_SYMBOL}))?"

# No single alphabet covers a whole path or URL, so tokens are split where the alphabet changes: at words and at the
# separators missing from standard or URL-safe Base64, or at every separator.
_PART_PATTERN = rf"(?!(?:[A-Z]?[a-z]{{3,}}[0-9]{{0,4}}|v[0-9]+)(?!{_ALNUM})){_ALNUM}++"
_JOINED_PARTS_TEMPLATE = rf"(?<!{_ALNUM})JOINER{{0,3}}{_PART_PATTERN}(?:JOINER{{1,3}}{_PART_PATTERN})*+(?:JOINER{{1,3}}(?!{_ALNUM}))?"
SPLIT_PATTERNS = (
    _JOINED_PARTS_TEMPLATE.replace("JOINER", "[+/]"),
    _JOINED_PARTS_TEMPLATE.replace("JOINER", "[_-]"),
    f"{_ALNUM}+",
)
# Evidence margin, in bits, for choosing a segmentation. Picking the best of four can inflate the evidence by two bits.
CLEAR_BITS, CHOICE_BITS = 6, 2

# P-values are binned on a log scale, with BINS_PER_HALVING bins per factor of two, down to 2 ** -MAX_BITS.
BINS_PER_HALVING, MAX_BITS = 8, 64


class Thresholds(NamedTuple):
    """Cutoffs in bits: the -log2(p) at which a candidate is dismissed, and the evidence needed to report the rest."""

    dismissed_from: float = MAX_BITS + 1
    found_from: float = MAX_BITS + 1


def with_randomness_tests(tokens: DataFrame) -> DataFrame:
    """Add the ``encoding``, ``randomness.run_test_battery`` p-values and ``evidence`` score for each ``token``.

    All added columns are null for null tokens, ordinary words, unknown encodings and tokens with too few bits.
    """
    token = F.col("token")
    p_values = ["uniformity", "runs", "serial", "p"]

    def run_tests(encoding: Column) -> Column:
        results = run_test_battery(token, encoding["alphabet"]).withField(
            "encoding", encoding["name"]
        )
        return results.withField("evidence", evidence(token, encoding["alphabet"]))

    return with_struct_fields(
        tokens,
        let(detect_encoding(token), run_tests),
        ["encoding", *p_values, "evidence"],
    )


def fit_fdr_thresholds(
    docs: DataFrame, *, false_discovery_rate: float = 0.05
) -> dict[int, Thresholds]:
    """Fit thresholds per length class by running Benjamini-Hochberg over all distinct candidates in the corpus.

    Each power-of-two length class is fitted separately because the tests gain power with length. There are two passes.
    First, the test battery dismisses candidates that look neither human-written nor random; at most about
    ``false_discovery_rate`` of these are expected to be truly random. The rest are then thresholded on evidence, so the
    same bound holds for human-written strings among the detections. One row per class is collected to the driver.
    """
    require(
        0 < false_discovery_rate < 1, "false_discovery_rate must be between 0 and 1"
    )
    tokens = docs.select(
        F.explode_outer(
            F.regexp_extract_all(text_or_empty(), F.lit(TOKEN_PATTERN), 0)
        ).alias("token")
    )
    tokens = tokens.where(F.col("token").rlike(NON_WORD_PATTERN)).distinct()
    candidates = tokens.select(
        F.explode_outer(_extract_candidates(F.col("token"))).alias("one")
    ).where("one IS NOT NULL")
    distinct = candidates.select(
        F.col("one").dropFields("start", "end").alias("one")
    ).distinct()
    counts = (
        with_column_once(distinct, "bins", _bin_candidate(F.col("one")))
        .groupBy("bins")
        .count()
        .select("bins.*", "count")
    )

    def with_threshold(
        df: DataFrame, name: str, bits_col: str, is_eligible: Column, in_total: Column
    ) -> DataFrame:
        class_window = Window.partitionBy("class")
        count = F.col("count")
        rank = F.sum(F.when(is_eligible, count)).over(
            class_window.orderBy(F.desc(bits_col))
        )
        rank_fraction = rank / F.sum(F.when(in_total, count)).over(class_window)
        passing_bits = F.when(
            is_eligible
            & (F.pow(2.0, -F.col(bits_col)) <= false_discovery_rate * rank_fraction),
            F.col(bits_col),
        )
        return (
            df.withColumn(name, passing_bits)
            .withColumn(name, F.min(name).over(class_window))
            .fillna(MAX_BITS + 1, name)
        )

    has_support = F.col("support") > 0
    not_dismissed = F.col("surprise") < F.col("dismissed_from")
    counts = with_threshold(
        counts, "dismissed_from", "surprise", has_support, has_support
    )
    counts = with_threshold(counts, "found_from", "support", not_dismissed, F.lit(True))
    return {
        row[0]: Thresholds(*row[1:])
        for row in counts.select("class", *Thresholds._fields).distinct().collect()
    }


def with_secrets(
    docs: DataFrame, *, false_discovery_rate: float = 0.05, name: str = "secrets"
) -> DataFrame:
    """Add an array of detected secrets, each with ``kind``, ``start`` and ``end`` (code points, end exclusive).

    The kinds ``assign``, ``access`` and ``hex`` are leftmost matches of the known patterns and do not overlap within a
    kind; an assignment spans its keyword through the end of its value. ``random`` is a token, or part of one such as a
    key in a path, that passes the thresholds from ``fit_fdr_thresholds``, even if a known pattern also matches it. The
    array is sorted by start, then kind. Null or empty text yields an empty array. Duplicate rows get the same result
    and do not affect the thresholds. Very long texts take near-linear time and a few times their size in memory.
    """
    thresholds = fit_fdr_thresholds(docs, false_discovery_rate=false_discovery_rate)
    return with_struct_fields(
        docs,
        F.struct(_secrets(text_or_empty(), thresholds, F.length).alias(name)),
        [name],
    )


def redact_secrets(
    docs: DataFrame, *, marker: str = "<SECRET>", false_discovery_rate: float = 0.05
) -> DataFrame:
    """Replace each contiguous range of ``text`` flagged by ``with_secrets`` with ``marker``.

    All rows are kept and null text stays null. For assignments only the value is replaced, so the keyword still shows
    what was redacted. Text is sliced by byte offset, so a very long text is copied only once more, regardless of how
    many secrets it contains.
    """
    thresholds = fit_fdr_thresholds(docs, false_discovery_rate=false_discovery_rate)

    def replace_spans(content: Column, spans: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.substring(content, start + 1, end - start).cast("string")

        def concat_segments(max_ends: Column) -> Column:
            def build_segment(span: Column, index: Column) -> Column:
                start = span["start"]
                prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
                return F.when(
                    (index == 0) | (start > prev_end),
                    F.concat(slice_text(prev_end, start), F.lit(marker)),
                )

            return F.concat_ws(
                "",
                F.transform(spans, build_segment),
                slice_text(F.array_max(max_ends), F.length(content)),
            )

        return F.when(
            F.size(spans) > 0,
            let(_prefix_scan(spans["end"], F.greatest), concat_segments),
        )

    def redact(content: Column) -> Column:
        secret_spans = _secrets(
            content.cast("string"), thresholds, F.octet_length, values_only=True
        )
        return let(secret_spans, lambda spans: replace_spans(content, spans))

    content = F.make_valid_utf8(text_or_empty()).cast("binary")
    return with_column_once(
        docs, "text", F.coalesce(let(content, redact), F.col("text"))
    )


def _secrets(
    text: Column,
    thresholds: Mapping[int, Thresholds],
    length_fn: Callable[[Column], Column],
    values_only: bool = False,
) -> Column:
    """Return sorted secret spans, with offsets measured by ``length_fn``.

    With ``values_only``, assignment spans cover only the assigned value.
    """
    by_class = nested_literal(
        [thresholds.get(length_class, Thresholds()) for length_class in range(16)],
        "array<array<double>>",
    )

    def passes_thresholds(bins: Column) -> Column:
        return (bins["surprise"] < by_class[bins["class"]][0]) & (
            bins["support"] >= by_class[bins["class"]][1]
        )

    def find_random_spans(token: Column) -> Column:
        offset = token["start"]
        detected = F.filter(
            _extract_candidates(token["hit"]),
            lambda x: let(_bin_candidate(x), passes_thresholds),
        )
        return F.transform(
            detected,
            lambda x: _make_span(offset + x["start"], offset + x["end"], "random"),
        )

    def to_assignment_span(match: Column) -> Column:
        def make_span_if_long_enough(value_length: Column) -> Column:
            start = match["end"] - value_length if values_only else match["start"]
            return F.when(
                value_length >= MIN_ASSIGNED_LENGTH,
                _make_span(start, match["end"], "assign"),
            )

        return let(
            F.length(F.regexp_extract(match["hit"], ASSIGNMENT_PATTERN, 2)),
            make_span_if_long_enough,
        )

    def find_pattern_spans(pattern: str, kind: str) -> Column:
        return F.transform(
            _find_matches(text, pattern, length_fn),
            lambda match: _make_span(match["start"], match["end"], kind),
        )

    spans = F.concat(
        F.filter(
            F.transform(
                _find_matches(text, ASSIGNMENT_PATTERN, length_fn), to_assignment_span
            ),
            F.isnotnull,
        ),
        find_pattern_spans(ACCESS_KEY_PATTERN, "access"),
        find_pattern_spans(HEX_KEY_PATTERN, "hex"),
        F.flatten(
            F.transform(
                _find_matches(text, TOKEN_PATTERN, length_fn, NON_WORD_PATTERN),
                find_random_spans,
            )
        ),
    )
    return F.transform(
        F.sort_array(spans),
        lambda span: record(
            kind=F.get(F.lit(list(SECRET_KINDS)), span["kind"]),
            start=span["start"],
            end=span["end"],
        ),
    )


def _extract_candidates(token: Column) -> Column:
    """Return the whole token, or its parts under the ``SPLIT_PATTERNS`` entry covering the most clearly random symbols.

    A key can contain a short word by chance, so it is only split if that clearly increases the evidence.
    """

    def score_match(match: Column) -> Column:
        def with_evidence(alphabet: Column) -> Column:
            return match.withField("alphabet", alphabet).withField(
                "evidence", evidence(match["hit"], alphabet)
            )

        return let(detect_encoding(match["hit"])["alphabet"], with_evidence)

    def aggregate_scores(parts: Column) -> Column:
        covered = total(
            parts,
            lambda part: F.length(part["hit"])
            * (part["evidence"] > CLEAR_BITS).cast("int"),
        )
        bits = total(parts, lambda part: F.greatest(part["evidence"], F.lit(0)))
        return record(covered=covered, bits=bits, parts=parts)

    def score_segmentation(matches: Column) -> Column:
        return let(
            F.filter(
                F.transform(matches, score_match),
                lambda part: part["alphabet"].isNotNull(),
            ),
            aggregate_scores,
        )

    def select_best(scored: Column) -> Column:
        unsplit = scored[0]
        best_split = F.array_max(F.slice(scored, 2, len(SPLIT_PATTERNS)))
        keep_unsplit = (F.size(unsplit["parts"]) > 0) & (
            best_split["bits"] - unsplit["bits"] <= CLEAR_BITS
        )
        return F.when(keep_unsplit, unsplit["parts"]).otherwise(best_split["parts"])

    segmentations = F.array(
        *(
            _find_matches(token, pattern, F.length, ".{16}")
            for pattern in (".+", *SPLIT_PATTERNS)
        )
    )
    return let(F.transform(segmentations, score_segmentation), select_best)


def _bin_candidate(candidate: Column) -> Column:
    """Bin a candidate by length ``class``, ``surprise`` (-log2(p)) and ``support`` (bits of evidence of randomness)."""
    p = F.greatest(
        run_test_battery(candidate["hit"], candidate["alphabet"])["p"],
        F.lit(2.0**-MAX_BITS),
    )
    return F.struct(
        F.length(F.bin(F.length(candidate["hit"]))).alias("class"),
        (F.floor(-F.log2(p) * BINS_PER_HALVING) / BINS_PER_HALVING).alias("surprise"),
        F.floor(
            F.least(
                F.greatest(candidate["evidence"] - CHOICE_BITS, F.lit(0)),
                F.lit(MAX_BITS),
            )
        ).alias("support"),
    )


def _find_matches(
    text: Column,
    pattern: str,
    length_fn: Callable[[Column], Column],
    filter_pattern: str = "",
) -> Column:
    """Return the ``hit``, ``start`` and ``end`` of each match of ``pattern`` that also matches ``filter_pattern``.

    Offsets are cumulative sums of the lengths of the matches and the gaps between them.
    """

    def with_offsets(hits: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(hits))
        ends = _prefix_scan(
            F.zip_with(gaps, hits, lambda gap, hit: length_fn(gap) + length_fn(hit)),
            lambda a, b: a + b,
        )
        matches = F.zip_with(
            hits,
            ends,
            lambda hit, end: record(hit=hit, start=end - length_fn(hit), end=end),
        )
        filtered = F.filter(matches, lambda match: match["hit"].rlike(filter_pattern))
        return F.when(
            F.exists(hits, lambda hit: hit.rlike(filter_pattern)), filtered
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), with_offsets)


def _make_span(start: Column, end: Column, kind: str) -> Column:
    return record(start=start, kind=F.lit(SECRET_KINDS.index(kind)), end=end)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers.

    Uses a Hillis-Steele (doubling) scan because appending to an array would take quadratic time.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    return let(
        values,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.size(arr))) - 1), arr, scan_step
        ),
    )
