"""Rule-based quality filtering by tokeniser fertility. No labels are needed.

A public tokeniser produces a very stable number of tokens per character on normal text in a given language. Mark-up,
all-caps and garbled text need more tokens, rare characters trigger byte fallback, and padding or lists have few
distinct tokens. Normal ranges are learned from the corpus for each language and script.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from needmap.functions.nested import record
from needmap.llm.execution import (
    BatchFunction,
    require,
    unique_column_name,
    text_or_empty,
    with_batch_columns,
    with_struct_fields,
)
from needmap.llm.kernels.fertility import (
    build_script_table,
    compute_token_metrics,
    compute_word_stats,
)
from needmap.llm.tokenizer_pair import TokenizerPair, space_prefixed_text
from needmap.operators.frames import join_dimension, unpivot_columns
from needmap.session import materialize_as_table

WORD_STAT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
METRIC_COLUMNS = [
    "chars_per_token",
    "chars_per_piece",
    "fallback_share",
    "token_entropy",
]
# Minimum margin of a band beyond the quartiles, and default bands for scripts with too few documents to fit.
MIN_MARGINS = {
    "chars_per_token": 0.08,
    "chars_per_piece": 0.08,
    "fallback_share": 0.1,
    "token_entropy": 0.25,
}
DEFAULT_BANDS = {
    "chars_per_token": (0.3, 8.0),
    "chars_per_piece": (0.3, 8.0),
    "fallback_share": (None, 0.98),
    "token_entropy": (3.0, None),
}
BINS_PER_UNIT = 256


def with_quality_metrics(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Add the metrics used by the quality rules, computed on each full text without a shuffle.

    Words are split on ASCII whitespace. The word statistics are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (occurrences of ``#*$%&|<>``), ``n_dup_lines`` (lines that contain a word and duplicate an earlier
    line) and ``n_repeat_words`` (words in repeated trigrams).

    ``script`` is the most common script among the letters. The byte-level tokeniser gives ``n_tokens``,
    ``chars_per_token`` and ``token_entropy`` in bits. The other tokeniser gives ``chars_per_piece`` and
    ``fallback_share``, the fraction of pieces that are non-whitespace fallback bytes. ``signature`` is a hash shared by
    most near-duplicates.

    Null or empty text has zero counts and null ratios, and duplicate rows get the same metrics. Very long texts are
    processed in chunks, but words are compared across the full text, which needs about ten times its size in memory.
    """
    spark = docs.sparkSession
    load_encoder = tokenizers.shared(spark)
    script_table = spark.sparkContext.broadcast(build_script_table())

    def make_batch_function() -> BatchFunction:
        encode = load_encoder()

        def compute_metrics(prefixed_texts: pa.Array) -> list[pa.Array]:
            return [
                *compute_word_stats(pc.utf8_slice_codeunits(prefixed_texts, 1)),
                *compute_token_metrics(prefixed_texts, encode, script_table.value),
            ]

        return compute_metrics

    fields = [
        *(f"{name} long" for name in WORD_STAT_COLUMNS),
        "script string",
        "n_tokens long",
        "signature long",
    ]
    return with_batch_columns(
        docs,
        space_prefixed_text(),
        ", ".join([*fields, *(f"{name} double" for name in METRIC_COLUMNS)]),
        make_batch_function,
    )


def fails_base_rules(*, min_words: int = 50, max_repeated_percent: int = 50) -> Column:
    """Return whether a text is too short or has too many of its words in repeated trigrams, based on its metrics."""
    n_words = F.col("n_words")
    return (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * n_words
    )


def fit_bands(
    metrics_df: DataFrame,
    *,
    language: str | None = "lang",
    reach: float = 2.5,
    min_documents: int = 40,
) -> DataFrame:
    """Fit the accepted band (``low`` to ``high``) of each ``measure`` for every ``group`` with enough documents.

    Groups are nested: script, then language, then log2 token count, because short texts vary more and cannot reach as
    high an entropy. A band extends ``reach`` interquartile ranges beyond the quartiles. Quartiles come from histograms
    over all rows that have tokens, with duplicates and most near-duplicates counted once. There is no lower bound on
    fallback share and no upper bound on entropy.
    """
    require(
        reach >= 0 and min_documents > 0,
        "reach must not be negative, and min_documents must be positive",
    )
    deduplicated = metrics_df.where("n_tokens > 0").groupBy(
        _group_keys(language).alias("groups"), "signature"
    )
    deduplicated = deduplicated.agg(F.min(F.struct(*METRIC_COLUMNS)).alias("own"))
    bins = {
        name: F.round(F.col("own")[name] * BINS_PER_UNIT) for name in METRIC_COLUMNS
    }
    histogram = unpivot_columns(
        deduplicated, ["groups"], bins, "measure", "bin"
    ).withColumn("group", F.explode("groups"))
    histogram = histogram.groupBy("group", "measure", "bin").count()

    window = Window.partitionBy("group", "measure")
    histogram = histogram.withColumn(
        "share",
        F.sum("count").over(window.orderBy("bin")) / F.sum("count").over(window),
    )
    q1, q3 = (
        F.min(F.when(F.col("share") >= quantile, F.col("bin"))) / BINS_PER_UNIT
        for quantile in (0.25, 0.75)
    )
    margin = F.greatest(reach * (q3 - q1), _select_by_metric(MIN_MARGINS))
    default_low, default_high = (
        _select_by_metric({name: band[side] for name, band in DEFAULT_BANDS.items()})
        for side in (0, 1)
    )
    bands = histogram.groupBy("group", "measure").agg(
        F.when(default_low.isNotNull(), q1 - margin).alias("low"),
        F.when(default_high.isNotNull(), q3 + margin).alias("high"),
        F.sum("count").alias("n_documents"),
    )
    return bands.where(F.col("n_documents") >= min_documents)


def with_quality_flags(
    metrics_df: DataFrame,
    bands: DataFrame,
    *,
    language: str | None = "lang",
    **base_limits,
) -> DataFrame:
    """Add ``base_failed``, ``out_of_band`` (the metrics outside their band) and ``kept`` (true if both checks pass).

    Each row is checked against the bands of its most specific group that has any, falling back to ``DEFAULT_BANDS``.
    Bounds are inclusive, null metrics are skipped, and a null language is treated as a separate language.
    ``metrics_df`` is read twice, so pass a materialised table. ``base_limits`` are forwarded to ``fails_base_rules``.
    """
    key_col = unique_column_name(metrics_df, "_key")
    bands_col = unique_column_name(metrics_df, "_found")
    keyed = metrics_df.withColumn(key_col, _group_keys(language))
    entries = F.collect_list(
        record(key=F.col("measure"), value=F.struct("low", "high"))
    )
    bands_by_group = bands.groupBy("group").agg(
        F.map_from_entries(entries).alias("bands")
    )
    candidate_groups = (
        keyed.select(key_col)
        .distinct()
        .select(key_col, F.posexplode(key_col).alias("narrowness", "group"))
    )
    bands_by_key = (
        candidate_groups.join(bands_by_group, "group")
        .groupBy(key_col)
        .agg(F.max_by("bands", "narrowness").alias(bands_col))
    )

    def flag_out_of_band(name: str) -> Column:
        band = F.col(bands_col)[name]
        low, high = map(
            F.coalesce, (band["low"], band["high"]), map(F.lit, DEFAULT_BANDS[name])
        )
        return F.when((F.col(name) < low) | (F.col(name) > high), name)

    base_failed = fails_base_rules(**base_limits)
    out_of_band = F.array_compact(F.array(*map(flag_out_of_band, METRIC_COLUMNS)))
    flags = {
        "base_failed": base_failed,
        "out_of_band": out_of_band,
        "kept": ~base_failed & (F.size(out_of_band) == 0),
    }
    flagged = with_struct_fields(
        join_dimension(keyed, materialize_as_table(bands_by_key), [key_col]),
        record(**flags),
        list(flags),
    )
    return flagged.drop(key_col, bands_col)


def _group_keys(language: str | None) -> Column:
    """Return an array of a row's group keys, from least to most specific."""
    language_key = F.concat_ws(
        "/", "script", text_or_empty(language) if language else F.lit("")
    )
    return F.array(
        "script",
        language_key,
        F.concat(F.length(F.bin("n_tokens")).cast("string"), F.lit("/"), language_key),
    )


def _select_by_metric(values: dict[str, float | None]) -> Column:
    return F.coalesce(
        *(F.when(F.col("measure") == name, value) for name, value in values.items())
    )
