"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF)."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from needmap.llm.execution import (
    sample_labelled_documents,
    require,
    text_or_empty,
    with_batch_columns,
    with_text_tiles,
)
from needmap.llm.kernels import chain
from needmap.llm.kernels.arrays import (
    list_array,
    lists_to_matrix,
    merge_spans,
    lengths_to_offsets,
    runs,
)
from needmap.llm.kernels.words import Tiles, Words, by_tiles
from needmap.operators.frames import max_row_per_key, nested_literal
from needmap.session import create_local_df, materialize_as_table

TOXICITY_THRESHOLD = 0.7
PASSAGE_WORDS = 12


@dataclass(frozen=True)
class ToxicityTagger:
    """CRF parameters: sorted word feature hashes (``keys``), their ``weights``, and transition weights (``moves``).

    The transitions are entering, staying in and leaving a span. ``pooling`` maps a document's marginals to its score;
    if it is None, the score is the highest marginal.
    """

    keys: np.ndarray
    weights: np.ndarray
    moves: np.ndarray
    pooling: np.ndarray | None = None


def with_toxicity(docs: DataFrame, tagger: ToxicityTagger) -> DataFrame:
    """Add ``spans`` (``start``, ``end`` in code points, ``probability``) and a ``score`` from 0 to 1.

    Forward-backward over the whole text gives each word's marginal probability of being toxic. A span is a run of words
    with marginals of at least 0.5, and its probability is their maximum. The score pools the marginals and depends only
    on the text, so duplicate rows score the same. Null text, text with no words, and any text under an empty tagger
    score 0. A very long text is processed in two passes with message passing between tiles, so memory is needed only
    for its bytes and spans.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(
        (tagger.keys, tagger.weights, tagger.moves)
    )
    pooling = tagger.pooling

    def tag_tiles(tiles: Tiles) -> list[pa.Array]:
        detected, summaries, n_words = chain.tag(tiles, *broadcast_params.value)
        spans = pa.StructArray.from_arrays(
            [detected.start, detected.end, detected.peak],
            ["start", "end", "probability"],
        )
        scores = chain.pool_scores(summaries, pooling) * (n_words > 0)
        return [
            list_array(spans, np.bincount(detected.owner, minlength=len(scores))),
            pa.array(scores.round(9)),
        ]

    return with_text_tiles(
        docs,
        "spans array<struct<start: long, end: long, probability: double>>, score double",
        tag_tiles,
    )


def fit_tagger(
    passages: DataFrame, *, max_passages: int = 12_000, penalty: float = 0.1
) -> ToxicityTagger:
    """Fit a tagger on up to ``max_passages`` short passages of ``text`` with toxic ``spans`` (``start``, ``end``).

    A word is labelled toxic if it starts inside a span, and null spans mean a clean passage. Passages are deduplicated,
    then sampled by hash if they exceed the limit. If no word is toxic, the tagger is empty and detects nothing.
    """
    require(
        max_passages > 0 and penalty > 0, "max_passages and penalty must be positive"
    )
    spans = F.expr("coalesce(filter(spans, span -> span.start < span.end), array())")
    rows = passages.select(
        text_or_empty().alias("text"),
        spans["start"].alias("start"),
        spans["end"].alias("end"),
    )
    table = (
        rows.distinct()
        .orderBy(F.xxhash64("text", "start", "end"))
        .limit(max_passages)
        .toArrow()
    )
    words = Words(table["text"].combine_chunks())
    passage_ids = np.arange(len(table)).repeat(
        table["start"].combine_chunks().value_lengths()
    )
    bounds = (
        table[col].combine_chunks().flatten().to_numpy().clip(0, 1 << 31)
        for col in ("start", "end")
    )
    starts, ends = merge_spans(*(passage_ids << 32 | offsets for offsets in bounds))
    word_positions = words.owner << 32 | words.starts - words.offsets[words.owner]
    tags = starts.searchsorted(word_positions, "right") - ends.searchsorted(
        word_positions, "right"
    )
    if not tags.any():
        return ToxicityTagger(np.zeros(0, np.int64), np.zeros(0), np.zeros(3))
    features = chain.features(words, np.arange(len(tags)))
    return ToxicityTagger(
        *chain.fit(features, tags, np.diff(words.owner, prepend=-1) > 0, penalty)
    )


def fit_from_document_labels(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_labelled: int = 12_000,
    max_passages: int = 12_000,
) -> ToxicityTagger:
    """Fit a tagger and its pooling model from document-level ``labels`` (``doc_id``, ``label``; 1 is toxic).

    Uses at most ``max_labelled`` documents and ``max_passages`` of their passages. Null labels and ids are ignored;
    duplicate ids and most near-duplicates count once. Pooling is a logistic regression on document length and the three
    highest marginals of distinct words, so it learns to discount a single ambiguous word in a long text. If there are
    no toxic labels, the tagger is empty.
    """
    require(max_labelled > 0, "max_labelled must be positive")

    def compute_minhash(tiles: Tiles) -> list[pa.Array]:
        return [
            pa.array(
                reduce(np.minimum, (Words(tile).least_shingles() for tile in tiles))
            )
        ]

    hashed_docs = with_text_tiles(
        sample_labelled_documents(docs, labels, max_labelled),
        "signature long",
        compute_minhash,
    )
    sample = materialize_as_table(
        max_row_per_key(hashed_docs, ["signature", "label"], F.col("doc_id")).drop(
            "signature"
        )
    )
    tagger = fit_tagger(label_passages(sample), max_passages=max_passages)
    if not len(tagger.keys):
        return tagger
    broadcast_params = docs.sparkSession.sparkContext.broadcast(
        (tagger.keys, tagger.weights, tagger.moves)
    )

    def summarize(tiles: Tiles) -> list[pa.Array]:
        _, summaries, _ = chain.tag(tiles, *broadcast_params.value)
        return [
            list_array(summaries.ravel(), np.full(len(summaries), chain.SUMMARY_SIZE))
        ]

    table = (
        with_text_tiles(sample, "summary array<double>", summarize)
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    pooling = chain.fit_pooling(
        lists_to_matrix(table["summary"], chain.SUMMARY_SIZE), table["label"].to_numpy()
    )
    return replace(tagger, pooling=pooling)


def label_passages(sample: DataFrame, *, precision: float = 0.85) -> DataFrame:
    """Build weakly labelled passages for ``fit_tagger`` from document-level labels.

    ``sample`` must be materialized, with unique ``doc_id``, ``text`` and ``label``. The words and stems that best
    explain the toxic labels become cues; ``precision`` is the expected fraction of toxic documents among those with a
    true cue. Returns every passage containing a cue, plus one from the middle of each document (or of each tile of a
    long one). Cues become spans in toxic documents and negative examples in clean ones.
    """
    require(0 < precision < 1, "precision must be between 0 and 1")
    size = PASSAGE_WORDS

    def extract_passages(cues: np.ndarray, tiles: Tiles) -> list[pa.Array]:
        result = [[] for _ in tiles[0]]
        for tile in tiles:
            words = Words(tile)
            is_cue = np.isin(chain.features(words, words.examples)[:, :2], cues).any(
                axis=1
            )[words.forms]
            for doc_idx, (offset, first_word, count) in enumerate(
                zip(words.offsets, lengths_to_offsets(words.counts), words.counts)
            ):
                text = tile[doc_idx].as_py().decode(errors="replace")
                doc_slice = slice(first_word, first_word + count)
                starts = words.starts[doc_slice] - offset
                ends = words.ends[doc_slice] - offset
                cue_mask = is_cue[doc_slice]
                for start_idx in (
                    {
                        *np.flatnonzero(cue_mask) // size * size,
                        count // 2 // size * size,
                    }
                    if count
                    else ()
                ):
                    begin = starts[start_idx]
                    stop = ends[min(start_idx + size, count) - 1]
                    cue_indices = start_idx + np.flatnonzero(
                        cue_mask[start_idx : start_idx + size]
                    )
                    result[doc_idx].append(
                        (
                            text[begin:stop],
                            list(
                                zip(
                                    starts[cue_indices] - begin,
                                    ends[cue_indices] - begin,
                                )
                            ),
                        )
                    )
        span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
        return [
            pa.array(
                result,
                pa.list_(
                    pa.struct({"text": pa.string(), "spans": pa.list_(span_type)})
                ),
            )
        ]

    def process_batch(batch: pa.StructArray) -> list[pa.Array]:
        return by_tiles(
            batch.field("text"),
            partial(
                extract_passages, np.unique(batch.field("cues").flatten().to_numpy())
            ),
        )

    schema = "passages array<struct<text: string, spans: array<struct<start: long, end: long>>>>"
    rows = sample.select("doc_id", text_or_empty().alias("text"), "label").join(
        _extract_toxic_cues(sample, precision), "doc_id", "left"
    )
    passages = with_batch_columns(
        rows, F.struct("text", "cues"), schema, lambda: process_batch
    )
    passages = passages.select("label", F.inline("passages"))
    return passages.select(
        "text", F.when(F.col("label") == 1, F.col("spans")).alias("spans")
    )


def _extract_toxic_cues(sample: DataFrame, precision: float) -> DataFrame:
    """Return ``cues`` per ``doc_id`` of a labelled sample: hashes of the words and stems that indicate toxicity.

    Each toxic document is attributed to its strongest cue. A cue is selected if at least two documents are attributed
    to it, or if its log-likelihood ratio is significant among cues of the same frequency, counting at most two of the
    documents attributed to its main competitor. Rare words from a heavily duplicated toxic text fail both tests.
    """

    def get_distinct_cues(tile: pa.Array) -> pa.Array:
        words = Words(tile)
        cues, cue_indices = np.unique_inverse(
            chain.features(words, words.examples)[:, :2]
        )
        pairs = np.sort((words.owner[:, None] << 32 | cue_indices[words.forms]).ravel())
        pairs = pairs[runs(pairs)[0]]
        return list_array(
            cues[pairs & 0xFFFFFFFF], np.bincount(pairs >> 32, minlength=len(tile))
        )

    def list_cues(tiles: Tiles) -> list[pa.Array]:
        cue_lists = pa.concat_arrays(list(map(get_distinct_cues, tiles)))
        return [
            (
                cue_lists
                if len(tiles) == 1
                else pa.array([np.unique(cue_lists.values)], cue_lists.type)
            )
        ]

    n_documents, n_toxic = sample.agg(F.count("*"), F.sum("label")).first()
    if not n_toxic:
        return create_local_df(sample.sparkSession, [], "doc_id long, cues array<long>")
    prior = min(n_toxic / n_documents, precision / 2)

    def log_likelihood_ratio(toxic_count: Column) -> Column:
        return toxic_count * math.log(precision / prior) + F.expr(
            "n - toxic"
        ) * math.log((1 - precision) / (1 - prior))

    doc_cues = materialize_as_table(
        with_text_tiles(sample, "cues array<long>", list_cues).drop("text")
    )
    occurrences = doc_cues.select("doc_id", "label", F.explode("cues").alias("cue"))
    counts = occurrences.groupBy("cue").agg(
        F.sum("label").alias("toxic"), F.count("*").cast("int").alias("n")
    )
    counts = materialize_as_table(
        counts.where("n > 1").withColumn(
            "evidence", log_likelihood_ratio(F.col("toxic"))
        )
    )
    candidates = materialize_as_table(counts.where("evidence > 0 AND 2 * toxic > n"))
    freq_histogram = dict(counts.groupBy("n").count().collect())
    n_same_freq = nested_literal(
        [freq_histogram.get(n, 1) for n in range(n_documents + 1)], "array<long>"
    )[F.col("n")]

    toxic_docs = (
        occurrences.where("label = 1").join(candidates, "cue").groupBy("doc_id")
    )
    toxic_docs = toxic_docs.agg(
        F.max(F.struct("evidence", "cue"))["cue"].alias("best"),
        F.collect_list("cue").alias("cues"),
    )
    agg_exprs = (
        "max(if(best = cue, count, 0)) AS own",
        "max(if(best = cue, 0, count)) AS rival",
    )
    attributions = (
        toxic_docs.select("best", F.explode("cues").alias("cue"))
        .groupBy("cue", "best")
        .count()
    )
    cue_stats = candidates.join(
        attributions.groupBy("cue").agg(*map(F.expr, agg_exprs)), "cue"
    )
    is_significant = (
        log_likelihood_ratio(F.expr("toxic - greatest(rival - 2, 0)"))
        > F.log(n_same_freq) - 1
    )
    selected = materialize_as_table(
        cue_stats.where(
            (F.col("own") > 1) | is_significant & F.expr("rival < toxic")
        ).select("cue")
    )
    return (
        occurrences.join(selected, "cue")
        .groupBy("doc_id")
        .agg(F.collect_list("cue").alias("cues"))
    )
