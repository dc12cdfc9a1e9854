"""Document quality classifier using k-nearest-neighbour voting in a latent semantic space."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from needmap.llm.execution import (
    sample_labelled_documents,
    require,
    unique_column_name,
    with_text_tiles,
)
from needmap.llm.kernels.arrays import list_array, lists_to_matrix
from needmap.llm.kernels.latent import (
    N_TERMS,
    fit_projection,
    term_frequencies,
    normalise_rows,
    knn_vote,
)
from needmap.llm.kernels.words import Tiles

QUALITY_THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityModel:
    """The projection from term frequencies to the latent space, with the labelled examples as unit vectors."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_labelled: int = 6000,
    dimensions: int = 48,
) -> QualityModel:
    """Fit the model on at most ``max_labelled`` documents that appear in ``labels`` (``doc_id``, ``label``; 1 is good).

    The limit bounds the data collected to the driver and later broadcast. Features are computed on the full text and
    cover its words, case and punctuation patterns, word repeat distances and word lengths. Null labels and ids are
    ignored, and duplicate ids count once. With no labels, the model is empty and gives neutral scores.
    """
    require(
        max_labelled > 0 and dimensions > 0,
        "max_labelled and dimensions must be positive",
    )

    def extract_features(tiles: Tiles) -> list[pa.Array]:
        return [
            list_array(term_frequencies(tiles).ravel(), np.full(len(tiles[0]), N_TERMS))
        ]

    sample = with_text_tiles(
        sample_labelled_documents(docs, labels, max_labelled),
        "terms array<float>",
        extract_features,
    )
    table = sample.drop("text").toArrow().sort_by("doc_id")
    frequencies = lists_to_matrix(table["terms"], N_TERMS)
    projection = fit_projection(frequencies, dimensions)
    return QualityModel(
        projection, normalise_rows(frequencies @ projection), table["label"].to_numpy()
    )


def with_quality_score(
    docs: DataFrame, model: QualityModel, *, k: int = 9, name: str = "score"
) -> DataFrame:
    """Add a score in [0, 1]: the mean label of the ``k`` nearest examples, weighted by a power of cosine similarity.

    The search is exact: every document is compared with every example, in blocks and without a shuffle. Examples tied
    with the k-th neighbour also vote. The score depends only on the text, so duplicate rows get the same score. Null
    text or text with no words scores 0; any other text scores 0.5 if no example is similar, as with an empty model.
    Very long texts are processed in tiles, so the only memory needed beyond the text itself is a list of its distinct
    words.
    """
    require(k > 0, "k must be positive")
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (model.projection, model.examples, model.labels)
    )

    def compute_scores(tiles: Tiles) -> list[pa.Array]:
        projection, examples, labels = model_broadcast.value
        frequencies = term_frequencies(tiles)
        return [
            pa.array(
                knn_vote(normalise_rows(frequencies @ projection), examples, labels, k)
                * frequencies.any(axis=1)
            )
        ]

    return with_text_tiles(docs, f"`{name}` double", compute_scores)


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, *, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose ``with_quality_score`` score is at least ``threshold``, without adding columns."""
    score_col = unique_column_name(docs, "_score")
    return (
        with_quality_score(docs, model, name=score_col)
        .where(F.col(score_col) >= threshold)
        .drop(score_col)
    )
