"""Latent semantic analysis (LSA) vectors for texts, and k-nearest-neighbour voting over labelled examples."""

from __future__ import annotations

import numpy as np

from needmap.llm.kernels.words import DIGIT, Tiles, Words

# Terms per feature family: hashed words, character-class trigrams, word repeat distances, and word lengths.
WORD_TERMS = 512
SHAPE_TERMS = 512
ECHO_TERMS = 16
LENGTH_TERMS = 16
N_TERMS = WORD_TERMS + SHAPE_TERMS + ECHO_TERMS + LENGTH_TERMS
PRODUCTS_AT_ONCE = 1 << 19
TIE_TOLERANCE = 1e-12
# Votes are weighted by cosine similarity raised to this power, so a few close examples outweigh more distant ones.
SIMILARITY_EXPONENT = 4


def term_frequencies(tiles: Tiles) -> np.ndarray:
    """Return a row per text with the square root of each term's relative frequency within its feature family.

    Texts without words get a zero row. Counts are accumulated tile by tile, carrying over the last two character
    classes and the last position of each word.
    """
    n_texts = len(tiles[0])
    sizes = (WORD_TERMS, SHAPE_TERMS, ECHO_TERMS, LENGTH_TERMS)
    counts = [np.zeros((n_texts, size), np.int64) for size in sizes]
    last_classes = np.zeros(0, np.uint8)
    last_seen = np.zeros(0, np.uint64)
    for tile_number, words in enumerate(map(Words, tiles), 1):
        hashes = words.hashed(words.starts, words.ends)
        shapes, last_classes = _word_shape_terms(
            words, last_classes, goes_on=tile_number < len(tiles)
        )
        log_distances, last_seen = _repeat_distance_terms(
            words.owner, hashes, last_seen, n_before=int(counts[0].sum())
        )
        families = [
            (words.owner, (hashes % WORD_TERMS).astype(np.int64)),
            shapes,
            (words.owner, np.minimum(log_distances, ECHO_TERMS - 1)),
            (words.owner, np.minimum(words.ends - words.starts, LENGTH_TERMS) - 1),
        ]
        for total, size, (rows, terms) in zip(counts, sizes, families):
            total += np.bincount(rows * size + terms, minlength=total.size).reshape(
                total.shape
            )
    frequencies = np.hstack(
        [total / np.maximum(total.sum(axis=1, keepdims=True), 1) for total in counts]
    )
    return (np.sqrt(frequencies) * counts[0].any(axis=1, keepdims=True)).astype(
        np.float32
    )


def _word_shape_terms(
    words: Words, last_classes: np.ndarray, goes_on: bool
) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """Return the text index and term of each character-class trigram, and the last two classes for the next tile.

    Within a word, a run of the same class is collapsed to one character.
    """
    classes = np.append(last_classes, words.kinds[: len(words.kinds) - goes_on])
    kept_idx = np.flatnonzero((classes < DIGIT) | (np.diff(classes, prepend=0) != 0))
    classes = classes[kept_idx].astype(np.int64)
    n_kept = np.diff(
        kept_idx.searchsorted(words.offsets[1:] + len(last_classes)), prepend=0
    )
    text_idx = np.arange(len(n_kept)).repeat(n_kept)
    same_text = text_idx[2:] == text_idx[:-2]
    trigrams = classes[:-2] << 6 | classes[1:-1] << 3 | classes[2:]
    return (text_idx[2:][same_text], trigrams[same_text]), classes[-2:].astype(np.uint8)


def _repeat_distance_terms(
    owner: np.ndarray, hashes: np.ndarray, last_seen: np.ndarray, n_before: int
) -> tuple[np.ndarray, ...]:
    """Return the bit length of each word's distance to its previous occurrence (0 if none), and the updated
    ``last_seen``, which packs each word hash with its last position.
    """
    positions = np.arange(n_before, n_before + len(hashes), dtype=np.uint64)
    sorted_keys = np.sort(
        np.append(last_seen, np.sort(hashes >> 32 << 32 | positions)), kind="stable"
    )
    word_idx = (sorted_keys & 0xFFFFFFFF).astype(np.int64) - n_before
    same_word = np.diff(sorted_keys >> 32) == 0
    current = word_idx[1:][same_word]
    previous = word_idx[:-1][same_word]
    log_distances = np.zeros(len(hashes), np.int64)
    log_distances[current] = np.frexp(current - previous)[1] * (
        owner[current] == owner[np.maximum(previous, 0)]
    )
    return log_distances, np.delete(sorted_keys, np.flatnonzero(same_word))


def fit_projection(frequencies: np.ndarray, dimensions: int) -> np.ndarray:
    """Fit a projection of term frequencies onto the top singular vectors of their TF-IDF matrix."""
    idf = 1 + np.log(
        (1 + len(frequencies)) / (1 + np.count_nonzero(frequencies, axis=0))
    )
    gram = np.zeros((N_TERMS, N_TERMS))
    for start in range(0, len(frequencies), 1024):
        rows = normalise_rows(frequencies[start : start + 1024] * idf)
        gram += rows.T @ rows
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return idf[:, None] * eigenvectors[:, eigenvalues > 1e-9][:, ::-1][:, :dimensions]


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def knn_vote(
    vectors: np.ndarray, examples: np.ndarray, labels: np.ndarray, k: int
) -> np.ndarray:
    """Return the cosine-weighted mean label of the ``k`` nearest examples, including ties, or 0.5 if none is similar."""
    scores = np.full(len(vectors), 0.5)
    batch_size = max(1, PRODUCTS_AT_ONCE // max(len(examples), 1))
    for start in range(0, len(vectors) if len(examples) else 0, batch_size):
        cosines = vectors[start : start + batch_size] @ examples.T
        kth = max(len(examples) - k, 0)
        threshold = np.maximum(
            np.partition(cosines, kth, axis=1)[:, [kth]] - TIE_TOLERANCE, 0
        )
        row, example = np.divmod(np.flatnonzero(cosines > threshold), len(examples))
        weight = cosines[row, example] ** SIMILARITY_EXPONENT
        total_weight, positive_weight = (
            np.bincount(row, values, len(cosines))
            for values in (weight, weight * labels[example])
        )
        np.divide(
            positive_weight,
            total_weight,
            out=scores[start : start + batch_size],
            where=total_weight > 0,
        )
    return scores
