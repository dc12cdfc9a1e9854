"""A linear-chain conditional random field (CRF) that tags each word as clean or toxic.

A path's score is the sum of the feature weights of its toxic words, plus a transition weight for entering, staying in
and leaving a toxic span. The all-clean path scores 0, and every sequence starts from the clean state.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from needmap.llm.kernels.arrays import runs
from needmap.llm.kernels.words import Tiles, Words

STEM_LENGTH = 4
MAX_SCORE = 30.0
# Number of words pooled into a document score. Pooling treats marginals below NEGLIGIBLE as 0.
POOLED_WORDS, NEGLIGIBLE = 3, 0.01
SUMMARY_SIZE = POOLED_WORDS + 2
# Initial forward message (at the start of a text) and backward message (at its end).
CLEAN, EVEN = (1.0, 0.0), (0.5, 0.5)


class ToxicSpans(NamedTuple):
    """Spans of consecutive toxic words: text index, first and last word, code point offsets, and maximum marginal."""

    owner: np.ndarray
    first: np.ndarray
    last: np.ndarray
    start: np.ndarray
    end: np.ndarray
    peak: np.ndarray

    def joined(self) -> ToxicSpans:
        """Merge adjacent spans that belong to the same text."""
        is_adjacent = (self.owner == np.roll(self.owner, 1)) & (
            self.first == np.roll(self.last, 1) + 1
        )
        heads, sizes = runs(np.cumsum(~is_adjacent))
        tails = heads + sizes - 1
        peaks = np.maximum.reduceat(self.peak, heads)
        return ToxicSpans(
            self.owner[heads],
            self.first[heads],
            self.last[tails],
            self.start[heads],
            self.end[tails],
            peaks,
        )


def features(words: Words, indices: np.ndarray) -> np.ndarray:
    """Return a row of feature hashes per selected word: the word, its stem, a longer stem, its suffix, and a bias."""
    starts = words.starts[indices]
    ends = words.ends[indices]
    spans = [
        (starts, ends),
        (starts, np.minimum(ends, starts + STEM_LENGTH)),
        (starts, np.minimum(ends, starts + STEM_LENGTH + 1)),
        (np.maximum(starts, ends - STEM_LENGTH), ends),
        (starts, starts),
    ]
    return np.column_stack(
        [words.hashed(*span, family) for family, span in enumerate(spans)]
    ).view(np.int64)


def tag(
    tiles: Tiles, keys: np.ndarray, weights: np.ndarray, transitions: np.ndarray
) -> tuple[ToxicSpans, np.ndarray, np.ndarray]:
    """Return the spans of words with a marginal of at least 0.5, and each text's summary vector and word count.

    A summary holds -log(1 - marginal) of the most toxic distinct words in descending order, the log length, and a bias.
    """
    spans = []
    candidates = []
    n_words = np.zeros(len(tiles[0]), np.int64)
    n_characters = 0
    for words, marginals in compute_marginals(tiles, keys, weights, transitions):
        idx = np.flatnonzero(marginals > NEGLIGIBLE)
        candidates.append(
            _top_toxic_words(
                words.owner[idx],
                words.hashed(words.starts[idx], words.ends[idx]),
                marginals[idx],
            )
        )
        idx = np.flatnonzero(marginals >= 0.5)
        text_idx = words.owner[idx]
        word_idx = idx + n_words.sum()
        shift = n_characters - words.offsets[words.owner[idx]]
        spans.append(
            ToxicSpans(
                text_idx,
                word_idx,
                word_idx,
                words.starts[idx] + shift,
                words.ends[idx] + shift,
                marginals[idx],
            ).joined()
        )
        n_words = n_words + words.counts
        n_characters = n_characters + words.offsets[-1] - 1
    text_idx, _, marginals = _top_toxic_words(*map(np.concatenate, zip(*candidates)))
    top_scores = np.zeros((len(n_words), POOLED_WORDS))
    top_scores[text_idx, np.arange(len(text_idx)) - text_idx.searchsorted(text_idx)] = (
        -np.log1p(-np.minimum(marginals, 1 - 1e-6))
    )
    summaries = np.column_stack(
        [top_scores, np.log1p(n_words) - 5, np.ones(len(top_scores))]
    )
    return ToxicSpans(*map(np.concatenate, zip(*spans))).joined(), summaries, n_words


def compute_marginals(
    tiles: Tiles, keys: np.ndarray, weights: np.ndarray, transitions: np.ndarray
) -> Iterator[tuple]:
    """Yield each tile's words and their marginal probabilities of being toxic, conditioned on the whole text.

    A backward pass stores one message per tile boundary, then a forward pass propagates its message across the tiles.
    ``keys`` are the known feature hashes in ascending order. If there are none, all marginals are 0.
    """

    def score_tile(tile: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        words = Words(tile)
        feature_hashes = features(words, words.examples)
        idx = np.minimum(keys.searchsorted(feature_hashes), len(keys) - 1)
        scores = np.where(keys[idx] == feature_hashes, weights[idx], 0).sum(axis=1)[
            words.forms
        ]
        return words, scores, np.diff(words.owner, prepend=0) > 0

    if not len(keys):
        yield from ((words, np.zeros(len(words.owner))) for words in map(Words, tiles))
        return
    forward_msg, backward_msgs = CLEAN, [EVEN]
    for _, scores, is_start in map(score_tile, tiles[:0:-1]):
        backward_msgs.append(
            _propagate_message(
                _reverse_factors(_transition_factors(scores, is_start, transitions)),
                backward_msgs[-1],
            )
        )
    for words, scores, is_start in map(score_tile, tiles):
        joint, _ = forward_backward(
            scores, is_start, transitions, forward_msg, backward_msgs.pop()
        )
        yield words, np.minimum(joint[:, 1].sum(axis=0), 1)
        if backward_msgs:
            forward_msg = _propagate_message(
                _transition_factors(scores, is_start, transitions), forward_msg
            )


def _top_toxic_words(
    text_idx: np.ndarray, word_hashes: np.ndarray, marginals: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the top ``POOLED_WORDS`` distinct words of each text, sorted by text and then by descending marginal."""
    order = np.lexsort((-marginals, word_hashes, text_idx))
    order = order[np.union1d(runs(text_idx[order])[0], runs(word_hashes[order])[0])]
    order = order[np.lexsort((-marginals[order], text_idx[order]))]
    order = order[
        np.arange(len(order)) - text_idx[order].searchsorted(text_idx[order])
        < POOLED_WORDS
    ]
    return text_idx[order], word_hashes[order], marginals[order]


def pool_scores(summaries: np.ndarray, weights: np.ndarray | None) -> np.ndarray:
    """Score documents by logistic regression on ``summaries``, or by their maximum marginal if ``weights`` is None."""
    return (
        1 - np.exp(-summaries[:, 0])
        if weights is None
        else np.exp(-np.logaddexp(0, -summaries @ weights))
    )


def fit_pooling(summaries: np.ndarray, labels: np.ndarray) -> np.ndarray:
    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_loss = (
            np.logaddexp(0, summaries @ params).sum() - labels @ summaries @ params
        )
        return (
            log_loss + params @ params / 2,
            (pool_scores(summaries, params) - labels) @ summaries + params,
        )

    return _minimise_lbfgs(loss, np.zeros(SUMMARY_SIZE))


def forward_backward(
    scores: np.ndarray,
    is_start: np.ndarray,
    transitions: np.ndarray,
    forward_msg: tuple = CLEAN,
    backward_msg: tuple = EVEN,
) -> tuple[np.ndarray, float]:
    """Return the marginals ``[previous tag, tag, word]`` and the log partition function of concatenated sequences.

    ``is_start`` marks the first word of each sequence. ``transitions`` are the weights for entering, staying in and
    leaving a span. ``forward_msg`` and ``backward_msg`` are the messages from the preceding and following words.
    """
    factors = _transition_factors(scores, is_start, transitions)
    alpha = np.where(is_start, [[1], [0]], _compute_messages(factors, forward_msg))
    beta = _compute_messages(_reverse_factors(factors), backward_msg)[:, ::-1]
    forward_joint = alpha[:, None] * factors
    joint = forward_joint * beta
    return joint / joint.sum(axis=(0, 1)), np.log(forward_joint.sum(axis=(0, 1))).sum()


def _transition_factors(
    scores: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the factors ``[previous tag, tag, word]`` whose product along a path is that path's weight."""
    enter, stay, leave = np.exp(np.clip(transitions, -MAX_SCORE, MAX_SCORE))
    odds = np.exp(np.clip(scores, -MAX_SCORE, MAX_SCORE))
    from_toxic = [np.where(is_start, 1, leave), np.where(is_start, enter, stay) * odds]
    return np.array([[np.ones_like(odds), enter * odds], from_toxic])


def _reverse_factors(factors: np.ndarray) -> np.ndarray:
    return factors.transpose(1, 0, 2)[..., ::-1]


def _propagate_message(factors: np.ndarray, message: tuple) -> tuple:
    """Propagate a message through all the factors and return the final message."""
    return tuple(_compute_messages(np.dstack([factors, np.eye(2)]), message)[:, -1])


def _compute_messages(factors: np.ndarray, initial: tuple) -> np.ndarray:
    """Return the normalised incoming message of each factor, using a pairwise prefix scan to avoid a per-word loop."""
    count = factors.shape[-1]
    messages = np.empty((2, count))
    messages[:, :1] = np.array(initial)[:, None]
    if count > 1:
        even, odd = factors[..., 0::2], factors[..., 1::2]
        pairs, left = even.copy(), even[..., : count // 2]
        pairs[..., : count // 2] = left[:, :1] * odd[:1] + left[:, 1:] * odd[1:]
        messages[:, 0::2] = _compute_messages(pairs / pairs.sum(axis=(0, 1)), initial)
        odd_messages = (messages[:, None, 0:-1:2] * left).sum(axis=0)
        messages[:, 1::2] = odd_messages / odd_messages.sum(axis=0)
    return messages


def fit(
    feature_hashes: np.ndarray, tags: np.ndarray, is_start: np.ndarray, penalty: float
) -> tuple[np.ndarray, ...]:
    """Maximise the L2-penalised conditional likelihood. Return feature keys, feature weights and transition weights."""
    keys, columns = np.unique_inverse(feature_hashes)
    prev_tags = np.where(is_start, 0, np.roll(tags, 1))
    tag_pairs = ([0, 1, 1], [1, 1, 0])
    transition_counts = np.array(
        [np.sum((prev_tags == src) & (tags == dst)) for src, dst in zip(*tag_pairs)]
    )

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        transitions = params[:3]
        scores = params[3:][columns].sum(axis=1).clip(-MAX_SCORE, MAX_SCORE)
        joint, log_partition = forward_backward(scores, is_start, transitions)
        errors = (joint[:, 1].sum(axis=0) - tags).repeat(columns.shape[1])
        grad = np.append(
            joint.sum(axis=2)[tag_pairs] - transition_counts,
            np.bincount(columns.ravel(), errors, len(keys)),
        )
        gold_score = (
            scores @ tags + transitions.clip(-MAX_SCORE, MAX_SCORE) @ transition_counts
        )
        return (
            log_partition - gold_score + penalty * (params @ params) / 2,
            grad + penalty * params,
        )

    params = _minimise_lbfgs(loss, np.zeros(len(keys) + 3))
    return keys, params[3:], params[:3]


def _minimise_lbfgs(
    loss: Callable, params: np.ndarray, max_steps: int = 120, history_size: int = 8
) -> np.ndarray:
    """Minimise a strictly convex ``loss``, which returns (value, gradient), by L-BFGS with backtracking line search."""
    value, grad = loss(params)
    history = deque(maxlen=history_size)
    for _ in range(max_steps):
        direction, alphas = grad.copy(), []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        step, grad_diff = history[-1] if history else (None, None)
        direction *= (
            step @ grad_diff / (grad_diff @ grad_diff)
            if history
            else 1 / max(np.linalg.norm(grad), 1)
        )
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        while (trial := loss(params - direction))[0] > value - 1e-4 * (
            grad @ direction
        ) and grad @ direction > 1e-9:
            direction /= 2
        if value - trial[0] <= 1e-4 * max(value, 1):
            break
        history.append((-direction, trial[1] - grad))
        params, (value, grad) = params - direction, trial
    return params
