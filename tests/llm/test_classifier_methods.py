"""Compare both classifiers with reference implementations across tile sizes. All spam and insults are synthetic."""

import itertools
import math
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from needmap.llm import jobs, toxicity
from needmap.llm.kernels import chain, latent, words
from needmap.llm.kernels.arrays import mix64
from tests.llm.support import documents, prose
from tests.support import assert_same_rows, records

FRAGMENTS = [
    "snorkwit",
    "Snorkwit ",
    "grubbish ",
    "GRUB",
    "lo ",
    "é",
    "日本",
    "42",
    " ",
    "\n",
    "!",
    ". ",
    "😀",
    "-" * 70,
]


def make_edge_case_texts(count):
    rng = random.Random(count)
    return [
        "",
        "?!",
        *("".join(rng.choices(FRAGMENTS, k=rng.randrange(150))) for _ in range(count)),
    ]


def reference_words(text):
    char_classes = "".join(
        str(words.CHAR_CLASSES[min(ord(char), 0xFFFF)]) for char in text + "\n"
    )
    return char_classes, [
        (text[slice(*match.span())].lower(), *match.span())
        for match in re.finditer("[567]+", char_classes)
    ]


def reference_hash(word, family=0):
    value = sum(
        ord(char) * pow(words.HASH_BASE, i, 2**64) for i, char in enumerate(word)
    ) + (family << 32)
    return int(mix64(np.array([value % 2**64], np.uint64))[0])


def plain_terms(text):
    (char_classes, tokens), last_seen = reference_words(text), {}
    histograms = [np.zeros(size) for size in (512, 512, 16, 16)]
    for i, (word, _, _) in enumerate(tokens):
        histograms[0][reference_hash(word) % 512] += 1
        histograms[2][min((i - last_seen.get(word, i)).bit_length(), 15)] += 1
        histograms[3][min(len(word), 16) - 1] += 1
        last_seen[word] = i
    for trigram in re.findall("(?=(...))", re.sub(r"([567])\1+", r"\1", char_classes)):
        histograms[1][int(trigram, 8)] += bool(tokens)
    return np.sqrt(
        np.concatenate([counts / max(counts.sum(), 1) for counts in histograms])
    ).astype(np.float32)


def reference_features(word):
    parts = word, word[:4], word[:5], word[-4:], ""
    return [
        int(np.uint64(reference_hash(part, family)).view(np.int64))
        for family, part in enumerate(parts)
    ]


def make_synthetic_tagger():
    weights = dict(zip(reference_features("snorkwit"), [1.5, 1, 0.5, 0.5, -3])) | {
        reference_features("grubbish")[1]: 2.5
    }
    keys, values = map(np.array, zip(*sorted(weights.items())))
    return toxicity.ToxicityTagger(
        keys, values, np.array([-1, 1.5, -0.5]), np.array([1, 0.5, 0.25, -0.2, -2])
    )


def reference_toxicity(text, tagger):
    tokens = reference_words(text)[1]
    weights = dict(zip(tagger.keys.tolist(), tagger.weights))
    transitions = np.exp([[0, tagger.moves[0]], [tagger.moves[2], tagger.moves[1]]])
    potentials = [
        transitions
        * [1, math.exp(sum(weights.get(key, 0) for key in reference_features(word)))]
        for word, _, _ in tokens
    ]
    forward = [np.array([1.0, 0.0])]
    backward = [np.ones(2)]
    for forward_potential, backward_potential in zip(potentials, potentials[::-1]):
        forward.append(forward[-1] @ forward_potential / forward[-1].sum())
        backward.insert(0, backward_potential @ backward[0] / backward[0].sum())
    marginals = [
        alpha[1] * beta[1] / (alpha @ beta)
        for alpha, beta in zip(forward[1:], backward[1:])
    ]

    runs = (
        list(run)
        for _, run in itertools.groupby(
            zip(marginals, tokens), lambda pair: pair[0] >= 0.5
        )
    )
    spans = [
        (run[0][1][1], run[-1][1][2], max(run)[0]) for run in runs if run[0][0] >= 0.5
    ]
    max_marginal_by_word = {
        word: marginal
        for marginal, (word, _, _) in sorted(zip(marginals, tokens))
        if marginal > 0.01
    }
    top_scores = [
        -math.log(1 - marginal)
        for marginal in sorted([0, 0, 0, *max_marginal_by_word.values()])[:-4:-1]
    ]
    return spans, bool(tokens) / (
        1 + math.exp(-tagger.pooling @ [*top_scores, math.log(1 + len(tokens)) - 5, 1])
    )


@pytest.mark.parametrize("tile_bytes", [64, 300, 1 << 19])
def test_term_frequencies_match_reference_for_any_tile_size(monkeypatch, tile_bytes):
    monkeypatch.setattr(words, "TILE_BYTES", tile_bytes)
    texts = [*make_edge_case_texts(25), "once " + "lo " * 17_000 + "once"][
        : None if tile_bytes > 64 else -1
    ]
    (actual,) = words.by_tiles(
        pa.array(texts),
        lambda tiles: [pa.array(latent.term_frequencies(tiles).ravel())],
    )
    assert np.array_equal(actual, np.concatenate(list(map(plain_terms, texts))))


@pytest.mark.parametrize("tile_bytes", [64, 1 << 19])
def test_toxicity_spans_and_scores_match_reference_for_any_tile_size(
    spark, monkeypatch, tile_bytes
):
    monkeypatch.setattr(words, "TILE_BYTES", tile_bytes)
    texts = [*make_edge_case_texts(30), "grubbish snorkwit " * 40]
    tagger = make_synthetic_tagger()
    for row in records(
        toxicity.with_toxicity(documents(spark, enumerate(texts)), tagger)
    ):
        expected_spans, expected_score = reference_toxicity(row["text"], tagger)
        assert_same_rows(row["spans"], expected_spans)
        assert row["score"] == pytest.approx(expected_score, abs=1e-8)


@pytest.mark.parametrize(
    "unit", [prose(0, 2000) + " snorkwit ", "é" * 5000], ids=["prose", "one word"]
)
def test_peak_memory_does_not_grow_with_text_length(monkeypatch, unit):
    monkeypatch.setattr(words, "TILE_BYTES", 1 << 16)
    tagger = make_synthetic_tagger()

    def classify(tiles):
        latent.term_frequencies(tiles)
        return [
            pa.array(chain.tag(tiles, tagger.keys, tagger.weights, tagger.moves)[2])
        ]

    def measure_peak_memory(texts):
        tracemalloc.start()
        try:
            words.by_tiles(texts, classify)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(pa.array([unit * 300])) < 1.2 * measure_peak_memory(
        pa.array([unit * 30])
    )


def test_fitted_crf_maximises_brute_force_likelihood():
    rng = np.random.default_rng(0)
    features = rng.integers(4, size=(48, 2))
    tags = rng.integers(2, size=48)
    is_start = np.arange(48) % 6 == 0
    paths = np.array(list(itertools.product([0, 1], repeat=6)))

    def loss(params):
        transitions = np.array([[0, params[0]], [params[2], params[1]]])
        total = 0.1 * params @ params / 2
        for sequence_features, true_path in zip(
            features.reshape(-1, 6, 2), tags.reshape(-1, 6)
        ):
            scores = paths @ params[3:][sequence_features].sum(axis=1) + transitions[
                np.pad(paths, [(0, 0), (1, 0)])[:, :-1], paths
            ].sum(1)
            total += (
                np.logaddexp.reduce(scores)
                - scores[(paths == true_path).all(axis=1)][0]
            )
        return total

    _, weights, transitions = chain.fit(features, tags, is_start, penalty=0.1)
    fitted_params = np.append(transitions, weights)
    assert all(
        loss(fitted_params) < loss(fitted_params + step)
        for step in np.vstack([np.eye(7), -np.eye(7)]) / 10
    )


def write_corpus(directory, texts, labels):
    directory.mkdir()
    for name, columns in {
        "documents": {"text": texts},
        "labels": {"quality": labels, "toxic": labels},
    }.items():
        pq.write_table(
            pa.table({"doc_id": range(len(texts)), **columns}),
            directory / f"{name}.parquet",
        )
    return str(directory)


def test_quality_job_matches_reference_knn_without_label_leakage(spark, tmp_path):
    texts = [prose(n, 20 + n) + " buy now!" * (n % 7) for n in range(90)]
    labels = np.arange(90) % 7 // 4
    is_train = np.array([zlib.crc32(b"%d" % n) % 5 != 0 for n in range(90)])
    term_freqs = np.array(list(map(plain_terms, texts)))
    tfidf = term_freqs * (
        1 + np.log((1 + is_train.sum()) / (1 + (term_freqs[is_train] > 0).sum(axis=0)))
    )
    components = np.linalg.svd(
        tfidf[is_train] / np.linalg.norm(tfidf[is_train], axis=1, keepdims=True), False
    ).Vh[:48]
    vectors = (
        tfidf
        @ components.T
        / np.linalg.norm(tfidf @ components.T, axis=1, keepdims=True)
    )
    expected = []
    for n, similarities in enumerate(vectors @ vectors[is_train].T):
        nearest = np.argsort(-similarities)[:9]
        score = float(
            np.average(labels[is_train][nearest], weights=similarities[nearest] ** 4)
        )
        expected.append((n, not is_train[n], score, int(score >= 0.3)))
    data_dir = write_corpus(
        tmp_path / "corpus", texts, np.where(is_train, labels, 1 - labels)
    )
    assert_same_rows(jobs.quality_scores(spark, data_dir), expected)


def test_held_out_labels_do_not_affect_toxicity_scores(spark, tmp_path):
    texts = [prose(n, 30) + " snorkwit" * (n % 6 == 0) for n in range(120)]
    labels = 1 - np.sign(np.arange(120) % 6)
    flipped_labels = labels ^ [zlib.crc32(b"%d" % n) % 3 == 1 for n in range(120)]
    baseline_rows, flipped_rows = (
        records(
            jobs.toxicity_scores(
                spark, write_corpus(tmp_path / name, texts, corpus_labels)
            )
        )
        for name, corpus_labels in {"true": labels, "flipped": flipped_labels}.items()
    )
    assert (
        baseline_rows == flipped_rows
        and [row["predicted"] for row in baseline_rows] == labels.tolist()
    )
