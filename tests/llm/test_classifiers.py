"""Tests for the quality and toxicity classifiers. All spam and insults are synthetic."""

import itertools
import os

import numpy as np
import pytest

from needmap.llm import jobs, quality, toxicity
from needmap.llm.kernels import chain, latent
from needmap.session import create_local_df
from tests.llm.support import documents, preserves_other_columns, prose
from tests.support import read_input_rows, records

LABELS_SCHEMA = "doc_id long, label int"
PASSAGES_SCHEMA = "text string, spans array<struct<start: long, end: long>>"


# Toxic recall is lower because 5% of the held-out toxic documents contain none of their language's insults.
@pytest.mark.parametrize(
    "job, label, recalls",
    [
        (jobs.quality_scores, "quality", (0.97, 0.99)),
        (jobs.toxicity_scores, "toxic", (0.99, 0.9)),
    ],
)
def test_held_out_recall_meets_threshold_for_both_classes(spark, job, label, recalls):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    true_labels = {
        row["doc_id"]: row[label] for row in read_input_rows(data_dir, "labels")
    }
    scored_rows = records(job(spark, data_dir))
    assert len(scored_rows) == 10_000 and all(
        0 <= row["score"] <= 1 for row in scored_rows
    )
    for target_class, min_recall in enumerate(recalls):
        predictions = [
            row["predicted"]
            for row in scored_rows
            if row["held_out"] and true_labels.get(row["doc_id"]) == target_class
        ]
        assert len(predictions) > 80 and predictions.count(
            target_class
        ) >= min_recall * len(predictions)


def test_blockwise_knn_vote_matches_brute_force(monkeypatch):
    monkeypatch.setattr(latent, "PRODUCTS_AT_ONCE", 700)
    rng = np.random.default_rng(0)
    vectors, examples = (
        latent.normalise_rows(rng.normal(size=(count, 6))) for count in (50, 200)
    )
    labels, expected = rng.integers(0, 2, 200), []
    for similarities in vectors @ examples.T:
        nearest = np.argsort(-similarities)[:5]
        expected.append(
            np.average(
                labels[nearest],
                weights=similarities[nearest] ** latent.SIMILARITY_EXPONENT,
            )
        )
    assert latent.knn_vote(vectors, examples, labels, 5) == pytest.approx(expected)
    assert latent.knn_vote(
        vectors[:1], vectors[[0, 0, 0, 0]], np.array([0, 0, 0, 1]), 1
    ) == pytest.approx([0.25])


def test_quality_model_handles_edge_case_rows_and_labels(spark):
    training_rows = [(n, prose(n, 80) if n % 2 else f"buy{n} " * 80) for n in range(40)]
    labels = create_local_df(
        spark,
        [*((n, n % 2) for n in range(40)), (1, 1), (3, None), (None, 0), (99, 7)],
        LABELS_SCHEMA,
    )
    model = quality.fit_quality_model(
        documents(spark, training_rows * 2), labels, max_labelled=30
    )
    assert len(model.labels) == 30

    high_quality_rows = [
        (50, prose(50, 30_000)),
        (None, prose(51, 60)),
        (52, prose(52, 60)),
        (52, prose(52, 60)),
    ]
    docs = documents(
        spark,
        [(53, None), (54, ""), (55, "?!"), (56, "spam " * 9000), *high_quality_rows],
    )
    scores = [row["score"] for row in records(quality.with_quality_score(docs, model))]
    assert scores == [0, 0, 0, pytest.approx(0, abs=0.05), 1, 1, 1, 1]
    filtered_rows = records(quality.filter_by_quality_score(docs, model))
    assert [
        (row["doc_id"], row["text"]) for row in filtered_rows
    ] == high_quality_rows and preserves_other_columns(filtered_rows)


def test_classifiers_return_default_scores_without_training_data(spark):
    docs = documents(spark, [(1, "Words."), (2, None)])
    empty_df = documents(spark, [])
    labels = create_local_df(spark, [], LABELS_SCHEMA)
    model = quality.fit_quality_model(empty_df, labels)
    tagger = toxicity.fit_from_document_labels(empty_df, labels)
    assert [
        row["score"] for row in records(quality.with_quality_score(docs, model))
    ] == [0.5, 0]
    assert [
        (row["score"], row["spans"])
        for row in records(toxicity.with_toxicity(docs, tagger))
    ] == [(0, [])] * 2
    assert (
        records(quality.with_quality_score(empty_df, model))
        == records(toxicity.with_toxicity(empty_df, tagger))
        == []
    )


@pytest.mark.parametrize("length", [1, 2, 5, 8, 9])
def test_forward_backward_matches_sum_over_all_paths(length):
    rng = np.random.default_rng(length)
    scores = rng.normal(0, 3, length)
    transitions = rng.normal(0, 2, 3)
    is_start = np.arange(length) % 6 == 0
    paths = np.array(list(itertools.product([0, 1], repeat=length)))
    previous_tags = np.where(is_start, 0, np.roll(paths, 1, axis=1))
    weights = np.exp(
        paths @ scores
        + np.array([[0, transitions[0]], [transitions[2], transitions[1]]])[
            previous_tags, paths
        ].sum(axis=1)
    )
    joint, log_partition = chain.forward_backward(scores, is_start, transitions)
    assert log_partition == pytest.approx(np.log(weights.sum()))
    assert joint[:, 1].sum(axis=0) == pytest.approx(weights @ paths / weights.sum())
    assert joint[1, 1] == pytest.approx(
        weights @ (previous_tags & paths) / weights.sum()
    )


def test_tagger_fitted_on_span_labels_finds_spans_in_edge_case_rows(spark):
    passages = [(prose(n, 12), None) for n in range(60)] + [
        (None, None),
        ("", [{"start": None, "end": 3}]),
    ]
    for n in range(40):
        prefix = prose(100 + n, n % 5) + " "
        passages.append(
            (
                f"{prefix}grubbish snorkwit {prose(n, 4)}",
                [{"start": len(prefix), "end": len(prefix) + 17}],
            )
        )
    tagger = toxicity.fit_tagger(create_local_df(spark, passages * 2, PASSAGES_SCHEMA))

    clean_text = prose(7, 100_000)
    texts = [
        None,
        "",
        "...",
        clean_text,
        "😀 é GRUBBISH snorkwit, lo.",
        clean_text + " Grubbish snorkwit",
    ]
    actual = records(
        toxicity.with_toxicity(
            documents(spark, [(None, text) for text in texts * 2]), tagger
        )
    )
    assert [row["score"] >= 0.7 for row in actual] == ([False] * 4 + [True] * 2) * 2
    toxic_phrases = [
        row["text"][span["start"] : span["end"]]
        for row in actual
        for span in row["spans"]
    ]
    assert toxic_phrases == ["GRUBBISH snorkwit", "Grubbish snorkwit"] * 2
    assert [row["score"] for row in actual[:3]] == [0] * 3 and preserves_other_columns(
        actual
    )


def test_benign_words_in_near_duplicate_toxic_texts_are_not_labelled_toxic(spark):
    toxic_texts = [
        f"{prose(n, 20)} snork{'wit' if n % 2 else 'head'} {prose(-n, 9)}"
        for n in range(1, 13)
    ]
    texts = [
        *toxic_texts,
        *(f"{toxic_texts[0]} lighthouse {n}" for n in range(15)),
        *(prose(n, 40) for n in range(100, 400)),
    ]
    labels = create_local_df(
        spark, [(n, int(n < 27)) for n in range(len(texts))], LABELS_SCHEMA
    )
    passages = records(
        toxicity.label_passages(
            documents(spark, enumerate(texts)).join(labels, "doc_id")
        )
    )
    labelled_words = {
        row["text"][span["start"] : span["end"]]
        for row in passages
        for span in row["spans"] or ()
    }
    assert labelled_words == {"snorkwit", "snorkhead"}


def test_toxic_word_is_labelled_despite_many_higher_scoring_words(spark):
    rare_words_text = " ".join(f"rare{n}" for n in range(60_000))
    texts = [
        *[rare_words_text] * 3,
        *(f"{prose(n, 9)} snorkwit" for n in range(2)),
        *(prose(n, 40) for n in range(40)),
    ]
    labels = create_local_df(
        spark, [(n, int(n < 5)) for n in range(len(texts))], LABELS_SCHEMA
    )
    passages = records(
        toxicity.label_passages(
            documents(spark, enumerate(texts)).join(labels, "doc_id")
        )
    )
    assert "snorkwit" in {
        row["text"][span["start"] : span["end"]]
        for row in passages
        for span in row["spans"] or ()
    }


def test_max_passages_limits_tagger_training_data(spark):
    docs = documents(
        spark,
        [(n, f"{prose(n, 9)} snorkwit" if n < 20 else "Fine.") for n in range(40)],
    )
    labels = create_local_df(
        spark, [(n, int(n < 20)) for n in range(40)], LABELS_SCHEMA
    )
    assert (
        0
        < len(toxicity.fit_from_document_labels(docs, labels, max_passages=2).keys)
        <= 2 * 10 * 4 + 1
    )
