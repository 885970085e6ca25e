"""Tests for the attention classifier on held-out labels, and for its gradients against finite differences."""

import random
import zlib

import numpy as np
import pytest

from tapemart.llm import queries
from tapemart.llm.attention import GatedAttention
from tapemart.llm.quality import (
    MAX_PASSAGE_WORDS,
    filter_by_quality_score,
    score_quality,
    train_quality_model,
)
from tests.feeds import frame
from tests.llm.samples import (
    documents,
    get_query_plan,
    random_text,
    with_conflicting_columns,
)

SPAM = " ".join(["$$$ WIN!!"] * (MAX_PASSAGE_WORDS // 2))


def labels(spark, rows):
    return with_conflicting_columns(frame(spark, rows, "doc_id long, quality int"))


def make_text_with_spam(rng, num_passages, spam_index):
    return " ".join(
        SPAM if index == spam_index else random_text(rng, MAX_PASSAGE_WORDS)
        for index in range(num_passages)
    )


@pytest.fixture(scope="module")
def training(spark):
    """Return documents and labels, some invalid. Half of the documents have one spam passage out of six."""
    rng = random.Random(1)
    rows = [
        (i, make_text_with_spam(rng, 6, None if i % 2 else rng.randrange(6)))
        for i in range(300)
    ]
    label_rows = [(i, i % 2) for i in range(302)] + [
        (0, 0),
        (None, 1),
        (303, None),
        (304, 7),
    ]
    return documents(spark, [*rows, rows[0], (301, None), (None, "no id")]), labels(
        spark, label_rows
    )


@pytest.fixture(scope="module")
def model(training):
    return train_quality_model(*training)


def test_held_out_accuracy_on_sample_corpus(spark, corpus):
    rows = (
        queries.quality_scores(spark, corpus.folder)
        .join(corpus.labels, "doc_id", "left")
        .collect()
    )
    assert len(rows) == corpus.documents.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            > 0.9
        )


def test_attention_finds_spam_passage_at_end_of_longer_document(spark, model):
    rng = random.Random(2)
    docs = documents(
        spark,
        [
            (1, make_text_with_spam(rng, 20, 19)),
            (2, make_text_with_spam(rng, 20, None)),
        ],
    )
    spam_row, clean_row = score_quality(docs, model).orderBy("doc_id").collect()
    assert spam_row.score < 0.5 < clean_row.score
    assert (spam_row.n_passages, spam_row.key_passage) == (
        20,
        19,
    ) and spam_row.key_attention > 0.5
    filtered = filter_by_quality_score(docs, model)
    assert filtered.columns == docs.columns and [
        row.doc_id for row in filtered.collect()
    ] == [2]


def test_training_does_not_depend_on_partitioning(training, model):
    retrained = train_quality_model(*(df.repartition(5) for df in training))
    assert all(
        (retrained.weights[name] == weights).all()
        for name, weights in model.weights.items()
    )


def test_scores_edge_case_rows_independently_without_shuffle(spark, model):
    long_text = random_text(random.Random(3), 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, long_text),
        (5, "x" * 10**6),
        (6, "twice"),
        (6, "twice"),
        (None, "twice"),
    ]
    scored = score_quality(documents(spark, rows), model)
    assert "Exchange" not in get_query_plan(scored)
    scored = scored.collect()
    assert [row.n_passages for row in scored] == [1, 1, 1, 4688, 1, 1, 1, 1]
    assert all(0 <= row.score <= 1 for row in scored)
    assert (
        scored[0].score == scored[1].score
        and scored[5].score == scored[6].score == scored[7].score
    )


def test_empty_tables(spark):
    untrained = train_quality_model(documents(spark, []), labels(spark, []))
    assert (
        score_quality(documents(spark, [(1, "some text")]), untrained).first().score
        == 0.5
    )
    assert score_quality(documents(spark, []), untrained).collect() == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(4)
    features = rng.integers(256, size=(9, 5))
    offsets = np.array([0, 1, 5, 9])
    targets = np.array([1, 0, 1])
    network = GatedAttention.initial(features.mean(axis=0), rng, hidden=4, gates=3)
    for weights in network.weights.values():
        weights += rng.normal(0, 0.5, weights.shape)

    def compute_loss():
        return -np.log(
            np.abs(1 - targets - network.forward(features, offsets).scores)
        ).mean()

    for name, gradient in network.gradients(features, offsets, targets).items():
        for index in np.ndindex(gradient.shape):
            loss_before = compute_loss()
            network.weights[name][index] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
