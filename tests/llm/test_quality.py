"""Test that the quality classifier learns from labels, scores full texts and handles edge cases."""

import numpy as np
import pyarrow as pa
import pytest

from freshjoin.llm import convnet
from freshjoin.llm.arrays import ByteTexts, expand_counts
from freshjoin.llm.convnet import CHUNK_BYTES, FILTER_WIDTH, ByteConvNet, TrainingConfig
from freshjoin.llm.quality import score_quality, train_quality_model
from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpus import (
    documents,
    generate_words,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

SHORT_TRAINING_CONFIG = TrainingConfig(steps=150)


def junk(seed, count):
    """Generate synthetic low-quality text, deliberately corrupted for the test."""
    words = generate_words(seed, count)
    return "!! ".join(words).upper() if seed % 2 else " | ".join(words)


def labels(spark, rows=()):
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, quality int", rows)
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark, [(n, (prose if n % 3 else junk)(n, 10 + n % 90)) for n in range(400)]
    )


@pytest.fixture(scope="module")
def known(spark):
    edge_cases = [(None, 0), (1, None), (2, 7), (4, 1), (5000, 0)]
    return labels(spark, [(n, int(n % 3 > 0)) for n in range(200)] + edge_cases)


@pytest.fixture(scope="module")
def model(corpus, known):
    return train_quality_model(
        corpus, known, max_texts=120, training=SHORT_TRAINING_CONFIG
    )


def test_held_out_accuracy(corpus, model):
    held_out_df = score_quality(corpus.filter("doc_id >= 200"), model, threshold=0.7)
    assert held_out_df.filter("predicted != int(doc_id % 3 > 0)").count() <= 2


def test_training_does_not_depend_on_partitions(corpus, known, model):
    retrained = train_quality_model(
        corpus.repartition(5), known, max_texts=120, training=SHORT_TRAINING_CONFIG
    )
    assert all(map(np.array_equal, model.weights, retrained.weights))


def test_end_of_long_text_affects_score(model):
    prefix = prose(0, 2000)
    clean_score, corrupted_score = model.probabilities(
        ByteTexts.of(pa.array([prefix, prefix + junk(1, 20_000)]))
    )
    assert clean_score > 0.7 > corrupted_score


@pytest.mark.parametrize("length", [FILTER_WIDTH, CHUNK_BYTES, CHUNK_BYTES + 1, 1000])
def test_chunks_cover_every_byte_window(length):
    positions = ByteTexts(np.arange(length + 9), np.array([0, length, length + 9]))
    chunks = convnet.extract_chunks(
        positions, *expand_counts(convnet.chunk_counts(np.array([length])))
    )
    trimmed_chunks = chunks[:, : min(length, CHUNK_BYTES)]
    assert set(trimmed_chunks[:, FILTER_WIDTH - 1 :].ravel()) == set(
        range(FILTER_WIDTH - 1, length)
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = (weights.shape for weights in ByteConvNet.untrained(rng).weights)
    network = ByteConvNet(*(rng.normal(0, 0.3, shape) for shape in shapes))
    texts = ByteTexts.of(pa.array([prose(1, 9), junk(1, 9)]))
    targets = np.array([1.0, 0.0])
    chunks = convnet.extract_chunks(texts, np.arange(2), np.zeros(2, int))[:, None]

    def compute_loss():
        return -np.log(abs(1 - targets - network.probabilities(texts))).mean()

    for weights, grad in zip(
        network.weights, network.gradient(chunks, targets).weights
    ):
        loss_before = compute_loss()
        step = rng.normal(0, 1e-7, weights.shape)
        weights += step
        assert compute_loss() - loss_before == pytest.approx(
            (grad * step).sum(), rel=1e-3
        )


def test_edge_case_rows(spark, model):
    scored_rows = score_quality(
        documents(spark, make_edge_case_rows()), model
    ).collect()
    assert len(scored_rows) == len(make_edge_case_rows())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not row.text}) == 1
    assert (
        len({row.score for row in scored_rows if row.text == prose("twice", 30)}) == 1
    )


@pytest.mark.parametrize(("rows", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, corpus, rows, score
):
    scored_df = score_quality(corpus, train_quality_model(corpus, labels(spark, rows)))
    assert_rows_equal(scored_df.selectExpr("round(score, 5)").distinct(), [(score,)])


def test_empty_input(spark, known):
    assert_rows_equal(
        score_quality(documents(spark), train_quality_model(documents(spark), known)),
        [],
    )
