"""Test FTRL training and quality scoring on held-out texts."""

import random
import zlib

import numpy as np
import pytest

from jobloom.llm import queries
from jobloom.llm.quality_classifier import (
    FtrlConfig,
    score_quality,
    train_quality_model,
)
from jobloom.sources.literals import create_local_dataframe
from tests.llm.support import corpus, collect_by_doc_id, random_text
from tests.support import records, read_table_rows


def labelled(spark, rows):
    return create_local_dataframe(spark, rows, "text string, quality int")


def test_unregularized_ftrl_matches_adagrad():
    rng = np.random.default_rng(1)
    ftrl = FtrlConfig(alpha=0.3, beta=1, l1=0, l2=0)
    state = np.zeros((2, 4))
    weights = np.zeros(4)
    squared_gradient_sum = np.zeros(4)
    for features, label in zip(rng.random((50, 4)), rng.integers(2, size=50)):
        ftrl.update(state, np.arange(4), features, label)
        gradient = (1 / (1 + np.exp(-weights @ features)) - label) * features
        squared_gradient_sum += gradient**2
        weights -= 0.3 * gradient / (1 + np.sqrt(squared_gradient_sum))
    assert ftrl.weights(*state) == pytest.approx(weights)


def test_l1_penalty_zeroes_uninformative_feature_weight():
    ftrl, state = FtrlConfig(l1=2), np.zeros((2, 3))
    for label in [0, 1] * 50:
        ftrl.update(state, np.array([label, 2]), np.ones(2), label)
    assert np.sign(ftrl.weights(*state)).tolist() == [-1, 1, 0]


def test_model_learns_word_order_and_keyword_stuffing(spark):
    rng = random.Random(2)
    rows = [
        (f"{random_text(rng, 3)} very good {random_text(rng, 3)}", 1) for _ in range(80)
    ]
    rows += [
        (f"{random_text(rng, 3)} good very {random_text(rng, 3)}", 0) for _ in range(40)
    ]
    rows += [(f"{random_text(rng, 1)} " * 9, 0) for _ in range(20)]
    rows += [(None, 0), ("", 1), ("good very", None), rows[0]]
    model = train_quality_model(labelled(spark, rows))
    texts = [
        "x very good y",
        "x good very y",
        "unseen " * 7,
        "a very good one " * 50_000,
        None,
        "",
    ]
    scores = collect_by_doc_id(
        score_quality(corpus(spark, texts), model), "quality_score"
    )
    assert [round(score) for score in scores[:4]] == [1, 0, 0, 1]
    assert 0 < scores[4] == scores[5] < 1
    retrained_model = train_quality_model(labelled(spark, rows[::-1]).repartition(5))
    assert np.array_equal(retrained_model.weights, model.weights)


def test_empty_training_set_yields_neutral_score(spark):
    model = train_quality_model(labelled(spark, []))
    assert collect_by_doc_id(
        score_quality(corpus(spark, ["any text"]), model), "quality_score"
    ) == [0.5]


def test_query_has_high_held_out_recall_for_both_classes(
    spark, sample_dir, sample_documents
):
    scored_by_id = {
        row["doc_id"]: row
        for row in records(queries.score_document_quality(spark, sample_dir))
    }
    assert len(scored_by_id) == len(sample_documents)
    for doc_id, row in scored_by_id.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    held_out = [
        row
        for row in read_table_rows(sample_dir, "labels")
        if scored_by_id[row["doc_id"]]["held_out"]
    ]
    for label in (0, 1):
        predictions = [
            scored_by_id[row["doc_id"]]["predicted"]
            for row in held_out
            if row["quality"] == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions)
