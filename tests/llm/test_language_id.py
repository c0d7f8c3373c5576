"""Test forward-backward against brute force, and language identification on unseen and mixed text."""

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from jobloom.llm import queries
from jobloom.llm.chain_crf import Posterior
from jobloom.llm.language_id import identify_languages, train_language_model
from jobloom.sources.literals import create_local_dataframe
from tests.llm.support import corpus, collect_by_doc_id, random_text
from tests.support import records

# Alphabets of two synthetic languages that share the word 'ok'.
LETTERS = {"north": "aeklmn", "south": "aiprsü"}


def labelled_texts(spark):
    rng = random.Random(6)
    rows = [
        (" ok ".join(random_text(rng, 6, alphabet) for _ in range(5)), language)
        for language, alphabet in LETTERS.items()
        for _ in range(20)
    ]
    rows += [(None, "north"), ("1 2 3", "digits"), ("kelmen", None), rows[0]]
    return create_local_dataframe(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(labelled_texts(spark))


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 2, 2, 7, 8])
    emissions = rng.normal(size=(8, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((8, 3))
    counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        paths = [np.array(path, int) for path in product(range(3), repeat=end - start)]
        positions = np.arange(start, end)
        scores = [
            emissions[positions, p].sum() + transitions[p[:-1], p[1:]].sum()
            for p in paths
        ]
        for path, probability in zip(paths, np.exp(scores) / np.exp(scores).sum()):
            marginals[positions, path] += probability
            np.add.at(counts, (path[:-1], path[1:]), probability)
    posterior = Posterior(emissions, transitions, offsets)
    assert posterior.marginals == pytest.approx(marginals)
    assert posterior.transition_counts() == pytest.approx(counts)


def test_shared_word_is_labelled_from_context(spark, model):
    text = "Kelmen ok melkan, nelke! 42 Prisü ok süpri ok rüsip spirü. Lemke ok knelm"
    result = identify_languages(corpus(spark, [text]), model)
    spans = [
        tuple(span.values()) for span in collect_by_doc_id(result, "language_spans")[0]
    ]
    assert spans == [(0, 4, "north"), (4, 10, "south"), (10, 13, "north")]
    assert collect_by_doc_id(result, "language_score") == [
        pytest.approx(7 / 13, abs=0.03)
    ]


def test_long_text_is_classified_without_truncation(spark, model):
    rng = random.Random(7)
    text = f"{random_text(rng, 20_000, LETTERS['north'])} {random_text(rng, 30_000, LETTERS['south'])}"
    (row,) = records(identify_languages(corpus(spark, [text]), model))
    assert (row["language"], row["language_score"]) == (
        "south",
        pytest.approx(0.6, abs=0.01),
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    result = identify_languages(
        corpus(spark, [None, "", "12 ?! 😀 \u0301", "漢", "1k"]), model
    )
    assert model.languages == ["north", "south"]
    assert [
        language == "und" for language in collect_by_doc_id(result, "language")
    ] == [1, 1, 1, 0, 0]
    assert collect_by_doc_id(result, "language_score")[:3] == [0, 0, 0]


def test_training_is_independent_of_partitioning(spark, model):
    retrained = train_language_model(labelled_texts(spark).repartition(5))
    assert np.array_equal(retrained.weights, model.weights)


def test_model_trained_without_labels_predicts_undetermined(spark):
    empty_model = train_language_model(labelled_texts(spark).filter("lang IS NULL"))
    assert collect_by_doc_id(
        identify_languages(corpus(spark, ["kelmen"]), empty_model), "language"
    ) == ["und"]


def test_query_accuracy_on_held_out_documents(spark, sample_dir, sample_documents):
    results_by_id = {
        row["doc_id"]: row
        for row in records(queries.identify_document_languages(spark, sample_dir))
    }
    is_correct = []
    for document in sample_documents:
        row = results_by_id[document["doc_id"]]
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1
        is_correct += [row["lang_pred"] == document["lang"]] * row["held_out"]
    assert np.mean(is_correct) >= 0.97
