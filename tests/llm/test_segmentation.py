"""Test sampled segmentations against exhaustive enumeration, and verify round-trip decoding."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql.functions import col, lit

from jobloom.llm import queries
from jobloom.llm.piece_model import DEFAULT_MODEL, PieceModel
from jobloom.llm.segmentation import decode_pieces, sample_segmentations
from tests.llm.support import EDGE_CASE_TEXTS, corpus, make_corpus_df, physical_plan
from tests.support import assert_same_rows, evaluate, records

TOY_PIECES = {
    "a": -1.0,
    "b": -1.5,
    " ": -2.0,
    "ab": -1.8,
    "ba": -2.6,
    " a": -2.2,
    "aba": -3.0,
}
TOY_NAMES = list(TOY_PIECES)


@pytest.fixture(scope="module")
def toy_model():
    piece_bytes = [piece.encode() for piece in TOY_NAMES] + [
        bytes([byte]) for byte in range(256)
    ]
    scores = np.array([*TOY_PIECES.values(), *[-9.0] * 256])
    n_pieces = len(TOY_PIECES)
    return PieceModel(
        piece_bytes, scores, list(range(n_pieces)), range(n_pieces, n_pieces + 256), b""
    )


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


def all_segmentations(text: str, alpha: float) -> dict[tuple[int, ...], float]:
    def segment(suffix: str) -> list[tuple[int, ...]]:
        prefix_ids = [
            piece_id
            for piece_id, piece in enumerate(TOY_NAMES)
            if suffix.startswith(piece)
        ]
        return [
            (p, *tail)
            for p in prefix_ids
            for tail in segment(suffix[len(TOY_NAMES[p]) :])
        ] or [()]

    weights = {
        ids: math.exp(alpha * sum(TOY_PIECES[TOY_NAMES[piece_id]] for piece_id in ids))
        for ids in segment(text)
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_large_sample_count_returns_each_segmentation_once(spark, toy_model):
    expected = all_segmentations("abab aba", alpha=0.7)
    actual = records(
        sample_segmentations(corpus(spark, ["abab aba"]), toy_model, 100, alpha=0.7)
    )
    assert sorted(row["sample"] for row in actual) == list(range(len(expected)))
    probabilities = {tuple(row["ids"]): math.exp(row["log_prob"]) for row in actual}
    assert probabilities == pytest.approx(expected)
    assert {row["log_inclusion"] for row in actual} == {0}


def test_distribution_matches_sampling_without_replacement(spark, toy_model):
    n_docs = 20_000
    probabilities = all_segmentations("aba ab", alpha=1)
    docs = spark.range(n_docs).select(
        col("id").alias("doc_id"), lit("aba ab").alias("text")
    )
    actual = records(sample_segmentations(docs, toy_model, samples=3, alpha=1))
    draw_counts = Counter((row["sample"], tuple(row["ids"])) for row in actual)
    estimates = defaultdict(float)
    for row in actual:
        estimates[tuple(row["ids"])] += (
            math.exp(row["log_prob"] - row["log_inclusion"]) / n_docs
        )

    for ids, p in probabilities.items():
        second_draw_prob = sum(
            q * p / (1 - q)
            for other_ids, q in probabilities.items()
            if other_ids != ids
        )
        assert draw_counts[0, ids] / n_docs == pytest.approx(p, abs=0.012)
        assert draw_counts[1, ids] / n_docs == pytest.approx(
            second_draw_prob, abs=0.012
        )
        assert estimates[ids] == pytest.approx(p, abs=0.012)


def test_finds_alternative_segmentations_at_end_of_long_text(spark, toy_model):
    actual = records(
        sample_segmentations(corpus(spark, ["b" * 1000 + " ab"]), toy_model, 5)
    )
    assert len({tuple(row["ids"]) for row in actual}) == len(actual) == 3


def test_edge_case_texts_round_trip(spark, piece_model, library):
    texts = [*EDGE_CASE_TEXTS, "x" * 30_000, " " * 300, "many words " * 50_000]
    samples = sample_segmentations(corpus(spark, texts), piece_model, samples=3)
    actual = records(
        samples.withColumn("decoded", decode_pieces(col("ids"), piece_model))
    )
    assert len({(row["doc_id"], tuple(row["ids"])) for row in actual}) == len(actual)
    assert {row["doc_id"] for row in actual} == set(range(len(texts)))
    for row in actual:
        assert (
            row["decoded"] == library.decode(row["ids"]) == (texts[row["doc_id"]] or "")
        )
        assert row["round_trip"] and -math.inf < row["log_inclusion"] <= 0
    assert [row["ids"] for row in actual if row["doc_id"] < 2] == [[], []]


def test_sampling_is_deterministic_per_key_and_seed(spark, piece_model):
    text = "Segmentations of internationalisation vary considerably."
    rows = [(1, text), (1, text), (2, text), (None, text), (3, "Another one.")]
    full_df = sample_segmentations(make_corpus_df(spark, rows).coalesce(1), piece_model)
    subset_df = sample_segmentations(make_corpus_df(spark, rows[:2]), piece_model)
    assert_same_rows(full_df.filter("doc_id = 1"), subset_df)
    assert subset_df.distinct().count() == 2
    assert full_df.select("log_inclusion").distinct().count() == 8
    reseeded_df = sample_segmentations(
        make_corpus_df(spark, rows[:2]), piece_model, seed=1
    )
    assert reseeded_df.intersect(subset_df).isEmpty()


def test_decode_handles_null_special_and_invalid_ids(spark, piece_model, library):
    cases = [
        None,
        [],
        [1, *library.encode("Hi you"), 2],
        [0],
        [None, -1, 10**6],
        [3 + 0xFF],
    ]
    actual = evaluate(
        spark, lambda ids: decode_pieces(ids, piece_model), cases, "array<int>"
    )
    assert actual == [None, "", "Hi you", "�", "���", "�"]


def test_encoding_does_not_shuffle(spark, sample_dir, piece_model):
    documents = queries.read_corpus_table(spark, sample_dir, "documents")
    assert "Exchange" not in physical_plan(sample_segmentations(documents, piece_model))


def test_query_covers_every_document(spark, sample_dir, sample_documents, library):
    samples = defaultdict(set)
    for row in records(queries.sample_document_segmentations(spark, sample_dir)):
        assert row["round_trip"]
        samples[row["doc_id"]].add(tuple(row["ids"]))
    for document in sample_documents:
        decoded = [library.decode(list(ids)) for ids in samples[document["doc_id"]]]
        assert decoded == [document["text"]] * 2
