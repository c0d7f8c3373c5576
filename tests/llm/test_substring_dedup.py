"""Test seed-and-extend substring deduplication against a brute-force n-gram lookup."""

import random
from hashlib import sha256
from itertools import groupby

import pytest

from jobloom.llm import queries
from jobloom.llm.substring_dedup import remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    make_corpus_df,
    collect_by_doc_id,
    random_text,
    split_words,
)
from tests.support import assert_same_rows, records


def word_ngrams(text: str | None, width: int) -> list[tuple[str, ...]]:
    words = split_words(text)
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def reference_removal_masks(rows: list[tuple], width: int) -> dict[tuple, list[bool]]:
    """Return a per-word removal mask for each (doc_id, text) pair."""
    first_doc_ids = {}
    masks = {row: [False] * len(split_words(row[1])) for row in rows}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for start, ngram in enumerate(word_ngrams(text, width)):
            if first_doc_ids.setdefault(ngram, doc_id) < doc_id:
                masks[doc_id, text][start : start + width] = [True] * width
    return masks


def assert_equals_brute_force(spark, rows, width, anchor_words):
    docs = make_corpus_df(spark, rows).selectExpr("*", "text AS original")
    actual = records(remove_repeats(docs, width, anchor_words))
    expected = reference_removal_masks(rows, width)
    doc_ngrams = {
        (doc_id, ngram) for doc_id, text in rows for ngram in word_ngrams(text, width)
    }
    assert len(actual) == len(rows)
    for row in actual:
        words, mask = (
            split_words(row["original"]),
            expected[row["doc_id"], row["original"]],
        )
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), mask.__getitem__)
            if is_removed
        ]
        spans = [(span["start"], span["end"]) for span in row["repeats"]]
        assert spans == [(run[0], run[-1] + 1) for run in runs]
        assert split_words(row["text"]) == [
            word for word, is_removed in zip(words, mask) if not is_removed
        ]
        for span in row["repeats"]:
            assert span["source"] < row["doc_id"]
            assert (span["source"], tuple(words[span["start"] :][:width])) in doc_ngrams


@pytest.mark.parametrize(
    ("width", "anchor_words", "vocabulary"),
    [(13, 6, "ab"), (5, 1, "abcde"), (4, 4, "abcdefg")],
)
def test_matches_brute_force_on_small_vocabularies(
    spark, as_if_large, width, anchor_words, vocabulary
):
    rng = random.Random(width)
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(150)
    ]
    assert_equals_brute_force(spark, list(enumerate(texts)), width, anchor_words)


def test_handles_edge_case_rows_and_high_frequency_passage(spark, as_if_large):
    rng = random.Random(3)
    passage = random_text(rng, 20)
    long_text = random_text(rng, 60_000)
    phrase = random_text(rng, 15)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[100_000:] + " end",
        f"{phrase} {phrase}",
        "same " * 500,
        "same " * 13,
    ]
    texts += [" ".join(filter(None, EDGE_CASE_TEXTS))] * 2
    texts += [
        f"{random_text(rng, 9)} {passage} {random_text(rng, 9)}" for _ in range(300)
    ]
    duplicate_text = random_text(rng, 14)
    null_id_text = random_text(rng, 14)
    rows = [
        *enumerate(texts),
        (-2, f"{duplicate_text} {phrase}"),
        *[(-2, duplicate_text), (-1, duplicate_text)] * 2,
    ]
    rows += [(None, null_id_text), (None, passage), (1000, null_id_text)]
    assert_equals_brute_force(spark, rows, 13, 6)


def test_preserves_whitespace_in_remaining_text(spark):
    texts = ["a b c", " Title\n\na  b\tc\nlast line\n", "a b c", None]
    actual = collect_by_doc_id(
        remove_repeats(corpus(spark, texts), min_words=3, anchor_words=2), "text"
    )
    assert actual == ["a b c", " Title\n\nlast line\n", "", None]


def test_query_matches_brute_force(spark, sample_dir, sample_documents):
    expected = []
    rows = [(row["doc_id"], row["text"]) for row in sample_documents]
    for (doc_id, text), mask in reference_removal_masks(rows, 13).items():
        deduplicated_text = " ".join(
            word for word, is_removed in zip(split_words(text), mask) if not is_removed
        )
        expected.append(
            (
                doc_id,
                len(mask),
                sum(mask),
                sha256(deduplicated_text.encode()).hexdigest(),
            )
        )
    assert_same_rows(queries.repeat_removal_digests(spark, sample_dir), expected)
