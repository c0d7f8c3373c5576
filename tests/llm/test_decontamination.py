"""Test pigeonhole search and bit-parallel edit distance against a dynamic programming reference."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from jobloom.llm import queries
from jobloom.llm.decontamination import (
    find_best_fuzzy_match,
    find_contamination,
    add_long_line_items,
)
from jobloom.sources.literals import create_local_dataframe
from tests.llm.support import corpus, collect_by_doc_id, random_text, split_words
from tests.support import records, read_table_rows


def make_items_df(spark, rows):
    return create_local_dataframe(spark, list(rows), "item_id long, text string")


def edit_distance_last_row(
    pattern: list, text: list, free_start: bool = True
) -> list[int]:
    row = [0 if free_start else j for j in range(len(text) + 1)]
    for i, pattern_token in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def plain(text: str) -> str:
    stripped = (re.sub(r"[\W_]", "", word) for word in split_words(text.lower()))
    return f" {' '.join(filter(None, stripped))} "


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90), st.lists(st.integers(0, 4))
)
def test_bit_parallel_distance_matches_reference(pattern, text):
    distances = edit_distance_last_row(pattern, text)
    assert find_best_fuzzy_match(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


@pytest.mark.parametrize(
    ("percent", "block_chars"), [(20, 10**6), (35, 100), (0, 10**6)]
)
def test_finds_all_matches_within_max_edit_distance(spark, percent, block_chars):
    rng = random.Random(percent)
    items = [rng.choices("abc", k=rng.randint(1, 16)) for _ in range(15)]
    texts = [rng.choices("abc", k=rng.randint(0, 50)) for _ in range(60)]
    docs = corpus(spark, map(" ".join, texts))
    item_rows = enumerate(map(" ".join, items))
    actual = collect_by_doc_id(
        find_contamination(docs, make_items_df(spark, item_rows), percent, block_chars),
        "leaks",
    )
    for text, leaks in zip(texts, actual, strict=True):
        distance_rows = [edit_distance_last_row(item, text) for item in items]
        assert [(leak["item_id"], leak["distance"], leak["end"]) for leak in leaks] == [
            (item_id, min(row), row.index(min(row)))
            for item_id, row in enumerate(distance_rows)
            if min(row) <= len(items[item_id]) * percent // 100
        ]
        for leak in leaks:
            passage = text[leak["start"] : leak["end"]]
            assert (
                edit_distance_last_row(items[leak["item_id"]], passage, False)[-1]
                == leak["distance"]
            )


def test_handles_case_punctuation_and_edge_case_rows(spark):
    item = "Which river, of all in Österreich, is the longest one?"
    filler = random_text(random.Random(1), 100_000)
    edited = "WHICH river of all - in ÖSTERREICH\nis the widest (one)"
    items = make_items_df(
        spark, [(1, item), (1, item), (None, "lone"), (2, None), (3, "?!")]
    )
    docs = corpus(spark, [f"{filler} {edited}", "which river is it", "Lone.", None, ""])
    actual = collect_by_doc_id(find_contamination(docs, items), "leaks")
    leaks = [
        [tuple(leak.values()) for leak in doc_leaks if leak["item_id"]]
        for doc_leaks in actual
    ]
    assert leaks == [[(1, 1, 100_000, 100_010)], [], [], [], []]
    assert actual[2] == [{"item_id": None, "distance": 0, "start": 0, "end": 1}]
    assert not any(
        collect_by_doc_id(find_contamination(docs, make_items_df(spark, [])), "leaks")
    )


def test_finds_item_in_text_without_spaces(spark):
    items = make_items_df(spark, [(1, "哪条河是世界上最长的河?")])
    docs = corpus(spark, ["请问哪条江是世界上最长的河呢"])
    expected = {"item_id": 1, "distance": 1, "start": 2, "end": 13}
    assert collect_by_doc_id(find_contamination(docs, items), "leaks") == [[expected]]


def test_long_lines_can_match_as_separate_items(spark):
    rng = random.Random(2)
    long_line = random_text(rng, 13)
    short_line = random_text(rng, 12)
    items = make_items_df(spark, [(1, f"{long_line}\n{short_line}")])
    docs = corpus(spark, [long_line, short_line])
    assert not any(collect_by_doc_id(find_contamination(docs, items), "leaks"))
    assert list(
        map(
            len,
            collect_by_doc_id(
                find_contamination(docs, add_long_line_items(items)), "leaks"
            ),
        )
    ) == [1, 0]


def test_query_finds_copied_items_without_false_positives(
    spark, sample_dir, sample_documents
):
    items = {
        row["item_id"]: plain(row["text"])
        for row in read_table_rows(sample_dir, "benchmark")
    }
    results_by_id = {
        row["doc_id"]: row
        for row in records(queries.find_benchmark_contamination(spark, sample_dir))
    }
    assert any(row["contaminated"] for row in results_by_id.values())
    for document in sample_documents:
        text, leaks = (
            plain(document["text"]),
            results_by_id[document["doc_id"]]["leaks"],
        )
        exact_match_ids = {item_id for item_id, item in items.items() if item in text}
        assert exact_match_ids == {
            leak["item_id"] for leak in leaks if not leak["distance"]
        }
        for leak in leaks:
            assert (
                min(
                    edit_distance_last_row(items[leak["item_id"]].split(), text.split())
                )
                == leak["distance"]
            )
