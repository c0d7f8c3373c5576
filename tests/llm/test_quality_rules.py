"""Test text statistics against a Python reference, and decision lists on held-out rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, pmod, struct, xxhash64

from jobloom.llm import queries
from jobloom.llm.decision_list import Condition, DecisionList, learn_decision_list
from jobloom.llm.quality_rules import apply_quality_rules, learn_quality_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    collect_by_doc_id,
    physical_plan,
    random_text,
    split_words,
)
from tests.support import assert_same_rows, records, read_table_rows

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RULES = DecisionList(
    (
        (Condition("symbols_per_word", True, 0.5), Condition("words", False, 100.0)),
        (Condition("capital_share", True, 0.5),),
    )
)


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def make_labelled_points(spark, start_id: int, count: int, label_expr: str):
    uniform_columns = [
        (pmod(xxhash64("id", lit(name)), 1000) / 1000).alias(name) for name in "xyzn"
    ]
    df = spark.range(start_id, start_id + count).select(
        *uniform_columns, xxhash64("id").alias("draw")
    )
    return df.withColumns(
        {"statistics": struct("x", "y", "z"), "bad": expr(label_expr)}
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices(["a ", "b ", "a\n", "\n"], k=60)) for _ in range(60)]
    phrase = random_text(rng, 9)
    long_text = random_text(rng, 100_000)
    texts += [
        *EDGE_CASE_TEXTS,
        "#*$%&|<>^",
        "x\nx\nx\r\n \n \n",
        f"{long_text} {long_text[:999]}",
        "w " * 100_000,
    ]
    texts += [
        random_text(rng, 19),
        random_text(rng, 20),
        *(f"{phrase} {random_text(rng, n)} {phrase}" for n in (41, 42)),
    ]
    evaluated_df = apply_quality_rules(corpus(spark, texts), DecisionList())
    actual = evaluated_df.select(
        "doc_id", *[f"counts.{name}" for name in BASE_COUNTS], "base_failed"
    )
    assert_same_rows(
        actual, [(n, *reference_counts(text)) for n, text in enumerate(texts)]
    )
    assert collect_by_doc_id(evaluated_df, "kept")[-4:] == [False, True, False, True]


def test_learns_known_decision_list_from_noisy_labels(spark):
    label_expr = "(x > 0.7 AND y < 0.4) OR z > 0.9"
    model = learn_decision_list(
        make_labelled_points(spark, 0, 4000, f"({label_expr}) != (n < 0.02)")
    )
    condition_sets = {
        frozenset(condition[:2] for condition in rule) for rule in model.rules
    }
    assert any(
        {("x", True), ("y", False)} <= conditions for conditions in condition_sets
    )
    assert len(model.rules) <= 5

    matched_rule = model.first_match(col("statistics"))
    held_out = make_labelled_points(spark, 4000, 2000, label_expr)
    assert held_out.filter(matched_rule.isNotNull() != col("bad")).count() <= 50
    assert held_out.filter(~matched_rule.eqNullSafe(expr(model.sql()))).isEmpty()


@pytest.mark.parametrize(
    ("count", "bad"), [(0, "x > 0.5"), (50, "true"), (50, "false")]
)
def test_empty_or_single_class_input_yields_no_rules(spark, count, bad):
    assert (
        learn_decision_list(make_labelled_points(spark, 0, count, bad))
        == DecisionList()
    )


def test_reports_first_matching_rule(spark):
    clean_text = random_text(random.Random(1), 30)
    texts = [
        clean_text,
        clean_text.upper(),
        clean_text.upper().replace(" ", "# "),
        None,
    ]
    evaluated_df = apply_quality_rules(corpus(spark, texts), RULES)
    assert collect_by_doc_id(evaluated_df, "rule") == [None, 2, 1, None]
    assert collect_by_doc_id(evaluated_df, "kept") == [True, False, False, False]


def test_filter_avoids_shuffles_and_udfs_and_splits_text_once(spark, sample_dir):
    documents = queries.read_corpus_table(spark, sample_dir, "documents")
    plan = physical_plan(
        apply_quality_rules(documents, RULES).filter("kept").select("doc_id")
    )
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)
    assert plan.count("array_remove(split(") == 1


def test_learned_rules_generalize_to_held_out_documents(spark, sample_dir):
    labelled_df = queries.read_labelled(spark, sample_dir)
    rules = learn_quality_rules(labelled_df.filter("doc_id % 3 != 0"))
    held_out = records(apply_quality_rules(labelled_df.filter("doc_id % 3 = 0"), rules))
    assert (
        np.mean([(row["rule"] is None) == row["quality"] for row in held_out]) >= 0.97
    )


def test_query_matches_reference_counts_and_quality_labels(
    spark, sample_dir, sample_documents
):
    evaluated_df = queries.evaluate_quality_rules(spark, sample_dir)
    expected = [
        (row["doc_id"], *reference_counts(row["text"])) for row in sample_documents
    ]
    assert_same_rows(
        evaluated_df.select("doc_id", *BASE_COUNTS, "base_failed"), expected
    )
    kept_by_id = {
        row["doc_id"]: row["kept"]
        for row in records(evaluated_df)
        if not row["base_failed"]
    }
    labels = [
        row
        for row in read_table_rows(sample_dir, "labels")
        if row["doc_id"] in kept_by_id
    ]
    assert (
        np.mean([kept_by_id[row["doc_id"]] == row["quality"] for row in labels]) >= 0.99
    )
