"""Contract tests: every document operator handles edge cases and preserves unrelated columns."""

import pytest
from pyspark.sql.functions import col, lit

from jobloom.llm.decontamination import find_contamination
from jobloom.llm.language_id import identify_languages, train_language_model
from jobloom.llm.line_dedup import remove_boilerplate
from jobloom.llm.piece_model import PieceModel
from jobloom.llm.quality_classifier import score_quality, train_quality_model
from jobloom.llm.quality_rules import apply_quality_rules, learn_quality_rules
from jobloom.llm.secret_scan import find_secrets
from jobloom.llm.segmentation import sample_segmentations
from jobloom.llm.simhash import drop_near_duplicates
from jobloom.llm.substring_dedup import remove_repeats
from jobloom.sources.literals import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import records

# Each operator, with the columns that it adds.
OPERATORS = {
    "segmentation": (
        lambda docs: sample_segmentations(docs, PieceModel.load()),
        {"sample", "ids", "log_prob", "log_inclusion", "round_trip"},
    ),
    "simhash": (drop_near_duplicates, set()),
    "quality_rules": (
        lambda docs: apply_quality_rules(docs, learn_quality_rules(docs)),
        {"counts", "base_failed", "rule", "kept"},
    ),
    "line_dedup": (remove_boilerplate, {"removed_lines"}),
    "language_id": (
        lambda docs: identify_languages(docs, train_language_model(docs, epochs=1)),
        {"language", "language_score", "language_spans"},
    ),
    "decontamination": (
        lambda docs: find_contamination(
            docs, docs.withColumn("item_id", docs.doc_id), block_chars=100
        ),
        {"leaks"},
    ),
    "quality_classifier": (
        lambda docs: score_quality(docs, train_quality_model(docs, epochs=1)),
        {"quality_score"},
    ),
    "secret_scan": (find_secrets, {"secrets"}),
    "substring_dedup": (lambda docs: remove_repeats(docs, 3, 2), {"repeats"}),
}
INTERNAL_COLUMN_NAMES = {
    "input",
    "Row",
    "row_",
    "found",
    "label",
    "draw",
    "line",
    "first",
    "_salt",
    "a.b",
}
INTERNAL_COLUMN_NAMES |= {
    "fingerprint",
    "more_leaks",
    "repeats_finding",
    "removed_lines_finding",
    "count",
}
EXTRA_COLUMN_NAMES = INTERNAL_COLUMN_NAMES.union(
    *(added_columns for _, added_columns in OPERATORS.values())
)


def edge_case_docs(spark):
    texts = [text if text is None else text.encode() for text in EDGE_CASE_TEXTS]
    texts += [b"deliberately broken \xff\xc3 bytes"] * 2
    rows = [(i, text, "ab"[i % 2], f"site{i}", i % 2) for i, text in enumerate(texts)]
    rows += [rows[4], (None,) * 5, (None, b"no id", None, None, None)]
    ddl = "doc_id long, text binary, lang string, source string, quality int"
    docs = create_local_dataframe(spark, rows, ddl).withColumn(
        "text", col("text").cast("string")
    )
    return docs.withColumns(
        dict.fromkeys(sorted(EXTRA_COLUMN_NAMES), lit("extra"))
    ).repartition(20)


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_and_column_name_collisions(spark, name):
    operator, added_columns = OPERATORS[name]
    result = operator(edge_case_docs(spark))
    assert len(set(result.columns)) == len(result.columns)
    assert set(result.columns) | {"text"} == set(edge_case_docs(spark).columns)
    if "text" in result.columns:
        result = result.withColumn("text", col("text").cast("binary"))
    rows = records(result)
    assert rows
    for row in rows:
        assert {
            column for column in EXTRA_COLUMN_NAMES if row[column] != "extra"
        } == added_columns


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    operator, _ = OPERATORS[name]
    assert records(operator(edge_case_docs(spark).filter("doc_id < 0"))) == []
