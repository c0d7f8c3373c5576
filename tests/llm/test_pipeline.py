"""Test the corpus pipeline on synthetic cases, edge-case inputs and the sample documents."""

import random

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from jobloom.llm.segmentation import decode_pieces
from jobloom.sources.literals import create_local_dataframe
from jobloom.sources.storage import materialize
from tests.llm.support import DOCUMENT_DDL, EDGE_CASE_TEXTS, random_text, split_words
from tests.support import records, read_table_rows


def run_stages(spark, docs, data_dir) -> list[list[dict]]:
    outputs = []
    expected_dtypes = docs.select(*corpus_pipeline.DOCUMENT_COLUMNS).dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert not outputs or docs.dtypes == expected_dtypes
        docs = materialize(stage(spark, docs, data_dir), "stage")
        outputs.append(records(docs))
    return outputs


def test_each_stage_removes_only_its_target_cases(spark, sample_dir):
    rng = random.Random(11)
    benchmark_text = read_table_rows(sample_dir, "benchmark")[0]["text"]
    clean_texts = [random_text(rng, 80) for _ in range(6)] + [random_text(rng, 20_000)]
    texts = [f"{text}\nSubscribe to our newsletter" for text in clean_texts[:6]] + [
        clean_texts[6]
    ]
    texts += [random_text(rng, 80).replace(" ", "### "), "too short", None]
    texts += [
        f"{clean_texts[6]} PS",
        f"{random_text(rng, 50)} {benchmark_text} {random_text(rng, 50)}",
    ]
    rows = [
        (n, text, "en", f"site{n}", len(text or "")) for n, text in enumerate(texts)
    ]
    outputs = run_stages(
        spark, create_local_dataframe(spark, [*rows, rows[3]], DOCUMENT_DDL), sample_dir
    )

    assert [sorted(row["doc_id"] for row in output) for output in outputs] == [
        [0, 1, 2, 3, 3, 4, 5, 6, 10, 11],
        [0, 1, 2, 3, 3, 4, 5, 6, 10, 11],
        [0, 1, 2, 3, 4, 5, 6, 11],
        [0, 1, 2, 3, 4, 5, 6],
        sorted([0, 1, 2, 3, 4, 5, 6] * 2),
    ]
    retained = {(row["text"], row["n_chars"]) for row in outputs[3]}
    assert retained == {(text, len(text)) for text in [texts[0], *clean_texts[1:]]}


@pytest.mark.parametrize(
    ("name", "rows_out"),
    list(zip(dict(corpus_pipeline.STAGES), [2, 12, 8, 12, 21], strict=True)),
)
def test_each_stage_handles_edge_case_rows_and_extra_columns(
    spark, tiny_dir, name, rows_out
):
    valid_text_row = (None, random_text(random.Random(1), 60), None, None, None)
    rows = [(n, text, "en", "site", 1) for n, text in enumerate(EDGE_CASE_TEXTS)]
    docs = create_local_dataframe(
        spark, [*rows, valid_text_row, valid_text_row, (None,) * 5], DOCUMENT_DDL
    )
    extra_columns = dict.fromkeys(
        ["kept", "removed_lines", "row", "leaks", "ids"], lit("extra")
    )
    actual = records(
        dict(corpus_pipeline.STAGES)[name](
            spark, docs.withColumns(extra_columns), tiny_dir
        )
    )
    assert len(actual) == rows_out
    assert not any("extra" in row.values() for row in actual)


def test_empty_input_produces_empty_output(spark, tiny_dir):
    assert (
        run_stages(spark, create_local_dataframe(spark, [], DOCUMENT_DDL), tiny_dir)
        == [[]] * 5
    )


def test_output_excludes_low_quality_duplicate_and_contaminated_documents(
    spark, sample_dir, sample_documents, piece_model
):
    samples = corpus_pipeline.run(spark, sample_dir).filter("sample = 0")
    decoded = samples.select(
        "doc_id", decode_pieces(col("ids"), piece_model).alias("text")
    )
    texts = {row["doc_id"]: row["text"] for row in records(decoded)}
    benchmark_texts = [row["text"] for row in read_table_rows(sample_dir, "benchmark")]
    quality = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    assert len(set(texts.values())) == len(texts)
    assert not any(
        benchmark_text in text
        for benchmark_text in benchmark_texts
        for text in texts.values()
    )
    assert all(quality.get(doc_id, 1) for doc_id in texts)
    high_quality_retained = [
        row["doc_id"] in texts
        for row in sample_documents
        if quality.get(row["doc_id"]) and len(split_words(row["text"])) >= 20
    ]
    assert sum(high_quality_retained) >= 0.8 * len(high_quality_retained)
