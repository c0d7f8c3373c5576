"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from jobloom.sources.literals import create_local_dataframe
from tests.support import collect_tuples

DOCUMENT_DDL = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " spaces  around\n\nand between \n",
    "no\xa0break\u2003and\x1cother\x85gaps",
    "Ünïcödé ẞ İ 漢字 😀 e\u0301 ▁ \x00 \U000f0000",
    "\\ </s> [INST] <|endoftext|>",
    "123 !!! ...",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "aeioulmnrst"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id`` and ``text``, with IDs starting at 0."""
    return make_corpus_df(spark, enumerate(texts))


def make_corpus_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_dataframe(
        spark, list(rows), "doc_id long, text string"
    ).repartition(3)


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    rows = collect_tuples(df.select("doc_id", column))
    return [value for _, value in sorted(rows, key=lambda row: row[0])]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
