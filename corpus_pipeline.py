"""From raw documents to token ids for training: filter, deduplicate, decontaminate and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the full output of the previous stage. All but the last return the columns of
``documents``; other columns are dropped. An empty input gives an empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from jobloom.functions.text import has_content
from jobloom.llm.decontamination import find_contamination, add_long_line_items
from jobloom.llm.line_dedup import remove_boilerplate
from jobloom.llm.piece_model import PieceModel
from jobloom.llm.quality_rules import apply_quality_rules, learn_quality_rules
from jobloom.llm.queries import read_corpus_table, read_labelled
from jobloom.llm.segmentation import sample_segmentations
from jobloom.llm.simhash import drop_near_duplicates
from jobloom.session import get_or_create_session
from jobloom.sources.storage import RollingCheckpoint

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or those learned from the corpus labels.

    Null and empty texts are dropped as too short. The filter depends only on the text, so
    duplicate rows get the same result.
    """
    rules = learn_quality_rules(read_labelled(spark, sf_dir))
    return apply_quality_rules(docs, rules).filter("kept").select(*DOCUMENT_COLUMNS)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by at least five sources from all but the first document with them.

    This keeps one copy of a widely mirrored article. Modified documents get an updated ``n_chars``
    and are dropped if no content remains. All others, including null and empty ones, are unchanged.
    """
    cleaned = remove_boilerplate(docs, min_sites=5, keep_first=True)
    is_unchanged = size("removed_lines") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    filtered_docs = cleaned.filter(is_unchanged | has_content(col("text")))
    return filtered_docs.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest id in each near-duplicate group.

    Exact duplicate rows are removed too, and all texts with no words form one group.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or a long line from a multi-line item.

    Null and empty texts are kept. The filter depends only on the text, so duplicate rows get the
    same result.
    """
    items = add_long_line_items(read_corpus_table(spark, sf_dir, "benchmark"))
    return (
        find_contamination(docs, items)
        .filter(size("leaks") == 0)
        .select(*DOCUMENT_COLUMNS)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as two sampled segmentations, or one if no other exists.

    A null or empty text gives one row without token ids, and duplicate rows give the same samples.
    """
    return sample_segmentations(
        docs.select(*DOCUMENT_COLUMNS), PieceModel.load(), samples=2
    )


STAGES = [
    ("quality_rules", drop_junk),
    ("line_dedup", cut_boilerplate),
    ("simhash_near_dedup", drop_copies),
    ("benchmark_decontamination", drop_leaks),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, checkpointing each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint("corpus")
    for _, stage in STAGES:
        docs = checkpoint.store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="new folder for the encoded documents, as Parquet"
    )
    args = parser.parse_args()
    run(get_or_create_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
