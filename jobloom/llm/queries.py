"""Table-level queries over the corpus operators, each a function of ``(spark, data_dir)``.

``data_dir`` contains these Parquet tables: ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality), ``benchmark`` (item_id, text) and ``conversations`` (conv_id, turn,
role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from jobloom.llm.chat_template import load_tokenizer
from jobloom.llm.chat_trees import format_chat_trees, decode_conversations
from jobloom.llm.columns import split_words, sanitise_text
from jobloom.llm.decontamination import find_contamination
from jobloom.llm.language_id import identify_languages, train_language_model
from jobloom.llm.line_dedup import remove_boilerplate
from jobloom.llm.piece_model import PieceModel
from jobloom.llm.quality_classifier import score_quality, train_quality_model
from jobloom.llm.quality_rules import apply_quality_rules, learn_quality_rules
from jobloom.llm.secret_rules import BASE_RULES
from jobloom.llm.secret_scan import find_secrets
from jobloom.llm.segmentation import sample_segmentations
from jobloom.llm.simhash import find_near_duplicate_groups
from jobloom.llm.substring_dedup import remove_repeats
from jobloom.operators.balance import repartition_small_scan
from jobloom.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``quality`` for the labelled documents."""
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .select("doc_id", "quality")
        .distinct()
    )
    texts = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return texts.join(labels, "doc_id")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = read_corpus_table(spark, data_dir, "documents")
    return repartition_small_scan(documents.select("doc_id", "text"))


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``crc32(doc_id) % num_folds`` equals ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_document_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample two distinct SentencePiece segmentations per document, with a round-trip check."""
    return sample_segmentations(_texts(spark, data_dir), PieceModel.load())


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as prefix trees, decode them, and return digests of each result."""
    tokenizer = load_tokenizer()
    conversations = decode_conversations(format_chat_trees(turns, tokenizer), tokenizer)
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return conversations.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def find_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _texts(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def evaluate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base and learned rules."""
    rules = learn_quality_rules(read_labelled(spark, data_dir))
    evaluated = apply_quality_rules(
        read_corpus_table(spark, data_dir, "documents"), rules
    )
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    count_cols = [f"counts.{name}" for name in count_fields]
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from every document."""
    cleaned = remove_boilerplate(
        read_corpus_table(spark, data_dir, "documents"), min_sites=5
    )
    n_removed = size("removed_lines").cast("long").alias("n_removed_lines")
    return cleaned.select("doc_id", "source", "text", n_removed, "removed_lines")


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    held_out = _in_fold(2, 4)
    model = train_language_model(
        read_corpus_table(spark, data_dir, "documents").filter(~held_out)
    )
    return identify_languages(_texts(spark, data_dir), model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("language").alias("lang_pred"),
        col("language_score").alias("score"),
        size("language_spans").cast("long").alias("n_spans"),
    )


def find_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing edits to up to 20% of an item's words."""
    items = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_texts(spark, data_dir), items, error_percent=20).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_leaks"),
        "leaks",
    )


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    held_out = _in_fold(1, 3)
    model = train_quality_model(read_labelled(spark, data_dir).filter(~held_out))
    return score_quality(_texts(spark, data_dir), model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("quality_score").alias("score"),
        (col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )


def find_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(_texts(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def repeat_removal_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 13+ words; return word counts and a digest of each remaining text."""
    cleaned = remove_repeats(_texts(spark, data_dir), min_words=13)
    zero = lit(0).cast("long")
    n_removed = aggregate(
        "repeats", zero, lambda total, span: total + span.end - span.start
    )
    counted = cleaned.select(
        "doc_id",
        n_removed.alias("n_removed"),
        split_words(sanitise_text("text")).alias("kept"),
    )
    return counted.select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )
