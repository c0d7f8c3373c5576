"""Flag low-quality text with interpretable rules: two fixed rules and a learned decision list.

All rules are native row-level Spark expressions, so evaluating a corpus takes a single scan with
no shuffle and no Python UDFs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    least,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from jobloom.functions.text import evaluate_once
from jobloom.llm.columns import (
    ASCII_WHITESPACE,
    split_words,
    build_array,
    sanitise_text,
)
from jobloom.llm.decision_list import DecisionList, learn_decision_list
from jobloom.llm.sampling import draw_bounded_sample

REPEAT_WINDOW = 8

_SYMBOLS = "#*$%&|<>"


def with_text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a ``counts`` struct computed over the full text; all zeros for null or empty texts.

    - ``n_words``, ``n_distinct_words``: total and distinct words, split on ASCII whitespace.
    - ``word_chars``: code points in words.
    - ``n_symbols``, ``n_letters``, ``n_capitals``: characters in ``#*$%&|<>``, letters, capitals.
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text.
    """
    sanitised_text = sanitise_text(text)
    lines = F.filter(
        split(sanitised_text, "\n"), lambda line: line.rlike(f"[^{ASCII_WHITESPACE}]")
    )
    parts = struct(
        sanitised_text.alias("text"),
        split_words(sanitised_text).alias("words"),
        lines.alias("lines"),
    )
    # Use a generator so the counts are computed once, even if a filter references them repeatedly.
    return docs.withColumn(
        "counts", explode(transform(array(parts), _build_counts_struct))
    )


def _build_counts_struct(parts: Column) -> Column:
    text = parts["text"]
    words = parts["words"]
    lines = parts["lines"]

    def count_chars(char_class: str) -> Column:
        return F.length(regexp_replace(text, f"[^{char_class}]+", ""))

    counts = {
        "n_words": size(words),
        "n_distinct_words": size(array_distinct(words)),
        "word_chars": F.length(array_join(words, "")),
        "n_symbols": count_chars(_SYMBOLS),
        "n_letters": count_chars(r"\p{L}"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }
    return struct(*[count.cast("long").alias(name) for name, count in counts.items()])


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    Sorting makes duplicates adjacent, and is skipped for texts that have none.
    """

    def build_ngram(start: Column) -> Column:
        return concat_ws(
            " ", *[words[start + offset] for offset in range(REPEAT_WINDOW)]
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = get(sorted_ngrams, i - 1)
            next_entry = get(sorted_ngrams, i + 1)
            return (entry["window"] == prev_entry["window"]) | (
                entry["window"] == next_entry["window"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        non_overlapping_lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(
            non_overlapping_lengths, lit(0), lambda acc, length: acc + length
        )

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed_ngrams = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
        )
        starts = evaluate_once(sort_array(indexed_ngrams), find_duplicate_starts)
        all_distinct = size(array_distinct(ngrams)) == size(ngrams)
        return when(all_distinct, 0).otherwise(
            evaluate_once(starts, count_covered_words)
        )

    return evaluate_once(
        build_array(size(words) - REPEAT_WINDOW + 1, build_ngram), count_from_ngrams
    )


def statistics(counts: Column) -> Column:
    """Build the feature struct used by learned rules. Ratios with a zero denominator are zero."""
    ratios = {
        "symbols_per_word": ("n_symbols", "n_words"),
        "repeated_word_share": ("n_repeat_words", "n_words"),
        "duplicate_line_share": ("n_dup_lines", "n_lines"),
        "distinct_word_share": ("n_distinct_words", "n_words"),
        "capital_share": ("n_capitals", "n_letters"),
        "letter_share": ("n_letters", "word_chars"),
        "mean_word_length": ("word_chars", "n_words"),
        "words_per_line": ("n_words", "n_lines"),
    }
    ratio_columns = [
        coalesce(try_divide(counts[numerator], counts[denominator]), lit(0.0)).alias(
            name
        )
        for name, (numerator, denominator) in ratios.items()
    ]
    return struct(*ratio_columns, counts["n_words"].cast("double").alias("words"))


def learn_quality_rules(
    labelled: DataFrame,
    max_examples: int = 10_000,
    text: str = "text",
    label: str = "quality",
) -> DecisionList:
    """Learn rules that reject low-quality texts (label 0) from at most ``max_examples`` examples.

    Unlabelled rows are ignored and duplicate rows count once. With no labels, no rules are learned.
    """
    examples = labelled.select(sanitise_text(text), col(label).cast("int")).toDF(
        "text", "label"
    )
    sample = with_text_counts(draw_bounded_sample(examples, max_examples))
    features = statistics(col("counts")).alias("statistics")
    return learn_decision_list(
        sample.select(features, (col("label") == 0).alias("bad"), "draw")
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: DecisionList,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    text: str = "text",
) -> DataFrame:
    """Add ``counts`` and the rule result columns, computed from each row's text only.

    ``base_failed`` is true if the text has fewer than ``min_words`` words (null and empty texts
    have none) or over ``max_repeat_percent`` of its words are in duplicate n-grams. ``rule`` is the
    number of the first learned rule that rejects it, or null. ``kept`` is true if both checks pass.
    """
    counts = col("counts")
    is_short = counts["n_words"] < min_words
    is_repetitive = (
        100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]
    )
    base_failed = is_short | is_repetitive
    matched_rule = rules.first_match(statistics(counts))
    result_columns = {
        "base_failed": base_failed,
        "rule": matched_rule,
        "kept": ~base_failed & matched_rule.isNull(),
    }
    return with_text_counts(docs, text).withColumns(result_columns)
