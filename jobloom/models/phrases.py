"""Discover skills mentioned in descriptions but missing from both the tags and the taxonomy."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    get,
    inline,
    lit,
    lower,
    max_by,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from jobloom.analytics.taxonomy import get_taxonomy_skills
from jobloom.functions.skills import tokenize_skills
from jobloom.functions.text import (
    SPACE,
    extract_all_matches,
    evaluate_once,
    normalise_whitespace,
)
from jobloom.operators.balance import Lookup, repartition_small_scan
from jobloom.sources.storage import materialize

_WORD_PART_PATTERN = r"[\p{L}\p{M}\p{N}]++"
_WORD_PATTERN = rf"{_WORD_PART_PATTERN}(?:[-/.&']{_WORD_PART_PATTERN})*+[+#]*+"
_CLAUSE_PATTERN = rf"{_WORD_PATTERN}(?:{SPACE}++{_WORD_PATTERN})*+"
_CLAUSE_BOUNDARY = "|"
# Pseudocount of negative phrases, used to smooth a pattern's precision.
_PRIOR_NEGATIVE_COUNT = 2


def known_skills(postings: DataFrame, skill_terms: DataFrame) -> DataFrame:
    """Return every ``phrase`` that is a taxonomy term or a tag, including tags dropped in cleaning."""
    tags = postings.select(
        explode(tokenize_skills(col("key_skills"))).alias("skill")
    ).distinct()
    skills = tags.union(get_taxonomy_skills(skill_terms))
    return skills.select(normalise_whitespace(col("skill")).alias("phrase")).distinct()


def _get_word_shape(word: Column) -> Column:
    """Return 'X' if the word starts with a capital, '9' if with a digit, and 'x' otherwise."""
    return (
        when(word.rlike(r"\A\p{Lu}"), "X")
        .when(word.rlike(r"\A\p{N}"), "9")
        .otherwise("x")
    )


def extract_clauses(postings: DataFrame) -> DataFrame:
    """Return each distinct clause's ``words``, ``shapes`` and ``count``. Duplicates are common."""
    clause = col("clause")
    return (
        repartition_small_scan(postings.select("job_description"))
        .select(
            explode(extract_all_matches(col("job_description"), _CLAUSE_PATTERN)).alias(
                "clause"
            )
        )
        .groupBy(normalise_whitespace(clause).alias("clause"))
        .count()
        .withColumn("words", split(lower(clause), " "))
        .withColumn("shapes", transform(split(clause, " "), _get_word_shape))
        .drop("clause")
    )


def _slice_ngram(column: str) -> Column:
    return concat_ws(" ", F.slice(column, col("start") + 1, col("length")))


def get_known_skill_lengths(clauses: DataFrame, skill_lookup: Lookup) -> list[int]:
    """Return the distinct lengths, in words, of the known skills that occur in any clause."""
    words = split("phrase", " ")
    lengths = collect_set(size(words)).alias("lengths")
    first_words = Lookup.of(
        skill_lookup.rows.groupBy(words[0].alias("word")).agg(lengths), "openers"
    )
    clause_words = clauses.select(explode("words").alias("word")).distinct()
    candidate_lengths = first_words.join(clause_words, ["word"]).select(
        explode("lengths").alias("length")
    )
    spans = _get_ngram_spans(
        clauses, [row.length for row in candidate_lengths.distinct().collect()]
    )
    matches = skill_lookup.join(
        spans.select(_slice_ngram("words").alias("phrase"), "length"),
        ["phrase"],
        "semi",
    )
    return sorted(row.length for row in matches.select("length").distinct().collect())


def _get_ngram_spans(clauses: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Return the ``start`` and ``length`` of every word n-gram of the given lengths."""
    return (
        clauses.withColumn("start", explode(sequence(lit(0), size("words") - 1)))
        .withColumn("length", explode(lit(list(lengths)).cast("array<int>")))
        .filter(col("start") + col("length") <= size("words"))
    )


def _get_capitalised_spans(clauses: DataFrame) -> DataFrame:
    """Return the ``start`` and ``length`` of every maximal span of capitalised words."""

    def find_boundaries(shapes: Column, direction: int) -> Column:
        def is_boundary(index: Column) -> Column:
            return (get(shapes, index) == "X") & ~get(
                shapes, index + direction
            ).eqNullSafe("X")

        return F.filter(sequence(lit(0), size(shapes) - 1), is_boundary)

    def build_span(first: Column, last: Column) -> Column:
        return struct(first.alias("start"), (last - first + 1).alias("length"))

    def find_spans(shapes: Column) -> Column:
        return zip_with(
            find_boundaries(shapes, -1), find_boundaries(shapes, 1), build_span
        )

    with_spans = clauses.withColumn("names", evaluate_once(col("shapes"), find_spans))
    return with_spans.select(*clauses.columns, inline("names"))


def count_phrase_contexts(clauses: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Count mentions per ``pattern`` of each capitalised span and each n-gram of the given lengths.

    A pattern is the preceding word, the span's word shapes and the following word, e.g.
    'with X X helps', where 'X X' represents two or more capitalised words.
    """
    capitalised_spans = _get_capitalised_spans(clauses).filter(
        ~col("length").isin(list(lengths))
    )
    spans = _get_ngram_spans(clauses, lengths).unionByName(capitalised_spans)
    start = col("start")
    boundary = lit(_CLAUSE_BOUNDARY)
    context_indices = start - 1, start + col("length")
    before, after = (
        coalesce(get("words", index), boundary) for index in context_indices
    )
    pattern = concat_ws(
        " ", before, regexp_replace(_slice_ngram("shapes"), "X(?: X)++", "X X"), after
    )
    contexts = spans.groupBy(
        _slice_ngram("words").alias("phrase"), pattern.alias("pattern")
    )
    return contexts.agg(F.sum("count").alias("mentions"))


def discover_phrases(
    postings: DataFrame, known_phrases: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Return unknown phrases that share contexts with known skills, with ``mentions`` and ``score``.

    Known skills provide distant supervision: a pattern's precision is the smoothed fraction of its
    distinct phrases that are known. A phrase's score is the mean precision over its mentions, so a
    common word that matches a high-precision pattern only once stays below the threshold.
    """
    skill_lookup = Lookup.of(
        known_phrases.select("phrase", lit(True).alias("known")), "known-skills"
    )
    clauses = repartition_small_scan(materialize(extract_clauses(postings), "clauses"))
    context_counts = materialize(
        count_phrase_contexts(clauses, get_known_skill_lengths(clauses, skill_lookup)),
        "contexts",
    )
    contexts = skill_lookup.join(context_counts, ["phrase"], "left")
    precision = (count("known") / (count("*") + _PRIOR_NEGATIVE_COUNT)).alias(
        "precision"
    )
    patterns = contexts.groupBy("pattern").agg(precision).filter(col("precision") > 0)
    return (
        Lookup.of(patterns, "patterns")
        .join(contexts.filter(col("known").isNull()), ["pattern"], "left")
        .groupBy("phrase")
        .agg(
            F.sum("mentions").alias("mentions"),
            (F.sum(col("precision") * col("mentions")) / F.sum("mentions")).alias(
                "score"
            ),
            max_by("pattern", struct("precision", "pattern")).alias("best_pattern"),
        )
        .filter(col("score") >= min_score)
    )
