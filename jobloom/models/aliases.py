"""Discover synonymous skill names, as proposals for the manually curated aliases.

String similarity alone isn't enough: 'sql server' is closer to 'sql' than 'ml' is to 'machine
learning'. True aliases also co-occur with the same skills but rarely with each other, because a
posting doesn't list the same skill twice.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_union,
    col,
    explode,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_replace,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from jobloom.analytics.measures import SALARY, union_all
from jobloom.analytics.taxonomy import get_taxonomy_skills
from jobloom.functions.text import extract_all_matches, evaluate_once, strip
from jobloom.operators import baskets
from jobloom.operators.balance import Lookup
from jobloom.operators.keyed import last_per_key
from jobloom.operators.similarity import explode_one_edit_patterns
from jobloom.operators.versions import get_current_jobs
from jobloom.sources.storage import materialize

# Types of match between two spellings, strongest first.
EVIDENCE_TYPES = ("spacing", "initials", "wording", "typo")

MIN_CONTEXT_SIMILARITY = 0.6
MAX_LIFT = 0.15
# Shorter words are too often one edit from another word, and only common skills get typo matches.
MIN_TYPO_LENGTH = 5
MIN_MISSPELT_JOBS = 20


def _normalise_skill(skill: Column) -> Column:
    return regexp_replace(skill, r"[^\p{L}\p{M}+#]", "")


def _extract_initials(skill: Column) -> Column:
    return array_join(extract_all_matches(skill, r"(\p{L})[\p{L}\p{M}]*", 1), "")


def _stem_words(skill: Column) -> Column:
    """Split a skill into words, each truncated to eight characters."""
    return extract_all_matches(skill, r"([\p{L}\p{M}+#]{1,8})[\p{L}\p{M}+#]*", 1)


def _generate_subphrases(words: Column) -> Column:
    """Return every prefix and suffix of the word array as a space-joined string."""
    prefixes = transform(words, lambda _, i: array_join(F.slice(words, 1, i + 1), " "))
    suffixes = transform(
        words, lambda _, i: array_join(F.slice(words, -i - 1, i + 1), " ")
    )
    return array_union(prefixes, suffixes)


def _find_alias_candidates(vocabulary: DataFrame) -> DataFrame:
    """Pair each ``skill``, including rare ones, with the ``canonical`` skills that it resembles.

    Each skill is indexed under a few blocking keys and probes a few. It is paired only with a key's
    top skill, by taxonomy membership and then job count, so pairs grow linearly with the vocabulary.
    """
    skill = col("skill")
    entries = vocabulary.select(
        "skill", struct("in_taxonomy", "jobs", "skill").alias("entry")
    )
    edit_patterns = explode_one_edit_patterns(
        entries.filter(length(skill) >= MIN_TYPO_LENGTH), "skill"
    )

    def key_by(df: DataFrame, evidence: str, key: Column) -> DataFrame:
        evidence_rank = lit(EVIDENCE_TYPES.index(evidence)).alias("way")
        return df.select("entry", evidence_rank, key.alias("key")).filter(
            col("key") != ""
        )

    symmetric_keys = [
        key_by(entries, "spacing", _normalise_skill(skill)),
        key_by(edit_patterns, "typo", F.hex("pattern")),
    ]
    index_keys = [
        key_by(entries, "initials", _extract_initials(skill)),
        key_by(entries, "wording", array_join(_stem_words(skill), " ")),
    ]
    probe_keys = [
        key_by(entries, "initials", _normalise_skill(skill)),
        key_by(
            entries,
            "wording",
            explode(evaluate_once(_stem_words(skill), _generate_subphrases)),
        ),
    ]
    top_skills = (
        union_all(symmetric_keys + index_keys)
        .groupBy("way", "key")
        .agg(F.max("entry").alias("other"))
    )
    pairs = Lookup.of(top_skills, "leading-spellings").join(
        union_all(symmetric_keys + probe_keys), ["way", "key"]
    )
    alias_entry = least("entry", "other")
    canonical_entry = greatest("entry", "other")
    return (
        pairs.filter(col("entry.skill") != col("other.skill"))
        .groupBy(
            alias_entry["skill"].alias("skill"),
            canonical_entry["skill"].alias("canonical"),
            alias_entry["jobs"].alias("alias_jobs"),
            canonical_entry["jobs"].alias("canonical_jobs"),
        )
        .agg(lit(list(EVIDENCE_TYPES))[F.min("way")].alias("evidence"))
        .filter(f"evidence != 'typo' OR canonical_jobs >= {MIN_MISSPELT_JOBS}")
    )


def _count_cooccurrences(
    candidates: DataFrame,
    skill_baskets: DataFrame,
    vocabulary: DataFrame,
    total_jobs: int,
) -> DataFrame:
    """Return sparse job counts for each candidate ``skill`` and co-occurring skill (``beside``).

    ``surplus`` is the observed count minus the count expected under independence, floored at zero.
    """
    unpivot_expr = (
        "stack(2, skill, alias_jobs, canonical, canonical_jobs) AS (skill, own)"
    )
    candidate_skills = Lookup.of(
        candidates.selectExpr(unpivot_expr).distinct(), "involved-skills"
    )
    exploded = skill_baskets.select(
        "basket_id", "jobs", "items", explode("items").alias("skill")
    )
    pair_counts = (
        candidate_skills.join(exploded, ["skill"])
        .withColumn("beside", explode("items"))
        .filter(col("beside") != col("skill"))
        .groupBy("skill", "own", "beside")
        .agg(F.sum("jobs").alias("together"))
    )
    skill_counts = Lookup.of(
        vocabulary.selectExpr("skill AS beside", "jobs AS usual"), "skill-counts"
    )
    surplus = greatest(col("together") - col("own") / total_jobs * col("usual"), lit(0))
    joined = skill_counts.join(materialize(pair_counts, "companions"), ["beside"])
    return joined.select("skill", "beside", "together", surplus.alias("surplus"))


def _with_context_similarity(candidates: Lookup, cooccurrences: Lookup) -> DataFrame:
    """Add ``jobs_together`` and ``context_similarity`` (cosine similarity of the surplus vectors)."""
    norm = sqrt(F.sum(F.pow("surplus", 2)))
    canonical_contexts = cooccurrences.renamed(
        skill="canonical", surplus="other_surplus", together="other"
    )
    canonical_norms = (
        cooccurrences.rows.groupBy("skill").agg(norm).toDF("canonical", "other_length")
    )
    alias_contexts = cooccurrences.join(candidates.rows, ["skill"], "left")
    pair_count = when(col("beside") == col("canonical"), col("together")).otherwise(0)
    projection = try_divide(F.sum(col("surplus") * col("other_surplus")), norm)
    aggregated = (
        canonical_contexts.join(alias_contexts, ["canonical", "beside"], "left")
        .groupBy(*candidates.rows.columns)
        .agg(F.sum(pair_count).alias("jobs_together"), projection.alias("projection"))
    )
    with_norms = Lookup.of(canonical_norms, "context-lengths").join(
        aggregated,
        ["canonical"],
        "left",
        keys_like=candidates.rows,
        spread_by=["skill"],
    )
    similarity = try_divide("projection", "other_length")
    return with_norms.withColumn("context_similarity", similarity).drop(
        "projection", "other_length"
    )


def _get_term_parents(skill_terms: DataFrame) -> DataFrame:
    """Return each ``term`` with its ``parent``, one row per occurrence in the taxonomy."""
    terms = skill_terms.select(
        "term_id", "parent_id", strip(lower("term")).alias("term")
    )
    parents = terms.selectExpr("term_id AS parent_id", "term AS parent")
    return terms.join(parents, "parent_id").select("term", "parent")


def discover_aliases(jobs: DataFrame, skill_terms: DataFrame) -> DataFrame:
    """Return one row per proposed ``alias``, with its ``canonical`` skill and supporting evidence.

    Spellings that differ only in spacing or punctuation need no co-occurrence evidence.
    Co-occurrence can't distinguish an alias from a related product, so other candidates are
    rejected if the taxonomy lists them under any parent other than the canonical skill.
    """
    skill_baskets = baskets.build_skill_baskets(
        get_current_jobs(jobs, "skill_list", SALARY)
    )
    taxonomy_skills = get_taxonomy_skills(skill_terms).withColumn(
        "in_taxonomy", lit(True)
    )
    vocabulary = materialize(
        baskets.common_skills(skill_baskets, 1).join(taxonomy_skills, "skill", "left"),
        "skills",
    )
    total_jobs = (
        skill_baskets.filter(size("items") > 0).agg(F.sum("jobs")).first()[0] or 1
    )

    candidates = Lookup.of(_find_alias_candidates(vocabulary), "alias-candidates")
    cooccurrences = Lookup.of(
        _count_cooccurrences(candidates.rows, skill_baskets, vocabulary, total_jobs),
        "contexts",
    )
    expected = col("alias_jobs") / total_jobs * col("canonical_jobs")
    has_low_lift = col("jobs_together") <= expected * MAX_LIFT
    has_similar_context = col("context_similarity") >= MIN_CONTEXT_SIMILARITY
    is_spacing_variant = col("evidence") == "spacing"
    has_other_parent = (col("term") == col("skill")) & (
        col("parent") != col("canonical")
    )
    proposals = (
        _with_context_similarity(candidates, cooccurrences)
        .filter(is_spacing_variant | (has_low_lift & has_similar_context))
        .join(
            _get_term_parents(skill_terms),
            has_other_parent & ~is_spacing_variant,
            "anti",
        )
    )
    return last_per_key(proposals, ["skill"], ["canonical_jobs", "canonical"]).select(
        col("skill").alias("alias"),
        *("canonical", "alias_jobs", "canonical_jobs"),
        expected.alias("expected_together"),
        *("evidence", "jobs_together", "context_similarity"),
    )
