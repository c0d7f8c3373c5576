"""Job analytics based on the manually curated skill taxonomy in the ``skill_terms`` table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    contains,
    count,
    count_distinct,
    explode,
    lit,
    lower,
    replace,
    rlike,
)

from jobloom.analytics.measures import SALARY, explode_skills
from jobloom.functions.text import ALPHANUMERIC, extract_all_matches, first_match
from jobloom.operators import baskets
from jobloom.operators.balance import Lookup
from jobloom.operators.graph import ancestors


def get_taxonomy_skills(skill_terms: DataFrame) -> DataFrame:
    """Return the distinct taxonomy terms as ``skill``, lowercased to match job skill lists."""
    skills = skill_terms.select(lower("term").alias("skill"))
    return skills.filter(col("skill") != "").distinct()


def build_skill_vocabulary(jobs: DataFrame, skill_terms: DataFrame) -> DataFrame:
    """Return demand, mean salary, first-seen time and taxonomy membership per listed skill."""
    taxonomy_skills = get_taxonomy_skills(skill_terms).withColumn(
        "in_taxonomy", lit(True)
    )
    return (
        explode_skills(jobs, "job_url", SALARY, "scraped_at")
        .groupBy("skill")
        .agg(
            count("*").alias("jobs"),
            count_distinct("job_url").alias("urls"),
            avg(SALARY).alias("avg_salary"),
            F.min("scraped_at").alias("first_seen_at"),
        )
        .join(taxonomy_skills, "skill", "left")
        .fillna(False, ["in_taxonomy"])
    )


def compute_taxonomy_rollup(jobs: DataFrame, skill_terms: DataFrame) -> DataFrame:
    """Roll up job count and mean salary over each term's subtree, counting a job once per term."""
    edges = skill_terms.select(
        col("term_id").alias("node"), col("parent_id").alias("parent")
    )
    closure = ancestors(edges)
    term_names = skill_terms.select(
        col("term_id").alias("node"), lower("term").alias("skill")
    )
    ancestor_lookup = Lookup.of(
        closure.join(term_names, "node").select("skill", "ancestor").distinct(),
        "lineage",
    )
    demand = (
        ancestor_lookup.join(
            baskets.explode_baskets(baskets.build_skill_baskets(jobs)), ["skill"]
        )
        .drop("skill")
        .distinct()
        .groupBy(col("ancestor").alias("term_id"))
        .agg(*baskets.summed_totals())
    )
    subtree_sizes = closure.groupBy("ancestor").count().toDF("term_id", "subtree_terms")
    return (
        skill_terms.join(subtree_sizes, "term_id")
        .join(demand, "term_id", "left")
        .select("term_id", "term", "subtree_terms", "jobs", baskets.average_salary())
        .fillna(0, ["jobs"])
    )


def _mentions_skill() -> Column:
    """Check that ``text`` contains ``skill`` with no adjacent letter or digit.

    Assumes that ``word`` is a token of ``text``.
    """
    escaped_skill = replace("skill", lit(r"\E"), lit(r"\E\\E\Q"))
    prefix = lit(rf"(?:\A|[^{ALPHANUMERIC}])\Q")
    suffix = lit(rf"\E(?![{ALPHANUMERIC}])")
    in_text = contains("text", "skill") & rlike(
        "text", concat(prefix, escaped_skill, suffix)
    )
    return (col("skill") == col("word")) | in_text


def find_description_skill_mentions(
    jobs: DataFrame, skill_terms: DataFrame
) -> DataFrame:
    """Find the taxonomy terms in each job description and flag those also in the job's tags.

    A term can only occur where its first token does, so that token is the join key and only the
    resulting candidates are checked against the text. If the taxonomy is too large to broadcast,
    the tokens are shuffled without the text, which is joined back to the candidates afterwards.
    """
    token_pattern = f"[{ALPHANUMERIC}]+"
    first_token = coalesce(first_match(col("skill"), token_pattern), lit("")).alias(
        "word"
    )
    term_lookup = Lookup.of(
        get_taxonomy_skills(skill_terms).select("skill", first_token), "terms"
    )
    descriptions = jobs.filter(col("job_description").isNotNull()).select(
        "posting_id", lower("job_description").alias("text"), "skill_list"
    )
    # The empty match at the end of the text is the join key for terms with no token, such as '++'.
    tokens = explode(
        array_distinct(extract_all_matches(col("text"), rf"{token_pattern}|\z"))
    ).alias("word")
    if term_lookup.fits_broadcast:
        candidates = term_lookup.join(descriptions.select("*", tokens), ["word"])
    else:
        token_matches = term_lookup.join(
            descriptions.select("posting_id", tokens), ["word"]
        )
        candidates = descriptions.join(token_matches, "posting_id")
    return candidates.filter(_mentions_skill()).select(
        "posting_id",
        col("skill").alias("term"),
        array_contains("skill_list", col("skill")).alias("is_tagged"),
    )
