"""Demand and salary analytics over the full, open-ended skill vocabulary."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    desc,
    min_by,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
)

from jobloom.analytics.measures import SALARY, explode_skills
from jobloom.functions.skills import SKILL_SEPARATOR
from jobloom.operators import baskets
from jobloom.operators.balance import Lookup
from jobloom.operators.graph import pagerank
from jobloom.operators.similarity import find_most_similar
from jobloom.operators.versions import get_current_jobs
from jobloom.sources.storage import materialize

SEGMENT_KEYS = ("location_clean", "experience_level")


def top_skills_by_segment(jobs: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` skills by current job count for each city and experience level."""
    jobs_with_location = get_current_jobs(jobs, *SEGMENT_KEYS, "skill_list").dropna(
        subset=["location_clean"]
    )
    rank_window = Window.partitionBy(*SEGMENT_KEYS).orderBy(desc("jobs"), "skill")
    return (
        explode_skills(jobs_with_location, *SEGMENT_KEYS)
        .groupBy(*SEGMENT_KEYS, "skill")
        .agg(count("*").alias("jobs"))
        .select(
            *SEGMENT_KEYS,
            row_number().over(rank_window).alias("skill_rank"),
            "skill",
            "jobs",
        )
        .filter(col("skill_rank") <= top_n)
    )


def find_frequent_skill_pairs(jobs: DataFrame, min_jobs: int = 5) -> DataFrame:
    """Find skill pairs that co-occur in at least ``min_jobs`` jobs, with lift and mean salary."""
    skill_baskets = baskets.build_skill_baskets(jobs)
    item = struct("skill", "jobs").alias("item")
    vocabulary = Lookup.of(
        baskets.common_skills(skill_baskets, min_jobs).select("skill", item), "skills"
    )
    pairs = baskets.aggregate_item_pairs(
        baskets.encode_baskets(skill_baskets, vocabulary)
    )
    total_jobs = skill_baskets.agg(F.sum("jobs")).scalar()
    return pairs.filter(col("jobs") >= min_jobs).select(
        col("a.skill").alias("skill_a"),
        col("b.skill").alias("skill_b"),
        "jobs",
        (col("jobs") / col("a.jobs") * total_jobs / col("b.jobs")).alias("lift"),
        baskets.average_salary(),
    )


def find_frequent_skill_sets(
    jobs: DataFrame, min_jobs: int = 10, min_percent: float = 1
) -> DataFrame:
    """Mine frequent skill itemsets of any size from current jobs, with their mean salary."""
    skill_baskets = baskets.build_skill_baskets(
        get_current_jobs(jobs, "skill_list", SALARY)
    )
    total_jobs = skill_baskets.agg(F.sum("jobs")).first()[0] or 0
    min_support = max(min_jobs, math.ceil(total_jobs * min_percent / 100))
    return baskets.frequent_sets(skill_baskets, min_support).select(
        array_join("skill_set", SKILL_SEPARATOR).alias("skills"),
        size("skill_set").alias("set_size"),
        "jobs",
        baskets.average_salary(),
    )


def compute_skill_centrality(jobs: DataFrame) -> DataFrame:
    """Compute each skill's PageRank in the co-occurrence graph, weighting edges by job count."""
    skill_baskets = baskets.build_skill_baskets(jobs).select(
        "basket_id", "jobs", "items"
    )
    skill_id = monotonically_increasing_id().alias("item")
    vocabulary = Lookup.of(
        baskets.common_skills(skill_baskets, 1).select("skill", skill_id), "skills"
    )
    edges = baskets.aggregate_item_pairs(
        baskets.encode_baskets(skill_baskets, vocabulary), ["jobs"]
    )
    ranks = pagerank(edges.withColumnRenamed("jobs", "weight"))
    skill_ranks = ranks.join(vocabulary.rows, col("node") == col("item"))
    return skill_ranks.select("skill", "neighbours", col("rank").alias("centrality"))


def find_comparable_salaried_jobs(
    jobs: DataFrame, min_similarity: float = 0.5
) -> DataFrame:
    """Match each current job without a salary to the most similar salaried job at the same level.

    Similarity is based on skills. Jobs are deduplicated by level and skills before the search.
    """
    profile_keys = ["block", "is_offer", "items"]
    current_jobs = get_current_jobs(
        jobs, "experience_level", "skill_list", SALARY
    ).select(
        "posting_id",
        SALARY,
        col("experience_level").alias("block"),
        col(SALARY).isNotNull().alias("is_offer"),
        col("skill_list").alias("items"),
    )
    jobs_with_skills = materialize(
        current_jobs.filter(size("items") > 0), "skilled-jobs"
    )
    first_job_aggs = F.min("posting_id").alias("id"), min_by(
        SALARY, "posting_id"
    ).alias(SALARY)
    profiles = materialize(
        jobs_with_skills.groupBy(*profile_keys).agg(*first_job_aggs), "profiles"
    )
    best_matches = find_most_similar(profiles, min_similarity).join(
        profiles.drop(SALARY), "id"
    )
    match_lookup = Lookup.of(best_matches, "matches")
    salaries = profiles.filter("is_offer").selectExpr(
        "id AS match_id", f"{SALARY} AS match_salary"
    )
    matched_jobs = match_lookup.join(
        jobs_with_skills.filter("NOT is_offer"), profile_keys
    )
    matches_with_salary = Lookup.of(salaries, "offered-pay").join(
        matched_jobs, ["match_id"]
    )
    return matches_with_salary.select(
        "posting_id", "match_id", "similarity", "match_salary"
    )
