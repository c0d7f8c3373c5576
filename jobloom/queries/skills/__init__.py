"""Queries over the full skill vocabulary and the taxonomy."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.analytics import estimates, skill_market, taxonomy
from jobloom.queries.inputs import read_jobs
from jobloom.sources.tables import read_table


def skill_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand and salary for every skill, flagging those missing from the taxonomy."""
    terms_df = read_table(spark, data_dir, "skill_terms")
    return taxonomy.build_skill_vocabulary(read_jobs(spark, data_dir), terms_df)


def taxonomy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up demand and salary through a taxonomy of arbitrary depth."""
    terms_df = read_table(spark, data_dir, "skill_terms")
    return taxonomy.compute_taxonomy_rollup(read_jobs(spark, data_dir), terms_df)


def description_skill_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find taxonomy terms in descriptions and flag whether the posting's tags include them."""
    terms_df = read_table(spark, data_dir, "skill_terms")
    return taxonomy.find_description_skill_mentions(
        read_jobs(spark, data_dir), terms_df
    )


def top_skills_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten skills by demand for each city and experience level."""
    return skill_market.top_skills_by_segment(read_jobs(spark, data_dir))


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring skill pairs, with their lift and salary."""
    return skill_market.find_frequent_skill_pairs(read_jobs(spark, data_dir))


def frequent_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent skill itemsets of any size, with the salary for each."""
    return skill_market.find_frequent_skill_sets(read_jobs(spark, data_dir))


def skill_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's centrality in the co-occurrence graph."""
    return skill_market.compute_skill_centrality(read_jobs(spark, data_dir))


def comparable_salaried_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each job missing a salary to the same-level salaried job with the closest skill set."""
    return skill_market.find_comparable_salaried_jobs(read_jobs(spark, data_dir))


def approx_top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent skills with approximate counts computed in bounded memory."""
    return estimates.approx_top_skills(read_jobs(spark, data_dir))
