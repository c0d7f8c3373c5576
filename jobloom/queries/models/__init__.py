"""Queries that train and apply machine learning models on the jobs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from jobloom.models import aliases, phrases, salary
from jobloom.models.level import LevelModel
from jobloom.models.skill_tagger import SkillTagger
from jobloom.models.supervised import JobModel
from jobloom.plans.training import publish_segments, train_and_apply
from jobloom.queries.inputs import read_jobs, read_postings
from jobloom.sources.storage import create_scratch_folder
from jobloom.sources.tables import read_table

# Job ads first seen at or after this timestamp are held out from training for model evaluation.
HELD_OUT_FROM = datetime(2025, 5, 19, tzinfo=UTC)


def _train_and_predict(
    spark: SparkSession, data_dir: str, model_type: type[JobModel]
) -> DataFrame:
    path = create_scratch_folder(spark, "model").path
    return train_and_apply(
        model_type, read_jobs(spark, data_dir), path, HELD_OUT_FROM
    ).predictions


def salary_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each skill's effect on salary, controlling for experience and the other skills."""
    return salary.salary_regression(read_jobs(spark, data_dir))


def salary_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each job's salary with a model trained on jobs that disclose one."""
    return _train_and_predict(spark, data_dir, salary.SalaryModel)


def level_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each job's experience level from its title, description and skills."""
    return _train_and_predict(spark, data_dir, LevelModel)


def skill_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each job requires each modelled skill, using only its text."""
    return _train_and_predict(spark, data_dir, SkillTagger)


def job_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster jobs into six segments by skills, publish the segments and return the assignments."""
    return publish_segments(
        read_jobs(spark, data_dir), create_scratch_folder(spark, "segments").path
    )


def skill_phrase_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skill phrases in descriptions that are missing from both the tags and the taxonomy."""
    postings = read_postings(spark, data_dir)
    known_skills = phrases.known_skills(
        postings, read_table(spark, data_dir, "skill_terms")
    )
    return phrases.discover_phrases(postings, known_skills)


def skill_alias_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of the same skill as candidates for new aliases."""
    terms = read_table(spark, data_dir, "skill_terms")
    return aliases.discover_aliases(read_jobs(spark, data_dir), terms)
