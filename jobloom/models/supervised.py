"""Shared interface, time-based train/test split and token features for the supervised models."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    transform,
)

from jobloom.functions.text import words
from jobloom.operators.balance import Lookup


class JobModel(ABC):
    """A model that trains on labelled jobs and predicts one attribute for all jobs."""

    @staticmethod
    @abstractmethod
    def examples(jobs: DataFrame) -> DataFrame:
        """Return the features, ground truth and ``labelled`` flag of the jobs to score."""

    @classmethod
    @abstractmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Train on a non-empty set of labelled examples."""

    @abstractmethod
    def predict(self, examples: DataFrame) -> DataFrame:
        """Return the prediction and ground truth for every example."""

    @staticmethod
    @abstractmethod
    def abstain(examples: DataFrame) -> DataFrame:
        """Return the rows of ``predict`` with null predictions, for when no model can be trained."""

    @staticmethod
    @abstractmethod
    def evaluate(predictions: DataFrame) -> dict[str, float | None]:
        """Return evaluation metrics by name, computed over the predictions with ground truth."""

    @abstractmethod
    def save(self, path: str) -> None:
        """Save the model, overwriting the directory at ``path``."""

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the model saved at ``path``."""


@dataclass(frozen=True)
class MLlibJobModel(JobModel):
    """A model backed by a fitted MLlib pipeline."""

    fitted: PipelineModel

    def save(self, path: str) -> None:
        self.fitted.write().overwrite().save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(PipelineModel.read().session(spark).load(path))


def add_held_out_flag(jobs: DataFrame, cutoff: datetime) -> DataFrame:
    """Flag as ``held_out`` every scrape of the URLs first seen at or after the cutoff.

    Splitting by URL prevents later scrapes of a training posting from leaking into the test set.
    Only the URLs scraped on both sides of the cutoff have to be looked up.
    """
    is_post_cutoff = col("scraped_at") >= lit(cutoff)
    url_flags = jobs.groupBy("job_url").agg(
        (F.min(is_post_cutoff) != F.max(is_post_cutoff)).alias("straddles")
    )
    straddling_urls = Lookup.of(url_flags.filter("straddles"), "straddling-urls")
    flagged = straddling_urls.join(jobs, ["job_url"], "left", spread_by=["posting_id"])
    return flagged.withColumn(
        "held_out", is_post_cutoff & col("straddles").isNull()
    ).drop("straddles")


def prefix_tokens(field: str, values: Column) -> Column:
    """Prefix each array element with its field name. A null array becomes an empty one."""
    prefixed = transform(values, lambda value: concat_ws(":", lit(field), value))
    return coalesce(prefixed, array())


def distinct_words(column: str) -> Column:
    return array_distinct(words(lower(coalesce(column, lit("")))))


def text_tokens() -> Column:
    """Return the word tokens of a job's title and full description."""
    title_tokens = prefix_tokens("title", distinct_words("job_title"))
    return concat(title_tokens, distinct_words("job_description"))


def build_token_hasher(num_features: int) -> HashingTF:
    """Build a fixed-size feature hasher for ``tokens``, so unseen values need no vocabulary."""
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True
    )
