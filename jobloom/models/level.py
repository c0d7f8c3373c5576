"""Predict seniority from job text, for postings that don't state the required experience."""

from typing import Self

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, concat, get, lit

from jobloom.functions.fields import KNOWN_LEVELS
from jobloom.models.supervised import (
    MLlibJobModel,
    prefix_tokens,
    text_tokens,
    build_token_hasher,
)

_GROUND_TRUTH_COLUMNS = ("posting_id", "held_out", "experience_level")


class LevelModel(MLlibJobModel):
    """Naive Bayes classifier on title, description and skill tokens.

    Training takes a single counting pass; logistic regression took 25 passes to gain two points.
    """

    @staticmethod
    def examples(jobs: DataFrame) -> DataFrame:
        tokens = concat(text_tokens(), prefix_tokens("skill", col("skill_list"))).alias(
            "tokens"
        )
        labelled = col("experience_level").isin(*KNOWN_LEVELS).alias("labelled")
        return jobs.select(*_GROUND_TRUTH_COLUMNS, tokens, labelled)

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        label_indexer = StringIndexer(
            inputCol="experience_level", outputCol="label", handleInvalid="keep"
        )
        stages = [label_indexer, build_token_hasher(2**15), NaiveBayes(smoothing=0.1)]
        return cls(Pipeline(stages=stages).fit(train_df))

    def predict(self, examples: DataFrame) -> DataFrame:
        level = get(lit(self.fitted.stages[0].labels), col("prediction").cast("int"))
        return _select_predictions(self.fitted.transform(examples), level)

    @staticmethod
    def abstain(examples: DataFrame) -> DataFrame:
        return _select_predictions(examples, lit(None).cast("string"))

    @staticmethod
    def evaluate(predictions: DataFrame) -> dict[str, float | None]:
        labelled = predictions.filter(col("experience_level").isin(*KNOWN_LEVELS))
        is_correct = (col("predicted_level") == col("experience_level")).cast("int")
        return labelled.agg(avg(is_correct).alias("accuracy")).first().asDict()


def _select_predictions(examples: DataFrame, level: Column) -> DataFrame:
    return examples.select(*_GROUND_TRUTH_COLUMNS, level.alias("predicted_level"))
