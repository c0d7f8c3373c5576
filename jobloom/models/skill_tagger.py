"""Predict the modelled skills from job text, for postings whose skill tags are missing."""

import sys
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    col,
    count,
    exp,
    explode,
    inline,
    lit,
    log,
    log1p,
    size,
    struct,
    try_divide,
    when,
)

from jobloom.models.supervised import JobModel, text_tokens
from jobloom.operators.balance import Lookup
from jobloom.operators.quantiles import rank_values
from jobloom.skill_model import SCORED_SKILLS, get_column_names

_FLAG_COLUMNS = get_column_names(SCORED_SKILLS)
# Every job contains this token, so its counts are the totals and its weight is the intercept.
_BIAS_TOKEN = ""
_PRIOR_WEIGHT = 20


@dataclass(frozen=True)
class SkillTagger(JobModel):
    """Bernoulli naive Bayes on title and description tokens.

    MLlib would need one fit per skill; this trains all nine in a single pass. The model is a table
    of one log-odds weight per token and skill, and scoring is a join and a sum.
    """

    weights: DataFrame

    @staticmethod
    def examples(jobs: DataFrame) -> DataFrame:
        tokens = array_append(text_tokens(), _BIAS_TOKEN).alias("tokens")
        labelled = (size("skill_list") > 0).alias("labelled")
        with_description = jobs.filter(col("job_description").isNotNull())
        return with_description.select(
            "posting_id", "held_out", *_FLAG_COLUMNS, tokens, labelled
        )

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Compute the log-odds weights for every token and skill.

        The intercept is the score with all tokens absent. A token's weight is the change in score
        when it is present.
        """
        aggregates = [
            count("*").alias("jobs"),
            *[F.sum(flag).alias(flag) for flag in _FLAG_COLUMNS],
        ]
        totals = train_df.agg(*aggregates).first()
        token_counts = (
            train_df.withColumn("token", explode("tokens"))
            .groupBy("token")
            .agg(*aggregates)
        )
        is_bias = col("token") == _BIAS_TOKEN
        token_fields = [col("token")]
        bias_fields = [lit(_BIAS_TOKEN).alias("token")]
        for flag in _FLAG_COLUMNS:
            base_rate = (totals[flag] + 0.5) / (totals["jobs"] + 1)
            prior = _smoothed_log_odds(lit(0), lit(0), base_rate)
            tagged_count = col(flag)
            job_count = col("jobs")
            present = _smoothed_log_odds(tagged_count, job_count, base_rate)
            absent = _smoothed_log_odds(
                totals[flag] - tagged_count, totals["jobs"] - job_count, base_rate
            )
            token_fields.append(
                when(is_bias, prior).otherwise(present - absent).alias(flag)
            )
            bias_fields.append((absent - prior).alias(flag))
        contributions = token_counts.select(
            inline(array(struct(*token_fields), struct(*bias_fields)))
        )
        return cls(
            contributions.groupBy("token").agg(
                *[F.sum(f).alias(_weight(f)) for f in _FLAG_COLUMNS]
            )
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        tokens = examples.withColumn("token", explode("tokens")).drop("tokens")
        log_odds = (
            Lookup.of(self.weights, "token-weights")
            .join(tokens, ["token"])
            .groupBy("posting_id", "held_out", "labelled", *_FLAG_COLUMNS)
            .agg(*[F.sum(_weight(flag)).alias(_weight(flag)) for flag in _FLAG_COLUMNS])
        )
        return _explode_skill_scores(
            log_odds,
            {flag: 1 / (1 + exp(-col(_weight(flag)))) for flag in _FLAG_COLUMNS},
        )

    @staticmethod
    def abstain(examples: DataFrame) -> DataFrame:
        return _explode_skill_scores(
            examples, dict.fromkeys(_FLAG_COLUMNS, lit(None).cast("double"))
        )

    @staticmethod
    def evaluate(predictions: DataFrame) -> dict[str, float | None]:
        """Compute the exact area under the ROC curve, averaged over the skills."""
        # Scores cluster near 0 and 1. Log-odds preserve their order and spread over many buckets.
        score = col("score")
        epsilon = sys.float_info.min
        log_odds = (log(score + epsilon) - log(1 - score + epsilon)).alias("value")
        score_groups = predictions.dropna(subset=["tagged"]).groupBy("skill", log_odds)
        counts = score_groups.agg(
            count("*").alias("n"), F.sum("tagged").cast("double").alias("yes")
        )
        rank_sum = F.sum(col("yes") * (col("below") + col("n") / 2))
        positives = F.sum("yes")
        negatives = F.sum("n") - F.sum("yes")
        auc = try_divide(
            rank_sum - positives * positives / 2, positives * negatives
        ).alias("area")
        auc_by_skill = rank_values(counts, ["skill"]).groupBy("skill").agg(auc)
        return auc_by_skill.agg(avg("area").alias("mean_auc")).first().asDict()

    def save(self, path: str) -> None:
        self.weights.write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(spark.read.parquet(path))


def _weight(flag: str) -> str:
    return f"{flag}_weight"


def _smoothed_log_odds(
    tagged_count: Column, job_count: Column, base_rate: float
) -> Column:
    """Return the log-odds of a tag, smoothed towards the base rate for small job counts."""
    rate = (tagged_count + _PRIOR_WEIGHT * base_rate) / (job_count + _PRIOR_WEIGHT)
    return log(rate) - log1p(-rate)


def _explode_skill_scores(jobs: DataFrame, scores: dict[str, Column]) -> DataFrame:
    skill_structs = [
        struct(
            lit(skill.label).alias("skill"),
            "held_out",
            when(col("labelled"), col(skill.column)).alias("tagged"),
            scores[skill.column].alias("score"),
        )
        for skill in SCORED_SKILLS
    ]
    return jobs.select("posting_id", inline(array(*skill_structs)))
