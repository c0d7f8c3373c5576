"""Regression models that explain salaries and predict undisclosed ones."""

import sys
from typing import Self

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    concat_ws,
    count,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
)

from jobloom.analytics.measures import SALARY
from jobloom.functions.fields import normalise_employer_name
from jobloom.models.supervised import (
    MLlibJobModel,
    distinct_words,
    prefix_tokens,
    build_token_hasher,
)
from jobloom.skill_model import SCORED_SKILLS, get_column_names
from jobloom.sources.literals import create_local_dataframe

MAX_PLAUSIBLE_YEARS = 50

_TOLERANCE = 1e-3
# MLlib requires an iteration limit. Fits converge well before it, so reaching it is an error.
_MAX_STEPS = 10_000


def salary_regression(jobs: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log salary on experience and the skill flags.

    There are at most 51 x 2^9 feature combinations. Spark aggregates the jobs to a count and a mean
    for each, and a weighted fit on those gives exactly the same coefficients as a fit on all jobs.
    """
    features = ["experience_min", *get_column_names(SCORED_SKILLS)]
    years = col("experience_min")
    group_stats = (
        jobs.withColumn(
            "experience_min", when(years.between(0, MAX_PLAUSIBLE_YEARS), years)
        )
        .groupBy(*features)
        .agg(count(log(SALARY)), avg(log(SALARY)))
        .dropna()
        .collect()
    )
    rows = []
    if group_stats:
        matrix = np.array(group_stats, dtype=float)
        x = matrix[:, :-2]
        counts = matrix[:, -2]
        y = matrix[:, -1]
        coefficients = zip(
            ["intercept", *features], _weighted_least_squares(x, y, counts)
        )
        rows = [(term, value, int(counts.sum())) for term, value in coefficients]
    return create_local_dataframe(
        jobs.sparkSession, rows, "term string, coefficient double, n long"
    )


def _weighted_least_squares(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Return the intercept followed by one slope per column (0 for a constant column)."""
    x_mean = np.average(x, axis=0, weights=weights)
    y_mean = np.average(y, weights=weights)
    scale = np.sqrt(weights)
    non_constant = np.ptp(x, axis=0) > 0
    centred = (x - x_mean)[:, non_constant]
    slopes = np.zeros(x.shape[1])
    slopes[non_constant] = np.linalg.lstsq(
        centred * scale[:, None], (y - y_mean) * scale
    )[0]
    return [float(y_mean - x_mean @ slopes), *slopes.tolist()]


class SalaryModel(MLlibJobModel):
    """Ridge regression of log salary on title words, employer, location, experience and skills.

    The log scale makes effects multiplicative, dampens outliers and yields a median estimate.
    """

    @staticmethod
    def examples(jobs: DataFrame) -> DataFrame:
        features = {
            "employer": normalise_employer_name(col("company")),
            "city": col("location_clean"),
            "level": col("experience_level"),
            "years": col("experience_min"),
            **{name: col(name) for name in get_column_names(SCORED_SKILLS)},
        }
        tokens = concat(
            array(
                *[concat_ws(":", lit(name), value) for name, value in features.items()]
            ),
            prefix_tokens("title", distinct_words("job_title")),
            prefix_tokens("place", distinct_words("location")),
            prefix_tokens("skill", col("skill_list")),
        )
        labelled = (
            (col(SALARY) <= sys.float_info.max).eqNullSafe(True).alias("labelled")
        )
        tokenized = jobs.select(
            "posting_id", "held_out", SALARY, tokens.alias("tokens"), labelled
        )
        return build_token_hasher(2**16).transform(tokenized).drop("tokens")

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        ridge = LinearRegression(
            regParam=5e-4, standardization=False, tol=_TOLERANCE, maxIter=_MAX_STEPS
        )
        model = ridge.fit(train_df.withColumn("label", log1p(SALARY)))
        if model.summary.totalIterations >= _MAX_STEPS:
            raise RuntimeError(
                f"the salary model did not converge in {_MAX_STEPS} steps"
            )
        return cls(PipelineModel([model]))

    def predict(self, examples: DataFrame) -> DataFrame:
        estimate = least(greatest(expm1("prediction"), lit(0)), lit(sys.float_info.max))
        return _select_predictions(self.fitted.transform(examples), estimate)

    @staticmethod
    def abstain(examples: DataFrame) -> DataFrame:
        return _select_predictions(examples, lit(None).cast("double"))

    @staticmethod
    def evaluate(predictions: DataFrame) -> dict[str, float | None]:
        error = F.abs(col("predicted_salary") - col(SALARY))
        return predictions.agg(avg(error).alias("mean_absolute_error")).first().asDict()


def _select_predictions(examples: DataFrame, estimate: Column) -> DataFrame:
    return examples.select(
        "posting_id", "held_out", SALARY, estimate.alias("predicted_salary")
    )
