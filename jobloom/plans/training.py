"""Model training, persistence, batch inference and evaluation on held-out jobs."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from jobloom.models.segments import segment_jobs
from jobloom.models.supervised import JobModel, add_held_out_flag
from jobloom.sources.storage import Folder, materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Training:
    predictions: DataFrame
    held_out_quality: dict[str, float | None]


def train_and_apply(
    model_type: type[JobModel], jobs: DataFrame, model_path: str, cutoff: datetime
) -> Training:
    """Train on job ads first seen before ``cutoff`` and generate predictions for all jobs.

    Predictions use the model reloaded from ``model_path``.
    """
    examples = materialize(
        model_type.examples(add_held_out_flag(jobs, cutoff)), "examples"
    )
    train_df = examples.filter(col("labelled") & ~col("held_out"))
    if train_df.isEmpty():
        log.warning("%s has nothing to learn from", model_type.__name__)
        return Training(model_type.abstain(examples), {})

    model_type.fit(train_df).save(model_path)
    model = model_type.load(jobs.sparkSession, model_path)
    predictions = materialize(model.predict(examples), "predictions")
    metrics = model.evaluate(predictions.filter("held_out"))
    log.info("%s on held-out jobs: %s", model_type.__name__, metrics)
    return Training(predictions, metrics)


def apply_saved_model(
    model_type: type[JobModel], jobs: DataFrame, model_path: str
) -> DataFrame:
    """Load a saved model and generate predictions for jobs that arrived after training."""
    model = model_type.load(jobs.sparkSession, model_path)
    return model.predict(model_type.examples(jobs.withColumn("held_out", lit(True))))


def publish_segments(jobs: DataFrame, path: str) -> DataFrame:
    """Cluster the jobs, store each segment's size and mean profile, and return the assignments."""
    segmentation = segment_jobs(jobs)
    Folder(jobs.sparkSession, path).store(segmentation.segments)
    return segmentation.assignments
