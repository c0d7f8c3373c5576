"""Cluster jobs into segments with similar skill requirements."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, shiftleft, size, when

from jobloom.skill_model import FLAGGED_SKILLS, get_column_names
from jobloom.sources.literals import create_local_dataframe
from jobloom.sources.storage import materialize

_FLAG_COLUMNS = get_column_names(FLAGGED_SKILLS)
_NUM_RESTARTS = 32
_MAX_STEPS = 300


@dataclass(frozen=True)
class Segmentation:
    """Each job's segment and distance (``assignments``), and sizes and centroids (``segments``)."""

    assignments: DataFrame
    segments: DataFrame


class _KMeansResult(NamedTuple):
    labels: np.ndarray
    means: np.ndarray
    distances: np.ndarray


def segment_jobs(jobs: DataFrame, k: int = 6, seed: int = 0) -> Segmentation:
    """Run k-means on the skill flags of the jobs that list at least one skill.

    Eleven flags allow at most 2,048 profiles. Spark counts the jobs per profile, and clustering
    those weighted points is equivalent to clustering the jobs. Unlike MLlib's k-means, this makes
    many restarts cheap, never leaves a segment empty and doesn't depend on partitioning.
    """
    bitmask = sum(shiftleft(flag, bit) for bit, flag in enumerate(_FLAG_COLUMNS))
    profile = when(size("skill_list") > 0, bitmask).alias("profile")
    job_profiles = materialize(jobs.select("posting_id", profile), "profiles").dropna()
    profile_counts = sorted(job_profiles.groupBy("profile").count().collect())

    assignment_rows, segment_rows = [], []
    if profile_counts:
        bitmasks, weights = np.array(profile_counts).T
        points = (bitmasks[:, None] >> np.arange(len(_FLAG_COLUMNS)) & 1).astype(float)
        rng, k = np.random.default_rng(seed), min(k, len(points))
        results = (_k_means(points, weights, k, rng) for _ in range(_NUM_RESTARTS))
        labels, centroids, distances = min(
            results, key=lambda result: weights @ result.distances**2
        )
        assignment_rows = list(
            zip(bitmasks.tolist(), labels.tolist(), distances.tolist())
        )
        segment_rows = [
            (i, int(weights[labels == i].sum()), *centroids[i].tolist())
            for i in range(k)
        ]

    spark = jobs.sparkSession
    profile_segments = create_local_dataframe(
        spark, assignment_rows, "profile int, segment int, distance double"
    )
    centroid_ddl = ", ".join(f"{flag} double" for flag in _FLAG_COLUMNS)
    return Segmentation(
        assignments=job_profiles.join(broadcast(profile_segments), "profile").drop(
            "profile"
        ),
        segments=create_local_dataframe(
            spark, segment_rows, f"segment int, jobs long, {centroid_ddl}"
        ),
    )


def _k_means(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> _KMeansResult:
    """Run Lloyd's algorithm on distinct points, initialising missing centroids as in k-means++."""

    def sample_point(sampling_weights: np.ndarray) -> np.ndarray:
        return points[
            [rng.choice(len(points), p=sampling_weights / sampling_weights.sum())]
        ]

    centroids = sample_point(weights)
    labels = np.full(len(points), -1)
    for _ in range(_MAX_STEPS):
        sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        if len(centroids) < k:
            centroids = np.vstack(
                [centroids, sample_point(weights * sq_distances.min(axis=1))]
            )
            continue
        non_empty, new_labels = np.unique(
            sq_distances.argmin(axis=1), return_inverse=True
        )
        if (new_labels == labels).all():
            return _KMeansResult(
                labels, centroids, np.linalg.norm(points - centroids[labels], axis=1)
            )
        labels = new_labels
        member_weights = weights * (labels == np.arange(len(non_empty))[:, None])
        centroids = member_weights @ points / member_weights.sum(axis=1, keepdims=True)
    raise RuntimeError(f"k-means did not converge in {_MAX_STEPS} steps")
