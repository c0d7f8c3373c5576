"""Size-limited sampling of labelled texts for model training."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from jobloom.sources.storage import materialize

MAX_LABELS = 1000


def draw_bounded_sample(
    examples: DataFrame, limit: int, balanced: bool = False
) -> DataFrame:
    """Return a materialized sample of at most ``limit`` distinct (``text``, ``label``) rows.

    Sampling is hash-based, so the result doesn't depend on partitioning. Each row gets a
    pseudorandom ``draw`` value, and rows with a null label are dropped. If ``balanced``, the sample
    is stratified: every label gets an equal share of the limit, and at least one row.
    """
    labelled = examples.select("text", "label").filter(col("label").isNotNull())
    stratum = (col("label") if balanced else lit("all")).alias("stratum")
    sizes = labelled.groupBy(stratum).count().take(MAX_LABELS + 1)
    if len(sizes) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} different labels")
    quota = max(limit // max(len(sizes), 1), 1)

    # Downsample to slightly above the quota first, so that only those texts are shuffled.
    rates = [
        when(stratum == value, (1.25 * quota + 50) / size) for value, size in sizes
    ]
    hash_fraction = pmod(xxhash64("text"), 1 << 52) / (1 << 52)
    downsampled = labelled.filter(hash_fraction < coalesce(*rates, lit(0.0))).distinct()
    candidates = materialize(
        downsampled.withColumn("draw", xxhash64("label", "text")), "sample"
    )

    rank = row_number().over(Window.partitionBy(stratum).orderBy("draw"))
    selected_draws = candidates.select("draw", rank.alias("place")).filter(
        col("place") <= quota
    )
    return candidates.join(
        broadcast(materialize(selected_draws, "draws")), "draw", "semi"
    )
