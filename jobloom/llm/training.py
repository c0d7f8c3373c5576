"""Distributed training of an online learner across executors."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

# Takes a shard's ``text`` and ``label`` columns, the model state and a random number generator.
Learner = Callable[[pa.RecordBatch, np.ndarray, np.random.Generator], None]


def train_in_shards(
    sample: DataFrame,
    state: np.ndarray,
    learner: Learner,
    epochs: int,
    rows_per_shard: int,
) -> np.ndarray:
    """Train on ``draw_bounded_sample`` output by iterative parameter mixing (McDonald et al., 2010).

    In each epoch every shard of about ``rows_per_shard`` rows updates its own copy of the state in
    place, and the deltas are averaged. Task retries are deterministic.
    """
    num_shards = max(math.ceil(sample.count() / rows_per_shard), 1)
    for epoch in range(epochs):
        deltas = _compute_state_deltas(
            sample, num_shards, state, learner, epoch
        ).toArrow()
        state = state.copy()
        state.reshape(-1)[deltas["slot"].to_numpy()] += (
            deltas["change"].to_numpy() / num_shards
        )
    return state


def _compute_state_deltas(
    sample: DataFrame, num_shards: int, state: np.ndarray, learner: Learner, epoch: int
) -> DataFrame:
    """Return one epoch's ``change`` to each ``slot`` of the state, summed over the shards."""
    broadcast_state = sample.sparkSession.sparkContext.broadcast(state)

    def train_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        local_state = broadcast_state.value.copy()
        sorted_batch = shard.sort_by("draw").combine_chunks().to_batches()[0]
        learner(
            sorted_batch, local_state, np.random.default_rng([epoch, key[0].as_py()])
        )
        delta = (local_state - broadcast_state.value).reshape(-1)
        indices = np.flatnonzero(delta)
        return pa.table({"slot": indices, "change": delta[indices].astype(np.float32)})

    sharded = sample.withColumn("shard", pmod("draw", num_shards).cast("int"))
    shard_groups = sharded.repartitionById(num_shards, "shard").groupBy("shard")
    shard_deltas = shard_groups.applyInArrow(train_shard, "slot long, change float")
    return shard_deltas.groupBy("slot").agg(F.sum("change").alias("change"))
