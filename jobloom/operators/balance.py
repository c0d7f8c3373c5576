"""Load balancing: skew-resistant joins and repartitioning of small scans."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    nvl2,
    pmod,
    sequence,
    xxhash64,
)

from jobloom.operators.keyed import join_null_safe
from jobloom.sources.storage import RollingCheckpoint, checkpoint

SALT_COLUMN = "_salt"

_SPLITS_PER_PARTITION = 4
# Disable dictionary encoding and use a light codec so on-disk size approximates in-memory size.
_SIZE_PRESERVING_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "compression": "snappy",
}


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys whose row count exceeds a quarter of the average shuffle partition.

    Each key is split into salt buckets of that size. There are always fewer than four hot keys per
    shuffle partition, regardless of the data, so they are safe to broadcast.
    """

    keys: Sequence[str]
    pieces: DataFrame

    @classmethod
    def of(cls, fact_df: DataFrame, keys: Sequence[str]) -> Self:
        """Detect hot keys in a single pass that shuffles only key hashes and counts."""
        counts = fact_df.groupBy(xxhash64(*keys).alias("_hot_key")).count()
        row_fraction = col("count") / counts.agg(F.sum("count")).scalar()
        num_buckets = ceil(
            row_fraction
            * _SPLITS_PER_PARTITION
            * get_shuffle_partitions(fact_df.sparkSession)
        )
        hot_keys_df = counts.select("_hot_key", num_buckets.alias("_pieces")).filter(
            col("_pieces") > 1
        )
        return cls(keys, checkpoint(hot_keys_df))

    def salted(self, fact_df: DataFrame, spread_by: Sequence[str] = ()) -> DataFrame:
        """Add ``SALT_COLUMN``, assigning each row a salt bucket from a hash of ``spread_by``.

        ``spread_by`` defaults to all columns. The salt is deterministic, so a retried task sends
        every row to the same partition.
        """
        bucket = pmod(xxhash64(*(spread_by or fact_df.columns)), "_pieces")
        return self._with_salt(fact_df, nvl2("_pieces", bucket, lit(0)))

    def copied(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per possible ``SALT_COLUMN`` value of its key."""
        max_salt = coalesce("_pieces", lit(1)) - 1
        return self._with_salt(df, explode(sequence(lit(0), max_salt)))

    def split(self, fact_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the input into rows with hot keys and all remaining rows."""
        return self._matched(fact_df, "semi"), self._matched(fact_df, "anti")

    def _matched(self, df: DataFrame, how: str) -> DataFrame:
        is_hot = xxhash64(*self.keys) == col("_hot_key")
        return df.join(broadcast(self.pieces), is_hot, how)

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        return (
            self._matched(df, "left")
            .withColumn(SALT_COLUMN, salt)
            .drop("_hot_key", "_pieces")
        )


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table, with one or a few rows per key, for joins to large inputs."""

    rows: DataFrame
    fits_broadcast: bool

    @classmethod
    def of(cls, df: DataFrame, name_or_checkpoint: str | RollingCheckpoint) -> Self:
        """Materialize ``df`` and check its actual size against the session's broadcast threshold.

        In a loop, pass a ``RollingCheckpoint`` so that each table replaces the previous one.
        """
        rolling_checkpoint = (
            RollingCheckpoint(name_or_checkpoint)
            if isinstance(name_or_checkpoint, str)
            else name_or_checkpoint
        )
        lookup_df = rolling_checkpoint.store(df, **_SIZE_PRESERVING_WRITE_OPTIONS)
        sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
        return cls(
            lookup_df,
            rolling_checkpoint.size_in_bytes() <= sql_conf.autoBroadcastJoinThreshold(),
        )

    def renamed(self, **column_mapping: str) -> "Lookup":
        return Lookup(self.rows.withColumnsRenamed(column_mapping), self.fits_broadcast)

    def join(
        self,
        fact_df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        keys_like: DataFrame | None = None,
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Join ``fact_df`` to the lookup table with a null-safe inner, left, semi or anti join.

        A small table is broadcast. Otherwise the hot keys of ``fact_df`` are salted, and only their
        lookup rows are replicated. Detecting them takes one pass over ``fact_df``, or over
        ``keys_like``, a DataFrame with the same keys that is cheaper to compute.
        """
        if self.fits_broadcast:
            return join_null_safe(fact_df, broadcast(self.rows), keys, how)
        hot_keys = HotKeys.of(fact_df if keys_like is None else keys_like, keys)
        salted_df = hot_keys.salted(fact_df, spread_by)
        replicated_df = hot_keys.copied(self.rows)
        return join_null_safe(salted_df, replicated_df, [*keys, SALT_COLUMN], how).drop(
            SALT_COLUMN
        )


def join_with_two_sided_salt(
    left: DataFrame, right: DataFrame, left_hot_keys: HotKeys, right_hot_keys: HotKeys
) -> DataFrame:
    """Inner join two skewed inputs, tiling each hot key's cross product across tasks."""
    left = right_hot_keys.copied(
        left_hot_keys.salted(left).withColumnRenamed(SALT_COLUMN, "_tile_row")
    )
    right = left_hot_keys.copied(
        right_hot_keys.salted(right).withColumnRenamed(SALT_COLUMN, "_tile_column")
    )
    join_keys = [*left_hot_keys.keys, "_tile_row", "_tile_column"]
    # Repartition explicitly: AQE only sees input sizes and would coalesce the tiles again.
    repartitioned_df = left.withColumnRenamed(SALT_COLUMN, "_tile_column").repartition(
        get_shuffle_partitions(left.sparkSession), *join_keys
    )
    joined_df = repartitioned_df.join(
        right.withColumnRenamed(SALT_COLUMN, "_tile_row").hint("merge"), join_keys
    )
    return joined_df.drop("_tile_row", "_tile_column")


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan so that expensive per-row work runs on all cores.

    Parquet can't be split within a row group, so a small scan often runs as a single task. An input
    with more partitions than cores is returned unchanged to avoid a large shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() > num_cores:
        return df
    return df.repartition(num_cores)
