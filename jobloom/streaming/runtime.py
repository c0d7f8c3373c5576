"""Shared runtime for streaming jobs: sources, query startup, deduplication and batch merging."""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from jobloom.operators.balance import get_shuffle_partitions
from jobloom.session import scoped_settings
from jobloom.sources.merged_table import MergedTable
from jobloom.sources.schemas import TABLE_SCHEMAS
from jobloom.sources.storage import Folder
from jobloom.sources.tables import read_with_declared_schema, read_table, table_path

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and result under ``folder``.

    Inputs are streams of the ``streamed`` tables, followed by the static tables in ``fixed``.

    A job that deduplicates must keep every row in state to handle arbitrarily late data.
    """

    streamed: ClassVar[tuple[str, ...]]
    fixed: ClassVar[tuple[str, ...]] = ()

    folder: Folder

    @abstractmethod
    def writer(self, *inputs: DataFrame) -> DataStreamWriter:
        """Build the stream writer that processes the inputs."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result stored so far. Any session can read it, even while the job runs."""

    def start(
        self,
        *inputs: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the job.

        Without a trigger ``interval`` such as '1 minute', it processes the available data and stops.
        ``state_partitions`` defaults to the session's shuffle partitions and cannot change after
        the first start.
        """
        spark = self.folder.spark
        num_partitions = str(state_partitions or get_shuffle_partitions(spark))
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(*inputs).trigger(**trigger)
        with scoped_settings(
            spark,
            {**_ROCKSDB_STATE_CONFIG, "spark.sql.shuffle.partitions": num_partitions},
        ):
            return writer.start(checkpointLocation=(self.folder / "checkpoint").path)

    def backfill(self, data_dir: str) -> DataFrame:
        """Replay stored tables through the job and return its result."""
        spark = self.folder.spark
        query = self.start(
            *[
                replay(spark, table_path(data_dir, table), table)
                for table in self.streamed
            ],
            *[read_table(spark, data_dir, table) for table in self.fixed],
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()


class MergingJob(StreamJob):
    """A job that merges each micro-batch of a stateful stream into a result table."""

    @abstractmethod
    def updates(self, *inputs: DataFrame) -> DataFrame:
        """Return the stream of rows to merge, for the update output mode."""

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Reduce updates from one or more batches to one row per key."""

    def writer(self, *inputs: DataFrame) -> DataStreamWriter:
        return (
            self.updates(*inputs)
            .writeStream.outputMode("update")
            .foreachBatch(self._merge)
        )

    def result(self) -> DataFrame:
        return self._table.read()

    @property
    def _table(self) -> MergedTable:
        return MergedTable(self.folder / "result", self.combine)

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        merge_stateful_batch(self._table, self.combine(batch), batch_id)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first arrives. Use the update output mode.

    ``dropDuplicates`` would send every duplicate of a row to the same task, whereas an aggregation
    combines them before the shuffle. A row is new if it has been seen at only one batch time.
    """
    timestamped = stream.withColumn("_batch_time", current_timestamp())
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_new")
    return timestamped.groupBy(*stream.columns).agg(is_new).filter("_new").drop("_new")


def merge_stateful_batch(
    table: MergedTable, updates: DataFrame, batch_id: int
) -> DataFrame:
    """Merge a batch's updates unless they were already merged before a restart.

    A replayed batch must still be evaluated to commit the query's state.
    """
    if table.has(batch_id):
        updates.write.format("noop").mode("overwrite").save()
    return table.merge(updates, batch_id)


def read_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory using an input table's declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replay(
    spark: SparkSession, path: str, table: str, num_batches: int = 3
) -> DataFrame:
    """Stream a stored table in up to ``num_batches`` batches, with at least one file per batch."""
    num_files = len(read_with_declared_schema(spark, path, table).inputFiles())
    # The file source treats a plain path as a directory, whereas a glob can also match a single file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return read_stream(
        spark,
        f"{parent}{separator}{{{name}}}",
        table,
        math.ceil(num_files / num_batches),
    )
