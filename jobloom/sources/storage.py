"""Shared storage folders and intermediate results that survive executor loss."""

import tempfile
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from jobloom.session import scoped_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A materialized result never needs its shuffle files again, even after an executor is lost.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class Folder:
    """A location on any Hadoop file system: local, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self):
        """Return the Hadoop FileSystem and Path objects, for which PySpark has no wrapper."""
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        hadoop_conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return hadoop_path.getFileSystem(hadoop_conf), hadoop_path

    def exists(self) -> bool:
        fs, hadoop_path = self._resolve()
        return fs.exists(hadoop_path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        fs, hadoop_path = (self / pattern)._resolve()
        return sorted(
            status.getPath().getName() for status in fs.globStatus(hadoop_path) or []
        )

    def size_in_bytes(self) -> int:
        fs, hadoop_path = self._resolve()
        return fs.getContentSummary(hadoop_path).getLength()

    def mark(self, name: str) -> None:
        """Create a marker file. It is empty, so readers can never see a partial write."""
        fs, hadoop_path = (self / name)._resolve()
        fs.create(hadoop_path, True).close()

    def store(self, df: DataFrame, **options: str) -> DataFrame:
        """Overwrite the folder with ``df`` as Parquet and read it back."""
        df.write.mode("overwrite").options(**options).parquet(self.path)
        return self.spark.read.schema(df.schema).parquet(self.path)

    def store_each(self, dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write each DataFrame to a subfolder named after its key and read it back."""
        return {name: (self / name).store(df) for name, df in dfs.items()}


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary one in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(
        _create_temp_folder(Folder(spark, tempfile.gettempdir()), "local").path
    )
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Create a folder on shared storage that is deleted when the application exits."""
    return _create_temp_folder(Folder(spark, get_shared_folder(spark)), label)


def _create_temp_folder(parent: Folder, label: str) -> Folder:
    """Create a uniquely named subfolder and register only that subfolder for deletion on exit."""
    folder = parent / f"jobloom-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = folder._resolve()
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a large DataFrame to scratch Parquet to avoid recomputation and allow column pruning."""
    return create_scratch_folder(df.sparkSession, label).store(df)


class RollingCheckpoint:
    """Scratch storage for a sequence of steps, each of which reads only the previous step.

    Storing a step deletes its shuffle files and the previous step's folder, so at most two steps
    are on disk at any time.
    """

    def __init__(self, label: str):
        self._purpose = label
        self._latest: Folder | None = None

    def store(self, df: DataFrame, **options: str) -> DataFrame:
        """Like ``materialize``, but invalidate the DataFrame returned by the previous call."""
        folder = create_scratch_folder(df.sparkSession, self._purpose)
        with scoped_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
            stored_df = folder.store(df, **options)
        if self._latest:
            fs, hadoop_path = self._latest._resolve()
            fs.delete(hadoop_path, True)
        self._latest = folder
        return stored_df

    def size_in_bytes(self) -> int:
        """Return the on-disk size of the latest checkpoint."""
        return self._latest.size_in_bytes()


def checkpoint(aggregated_df: DataFrame) -> DataFrame:
    """Write an aggregation result to a reliable checkpoint so it is computed only once."""
    spark = aggregated_df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return aggregated_df.checkpoint()
