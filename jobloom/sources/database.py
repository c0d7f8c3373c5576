"""Storage targets for the string-typed jobs table: the Spark catalog or a JDBC database."""

import tomllib
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from typing import Protocol, Self
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from jobloom.sources.storage import Folder, is_local_mode
from jobloom.sources.text_views import VIEW_NAMES, has_view_columns, view_definitions


class MissingTableError(LookupError):
    """Raised when a job reads a table that has not been loaded."""


class TableTarget(Protocol):
    name: str

    def replace(self, df: DataFrame) -> DataFrame:
        """Drop and recreate the table from ``df``, then return its contents."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table, whether it was loaded by this process or another."""

    def store_views(self, spark: SparkSession) -> None:
        """Create or replace ``job_analytics`` and ``skill_salary`` in the table's database."""


@dataclass(frozen=True)
class CatalogTable:
    """A Parquet table in the session catalog, stored at ``path`` or in the warehouse by default.

    The location is always explicit. Without a metastore, the catalog starts empty in each process,
    and creating a managed table would fail if an earlier process left one at the same location.
    """

    name: str = "jobs"
    path: str | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        name = self._full_name(spark)
        path = self._location(spark)
        df.write.saveAsTable(name, format="parquet", mode="overwrite", path=path)
        return spark.table(name)

    def read(self, spark: SparkSession) -> DataFrame:
        name = self._full_name(spark)
        path = self._location(spark)
        if spark.catalog.tableExists(name):
            return spark.table(name)
        if not Folder(spark, path).exists():
            raise MissingTableError(
                f"there is no table {self.name} in the catalog or at {path}"
            )
        return spark.catalog.createTable(name, path, "parquet")

    def store_views(self, spark: SparkSession) -> None:
        """Create or replace the views. They persist across sessions if there is a metastore."""
        columns = self.read(spark).columns
        table = self._full_name(spark)
        for view, query in view_definitions(
            table, columns, "`{}`".format, "DOUBLE({})"
        ).items():
            spark.sql(
                f"CREATE OR REPLACE VIEW {self._database(spark)}.{view} AS {query}"
            )

    def _database(self, spark: SparkSession) -> str:
        return self.name.rpartition(".")[0] or f"`{spark.catalog.currentDatabase()}`"

    def _full_name(self, spark: SparkSession) -> str:
        """Return the qualified table name so that a temporary view cannot shadow it."""
        return f"{self._database(spark)}.{self.name.rpartition('.')[2]}"

    def _location(self, spark: SparkSession) -> str:
        database_dir = Folder(
            spark, spark.catalog.getDatabase(self._database(spark)).locationUri
        )
        return (
            self.path
            or (database_dir / self.name.rpartition(".")[2].strip("`").lower()).path
        )


@dataclass(frozen=True)
class JdbcTable:
    """A table in an external database. The caller supplies credentials through ``properties``.

    A string-typed table has no partition column, so reads are split into ``max_connections``
    partitions by each row's total string length. Override this with ``read_predicates``: conditions
    in the database's SQL dialect that together match each row exactly once.
    """

    url: str = field(repr=False)
    name: str = "jobs"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    batch_size: int = 10_000
    read_predicates: Sequence[str] = ()

    @classmethod
    def from_file(cls, path: Path, name: str) -> Self:
        """Load this class's fields from a TOML file, with credentials under ``properties``."""
        return cls(name=name, **tomllib.loads(path.read_text(encoding="utf-8")))

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table, recreating its views if the new columns support them.

        Views are dropped first because some databases cannot drop a table with dependent views.
        """
        spark = df.sparkSession
        had_views = self._drop_views(spark)
        writer = df.write.options(
            numPartitions=self.max_connections, batchsize=self.batch_size
        )
        writer.jdbc(
            self.url, self.name, mode="overwrite", properties=dict(self.properties)
        )
        if had_views and has_view_columns(df.columns):
            self.store_views(spark)
        return self.read(spark)

    def read(self, spark: SparkSession) -> DataFrame:
        if not self._exists(spark, self.name):
            raise MissingTableError(f"the database has no table {self.name}")
        # Disable predicate pushdown because some databases cannot compare long text columns.
        properties = {"pushDownPredicate": "false", "fetchsize": str(self.batch_size)}
        properties |= self.properties
        columns = spark.read.jdbc(self.url, self.name, properties=properties).columns
        quote = self._quoter(spark)
        num_partitions = self.max_connections
        length_expr = " + ".join(
            f"COALESCE(LENGTH({quote(column)}), 0)" for column in columns
        )
        default_predicates = [
            f"MOD({length_expr}, {num_partitions}) = {i}" for i in range(num_partitions)
        ]
        predicates = list(self.read_predicates) or default_predicates
        return spark.read.jdbc(
            self.url, self.name, predicates=predicates, properties=properties
        )

    def store_views(self, spark: SparkSession) -> None:
        # Derby cannot cast strings to double, so use its DOUBLE function instead.
        is_derby = self.url.startswith("jdbc:derby")
        double_cast = "DOUBLE({})" if is_derby else "CAST({} AS DOUBLE PRECISION)"
        views = view_definitions(
            self.name, self.read(spark).columns, self._quoter(spark), double_cast
        )
        self._drop_views(spark)
        self._execute(
            spark, [f"CREATE VIEW {self._view(v)} AS {sql}" for v, sql in views.items()]
        )

    def _view(self, view: str) -> str:
        """Return the view name, prefixed with the table name unless the table is ``jobs``."""
        schema, dot, table = self.name.rpartition(".")
        return (
            f"{schema}{dot}{view}" if table.lower() == "jobs" else f"{self.name}_{view}"
        )

    def _drop_views(self, spark: SparkSession) -> bool:
        existing_views = [
            view for view in map(self._view, VIEW_NAMES) if self._exists(spark, view)
        ]
        self._execute(spark, [f"DROP VIEW {view}" for view in existing_views])
        return bool(existing_views)

    def _dialect(self, spark: SparkSession) -> JavaObject:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _quoter(self, spark: SparkSession) -> Callable[[str], str]:
        return self._dialect(spark).quoteIdentifier

    @contextmanager
    def _connection(
        self, spark: SparkSession, table: str
    ) -> Iterator[tuple[JavaObject, ...]]:
        """Yield a JDBC connection from Spark's connection factory, along with its options.

        A direct connection is needed because PySpark can run queries but not arbitrary statements.
        """
        settings = {**self.properties, "url": self.url, "dbtable": table}
        options = _get_jdbc_package(spark).JdbcOptionsInWrite(
            spark._jvm.PythonUtils.toScalaMap(settings)
        )
        with closing(
            self._dialect(spark).createConnectionFactory(options).apply(-1)
        ) as connection:
            yield connection, options

    def _exists(self, spark: SparkSession, table: str) -> bool:
        with self._connection(spark, table) as (connection, options):
            return _get_jdbc_package(spark).JdbcUtils.tableExists(connection, options)

    def _execute(self, spark: SparkSession, statements: Sequence[str]) -> None:
        with self._connection(spark, self.name) as (connection, _):
            for statement in statements:
                connection.createStatement().executeUpdate(statement)


def create_serverless_target(folder: Folder, name: str = "jobs") -> TableTarget:
    """Create a table target stored in ``folder`` that needs no database server.

    Uses the embedded Derby database bundled with Spark. Only one process can open it at a time, so
    this falls back to a catalog table on a cluster or remote storage.
    """
    location = urlsplit(folder.path)
    if is_local_mode(folder.spark) and location.scheme in ("", "file"):
        return JdbcTable(f"jdbc:derby:{location.path};create=true", name)
    return CatalogTable(name, folder.path)


def _get_jdbc_package(spark: SparkSession) -> JavaObject:
    return spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
