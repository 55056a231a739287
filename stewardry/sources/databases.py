"""Target databases for publishing master tables: the Spark catalog, or any database with a JDBC connector."""

from collections.abc import Mapping
from contextlib import closing
from typing import Protocol

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from stewardry.functions.text import sql_literal
from stewardry.sources.catalog import validate_identifier
from stewardry.sources.files import HadoopFileSystem, join


class TargetUnreachableError(ConnectionError):
    """The database could not be reached, or the schema could not be created."""


class Database(Protocol):
    """Interface to a single database schema."""

    def prepare(self) -> None:
        """Create the schema if it does not exist. Raises ``TargetUnreachableError`` on failure."""

    def replace(self, name: str, rows: DataFrame) -> None:
        """Create or replace a table with the schema and contents of ``rows``."""

    def read(self, name: str) -> DataFrame:
        """Read a table from the schema."""

    def query(self, sql: str) -> DataFrame:
        """Run a SELECT in the database's SQL dialect and return the result."""


class CatalogDatabase:
    """A schema in the session's catalog, with its tables stored as Parquet under ``location``."""

    def __init__(self, spark: SparkSession, location: str, schema: str = "mdm"):
        self._spark = spark
        self._location = location
        self._schema = validate_identifier(schema)

    def prepare(self) -> None:
        try:
            # Qualify the path, since the catalog resolves relative paths against its warehouse directory.
            self._location = HadoopFileSystem(self._spark, self._location).qualified(
                self._location
            )
            self._spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self._schema} LOCATION {sql_literal(self._location)}"
            )
        except (PySparkException, Py4JError) as error:
            raise TargetUnreachableError(
                f"cannot create schema {self._schema} at {self._location}"
            ) from error

    def replace(self, name: str, rows: DataFrame) -> None:
        rows.write.saveAsTable(
            f"{self._schema}.{name}",
            "parquet",
            "overwrite",
            path=join(self._location, name),
        )

    def read(self, name: str) -> DataFrame:
        return self._spark.table(f"{self._schema}.{name}")

    def query(self, sql: str) -> DataFrame:
        return self._spark.sql(sql)


class JdbcDatabase:
    """A schema in an external database. ``options`` are Spark's JDBC options, including credentials.

    Writes use at most ``connections`` connections per table. If a table's first column is an integer, it is also read
    back over that many connections, range-partitioned on that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        schema: str = "mdm",
        connections: int = 16,
    ):
        self._spark = spark
        self._url = url
        self._options = dict(options or {})
        self._schema = validate_identifier(schema)
        self._connections = connections
        self._ranges: dict[str, tuple[str, int, int, int]] = {}

    def prepare(self) -> None:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for key, value in self._options.items():
            properties.setProperty(key, value)
        try:
            with closing(
                java.sql.DriverManager.getConnection(self._url, properties)
            ) as connection:
                result_set = connection.getMetaData().getSchemas()
                existing_schemas = set()
                while result_set.next():
                    existing_schemas.add(result_set.getString(1).lower())
                if self._schema.lower() not in existing_schemas:
                    connection.createStatement().execute(
                        f"CREATE SCHEMA {self._schema}"
                    )
        except (PySparkException, Py4JError) as error:
            # Omit the JDBC URL from the message because it may contain a password.
            raise TargetUnreachableError(
                f"cannot reach the database to prepare schema {self._schema}"
            ) from error

    def replace(self, name: str, rows: DataFrame) -> None:
        writer = rows.write.option("numPartitions", self._connections)
        writer.jdbc(self._url, f"{self._schema}.{name}", "overwrite", self._options)
        self._ranges.pop(name, None)
        first_field = rows.schema[0]
        if isinstance(first_field.dataType, IntegralType):
            lower_bound, upper_bound = rows.agg(
                F.min(first_field.name), F.max(first_field.name)
            ).first()
            self._ranges[name] = (
                first_field.name,
                lower_bound or 0,
                upper_bound or 0,
                self._connections,
            )

    def read(self, name: str) -> DataFrame:
        partition_args = self._ranges.get(name, ())
        return self._spark.read.jdbc(
            self._url,
            f"{self._schema}.{name}",
            *partition_args,
            properties=self._options,
        )

    def query(self, sql: str) -> DataFrame:
        return (
            self._spark.read.format("jdbc")
            .options(**self._options)
            .load(url=self._url, query=sql)
        )
