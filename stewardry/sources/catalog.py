"""Register the input tables in the Spark catalog so that they can be queried with SQL."""

import json
import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

from stewardry.functions.text import sql_literal
from stewardry.sources.files import HadoopFileSystem
from stewardry.sources.tables import COLUMNS, get_schema_ddl, table_path


def validate_identifier(name: str) -> str:
    """Return a schema or table name if it is safe to use unquoted in SQL; otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"not a plain name: {name!r}")
    return name


def register_inputs(
    spark: SparkSession,
    data_dir: str,
    schema: str = "public",
    aliases: Mapping[str, str] | None = None,
) -> list[str]:
    """Register the inputs in ``data_dir`` as external tables, without copying data, and return their qualified names.

    ``aliases`` maps additional names to input tables, so that existing SQL can run unchanged. Raises an error if a
    table with the same name already exists in the schema at a different location.
    """
    fs = HadoopFileSystem(spark, data_dir)
    registered_names = []
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {validate_identifier(schema)}")
    for alias, table in {
        **{table: table for table in COLUMNS},
        **(aliases or {}),
    }.items():
        name = f"{schema}.{validate_identifier(alias)}"
        path = fs.qualified(table_path(data_dir, table))
        if not fs.exists(path):
            continue
        if _location(spark, name) != path:
            spark.sql(
                f"CREATE TABLE {name} ({get_schema_ddl(table)}) USING parquet LOCATION {sql_literal(path)}"
            )
        registered_names.append(name)
    return registered_names


def _location(spark: SparkSession, table: str) -> str | None:
    if not spark.catalog.tableExists(table):
        return None
    (description,) = spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").first()
    return json.loads(description).get("location")
