"""Command-line interface: list and run jobs, import raw files, query inputs with SQL, and maintain versioned tables."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from stewardry.jobs import discover_jobs
from stewardry.plans.governance.enforcement import InvalidRuleError
from stewardry.plans.lake.raw_loads import load_raw_delivery
from stewardry.session import build_session
from stewardry.sources.catalog import register_inputs
from stewardry.sources.csv_files import read_csv, read_zone_csv
from stewardry.sources.databases import JdbcDatabase, TargetUnreachableError
from stewardry.sources.raw_trips import import_raw_trips
from stewardry.sources.tables import (
    COLUMNS,
    SchemaMismatchError,
    get_schema_ddl,
    table_path,
)
from stewardry.sources.versioned import (
    TableExistsError,
    UnknownVersionError,
    VersionedTable,
)
from stewardry.streaming.runner import SourceChangedError

# User errors, reported as a message without a traceback.
_USER_ERRORS = (
    AnalysisException,
    SchemaMismatchError,
    SourceChangedError,
    TableExistsError,
    TargetUnreachableError,
    UnknownVersionError,
    InvalidRuleError,
)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_setting(text: str) -> tuple[str, Any]:
    """Parse NAME=VALUE, decoding the value as JSON and falling back to a plain string."""
    name, value = _parse_key_value(text)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> DataFrame:
    """Run a job."""
    job = discover_jobs().get(options.job)
    if job is None:
        raise SystemExit(f"there is no job {options.job}; 'list' shows them all")
    accepted_params = list(inspect.signature(job).parameters)[2:]
    job_kwargs = dict(options.set)
    if unknown_params := {
        *job_kwargs,
        *(["database"] if options.jdbc else []),
    }.difference(accepted_params):
        raise SystemExit(
            f"{options.job} has no parameter {sorted(unknown_params)}; it takes {accepted_params}"
        )

    spark = build_session(options.job)
    if options.lake and "lake_root" in accepted_params:
        job_kwargs["lake_root"] = options.lake
    if options.jdbc:
        job_kwargs["database"] = JdbcDatabase(
            spark, **json.loads(options.jdbc.read_text())
        )
    return job(spark, options.data, **job_kwargs)


def _import_files(options: argparse.Namespace) -> None:
    """Import raw trip files into a data directory, and create new input tables from CSV files."""
    csv_files = dict(options.csv)
    if unknown_tables := csv_files.keys() - COLUMNS.keys():
        raise SystemExit(
            f"there is no input table {sorted(unknown_tables)}; the tables are {list(COLUMNS)}"
        )
    if not (options.trips or options.zones or csv_files):
        raise SystemExit("give at least one of --trips, --zones and --csv")

    spark = build_session()
    tables = {
        name: read_csv(spark, path, get_schema_ddl(name))
        for name, path in csv_files.items()
    }
    if options.trips and not import_raw_trips(spark, options.trips, options.data):
        print(f"{options.trips} has been imported before")
    if options.zones:
        tables["zone_lookup"] = read_zone_csv(spark, options.zones)
    for name, df in tables.items():
        df.write.parquet(table_path(options.data, name))


def _load_bronze(options: argparse.Namespace) -> DataFrame:
    """Append a delivery of raw Parquet files to a versioned bronze table, keeping all columns."""
    return load_raw_delivery(
        build_session(), options.delivery, options.lake, options.table, options.name
    ).history()


def _run_sql(options: argparse.Namespace) -> DataFrame:
    """Run one SQL statement on the input tables. Table names may be schema-qualified or unqualified."""
    spark = build_session()
    register_inputs(spark, options.data, options.schema, dict(options.alias))
    spark.catalog.setCurrentDatabase(options.schema)
    return spark.sql(options.statement)


def _history(options: argparse.Namespace) -> DataFrame:
    """Show the version history of a table, newest first."""
    return VersionedTable(build_session(), options.table).history()


def _read_table(options: argparse.Namespace) -> DataFrame:
    """Read the latest version of a table, or time travel to a version or timestamp."""
    return VersionedTable(build_session(), options.table).read(
        options.version, options.as_of
    )


def _restore_table(options: argparse.Namespace) -> DataFrame:
    """Restore a table to an earlier version, as a new commit."""
    table = VersionedTable(build_session(), options.table)
    table.restore(options.version)
    return table.history()


def _compact_table(options: argparse.Namespace) -> DataFrame:
    """Compact a table into a single directory, as a new commit."""
    table = VersionedTable(build_session(), options.table)
    table.compact()
    return table.history()


def _build_parser() -> argparse.ArgumentParser:
    data_args, table_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    data_args.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    table_args.add_argument(
        "table", help="folder of the table, such as LAKE/bronze/yellow_tripdata"
    )
    output_args.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )

    parser = argparse.ArgumentParser(
        prog="stewardry",
        description="Master-data, data-quality and lake jobs on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", _list_jobs)

    run_parser = add_command("run", _run, data_args, output_args)
    run_parser.add_argument("job")
    run_parser.add_argument(
        "--lake", help="folder for the tables, exports and reports that the job stores"
    )
    run_parser.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter",
    )
    run_parser.add_argument(
        "--jdbc",
        type=Path,
        help="JSON file with the url and options of a database to publish to",
    )

    import_parser = add_command("import", _import_files, data_args)
    import_parser.add_argument("--trips", help="Parquet file or folder of trips")
    import_parser.add_argument("--zones", help="CSV file or folder of zones")
    import_parser.add_argument(
        "--csv",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="TABLE=PATH",
        help="CSV with the table's own columns",
    )

    load_parser = add_command("load", _load_bronze, output_args)
    load_parser.add_argument("delivery", help="Parquet file or folder")
    load_parser.add_argument("--lake", required=True)
    load_parser.add_argument(
        "--table", required=True, help="name of the table under bronze/"
    )
    load_parser.add_argument(
        "--name", help="what to call the delivery; by default its file name"
    )

    sql_parser = add_command("sql", _run_sql, data_args, output_args)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--schema",
        default="public",
        help="schema in which the input tables are entered",
    )
    sql_parser.add_argument(
        "--alias",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=TABLE",
        help="another name",
    )

    add_command("history", _history, table_args, output_args)
    add_command("restore", _restore_table, table_args, output_args).add_argument(
        "version", type=int
    )
    add_command("compact", _compact_table, table_args, output_args)

    time_travel_group = add_command(
        "read", _read_table, table_args, output_args
    ).add_mutually_exclusive_group()
    time_travel_group.add_argument("--version", type=int)
    time_travel_group.add_argument(
        "--as-of", type=datetime.fromisoformat, help="a time such as 2025-09-01T12:00Z"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("stewardry").setLevel(logging.INFO)
    try:
        result = options.action(options)
    except _USER_ERRORS as exc:
        raise SystemExit(str(exc)) from exc
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)
