"""I/O helpers for input tables and reports that don't require Spark."""

import json
from collections import namedtuple
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stewardry.sources.lake import Lake
from stewardry.sources.tables import COLUMNS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(7,1)": pa.decimal128(7, 1),
    "array<struct<tag_key:string,tag_value:string>>": pa.list_(
        pa.struct([("tag_key", pa.string()), ("tag_value", pa.string())])
    ),
}

ROW_TYPES = {table: namedtuple(table, columns) for table, columns in COLUMNS.items()}


def write_rows(path: str | Path, table: str, rows: Iterable[Sequence]) -> None:
    """Write the rows of an input table to a single Parquet file."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in COLUMNS[table].items()}
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_data_folder(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to ``folder``; any table omitted from ``tables`` is written empty."""
    for table in COLUMNS:
        write_rows(table_path(str(folder), table), table, tables.get(table, []))
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[tuple]:
    """Read the rows of an input table as named tuples."""
    return [
        ROW_TYPES[table](**row)
        for row in pq.read_table(table_path(data_dir, table)).to_pylist()
    ]


def read_report(lake: Lake, name: str) -> dict:
    """Read the metrics from a job's JSON report."""
    return json.loads(Path(lake.path(f"reports/{name}.json")).read_text())
