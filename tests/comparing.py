"""Helpers for comparing actual and expected rows, ignoring order and matching floats to nine significant digits."""

import math
from collections import Counter, namedtuple
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from stewardry.sources.tables import COLUMNS


def run_sql(data_dir: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in a data directory and return the column names and rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in COLUMNS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{files}')"
                )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as named tuples via Arrow, which leaves timezone-naive timestamps unchanged."""
    row = namedtuple("Row", df.columns, rename=True)
    return list(map(row, *(column.to_pylist() for column in df.toArrow().columns)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_scans(df: DataFrame) -> list[str]:
    """Describe each scan in the physical plan, including its location and the columns it reads."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return [leaves.apply(i).verboseStringWithOperatorId() for i in range(leaves.size())]


def count_files_read(df: DataFrame) -> int:
    """Execute the query and return the number of files read. The plan must not contain a shuffle."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    leaf_metrics = (leaves.apply(i).metrics() for i in range(leaves.size()))
    return sum(
        metrics.apply("numFiles").value()
        for metrics in leaf_metrics
        if metrics.contains("numFiles")
    )


def _exact_part(row: Sequence) -> tuple:
    return tuple(
        float if isinstance(v, float) else tuple(v) if isinstance(v, list) else v
        for v in row
    )


def _float_part(row: Sequence) -> list[tuple[bool, float]]:
    return [
        (math.isnan(v), 0.0 if math.isnan(v) else v)
        for v in row
        if isinstance(v, float)
    ]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else list(rows)
        for rows in (actual, expected)
    )
    actual_counts = Counter(map(_exact_part, actual))
    expected_counts = Counter(map(_exact_part, expected))
    assert (
        actual_counts == expected_counts
    ), f"unexpected {list(actual_counts - expected_counts)[:3]}, missing {list(expected_counts - actual_counts)[:3]}"

    position = {key: i for i, key in enumerate(actual_counts)}

    def sort_rows(rows: list[Sequence]) -> list[Sequence]:
        return sorted(
            rows, key=lambda row: (position[_exact_part(row)], _float_part(row))
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        for (is_nan, a), (should_be_nan, b) in zip(
            _float_part(actual_row), _float_part(expected_row)
        ):
            assert is_nan == should_be_nan and math.isclose(
                a, b, abs_tol=1e-12
            ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns, f"{df.columns} is not {columns}"
    assert_same_rows(df, expected)
