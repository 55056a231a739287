from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from stewardry.plans.glucose.patients import glucose_rank_by_gender
from stewardry.session import run_concurrently
from stewardry.sources.catalog import register_inputs
from stewardry.sources.raw_trips import import_raw_trips, read_raw_trips
from stewardry.sources.scratch import (
    materialize,
    release,
    scratch_scope,
    get_shared_folder,
)
from stewardry.sources.tables import (
    SchemaMismatchError,
    check_schema,
    read_with_inferred_schema,
    read_table,
)
from tests.comparing import assert_same_rows
from tests.odd_rows import trip


def write_raw_trips(path: Path, fares: list[float]) -> None:
    """Write a raw trip file with an extra column, and column casing and types that differ from the table schema."""
    rows = [
        trip(0, fare_amount=fare)._asdict() | {"Airport_fee": 1.0} for fare in fares
    ]
    raw = (
        pa.Table.from_pylist(rows)
        .drop_columns(["row_no", "loaded_at"])
        .rename_columns({"vendorid": "VendorID"})
    )
    pq.write_table(raw, path, row_group_size=2)


def test_raw_trips_are_numbered_by_file_and_row_position(spark, tmp_path):
    write_raw_trips(tmp_path / "2025-07.parquet", [5.1, 4.2, 3.3])
    write_raw_trips(tmp_path / "2025-08.parquet", [2.4, 1.5])
    trips = check_schema(
        read_raw_trips(spark, str(tmp_path)), "trips", allow_further=True
    )
    assert_same_rows(
        trips.selectExpr("row_no", "double(fare_amount)"),
        enumerate([5.1, 4.2, 3.3, 2.4, 1.5], start=1),
    )


def test_incremental_import_is_idempotent_continues_row_numbers_and_keeps_extra_columns(
    spark, tmp_path
):
    write_raw_trips(tmp_path / "july.parquet", [5.0, 4.0])
    write_raw_trips(tmp_path / "august.parquet", [3.0])
    data_dir = str(tmp_path / "data")
    months = ("july", "august", "july")
    assert [
        import_raw_trips(spark, f"{tmp_path}/{month}.parquet", data_dir)
        for month in months
    ] == [True, True, False]
    trips = read_with_inferred_schema(spark, data_dir, "trips").select(
        "row_no", "fare_amount", "airport_fee"
    )
    assert_same_rows(trips, [(1, 5, 1.0), (2, 4, 1.0), (3, 3, 1.0)])


def test_schema_check_reports_all_mismatches(spark, odd_dir):
    invalid_df = read_table(spark, odd_dir, "demography").selectExpr(
        "string(patientid) AS patientid", "1 AS age"
    )
    with pytest.raises(
        SchemaMismatchError,
        match="patientid: expected bigint.*gender: expected string.*age: expected no",
    ):
        check_schema(invalid_df, "demography")


def test_inputs_resolve_by_qualified_or_unqualified_name(spark, odd_dir, empty_dir):
    assert "study.readings" in register_inputs(
        spark, odd_dir, "study", {"readings": "glucose_readings"}
    )
    spark.table("study.demography").createOrReplaceTempView("patients")
    result_df = glucose_rank_by_gender(
        spark, empty_dir, "2020-02-12", "study.readings", "patients"
    )
    assert not result_df.isEmpty()
    assert_same_rows(result_df, glucose_rank_by_gender(spark, odd_dir, "2020-02-12"))


def test_register_inputs_is_idempotent_but_rejects_different_location(
    spark, odd_dir, empty_dir
):
    assert register_inputs(spark, odd_dir, "again") == register_inputs(
        spark, odd_dir, "again"
    )
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        register_inputs(spark, empty_dir, "again")


def test_intermediate_tables_are_written_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in uri for uri in files
    )


def test_scratch_scope_cleans_up_only_its_own_intermediate_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_files,) = run_concurrently(
            spark, lambda: materialize(spark.range(3)).inputFiles()
        )
    assert scoped_files and not any(
        Path(uri.removeprefix("file:")).exists() for uri in scoped_files
    )
    assert outer_df.count() == materialize(outer_df).count() == 3


def test_release_deletes_only_intermediate_tables(spark, odd_dir):
    source_df = read_table(spark, odd_dir, "trips")
    dfs = source_df, materialize(source_df)
    files = [Path(df.inputFiles()[0].removeprefix("file:")) for df in dfs]
    for df in dfs:
        release(df)
    assert [file.exists() for file in files] == [True, False]


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
