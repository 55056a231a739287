"""CLI tests, run against the test suite's Spark session."""

import inspect
from datetime import datetime
from pathlib import Path

import pytest

from stewardry import cli
from stewardry.jobs import discover_jobs
from stewardry.sources.tables import table_path
from tests.comparing import assert_same_rows
from tests.folders import read_rows
from tests.odd_rows import TRIPS


@pytest.fixture
def run(spark, monkeypatch, tmp_path_factory):
    """Yield a function that runs a CLI command and returns its output as a DataFrame."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_command(*args: str):
        output_path = str(tmp_path_factory.mktemp("command") / "result")
        cli.main([*args, "--output", output_path])
        return spark.read.parquet(output_path)

    yield run_command
    spark.catalog.setCurrentDatabase("default")


def test_every_job_is_listed_with_summary_and_appears_in_readme(capsys):
    cli.main(["list"])
    stdout = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    for name, job in discover_jobs().items():
        assert inspect.getdoc(job).splitlines()[0] in stdout
        assert f"`{name}`" in readme


def test_parameters_are_passed_to_job(run, odd_dir):
    food_log_df = run(
        "run", "patient_food_log", "--data", odd_dir, "--set", "patient=3"
    )
    assert_same_rows(
        food_log_df,
        [row for row in read_rows(odd_dir, "foodlog") if row.patientid == 3],
    )


@pytest.mark.parametrize(
    "arguments", [["no_such_job"], ["patient_food_log", "--set", "colour=red"]]
)
def test_rejects_unknown_job_or_parameter(run, odd_dir, arguments):
    with pytest.raises(SystemExit, match="no job|no parameter"):
        run("run", *arguments, "--data", odd_dir)


def test_table_versions_can_be_listed_read_and_restored(run, odd_dir, lake):
    run("run", "trips_version_evolution", "--data", odd_dir, "--lake", lake.root)
    table_dir = lake.path("bronze/yellow_tripdata")
    assert_same_rows(run("history", table_dir).select("version"), [(0,), (1,), (2,)])
    assert_same_rows(run("read", table_dir, "--version", "0"), TRIPS)
    assert (
        run("read", table_dir, "--as-of", "2999-01-01T00:00Z")
        .filter("processed")
        .count()
        == 10
    )
    run("restore", table_dir, "0")
    assert_same_rows(
        run("compact", table_dir).filter("version > 2").select("operation"),
        [("RESTORE",), ("COMPACT",)],
    )
    assert_same_rows(run("read", table_dir), TRIPS)


def test_sql_command_supports_input_aliases(run, odd_dir):
    query = """
        SELECT count(*) AS readings FROM public.sensor
        WHERE timeof >= '2020-03-08'::DATE AND timeof < '2020-03-08'::DATE + INTERVAL '1 day'
    """
    readings = [
        row
        for row in read_rows(odd_dir, "glucose_readings")
        if str(row.timeof).startswith("2020-03-08")
    ]
    assert_same_rows(
        run("sql", query, "--data", odd_dir, "--alias", "sensor=glucose_readings"),
        [(len(readings),)],
    )


def test_jobs_run_on_imported_raw_files(run, odd_dir, tmp_path):
    zones = tmp_path / "zones.csv"
    readings = tmp_path / "readings.csv"
    data_dir = str(tmp_path / "data")
    zones.write_text(
        "LocationID,Borough,Zone,service_zone\n1,Harbor,Old Quay,N/A\n777,Hills,Mill,Ring\n"
    )
    readings.write_text("patientid,timeof,glucosevaluemgdl\n1,2020-03-08 02:30:00,\n")
    file_args = [
        "--trips",
        table_path(odd_dir, "trips"),
        "--zones",
        str(zones),
        "--csv",
        f"glucose_readings={readings}",
    ]
    cli.main(["import", *file_args, "--data", data_dir])
    assert_same_rows(
        run("run", "unused_master_zones", "--data", data_dir),
        [(777, "Hills", "Mill", "Ring", False)],
    )
    assert read_rows(data_dir, "glucose_readings") == [
        (1, datetime(2020, 3, 8, 2, 30), None)
    ]


def test_missing_table_exits_with_error_message(run, tmp_path):
    with pytest.raises(SystemExit, match="holds no table"):
        run("read", str(tmp_path))
    with pytest.raises(SystemExit, match="foodlog.parquet"):
        run("run", "patient_food_log", "--data", str(tmp_path))
