import pytest

from stewardry.plans.zones.equivalent_sql import MASTER_TABLES
from stewardry.plans.zones.master import LoadMismatchError, master_tables_publish
from stewardry.sources.databases import (
    CatalogDatabase,
    JdbcDatabase,
    TargetUnreachableError,
)
from tests.comparing import assert_matches_sql

# Derby ships with Spark and runs embedded in the test JVM, so it needs no server or port.
EMBEDDED_URL = "jdbc:derby:memory:masters;create=true"


def test_master_tables_are_published_over_jdbc_and_replaced_on_rerun(
    spark, data_folder, tmp_path
):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    database = JdbcDatabase(spark, EMBEDDED_URL, connections=3)
    for last_id in (9, 6):
        data_dir = data_folder(
            zone_lookup=[
                (i, "Harbor", f"Quay {i}", "N/A") for i in range(1, last_id + 1)
            ]
        )
        assert_matches_sql(
            master_tables_publish(spark, data_dir, database=database),
            data_dir,
            MASTER_TABLES,
        )
    assert database.query("SELECT count(*) AS zones FROM mdm.zones").first()[0] == 6


def test_unreachable_database_fails_job_without_leaking_credentials(spark, odd_dir):
    # The JDBC URL and password are dummy values.
    database = JdbcDatabase(
        spark, "jdbc:nothing://nowhere.invalid/mdm?password=made-up"
    )
    with pytest.raises(TargetUnreachableError) as exc_info:
        master_tables_publish(spark, odd_dir, database=database)
    assert "made-up" not in str(exc_info.value)


def test_publish_detects_dropped_rows(spark, odd_dir, lake):
    class LossyDatabase(CatalogDatabase):
        def replace(self, name, df):
            super().replace(name, df.limit(1))

    with pytest.raises(LoadMismatchError):
        master_tables_publish(
            spark, odd_dir, database=LossyDatabase(spark, lake.path("lossy"), "lossy")
        )


def test_rejects_sql_injection_in_schema_name(spark):
    with pytest.raises(ValueError, match="plain name"):
        CatalogDatabase(spark, "anywhere", "mdm; DROP SCHEMA x")
