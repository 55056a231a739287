"""Column-level retention for trips, and lifecycle and tag audits for lake objects."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    lower,
    make_interval,
    regexp_extract,
    size,
    struct,
    to_date,
    trim,
    trunc,
    when,
)

from stewardry.functions.text import has_text, is_in_sql, concat_true_names
from stewardry.functions.times import timestamp_ntz_literal
from stewardry.operators.changes import filter_new_keys
from stewardry.plans.trips.quality import VALIDATED_COLUMNS
from stewardry.sources.files import HadoopFileSystem
from stewardry.sources.lake import Lake
from stewardry.sources.tables import (
    COLUMNS,
    DROPOFF,
    PICKUP,
    read_table,
    get_schema_ddl,
)

# Columns with a limited retention period. Location IDs are retained permanently.
RETENTION_COLUMNS = ("vendorid", PICKUP, DROPOFF, "fare_amount")
RETENTION_YEARS = 7

# Tag keys required on every object.
REQUIRED_TAGS = ("Owner", "Classification", "Domain")

_RETENTION_START_SQL = f"coalesce({PICKUP}, loaded_at)"


class RetainedCopy:
    """A copy of the trips table in which each column in ``retention_years`` is nulled after its retention period.

    Retention starts at the pickup time, falling back to the load time. The copy is partitioned by month and stored as
    plain Parquet, which keeps no version history. In each row, ``expired`` flags whether any column is past its
    retention period, and ``erased`` lists the columns whose values were purged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        retention_years: Mapping[str, int],
        as_of: datetime | str,
    ):
        self._spark, self._path = spark, path
        self._cutoffs = {
            name: timestamp_ntz_literal(as_of) - make_interval(lit(years))
            for name, years in retention_years.items()
        }

    def read(self) -> DataFrame:
        schema = f"{get_schema_ddl('trips')}, expired boolean, erased array<string>, month date"
        return self._spark.read.schema(schema).parquet(self._path)

    def update(self, trips: DataFrame) -> DataFrame:
        """Purge newly expired values and append new trips, nulling their expired values before they are written."""
        if HadoopFileSystem(self._spark, self._path).exists(self._path):
            self._purge(trips.selectExpr("row_no", f"{_RETENTION_START_SQL} AS age"))
            trips = filter_new_keys(trips, self.read(), "row_no")
        new_trips = trips.selectExpr(
            "*",
            "false AS expired",
            "CAST(array() AS array<string>) AS erased",
            f"{_RETENTION_START_SQL} AS age",
        )
        self._write(
            new_trips.withColumn("month", trunc(to_date("age"), "month")), "append"
        )
        return self.read()

    def _purge(self, source_timestamps: DataFrame) -> None:
        """Rewrite the month partitions that contain newly expired values.

        A trip's timestamp may already have been purged. Its partition month is enough to determine expiry, except in
        a cutoff month, where the timestamp is looked up in the source.
        """
        cutoff_months = [
            trunc(to_date(cutoff), "month") for cutoff in self._cutoffs.values()
        ]
        boundary_timestamps = source_timestamps.filter(
            trunc(to_date("age"), "month").isin(cutoff_months)
        )
        candidates = self.read().filter(
            reduce(or_, (col("month") <= month for month in cutoff_months), lit(False))
        )
        fallback_timestamp = when(
            col("expired"), col("month").cast("timestamp_ntz")
        ).otherwise(expr(_RETENTION_START_SQL))
        timestamped_trips = candidates.join(
            boundary_timestamps, "row_no", "left"
        ).withColumn("age", coalesce("age", PICKUP, fallback_timestamp))
        purge_conditions = (
            is_expired & (~col("expired") | col(name).isNotNull())
            for name, is_expired in self._due().items()
        )
        # Collect months as strings, since PySpark cannot pass a date before the year 1000 back to Spark.
        affected_months = (
            timestamped_trips.filter(reduce(or_, purge_conditions, lit(False)))
            .selectExpr("collect_set(string(month))")
            .first()[0]
        )
        if affected_months:
            self._write(
                timestamped_trips.filter(is_in_sql("string(month)", affected_months)),
                "overwrite",
            )

    def _due(self) -> dict[str, Column]:
        return {name: col("age") < cutoff for name, cutoff in self._cutoffs.items()}

    def _write(self, timestamped_trips: DataFrame, mode: str) -> None:
        """Null expired values and write by month. Spark overwrites partitions only after all tasks succeed."""
        expiry_conditions = self._due()
        erased_columns = array(
            *(
                when(is_expired & col(name).isNotNull(), name)
                for name, is_expired in expiry_conditions.items()
            )
        )
        audit_columns = {
            "expired": reduce(or_, expiry_conditions.values(), col("expired")),
            "erased": concat(
                "erased", array_compact(erased_columns.cast("array<string>"))
            ),
        }
        purged_trips = timestamped_trips.withColumns(
            {
                name: when(~is_expired, col(name))
                for name, is_expired in expiry_conditions.items()
            }
            | audit_columns
        )
        writer = (
            purged_trips.drop("age")
            .hint("rebalance", "month")
            .write.option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(self._path, mode=mode, partitionBy="month")


def retention_policies(
    dictionary: DataFrame, columns: Sequence[str]
) -> dict[str, dict]:
    """Parse each column's retention policy from the data dictionary into ``years`` (if limited) and any ``problem``.

    Retention is limited only if all of a column's entries specify years, in which case the longest applies. The
    problem is 'missing' (no entry, or a blank one), 'unreadable' (neither years nor 'permanent') or 'conflicting'.
    """
    entries = dictionary.select(
        *(lower(trim(name)).alias(name) for name in ("column_name", "retention_policy"))
    )
    policy = col("retention_policy")
    years = regexp_extract(policy, r"\A([0-9]{1,3}) years?\z", 1).try_cast("int")
    parsed_policy = coalesce(years, when(policy == "permanent", -1))
    problem = (
        when(~bool_and(has_text(policy)), "missing")
        .when(count(parsed_policy) < count("*"), "unreadable")
        .when(F.min(parsed_policy) < F.max(parsed_policy), "conflicting")
    )
    resolved_policy = struct(
        when(count(years) == count("*"), F.max(years)).alias("years"),
        problem.alias("problem"),
    )
    policies = dict(
        entries.filter(is_in_sql("column_name", columns))
        .groupBy("column_name")
        .agg(resolved_policy)
        .collect()
    )
    return {
        name: (
            policies[name].asDict()
            if name in policies
            else {"years": None, "problem": "missing"}
        )
        for name in columns
    }


def trip_retention_purge(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    as_of: datetime | str = "2032-07-15 00:00:00",
) -> DataFrame:
    """Apply seven-year retention to the lake's copy of the trips, never the source; return the validated columns."""
    lake = Lake(spark, lake_root)
    retention_years = dict.fromkeys(RETENTION_COLUMNS, RETENTION_YEARS)
    trips = RetainedCopy(
        spark, lake.path("governed/trips"), retention_years, as_of
    ).update(read_table(spark, data_dir, "trips"))
    counts = trips.selectExpr(
        "count_if(NOT expired) AS kept", "count_if(expired) AS expired"
    ).first()
    lake.report("trip_retention", as_of=as_of, **counts.asDict())
    return trips.select("row_no", "expired", *VALIDATED_COLUMNS)


def dictionary_retention_purge(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    as_of: datetime | str = "2032-07-15 00:00:00",
) -> DataFrame:
    """Purge expired values from the lake's copy of the trips using the dictionary's per-column retention policies.

    row_no is always retained. Returns all trips, each with its count of erased values. For each column, the report
    gives the retention years, the erased value count, and whether the policy is missing, unreadable or conflicting.
    """
    lake = Lake(spark, lake_root)
    columns = [name for name in COLUMNS["trips"] if name != "row_no"]
    policies = retention_policies(
        read_table(spark, data_dir, "data_dictionary"), columns
    )
    retention_years = {
        name: policy["years"]
        for name, policy in policies.items()
        if policy["years"] is not None
    }
    retained_copy = RetainedCopy(
        spark, lake.path("governed/trips_by_dictionary"), retention_years, as_of
    )
    trips = retained_copy.update(read_table(spark, data_dir, "trips"))
    erased_counts = dict(
        trips.select(explode("erased")).groupBy("col").count().collect()
    )
    column_reports = {
        name: policy | {"erased": erased_counts.get(name, 0)}
        for name, policy in policies.items()
    }
    lake.report("dictionary_retention", as_of=as_of, columns=column_reports)
    return trips.select(*COLUMNS["trips"], size("erased").alias("erased_values"))


def lake_object_expiry(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    prefix: str = "day-2/",
    days: int = 30,
    as_of: datetime | str = "2025-09-01 00:00:00",
) -> DataFrame:
    """Return expiry times for objects under a scratch prefix and write a list of expired ones. Nothing is deleted."""
    matching_objects = read_table(spark, data_dir, "lake_objects").filter(
        col("object_key").startswith(prefix)
    )
    expires_at = col("last_modified") + lit(timedelta(days=days))
    objects = matching_objects.select(
        "object_key",
        "size_bytes",
        expires_at.alias("expires_at"),
        (expires_at <= timestamp_ntz_literal(as_of)).alias("expired"),
    )
    Lake(spark, lake_root).replace(
        "review/objects_to_delete", objects.filter("expired").drop("expired")
    )
    return objects


def lake_tag_audit(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Count objects missing each required tag per top-level folder, and write their keys and missing tags."""
    objects = read_table(spark, data_dir, "lake_objects").filter(
        "NOT endswith(object_key, '/')"
    )
    present_tag_keys = F.filter("tags", lambda tag: has_text(tag["tag_value"]))[
        "tag_key"
    ]
    objects = objects.withColumns(
        {
            "present": present_tag_keys,
            "folder": regexp_extract("object_key", r"\A([^/]*)/", 1),
        }
    )
    missing_tag_conditions = {
        tag: ~array_contains("present", tag).eqNullSafe(True) for tag in REQUIRED_TAGS
    }
    objects = objects.withColumn(
        "missing_tags", concat_true_names(missing_tag_conditions)
    )
    noncompliant_objects = objects.filter("missing_tags != ''").select(
        "object_key", "missing_tags"
    )
    Lake(spark, lake_root).replace("review/untagged_objects", noncompliant_objects)
    return objects.groupBy("folder").agg(
        count("*").alias("object_count"),
        F.sum("size_bytes").alias("total_bytes"),
        *(
            count_if(condition).alias(f"no_{tag.lower()}")
            for tag, condition in missing_tag_conditions.items()
        ),
        expr("count_if(missing_tags = '') AS compliant"),
    )
