"""Data quality validation and deduplication for trips."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, to_date, unix_date

from stewardry.operators.dedup import (
    keep_first,
    find_duplicate_rows,
    build_duplicate_key_filter,
)
from stewardry.operators.quality import (
    FAILED_RULES,
    QualityRule,
    filter_invalid_rows,
    optimize_rules_for,
    precompute_rule_flags,
    filter_valid_rows,
    rule_report,
    with_failed_rules,
)
from stewardry.operators.sieves import Sieve
from stewardry.session import run_concurrently
from stewardry.sources.lake import Lake
from stewardry.sources.scratch import materialize
from stewardry.sources.tables import COLUMNS, DROPOFF, PICKUP, read_table

# The source has no trip id, so duplicates are identified by all columns except the ingestion metadata.
TRIP_CONTENT_COLUMNS = [
    name for name in COLUMNS["trips"] if name not in ("row_no", "loaded_at")
]

# Columns covered by a data dictionary rule.
VALIDATED_COLUMNS = [
    "vendorid",
    PICKUP,
    DROPOFF,
    "pulocationid",
    "dolocationid",
    "fare_amount",
]

QUARANTINED_TRIPS = "quarantine/trips"


def get_allowed_codes(code_lists: DataFrame, code_set: str) -> DataFrame:
    """Return the allowed codes for a code set."""
    return code_lists.filter(col("code_set") == code_set).select("code")


def trip_rules(
    trips: DataFrame, zones: DataFrame, code_lists: DataFrame
) -> list[QualityRule]:
    """Build the six data dictionary rules, optimised for ``trips``. Ids of duplicate zones are valid references."""
    zone_ids = zones.select("locationid")
    rules = [
        QualityRule(
            "vendor_valid",
            ["vendorid"],
            allowed=get_allowed_codes(code_lists, "vendor"),
        ),
        QualityRule("pickup_zone_exists", ["pulocationid"], allowed=zone_ids),
        QualityRule("dropoff_zone_exists", ["dolocationid"], allowed=zone_ids),
        QualityRule("pickup_time_valid", [PICKUP]),
        QualityRule(
            "dropoff_after_pickup", [PICKUP, DROPOFF], col(DROPOFF) > col(PICKUP)
        ),
        QualityRule("fare_non_negative", ["fare_amount"], col("fare_amount") >= 0),
    ]
    return optimize_rules_for(trips, rules)


def read_trip_rules(trips: DataFrame, data_dir: str) -> list[QualityRule]:
    """Build ``trip_rules`` from the current zone lookup and code lists in ``data_dir``."""
    zones, code_lists = (
        read_table(trips.sparkSession, data_dir, name)
        for name in ("zone_lookup", "code_lists")
    )
    return trip_rules(trips, zones, code_lists)


def build_duplicate_filter(trips: DataFrame, rules: list[QualityRule]) -> Sieve:
    """Build a filter for valid trips with duplicates. Pass it as ``duplicate_filter`` to avoid shuffling the rest."""
    return build_duplicate_key_filter(
        filter_valid_rows(trips, rules), TRIP_CONTENT_COLUMNS
    )


def clean_trips(
    trips: DataFrame, rules: list[QualityRule], duplicate_filter: Sieve | None = None
) -> DataFrame:
    """Return the valid trips, deduplicated by keeping the lowest row_no."""
    return keep_first(
        filter_valid_rows(trips, rules),
        TRIP_CONTENT_COLUMNS,
        "row_no",
        repeats=duplicate_filter,
    )


def find_duplicate_trips(
    trips: DataFrame, rules: list[QualityRule], duplicate_filter: Sieve | None = None
) -> DataFrame:
    """Return the valid trips that ``clean_trips`` drops as duplicates, computed independently of its output."""
    return find_duplicate_rows(
        filter_valid_rows(trips, rules),
        TRIP_CONTENT_COLUMNS,
        "row_no",
        duplicate_filter,
    )


class ScreenedTrips:
    """Trips split into clean rows and suspect rows, which fail a rule or may have a duplicate.

    Suspect rows are selected in one pass and materialised with their rule flags. Only ``cleaned`` rescans all trips.
    """

    def __init__(self, trips: DataFrame, rules: list[QualityRule]):
        self._columns = trips.columns
        self._repeats = build_duplicate_filter(trips, rules)
        flagged_trips, self._verdicts = precompute_rule_flags(trips, rules)
        is_invalid = reduce(or_, (~rule.condition for rule in self._verdicts))
        suspect_trips, self._sound = self._repeats.split(flagged_trips, also=is_invalid)
        self._doubtful = materialize(suspect_trips, "doubtful-trips")

    def cleaned(self) -> DataFrame:
        return (
            clean_trips(self._doubtful, self._verdicts)
            .unionByName(self._sound)
            .select(*self._columns)
        )

    def invalid(self) -> DataFrame:
        return filter_invalid_rows(self._doubtful, self._verdicts).select(
            *self._columns, FAILED_RULES
        )

    def resent(self) -> DataFrame:
        return find_duplicate_trips(
            self._doubtful, self._verdicts, self._repeats
        ).select(*self._columns)


def read_cleaned_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trips in ``data_dir`` and apply ``clean_trips``."""
    trips = read_table(spark, data_dir, "trips")
    return clean_trips(trips, read_trip_rules(trips, data_dir))


def trip_quality_report(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Check all trips against the six rules in one pass and write the violation counts per rule."""
    trips = read_table(spark, data_dir, "trips")
    report = rule_report(trips, read_trip_rules(trips, data_dir))
    return Lake(spark, lake_root).replace("reports/trip_quality", report)


def trip_quarantine(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write valid and invalid trips separately; return the invalid ones with the validated columns and failed rules."""
    lake = Lake(spark, lake_root)
    trips = read_table(spark, data_dir, "trips")
    rules = read_trip_rules(trips, data_dir)
    quarantined, _ = run_concurrently(
        spark,
        lambda: lake.replace(QUARANTINED_TRIPS, filter_invalid_rows(trips, rules)),
        lambda: lake.replace("silver/trips_valid", filter_valid_rows(trips, rules)),
    )
    return quarantined.select("row_no", *VALIDATED_COLUMNS, FAILED_RULES)


def vendor_quality_scorecard(
    spark: SparkSession,
    data_dir: str,
    min_invalid: int = 5,
    factor: float = 2.0,
    prior_days: int = 7,
) -> DataFrame:
    """Compare each vendor's invalid trip rate per load day with its rate over the preceding ``prior_days`` days.

    A day raises an alert if it has at least ``min_invalid`` invalid trips and exceeds ``factor`` times the prior rate.
    """
    trips = read_table(spark, data_dir, "trips")
    validated = with_failed_rules(trips, read_trip_rules(trips, data_dir))
    daily_counts = validated.groupBy(
        "vendorid", to_date("loaded_at").alias("load_date")
    ).agg(
        count("*").alias("trip_count"),
        count_if(col(FAILED_RULES) != "").alias("invalid_count"),
    )
    prior_window = (
        Window.partitionBy("vendorid")
        .orderBy(unix_date("load_date"))
        .rangeBetween(-prior_days, -1)
    )
    rates = daily_counts.withColumns(
        {
            "invalid_rate": expr("invalid_count / trip_count"),
            "prior_rate": F.sum("invalid_count").over(prior_window)
            / F.sum("trip_count").over(prior_window),
        }
    )
    alert = (col("invalid_count") >= min_invalid) & (
        col("invalid_rate") > factor * col("prior_rate")
    )
    return rates.withColumn("alert", alert.eqNullSafe(True))
