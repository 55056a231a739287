"""Validation of manually entered trip corrections and matching of fare reversals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from stewardry.functions.times import parse_strict_timestamp
from stewardry.operators.dedup import keep_last
from stewardry.operators.joins import lookup, materialize_for_join
from stewardry.operators.ranking import with_row_number
from stewardry.plans.trips.quality import VALIDATED_COLUMNS
from stewardry.sources.lake import Lake
from stewardry.sources.scratch import materialize
from stewardry.sources.tables import DROPOFF, PICKUP, read_table

_VERDICT_SQL = """
    CASE
        WHEN op IS NULL OR op NOT IN ('upsert', 'delete') THEN 'bad_op'
        WHEN row_no IS NULL THEN 'no_row'
        WHEN op = 'delete' THEN 'ok'
        WHEN pickup_at IS NULL THEN 'bad_pickup'
        WHEN dropoff_at IS NULL THEN 'bad_dropoff'
        WHEN dropoff_at <= pickup_at THEN 'bad_order'
        WHEN fare_amount IS NULL OR fare_amount < 0 THEN 'bad_fare'
        ELSE 'ok'
    END
"""


def with_verdict(corrections: DataFrame) -> DataFrame:
    """Add the parsed pickup_at and dropoff_at timestamps and a verdict: 'ok' or the first failed check."""
    parsed = {
        "pickup_at": parse_strict_timestamp(col(PICKUP)),
        "dropoff_at": parse_strict_timestamp(col(DROPOFF)),
    }
    return corrections.withColumns(parsed).withColumn("verdict", expr(_VERDICT_SQL))


def quarantine_corrections(validated: DataFrame, lake: Lake) -> None:
    """Write the distinct rejected corrections to quarantine, with their raw text and verdict."""
    lake.replace(
        "quarantine/trip_corrections", validated.filter("verdict != 'ok'").distinct()
    )


def get_latest_valid_corrections(validated: DataFrame) -> DataFrame:
    """Return the latest valid correction for each trip: row_no, the new values, correction_id and is_delete."""
    accepted = validated.filter("verdict = 'ok'").withColumns(
        {PICKUP: col("pickup_at"), DROPOFF: col("dropoff_at")}
    )
    changes = accepted.selectExpr(
        "row_no",
        *VALIDATED_COLUMNS,
        "correction_id",
        "issued_at",
        "op = 'delete' AS is_delete"
    )
    return keep_last(changes, ["row_no"], ["issued_at", "correction_id"]).drop(
        "issued_at"
    )


def correction_validation(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Parse timestamps and validate each correction, quarantining invalid ones instead of failing the job."""
    validated = with_verdict(read_table(spark, data_dir, "trip_corrections"))
    quarantine_corrections(validated, Lake(spark, lake_root))
    return validated.select(
        "correction_id", "pickup_at", "dropoff_at", "verdict"
    ).distinct()


def fare_reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each negative fare to the trip it reverses; a null original_row_no means it needs billing review.

    Among trips with the same vendor, timestamps, zones and amount, the k-th reversal matches the k-th original.
    """
    match_key = ["vendorid", PICKUP, DROPOFF, "pulocationid", "dolocationid", "amount"]
    trips = read_table(spark, data_dir, "trips").filter("fare_amount != 0")
    fares = trips.selectExpr(
        "row_no",
        *match_key[:-1],
        "abs(fare_amount) AS amount",
        "fare_amount < 0 AS is_reversal"
    )
    reversal_keys = materialize_for_join(
        fares.filter("is_reversal").select(*match_key).distinct()
    )
    candidates = materialize(
        lookup(fares, reversal_keys, match_key, "left_semi"), "reversals"
    )
    pairs = (
        with_row_number(candidates, [*match_key, "is_reversal"], "row_no", "turn")
        .groupBy(*match_key, "turn")
        .agg(
            expr("max(row_no) FILTER (WHERE is_reversal) AS row_no"),
            expr("max(row_no) FILTER (WHERE NOT is_reversal) AS original_row_no"),
        )
    )
    return pairs.dropna(subset="row_no").selectExpr(
        "row_no", "-amount AS fare_amount", "original_row_no"
    )
