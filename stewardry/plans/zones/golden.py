"""Golden zone records: records with the same normalised name and borough are merged field by field."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from stewardry.functions.numbers import sum_counts
from stewardry.functions.text import blank_to_null, match_key, normalize
from stewardry.operators.dedup import duplicate_pairs, with_duplicate_group_stats
from stewardry.operators.joins import salted_lookup
from stewardry.operators.profiling import count_true
from stewardry.operators.survivorship import (
    SurvivorshipRule,
    SurvivorshipRules,
    golden_records,
    merge_records,
    nested_lineage,
    aggregate_field_values,
    value_lineage,
)
from stewardry.session import run_concurrently
from stewardry.sources.csv_files import write_csv
from stewardry.sources.lake import Lake
from stewardry.sources.scratch import materialize
from stewardry.sources.tables import (
    ZONE_TEXT_COLUMNS,
    read_table,
    read_zones,
    with_missing_as_null,
)

MATCH_FIELDS = ("zone_name", "borough")

# Default survivorship policy: the smallest id, the most complete spelling, and the most frequent service zone.
ZONE_SURVIVORSHIP_RULES = {
    "locationid": SurvivorshipRule.MINIMUM,
    "borough": SurvivorshipRule.MOST_COMPLETE,
    "zone_name": SurvivorshipRule.MOST_COMPLETE,
    "service_zone": SurvivorshipRule.MOST_FREQUENT,
}

MATCH_KEY_COLUMNS = ["match_key"]
CROSSWALK = "master/zone_crosswalk"


def with_match_key(
    zones: DataFrame, match_fields: Sequence[str] = MATCH_FIELDS
) -> DataFrame:
    """Add match_key, the normalised match fields joined by '|'."""
    return zones.withColumn("match_key", match_key(*match_fields))


def tally_zone_values(
    keyed_zones: DataFrame, rules: SurvivorshipRules = ZONE_SURVIVORSHIP_RULES
) -> DataFrame:
    """Aggregate the candidate field values for each match key."""
    return aggregate_field_values(
        keyed_zones, MATCH_KEY_COLUMNS, list(rules), "locationid"
    )


def golden_zones(keyed_zones: DataFrame) -> DataFrame:
    """Return one golden record per match key under the default survivorship rules, with source_count."""
    return merge_records(
        keyed_zones, MATCH_KEY_COLUMNS, ZONE_SURVIVORSHIP_RULES, "locationid"
    )


def standardized_zones(zones: DataFrame) -> DataFrame:
    """Return one record per match key with normalised text, the smallest id and the most frequent service zone."""
    normalized = zones.select(
        "locationid", *(normalize(field).alias(field) for field in ZONE_TEXT_COLUMNS)
    )
    keyed_zones = normalized.withColumns(
        {
            "match_key": concat_ws("|", *MATCH_FIELDS),
            **{field: blank_to_null(col(field)) for field in ZONE_TEXT_COLUMNS},
        }
    )
    keys = [*MATCH_KEY_COLUMNS, *MATCH_FIELDS]
    rules = {
        "locationid": SurvivorshipRule.MINIMUM,
        "service_zone": SurvivorshipRule.MOST_FREQUENT,
    }
    golden = merge_records(keyed_zones, keys, rules, "locationid")
    return golden.select("match_key", "locationid", *ZONE_TEXT_COLUMNS, "source_count")


def crosswalk(zones: DataFrame, at_least: int = 1) -> DataFrame:
    """Return source_id, match_key, golden_id and retired for records in groups of size ``at_least`` or more."""
    grouped = with_duplicate_group_stats(
        with_match_key(zones).select("locationid", *MATCH_KEY_COLUMNS),
        MATCH_KEY_COLUMNS,
        "locationid",
        at_least,
    )
    return grouped.selectExpr(
        "locationid AS source_id",
        *MATCH_KEY_COLUMNS,
        "first_id AS golden_id",
        "locationid != first_id AS retired"
    )


def join_pickup_dropoff_zones(
    trips: DataFrame, zone_lookup: DataFrame, pickup_column: str, dropoff_column: str
) -> DataFrame:
    """Left-join a (zone id, value) lookup on the pickup and dropoff ids. The joins are salted to handle skew."""
    for join_key, output_column in (
        ("pulocationid", pickup_column),
        ("dolocationid", dropoff_column),
    ):
        trips = salted_lookup(
            trips,
            zone_lookup.toDF(join_key, output_column),
            [join_key],
            "row_no",
            "left",
        )
    return trips


def unpivot_field_updates(updates: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate the feed's upserts and unpivot them to update_id, locationid, ``extra_columns``, field and value."""
    id_columns = ["update_id", "locationid", *extra_columns]
    upserts = (
        updates.filter("op = 'upsert' AND locationid IS NOT NULL")
        .select(*id_columns, *ZONE_TEXT_COLUMNS)
        .distinct()
    )
    return with_missing_as_null(upserts).unpivot(
        id_columns, list(ZONE_TEXT_COLUMNS), "field", "value"
    )


def summarize_merge(value_stats: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row of merge metrics. A conflict is a group with more than one distinct service zone."""
    group_stats = value_stats.groupBy(*MATCH_KEY_COLUMNS).agg(
        F.sum(when(col("field_name") == fields[0], col("occurrences"))).alias(
            "records"
        ),
        F.sum(
            col("occurrences")
            * count_true([col(field).isNotNull() for field in fields])
        ).alias("filled_before"),
        count_true([count(field) > 0 for field in fields]).alias("filled_after"),
        (count("service_zone") > 1 if "service_zone" in fields else lit(False)).alias(
            "conflict"
        ),
    )
    record_count = sum_counts("records")
    percent_per_field = 100 / len(fields)
    return group_stats.agg(
        record_count.alias("source_records"),
        count("*").alias("golden_records"),
        (record_count - count("*")).alias("duplicates_merged"),
        count_if(col("records") > 1).alias("merged_groups"),
        coalesce(F.max("records"), lit(0)).alias("largest_group"),
        count_if("conflict").alias("conflict_groups"),
        (F.sum("filled_before") * percent_per_field / F.sum("records")).alias(
            "completeness_before"
        ),
        (avg("filled_after") * percent_per_field).alias("completeness_after"),
    )


def zone_golden_records(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    match_fields: Sequence[str] = MATCH_FIELDS,
    rules: SurvivorshipRules = ZONE_SURVIVORSHIP_RULES,
) -> DataFrame:
    """Merge duplicate zones into golden records, and write a CSV export, a lineage log and a merge report.

    ``rules`` maps each output field to its survivorship rule. The fields of one golden record may come from
    different source records.
    """
    lake = Lake(spark, lake_root)
    value_stats = materialize(
        tally_zone_values(
            with_match_key(read_zones(spark, data_dir), match_fields), rules
        ),
        "tallies",
    )
    golden = lake.replace(
        "master/golden_zones", golden_records(value_stats, MATCH_KEY_COLUMNS, rules)
    )
    run_concurrently(
        spark,
        lambda: write_csv(golden, lake.path("exports/golden_zones")),
        lambda: lake.replace(
            "audit/golden_zone_values",
            value_lineage(value_stats, golden, MATCH_KEY_COLUMNS, rules),
        ),
        lambda: lake.report(
            "zone_merge", **summarize_merge(value_stats, list(rules)).first().asDict()
        ),
    )
    return golden


def zone_golden_lineage(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Build the lineage of merged zones: each field's surviving value, rule, source and alternatives.

    The log is written as JSON, one nested record per merged key, and returned with one row per key and field. A
    record lists every id in its group; ``zone_value_lineage`` returns the same information in rows of bounded size.
    """
    lineage = nested_lineage(
        tally_zone_values(with_match_key(read_zones(spark, data_dir))),
        MATCH_KEY_COLUMNS,
        ZONE_SURVIVORSHIP_RULES,
    )
    path = Lake(spark, lake_root).path("audit/golden_zone_lineage")
    lineage.write.json(path, mode="overwrite", ignoreNullFields=False)

    def build_lineage_struct(field: str) -> Column:
        field_lineage = col("lineage")[field]
        return struct(
            lit(field).alias("field_name"),
            field_lineage["rule"].alias("rule_name"),
            "source_count",
            field_lineage["value"].cast("string").alias("chosen_value"),
            field_lineage["source_id"].alias("source_id"),
            field_lineage["alternatives"].cast("array<string>").alias("alternatives"),
        )

    stored_lineage = spark.read.json(path, schema=lineage.schema, mode="FAILFAST")
    return stored_lineage.select(
        *MATCH_KEY_COLUMNS,
        inline(array(*map(build_lineage_struct, ZONE_SURVIVORSHIP_RULES)))
    )


def zone_value_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per candidate value in a merge: field, rule, first source, occurrences and whether it survived."""
    value_stats = tally_zone_values(with_match_key(read_zones(spark, data_dir)))
    return value_lineage(
        value_stats,
        golden_records(value_stats, MATCH_KEY_COLUMNS, ZONE_SURVIVORSHIP_RULES),
        MATCH_KEY_COLUMNS,
        ZONE_SURVIVORSHIP_RULES,
    )


def zone_merge_report(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Summarise the merge (record counts, conflicts, completeness) and store the ids merged per golden id."""
    zones = read_zones(spark, data_dir)
    merged_ids = crosswalk(zones, at_least=2).select("golden_id", "source_id")
    Lake(spark, lake_root).replace("audit/merged_zone_ids", merged_ids)
    return summarize_merge(
        tally_zone_values(with_match_key(zones)), list(ZONE_SURVIVORSHIP_RULES)
    )


def zone_id_crosswalk(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Map every zone id to its golden id, so that existing references still resolve after a merge."""
    return Lake(spark, lake_root).replace(
        CROSSWALK, crosswalk(read_zones(spark, data_dir))
    )


def trips_golden_remap(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Store all trips with both golden and original zone ids; an unknown or null id is flagged as unresolved."""
    lake = Lake(spark, lake_root)
    golden_ids = lake.replace(CROSSWALK, crosswalk(read_zones(spark, data_dir)))
    zone_lookup = golden_ids.select("source_id", "golden_id")
    trips = join_pickup_dropoff_zones(
        read_table(spark, data_dir, "trips"), zone_lookup, "golden_pu", "golden_do"
    )
    flagged_trips = trips.selectExpr(
        "*",
        "coalesce(golden_pu != pulocationid OR golden_do != dolocationid, false) AS remapped",
        "golden_pu IS NULL OR golden_do IS NULL AS unresolved",
    )
    stored_trips = lake.replace("silver/trips_golden", flagged_trips)
    return stored_trips.select(
        "row_no", "golden_pu", "golden_do", "remapped", "unresolved"
    )


def zone_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of named zone records with the same match key, and whether their raw match fields are equal.

    A group of k duplicates produces k(k-1)/2 rows. ``zone_id_crosswalk`` represents the same grouping in k rows.
    """
    named_zones = with_match_key(read_zones(spark, data_dir)).filter(
        "NOT startswith(match_key, '|')"
    )
    pairs = duplicate_pairs(
        named_zones.select("match_key", "locationid", *MATCH_FIELDS),
        "match_key",
        "locationid",
    )
    return pairs.selectExpr(
        "least(locationid_a, locationid_b) AS id_a",
        "greatest(locationid_a, locationid_b) AS id_b",
        "match_key",
        "zone_name_a <=> zone_name_b AND borough_a <=> borough_b AS identical",
    )


def zone_survivorship_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the values that the seven survivorship rules select from each zone's upserts, to help choose a policy."""
    field_updates = unpivot_field_updates(
        read_table(spark, data_dir, "zone_updates"), "updated_at"
    )
    rules_by_column = {
        "minimum_value": SurvivorshipRule.MINIMUM,
        "maximum_value": SurvivorshipRule.MAXIMUM,
        "most_complete": SurvivorshipRule.MOST_COMPLETE,
        "most_frequent": SurvivorshipRule.MOST_FREQUENT,
        "most_recent": SurvivorshipRule.MOST_RECENT,
        "first_seen": SurvivorshipRule.FIRST,
        "last_seen": SurvivorshipRule.LAST,
    }
    surviving_values = (
        rule.winner("value")["value"].alias(name)
        for name, rule in rules_by_column.items()
    )
    return (
        aggregate_field_values(
            field_updates,
            ["locationid", "field"],
            ["value"],
            "update_id",
            recency="updated_at",
        )
        .groupBy("locationid", "field")
        .agg(*surviving_values, count("value").alias("distinct_values"))
        .withColumnRenamed("field", "field_name")
    )
