"""Compare each SQL-expressible job with its equivalent SQL on sample, edge-case and empty tables."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from stewardry.plans.glucose import equivalent_sql as glucose_sql
from stewardry.plans.glucose import patients, series
from stewardry.plans.governance import dictionary, layout, retention
from stewardry.plans.governance import equivalent_sql as governance_sql
from stewardry.plans.lake import equivalent_sql as lake_sql
from stewardry.plans.lake import incremental, layers, versions
from stewardry.plans.trips import codes, corrections, estimates, flows, quality
from stewardry.plans.trips import equivalent_sql as trips_sql
from stewardry.plans.zones import (
    calibration,
    deliveries,
    feed,
    golden,
    integrity,
    master,
    splits,
)
from stewardry.plans.zones import equivalent_sql as zones_sql
from stewardry.streaming import equivalent_sql as streaming_sql
from stewardry.streaming import glucose as glucose_streams
from stewardry.streaming import trips as trips_streams
from stewardry.streaming import zones as zones_streams
from tests.comparing import assert_matches_sql

EQUIVALENT_SQL = {
    deliveries.zones_bronze_ingest: zones_sql.PARSED_ZONE_LINES,
    deliveries.zone_delivery_changes: zones_sql.DELIVERY_EFFECTS,
    feed.zone_master_upsert: zones_sql.CURRENT_ZONES,
    feed.golden_records_incremental: zones_sql.CURRENT_GOLDEN_RECORDS,
    feed.trips_final_zone_remap: zones_sql.TRIPS_WITH_FINAL_ZONES,
    splits.zone_unmerge: zones_sql.GOLDEN_RECORDS_AFTER_SPLITS,
    feed.zone_history: zones_sql.VALIDITY_PERIODS,
    feed.trips_zone_as_of: zones_sql.ZONES_AT_PICKUP,
    feed.zone_successor_resolution: zones_sql.FINAL_SUCCESSORS,
    golden.zone_golden_records: zones_sql.GOLDEN_RECORDS,
    golden.zone_golden_lineage: zones_sql.GOLDEN_LINEAGE,
    golden.zone_value_lineage: zones_sql.CANDIDATE_VALUES,
    golden.zone_merge_report: zones_sql.MERGE_SUMMARY,
    golden.zone_id_crosswalk: zones_sql.ID_CROSSWALK,
    golden.trips_golden_remap: zones_sql.REMAPPED_TRIPS,
    golden.zone_duplicate_pairs: zones_sql.DUPLICATE_PAIRS,
    golden.zone_survivorship_rules: zones_sql.SURVIVORS_BY_RULE,
    integrity.zone_integrity_report: zones_sql.INTEGRITY_COUNTS,
    integrity.orphan_location_ids: zones_sql.ORPHAN_IDS,
    integrity.unused_master_zones: zones_sql.UNUSED_ZONES,
    master.zone_dedup_export: zones_sql.EXACT_MASTER,
    master.zone_duplicate_report: zones_sql.EXACT_DUPLICATES,
    master.master_tables_publish: zones_sql.MASTER_TABLES,
    master.borough_value_counts: zones_sql.BOROUGH_COUNTS,
    master.zone_completeness_scores: zones_sql.COMPLETENESS_SCORES,
    calibration.source_system_agreement: zones_sql.SOURCE_AGREEMENT,
    codes.master_code_tables: trips_sql.CODES_IN_USE,
    codes.trip_code_drift: trips_sql.CODE_DRIFT,
    corrections.correction_validation: trips_sql.CORRECTION_VERDICTS,
    corrections.fare_reversal_matching: trips_sql.REVERSAL_PAIRS,
    estimates.approx_frequent_routes: trips_sql.FREQUENT_ROUTES,
    flows.borough_flow_matrix: trips_sql.BOROUGH_FLOWS,
    flows.top_zones_per_borough: trips_sql.TOP_ZONES,
    quality.trip_quality_report: trips_sql.RULE_VIOLATIONS,
    quality.trip_quarantine: trips_sql.FAILING_TRIPS,
    quality.vendor_quality_scorecard: trips_sql.VENDOR_SCORECARD,
    incremental.daily_metrics_restatement: lake_sql.RESTATED_DAYS,
    incremental.lake_corrections_refresh: lake_sql.GOLD_BEFORE_AND_AFTER,
    layers.silver_trips_cleaned: lake_sql.CLEANED_TRIPS,
    layers.silver_zones_standardized: lake_sql.STANDARDIZED_ZONES,
    layers.gold_daily_metrics: lake_sql.DAILY_METRICS,
    layers.gold_zone_analytics: lake_sql.ZONE_ANALYTICS,
    layers.lake_full_build: lake_sql.LAKE_ROW_COUNTS,
    layers.layer_reconciliation: lake_sql.LAYER_RECONCILIATION,
    versions.trips_bronze_convert: lake_sql.BRONZE_COPY,
    versions.trips_time_travel: lake_sql.VERSIONS_BY_LOAD,
    versions.trips_corrections_merge: lake_sql.CORRECTED_TRIPS,
    versions.trips_version_diff: lake_sql.CORRECTION_EFFECTS,
    dictionary.source_column_profile: governance_sql.COLUMN_PROFILES,
    dictionary.dictionary_coverage: governance_sql.DICTIONARY_COVERAGE,
    dictionary.trip_reference_discovery: governance_sql.REFERENCE_FITS,
    dictionary.trips_restricted_export: governance_sql.RESTRICTED_TRIPS,
    retention.trip_retention_purge: governance_sql.PURGED_TRIPS,
    retention.dictionary_retention_purge: governance_sql.TRIPS_PURGED_BY_DICTIONARY,
    retention.lake_object_expiry: governance_sql.OBJECT_EXPIRY,
    retention.lake_tag_audit: governance_sql.TAG_AUDIT,
    layout.lake_layout_audit: governance_sql.FOLDER_INVENTORY,
    patients.patient_glucose_stats: glucose_sql.PATIENT_STATS,
    patients.gender_glucose_stats: glucose_sql.GENDER_STATS,
    patients.glucose_rank_by_gender: glucose_sql.READING_RANKS,
    patients.patient_daily_peak_rank: glucose_sql.DAILY_PEAK_RANKS,
    patients.patient_food_log: glucose_sql.FOOD_LOG,
    patients.patient_integrity_report: glucose_sql.PATIENT_INTEGRITY,
    patients.patient_golden_records: glucose_sql.GOLDEN_PATIENTS,
    patients.gender_day_profile: glucose_sql.HOURLY_PERCENTILES,
    series.patient_daily_summary: glucose_sql.DAILY_SUMMARIES,
    series.meal_glucose_response: glucose_sql.MEAL_RESPONSES,
    series.glucose_excursion_episodes: glucose_sql.EXCURSION_EPISODES,
    glucose_streams.stream_glucose_alerts: streaming_sql.GLUCOSE_ALERTS,
    glucose_streams.stream_sensor_sessions: streaming_sql.SENSOR_SESSIONS,
    trips_streams.stream_trips_bronze: streaming_sql.INGESTED_PER_DAY,
    trips_streams.stream_trips_cleaned: streaming_sql.DISTINCT_VALID_TRIPS,
    trips_streams.stream_hourly_metrics: streaming_sql.HOURLY_METRICS,
    trips_streams.stream_orphan_alerts: streaming_sql.ORPHAN_USAGE,
    trips_streams.stream_correction_matching: streaming_sql.MATCHED_CORRECTIONS,
    zones_streams.stream_golden_zones: streaming_sql.LATEST_ZONE_FIELDS,
}


def check(spark: SparkSession, job: Callable, data_dir: str) -> None:
    result = job(spark, data_dir)
    assert_matches_sql(result, data_dir, EQUIVALENT_SQL[job])
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )


@pytest.fixture(scope="module", params=["small_dir", "odd_dir", "empty_dir"])
def checks(spark, request) -> Iterator[dict[Callable, Future]]:
    """Run the selected checks on one dataset concurrently, since query planning dominates runtime on small tables."""
    data_dir = request.getfixturevalue(request.param)
    selected = dict.fromkeys(
        item.callspec.params["job"]
        for item in request.session.items
        if item.path == request.path
    )
    with ThreadPoolExecutor(4) as pool:
        yield {job: pool.submit(check, spark, job, data_dir) for job in selected}


@pytest.mark.parametrize("job", EQUIVALENT_SQL, ids=lambda job: job.__name__)
def test_job_matches_equivalent_sql_and_avoids_expensive_operators(checks, job):
    checks[job].result()
