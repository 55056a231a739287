"""Tests for zone job outputs, parameters and reruns, and for results that have no SQL equivalent."""

import csv
import json
from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path

import pytest

from stewardry.plans.zones import (
    calibration,
    deliveries,
    feed,
    full_run,
    golden,
    integrity,
    master,
    similar,
    splits,
)
from stewardry.plans.zones import equivalent_sql as sql
from stewardry.sources.scratch import materialize
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows, run_sql
from tests.folders import read_report, read_rows
from tests.mishaps import stopping_at
from tests.odd_rows import trip, update

ZONE_LOOKUP_CSV = """\
"LocationID","Borough","Zone","service_zone"
1,"Harbor","Lantern Market North","Port"
2,"Harbor","Lantern Market South","Port"
3,"Hills","Mill, Upper","Ring"
4,"Hills","Mill, Upper","Only on a copy"
5,"N/A","Open Sea","N/A"
6,"Unmapped","N/A","N/A"
"""


def read_exported_records(export_dir: str) -> list[dict[str, str]]:
    texts = (path.read_text() for path in Path(export_dir).glob("*.csv"))
    return [record for text in texts for record in csv.DictReader(text.splitlines())]


def get_raw_zone_names_by_id(data_dir: str) -> dict[int, str]:
    first_ids = {
        zone.zone_name: zone.locationid
        for zone in sorted(read_rows(data_dir, "zone_lookup"), reverse=True)
    }
    return {
        first_id: name
        for name, first_id in first_ids.items()
        if name not in (None, "", "N/A")
    }


def get_normalized_names_by_id(data_dir: str) -> dict[int, tuple[str, str]]:
    zones = sorted(read_rows(data_dir, "zone_lookup"))
    return {
        z.locationid: (
            brute_force.normalized(z.borough),
            brute_force.normalized(z.zone_name),
        )
        for z in zones
    }


def find_similar_name_pairs(names_by_id: dict[int, tuple[str, str]]) -> list[tuple]:
    by_borough = defaultdict(dict)
    for zone_id, (borough, name) in names_by_id.items():
        if name:
            by_borough[borough][zone_id] = name
    return [
        (id_a, id_b, borough, *rest)
        for borough, names in by_borough.items()
        for id_a, id_b, *rest in brute_force.edit_pairs(names, 0.85)
    ]


@pytest.fixture(params=["small_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_full_run_fuzzy_matching_shuffles_few_rows_per_name(
    spark, data_folder, shuffled_by_name_search
):
    names = [
        "Lantern Market North",
        "Lantern Market South",
        "Copper Wharf Landing",
        "Old Mill Commons",
    ]
    data_dir = data_folder(
        trips=[trip(1)],
        zone_lookup=[(i, "Harbor", name, "Port") for i, name in enumerate(names)],
    )
    assert (
        dict(collect_rows(full_run.zone_master_run(spark, data_dir)))["fuzzy_pairs"]
        == 1
    )
    assert 0 < sum(df.count() for df in shuffled_by_name_search) < 30 * len(names)


def test_integrity_check_does_not_shuffle_every_id_from_every_task(
    spark, lake, setting, monkeypatch
):
    def count_shuffled_rows(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        rows_written = metric.get().value() if metric.isDefined() else 0
        return rows_written + sum(
            count_shuffled_rows(children.apply(i)) for i in range(children.size())
        )

    def materialize_spy(df, label):
        df.collect()
        shuffle_counts.append(
            count_shuffled_rows(df._jdf.queryExecution().executedPlan())
        )
        return materialize(df, label)

    shuffle_counts, num_ids, num_tasks = [], 2000, 16
    setting("spark.sql.adaptive.enabled", False)
    monkeypatch.setattr(integrity, "materialize", materialize_spy)
    location_exprs = (
        f"id % {num_ids} AS pulocationid",
        f"nullif(id * 7 % {num_ids}, 0) AS dolocationid",
    )
    trips = spark.range(0, num_ids * num_tasks, numPartitions=num_tasks).selectExpr(
        *location_exprs
    )
    counts = integrity.check_integrity(
        trips, spark.range(5, num_ids + 3).toDF("locationid"), lake
    )
    assert_same_rows(counts, [(num_ids + 1, num_ids - 2, 6, 3, "ALERT")])
    assert 0 < sum(shuffle_counts) < 3 * num_ids


def test_full_run_from_csv_recovers_on_rerun(spark, data_folder, lake, tmp_path):
    (tmp_path / "zones.csv").write_text(ZONE_LOOKUP_CSV)
    trips_dir = data_folder(trips=[trip(1), trip(2, pulocationid=4, dolocationid=None)])
    args = (spark, trips_dir, lake.root, str(tmp_path / "zones.csv"))
    with stopping_at("review/similar_zone_names", 0):
        full_run.zone_master_run(*args)

    assert dict(collect_rows(full_run.zone_master_run(*args))) == {
        "source_zones": 6,
        "source_trips": 2,
        "duplicate_zones": 2,
        "master_zones": 5,
        "fuzzy_pairs": 1,
        "used_ids": 4,
        "orphan_ids": 2,
        "unused_zones": 3,
        "boroughs": 3,
        "service_zones": 2,
    }
    (export_file,) = Path(lake.path("exports/zone_master")).glob("*.csv")
    assert export_file.read_text().splitlines() == [
        "LocationID,Borough,Zone,service_zone",
        "1,Harbor,Lantern Market North,Port",
        "2,Harbor,Lantern Market South,Port",
        '3,Hills,"Mill, Upper",Ring',
        "5,,Open Sea,",
        "6,Unmapped,,",
    ]
    assert_same_rows(lake.read("review/orphan_ids"), [(4,), (None,)])
    assert_same_rows(spark.table("mdm.service_zones"), [("Port",), ("Ring",)])
    assert read_report(lake, "zone_master_export") == {"original": 6, "cleaned": 5}
    assert [
        zone["location_id"] for zone in read_report(lake, "master_tables")["preview"]
    ] == [1, 2, 3, 5, 6]


def test_fuzzy_matches_equal_brute_force(spark, data_dir):
    expected = {
        pair[2:5]: pair[5]
        for pair in brute_force.ratio_pairs(get_raw_zone_names_by_id(data_dir), 0.85)
    }
    actual = collect_rows(similar.zone_fuzzy_matches(spark, data_dir))
    assert_same_rows([pair[:3] for pair in actual], expected)
    assert all(
        pair.score == pytest.approx(expected[pair[:3]], abs=0.00050001)
        for pair in actual
    )


def test_approx_fuzzy_matches_have_high_recall_and_no_false_positives(
    spark, sample_dir
):
    expected = {
        pair[2:]
        for pair in brute_force.ratio_pairs(get_raw_zone_names_by_id(sample_dir), 0.85)
    }
    actual = set(collect_rows(similar.approx_fuzzy_matches(spark, sample_dir)))
    assert actual <= expected
    assert len(actual) >= 0.95 * len(expected) > 0


def test_blocked_fuzzy_matches_equal_brute_force_per_borough(spark, data_dir):
    first_ids = {
        name_key: zone_id
        for zone_id, name_key in reversed(get_normalized_names_by_id(data_dir).items())
    }
    expected = find_similar_name_pairs(
        {zone_id: name_key for name_key, zone_id in first_ids.items()}
    )
    assert_same_rows(similar.zone_fuzzy_blocked(spark, data_dir), expected)


def test_review_groups_are_connected_components_of_similar_names(spark, data_dir):
    names_by_id = get_normalized_names_by_id(data_dir)
    group_ids = brute_force.components(
        names_by_id, [pair[:2] for pair in find_similar_name_pairs(names_by_id)]
    )
    sizes = Counter(group_ids.values())
    variants = Counter(
        group
        for group, _ in {
            (group, names_by_id[zone_id]) for zone_id, group in group_ids.items()
        }
    )
    expected = [
        (zone_id, group, sizes[group], variants[group])
        for zone_id, group in group_ids.items()
    ]
    assert_same_rows(similar.zone_review_groups(spark, data_dir), expected)


def test_golden_records_apply_custom_survivorship_rules_and_write_audit_trail(
    spark, data_folder, lake
):
    zones = [
        (1, "Harbor", "Old Quay", "Port"),
        (2, "Hills", "old quay.", None),
        (3, "Hills", "Mill", None),
    ]
    rules = {"locationid": "MAXIMUM", "zone_name": "FIRST"}
    records = golden.zone_golden_records(
        spark, data_folder(zone_lookup=zones), lake.root, ["zone_name"], rules
    )
    assert_same_rows(records, [("old quay", 2, "Old Quay", 2), ("mill", 3, "Mill", 1)])
    assert {
        record["locationid"]
        for record in read_exported_records(lake.path("exports/golden_zones"))
    } == {"2", "3"}
    assert_same_rows(
        lake.read("audit/golden_zone_values").filter("chosen").select("value"),
        [("2",), ("Old Quay",)],
    )
    assert read_report(lake, "zone_merge")["duplicates_merged"] == 1


def test_lineage_log_and_merged_ids_cover_only_merged_keys(spark, data_folder, lake):
    data_dir = data_folder(
        zone_lookup=[
            (7, "Hills", "Mill", None),
            (8, "Hills", "MILL", "Ring"),
            (9, None, "x", None),
        ]
    )
    golden.zone_golden_lineage(spark, data_dir, lake.root)
    golden.zone_merge_report(spark, data_dir, lake.root)
    logs = Path(lake.path("audit/golden_zone_lineage")).glob("*.json")
    (record,) = (
        json.loads(line) for log in logs for line in log.read_text().splitlines()
    )
    assert record["lineage"]["locationid"] == {
        "value": 7,
        "rule": "MINIMUM",
        "source_id": 7,
        "alternatives": [7, 8],
    }
    assert_same_rows(lake.read("audit/merged_zone_ids"), [(7, 7), (7, 8)])


def test_integrity_check_succeeds_without_orphan_ids(spark, data_folder):
    data_dir = data_folder(
        trips=[trip(1)],
        zone_lookup=[(i, "Hills", f"Mill {i}", None) for i in (1, 2, 3)],
    )
    assert_same_rows(
        integrity.zone_integrity_report(spark, data_dir), [(2, 3, 0, 1, "SUCCESS")]
    )


def test_reports_use_documented_sort_order(spark, odd_dir):
    counts = [
        row.zone_count
        for row in collect_rows(master.borough_value_counts(spark, odd_dir))
    ]
    names = [
        row.zone_name
        for row in collect_rows(master.zone_duplicate_report(spark, odd_dir))
    ]
    assert counts == sorted(counts, reverse=True)
    assert names == sorted(names, key=lambda name: (name is None, name or ""))


def test_delivered_file_is_ingested_exactly_once_after_failure(
    spark, empty_dir, lake, tmp_path
):
    landing_dir = tmp_path / "deliveries"
    landing_dir.mkdir()
    # The malformed line is synthetic test data.
    (landing_dir / "first.csv").write_text(
        'LocationID,Borough,Zone,service_zone\n1,"open,b,c\n2,Hills,Mill,N/A\n'
    )
    with stopping_at(deliveries.REJECTED_LINES, 0):
        deliveries.zones_bronze_ingest(spark, empty_dir, lake.root, str(landing_dir))
    (landing_dir / "second.csv").write_text(
        "LocationID,Borough,Zone,service_zone\n2,Hills,Mill,Ring\n"
    )
    for _ in range(2):
        deliveries.zones_bronze_ingest(spark, empty_dir, lake.root, str(landing_dir))

    bronze_df = lake.read(deliveries.BRONZE_ZONES).select(
        "file_name", "locationid", "service_zone"
    )
    assert_same_rows(bronze_df, [("first.csv", 2, None), ("second.csv", 2, "Ring")])
    rejected_df = lake.read(deliveries.REJECTED_LINES).drop("line_id", "delivery")
    assert_same_rows(rejected_df, [("first.csv", 2, '1,"open,b,c')])


def test_modified_file_with_same_name_is_a_new_delivery(
    spark, empty_dir, lake, tmp_path
):
    landing_dir = tmp_path / "deliveries"
    landing_dir.mkdir()
    for name in ("Mill", "Quay", "Mill"):
        (landing_dir / "zones.csv").write_text(
            f"LocationID,Borough,Zone,service_zone\n2,Hills,{name},Ring\n"
        )
        stored = collect_rows(
            deliveries.zones_bronze_ingest(
                spark, empty_dir, lake.root, str(landing_dir)
            )
        )
    assert (
        sorted(row.zone_name for row in stored) == ["Mill", "Quay"]
        and len({row.line_id for row in stored}) == 2
    )


def test_new_or_late_update_reprocesses_only_its_feed_range(spark, data_folder, lake):
    ranges = []
    for ids in ([1, 3, 5, 8], [1, 3, 5, 8, 8], [1, 3, 5, 8, 9], [1, 2, 3, 5, 8, 9]):
        data_dir = data_folder(
            zone_updates=[update(i, i, zone_name=f"Mill {i}") for i in ids]
        )
        records = feed.golden_records_incremental(spark, data_dir, lake.root)
        ranges.append(
            lake.table("master/zones_current")
            .commit()
            .details["load"][0]
            .partition(":")[0]
        )
    assert ranges == [f"updates up to {end}" for end in (8, 8, 9, 4)]
    assert lake.table("master/zones_current").commit().version == 4
    assert_same_rows(records.select("locationid"), zip(ids))
    assert_same_rows(
        lake.read("master/golden_zones_current"), records.drop("previous_id")
    )


def test_split_remaps_trips_is_logged_once_and_persists_after_request_is_removed(
    spark, data_folder, lake
):
    zones = [
        (1, "Hills", "Mill", "Ring"),
        (2, "hills", "Mill!", "Port"),
        (3, "HILLS", "mill", None),
    ]
    tables = {
        "zone_lookup": zones,
        "trips": [trip(1), trip(2, pulocationid=3, dolocationid=404)],
    }
    dir_with_splits = data_folder(
        **tables,
        zone_splits=[(7, 1, None), (7, 2, None), (8, 1, None), (8, None, None)],
    )
    with stopping_at(splits.STEWARDED_TRIPS, 1):
        splits.zone_unmerge(spark, dir_with_splits, lake.root)
    for data_dir in (dir_with_splits, data_folder(**tables)):
        assert_same_rows(
            splits.zone_unmerge(spark, data_dir, lake.root),
            [
                (1, 1, 8, "Hills", "Mill", "Ring", 1, 1, 0),
                (2, 1, 7, "hills", "Mill!", "Port", 1, 0, 1),
                (3, 1, None, "HILLS", "mill", None, 1, 1, 0),
            ],
        )
    assert_same_rows(
        lake.read(splits.ZONE_REASSIGNMENTS), [(2, 1, 2, 7), (3, 1, 3, None)]
    )
    assert_same_rows(
        lake.read(splits.STEWARDED_TRIPS),
        [(*tables["trips"][0], 1, 2), (*tables["trips"][1], 3, None)],
    )
    assert lake.table(splits.STEWARDED_TRIPS).commit().version == 1


def test_out_of_order_upsert_does_not_restore_deleted_zone(spark, data_folder, lake):
    zones = [(1, "Harbor", "Old Quay", None), (2, "Hills", "Mill", None)]
    deletion = update(1, 1, "delete", updated_at=datetime(2025, 7, 2))
    late_upsert = update(2, 1, zone_name="Revived", updated_at=datetime(2025, 7, 1))
    for updates in ([deletion], [deletion, late_upsert]):
        current_df = feed.zone_master_upsert(
            spark, data_folder(zone_lookup=zones, zone_updates=updates), lake.root
        )
        assert_same_rows(current_df, [(2, "Hills", "Mill", None, None)])


def test_golden_records_recover_from_partially_committed_batch(spark, odd_dir, lake):
    with stopping_at("master/golden_zones_current", 2):
        feed.golden_records_incremental(spark, odd_dir, lake.root, batches=3)
    records = feed.golden_records_incremental(spark, odd_dir, lake.root, batches=3)
    assert_matches_sql(records, odd_dir, sql.CURRENT_GOLDEN_RECORDS)

    version = lake.table("master/golden_zones_current").commit().version
    feed.golden_records_incremental(spark, odd_dir, lake.root, batches=3)
    assert lake.table("master/golden_zones_current").commit().version == version == 3


def test_master_deduplication_is_idempotent(spark, odd_dir, data_folder):
    _, deduped_rows = run_sql(odd_dir, sql.EXACT_MASTER)
    assert_same_rows(
        master.zone_dedup_export(spark, data_folder(zone_lookup=deduped_rows)),
        deduped_rows,
    )


def test_match_rules_are_evaluated_against_latest_labels_for_known_records(
    spark, data_folder
):
    zones = [
        (1, "Harbor", "Lantern Market North", None),
        (2, "harbor", "LANTERN MARKET NORTH", None),
        (3, "Harbor", "Lantern Market South", None),
        (4, "Harbor", "N/A", None),
        (5, "Harbor", None, None),
    ]
    labeled_pairs = [
        (1, 2, False),
        (2, 1, True),
        (1, 3, False),
        (4, 5, False),
        (1, 404, True),
        (2, 3, None),
    ]
    reviews = [(review_id, *pair, None) for review_id, pair in enumerate(labeled_pairs)]
    data_dir = data_folder(zone_lookup=zones, match_reviews=reviews)
    assert_same_rows(
        calibration.match_rule_evaluation(spark, data_dir, thresholds=[0.9, 1]),
        [
            ("ratio", 0.9, 3, 1, 1, 0, 0.0, 0.0),
            ("ratio", 1.0, 3, 1, 0, 0, None, 0.0),
            ("edit", 0.9, 3, 1, 2, 1, 0.5, 1.0),
            ("edit", 1.0, 3, 1, 1, 1, 1.0, 1.0),
        ],
    )
