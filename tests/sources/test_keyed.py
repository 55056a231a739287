from pyspark.sql import functions as F

from stewardry.sources.keyed import KeyedTable
from stewardry.sources.versioned import REMOVED, Load
from tests.comparing import assert_same_rows

SCHEMA = "id int, size bigint"


def test_last_write_wins_before_and_after_compaction(lake, frame):
    table = KeyedTable(lake.spark, lake.path("things"), ["id"], fan_in=2)
    table.upsert(frame(SCHEMA, [(1, 10), (2, 20), (None, 30)]), Load("first"))
    table.upsert(
        frame(f"{SCHEMA}, {REMOVED} boolean", [(1, None, True), (None, 31, False)])
    )
    assert_same_rows(table.read(), [(2, 20), (None, 31)])

    table.upsert(frame(SCHEMA, [(2, 21)]))
    assert [commit.operation for commit in table.table.commits()] == [
        "APPEND",
        "COMPACT",
        "APPEND",
        "APPEND",
    ]
    table.upsert(frame(SCHEMA, [(1, 10)]), Load("first"))
    assert_same_rows(table.read(), [(2, 21), (None, 31)])
    assert_same_rows(
        table.read(matching=frame("id int", [(1,), (2,)]), version=0),
        [(1, 10), (2, 20)],
    )


def test_replace_matching_writes_only_changed_rows(lake, frame):
    table = lake.keyed_table("things", ["id"])
    table.upsert(frame(SCHEMA, [(1, 10), (2, 20), (3, 30), (4, 40)]))
    table.replace_matching(
        frame("id int", [(1,), (2,), (3,)]),
        frame(SCHEMA, [(1, 10), (2, 21)]),
        Load("next"),
    )
    assert_same_rows(table.read(), [(1, 10), (2, 21), (4, 40)])
    assert lake.rows_written("things") == 2


def test_accumulate_applies_each_load_exactly_once(lake, frame):
    table = lake.keyed_table("totals", ["id"])
    for sequence in (0, 1, 1, 0):
        table.accumulate(
            frame(SCHEMA, [(None, 1), (sequence, 5)]),
            {"size": F.sum},
            Load("stream", sequence),
        )
    assert_same_rows(table.read(), [(None, 2), (0, 5), (1, 5)])


def test_read_without_specifying_key_returns_latest_row_per_key_at_any_version(
    lake, frame
):
    table = lake.keyed_table("things", ["id"])
    table.upsert(frame(SCHEMA, [(1, 10), (2, 20), (3, 30)]))
    table.upsert(
        frame(f"{SCHEMA}, {REMOVED} boolean", [(1, None, True), (2, 21, False)])
    )
    table.upsert(frame(SCHEMA, [(3, 31)]))
    for num_to_compact in (2, None):
        lake.table("things").compact(num_to_compact)
        assert_same_rows(lake.read("things"), [(2, 21), (3, 31)])
    assert_same_rows(lake.table("things").read(1), [(2, 21), (3, 30)])
