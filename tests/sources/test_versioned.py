from datetime import timedelta

import pytest

from stewardry.sources.tables import SchemaMismatchError
from stewardry.sources.versioned import Load, TableExistsError, UnknownVersionError
from tests.comparing import assert_same_rows, collect_rows
from tests.mishaps import stopping_at

SCHEMA = "id int, name string"
TICK = timedelta(microseconds=1)


@pytest.fixture
def table(lake, frame):
    table = lake.table("things")
    table.create(frame(SCHEMA, [(1, "a")]))
    return table


def test_time_travel_by_version_and_timestamp(table, frame):
    append_commit = table.append(frame("name string, id int", [("b", 2)]))
    table.overwrite(frame(SCHEMA, [(3, "c")]))
    assert_same_rows(table.read(), [(3, "c")])
    assert_same_rows(table.read(1), [(1, "a"), (2, "b")])
    assert_same_rows(table.read(as_of=append_commit.committed_at), table.read(1))
    assert_same_rows(table.read(as_of=append_commit.committed_at - TICK), [(1, "a")])
    history = [
        (entry.version, entry.operation) for entry in collect_rows(table.history())
    ]
    assert history == [(2, "OVERWRITE"), (1, "APPEND"), (0, "CREATE")]


def test_unknown_version_or_timestamp_raises(table, lake):
    for read_kwargs in (
        {"version": 1},
        {"version": -1},
        {"as_of": table.commit().committed_at - TICK},
    ):
        with pytest.raises(UnknownVersionError):
            table.read(**read_kwargs)
    with pytest.raises(UnknownVersionError):
        lake.read("never written")


def test_create_raises_if_table_exists(table):
    with pytest.raises(TableExistsError):
        table.create(table.read())


@pytest.mark.parametrize(
    ("schema", "merge_schema"),
    [
        ("id int", False),
        ("id int, name string, x int", False),
        ("id string, name string", True),
        ("ID int", True),
    ],
)
def test_schema_mismatch_leaves_table_unchanged(table, frame, schema, merge_schema):
    with pytest.raises(SchemaMismatchError):
        table.append(frame(schema, []), merge_schema)
    assert table.commit().version == 0


def test_merge_schema_preserves_schema_of_earlier_versions(table, frame):
    table.append(frame("size int, id int", [(9, 2)]), merge_schema=True)
    assert_same_rows(table.read(), [(1, "a", None), (2, None, 9)])
    assert table.read(0).columns == ["id", "name"]


def test_replace_accepts_any_schema_and_can_reapply_earlier_load(table, frame):
    for name in ("one", "two", "one", "one"):
        table.replace(frame("id string", [(name,)]), Load(name))
    assert table.commit().version == 3
    assert_same_rows(table.read(), [("one",)])
    assert_same_rows(table.read(0), [(1, "a")])


def test_append_is_atomic_and_idempotent_per_load(table, frame):
    df = frame(SCHEMA, [(2, "b")])
    load = Load("delivery")
    with stopping_at("things", 1):
        table.append(df, load=load)
    assert_same_rows(table.read(), [(1, "a")])
    assert table.append(df, load=load) == table.append(df, load=load)
    assert_same_rows(table.read(), [(1, "a"), (2, "b")])
    assert_same_rows(table.read_load(load), df)


def test_restore_creates_new_commit_and_preserves_history(table, frame):
    table.overwrite(frame(SCHEMA, []), load=Load("mistake"))
    with stopping_at("things", 2):
        table.restore(0)
    assert table.read().isEmpty()
    restore_commit = table.restore(0)
    assert (restore_commit.version, restore_commit.details) == (
        2,
        {"restored_version": 0},
    )
    assert_same_rows(table.read(), [(1, "a")])
    assert table.read(1).isEmpty() and not table.has(Load("mistake"))


def test_rewrite_preserves_other_folders_and_fails_on_write_conflict(table, frame):
    base_commit = table.append(frame(SCHEMA, [(2, "b")]))
    table.rewrite(
        base_commit,
        table.files(base_commit, base_commit.folders[1:]),
        frame(SCHEMA, [(2, "B")]),
        "MERGE",
    )
    with pytest.raises(FileExistsError):
        table.rewrite(base_commit, table.files(base_commit), frame(SCHEMA, []), "MERGE")
    assert_same_rows(table.read(), [(1, "a"), (2, "B")])
    assert_same_rows(table.read_unshared(2, 1), [(2, "B")])
    assert table.read_unshared(0, 2).isEmpty()


def test_compaction_preserves_rows_partitions_and_load_history(lake, frame):
    for i in range(3):
        lake.table("things", partition_by=["name"]).append(
            frame(SCHEMA, [(i, "a")]), load=Load("stream", i)
        )
    table = lake.table("things")
    assert len(table.compact().folders) == 1 and table.has(Load("stream", 2))
    assert all("/name=a/" in path for path in table.read().inputFiles())
    assert_same_rows(table.read(), [(0, "a"), (1, "a"), (2, "a")])
