from datetime import datetime, timedelta

import pytest

from stewardry.sources import daily
from stewardry.sources.daily import DailyTable, Extent
from stewardry.sources.versioned import Load
from tests.comparing import assert_same_rows, count_files_read

SCHEMA = "id int, time timestamp_ntz, size double"
SUNDAY = datetime(2025, 6, 29, 23, 59)
MONDAY = datetime(2025, 6, 30)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_append_new_deduplicates_across_loads(lake, frame, monkeypatch, broadcast_rows):
    monkeypatch.setattr(daily, "BROADCAST_ROWS", broadcast_rows)
    table = DailyTable(lake, "things", "time")
    nan = float("nan")

    def load_batch(sequence, *batch):
        batch = frame(SCHEMA, batch)
        inserted_df = table.append_new(
            batch,
            ["time", "size"],
            Extent.of(batch, "time"),
            Load("test", sequence),
            "id",
        )
        return sorted(row.id for row in inserted_df.collect())

    assert load_batch(
        0, (2, SUNDAY, None), (1, SUNDAY, None), (3, MONDAY, 0.0), (4, MONDAY, nan)
    ) == [1, 3, 4]
    for _ in range(2):
        assert load_batch(
            1, (5, SUNDAY, None), (6, MONDAY, -0.0), (7, MONDAY, nan), (8, MONDAY, None)
        ) == [8]
    assert_same_rows(table.read().select("id"), [(1,), (3,), (4,), (8,)])


def test_only_requested_partitions_are_listed_read_or_replaced(lake, frame):
    table = DailyTable(lake, "things", "time")
    table.append(frame(SCHEMA, [(1, SUNDAY, 0.0), (2, MONDAY, 0.0)]), Load("test"))
    (sunday_file,) = table.read(["2025-06-29"]).inputFiles()
    table.replace(frame(SCHEMA, [(3, MONDAY, 0.0)]), days=["2025-06-30"])
    assert_same_rows(lake.read("things"), [(1, SUNDAY, 0.0), (3, MONDAY, 0.0)])
    assert (
        table.read(["2025-06-29"]).inputFiles() == [sunday_file]
        and count_files_read(table.read(["2025-06-30"])) == 1
    )


def test_extent_margin_crosses_day_boundary(frame):
    extent = Extent.of(
        frame(SCHEMA, [(1, SUNDAY, 0.0), (2, None, 0.0)]), "time", timedelta(minutes=1)
    )
    assert extent == (["2025-06-29", "2025-06-30"], 1)


def test_min_and_max_dates_round_trip(lake, frame):
    table = DailyTable(lake, "things", "time")
    df = frame(SCHEMA, [(1, datetime.min, 0.0), (2, datetime.max, 0.0)])
    table.append(df, Load("test"))
    assert_same_rows(table.read(Extent.of(df, "time", timedelta(days=7)).days), df)


def test_multi_day_load_writes_one_file_per_day(lake, frame):
    df = frame(
        SCHEMA, [(i, MONDAY + timedelta(days=i % 40), 0.0) for i in range(200)]
    ).repartition(4)
    written_df = DailyTable(lake, "things", "time").append(df, Load("test"))
    assert_same_rows(written_df, df)
    assert len(written_df.inputFiles()) == 40


def test_files_read_per_batch_stay_constant_as_dates_advance(lake, frame):
    table = DailyTable(lake, "things", "time")
    for batch_id in range(40):
        df = frame(
            SCHEMA,
            [
                (day, MONDAY + timedelta(days=day), 0.0)
                for day in (batch_id, batch_id + 1)
            ],
        )
        extent = Extent.of(df, "time")
        assert batch_id == 0 or len(table.read(extent.days).inputFiles()) == 1
        table.append_new(df, df.columns, extent, Load("stream", batch_id))
        assert len(table.table.commit().folders) <= 12
    assert_same_rows(table.read().select("id"), zip(range(41)))
