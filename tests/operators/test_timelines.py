from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from stewardry.operators.timelines import as_of_join, collapse_runs, merge_spans
from tests.comparing import assert_same_rows


def at(minute: int | None) -> datetime | None:
    return None if minute is None else datetime(2025, 3, 9) + timedelta(minutes=minute)


@pytest.mark.parametrize("rows_per_slice", [20, 50_000])
def test_as_of_join_finds_latest_event_regardless_of_bucket_size(frame, rows_per_slice):
    rng = Random(3)
    keys = [1, 1, 1, 1, 2, 2, *range(3, 9), None]
    events = {
        (rng.choice(keys[:-2]), rng.randrange(0, 600, 3)): f"value {i}"
        for i in range(120)
    }
    minutes = (
        rng.choice([rng.randrange(-20, 700)] * 3 + [300, 10**7, None])
        for _ in range(900)
    )
    probes = [(i, rng.choice(keys), minute) for i, minute in enumerate(minutes)] + [
        (900, 50, 5)
    ]
    events[50, 5] = "of a small key"

    def get_value_as_of(key, minute):
        candidates = [
            (event_minute, value)
            for (k, event_minute), value in events.items()
            if k == key and event_minute <= minute
        ]
        return max(candidates)[1] if candidates else None

    joined_df = as_of_join(
        frame(
            "id bigint, key bigint, time timestamp_ntz",
            [(i, key, at(minute)) for i, key, minute in probes],
        ),
        frame(
            "key bigint, time timestamp_ntz, value string",
            [(k, at(m), v) for (k, m), v in events.items()],
        ),
        "key",
        "time",
        "value",
        "id",
        rows_per_slice,
    )
    assert_same_rows(
        joined_df,
        [
            (i, key, at(m), None if m is None else get_value_as_of(key, m))
            for i, key, m in probes
        ],
    )


@pytest.mark.parametrize("slice_minutes", [1, 25, 10_000])
def test_collapse_runs_is_independent_of_bucket_width(frame, slice_minutes):
    states = {
        0: "a",
        10: "a",
        20: "a",
        30: "a",
        31: None,
        32: None,
        33: "a",
        40: "b",
        50: "b",
        61: "b",
    }
    rows = [(1, at(minute), state, 1) for minute, state in states.items()] + [
        (2, at(5), "a", 1)
    ]
    events_df = frame("key int, time timestamp_ntz, state string, n bigint", rows)
    max_gap = timedelta(minutes=10)
    bucket_width = timedelta(minutes=slice_minutes)
    runs_df = collapse_runs(
        events_df, "key", "time", ["state"], max_gap, {"n": F.sum}, bucket_width
    )
    assert_same_rows(
        runs_df.select("key", "state", "n", "started_at", "ended_at", "next_at"),
        [
            (1, "a", 4, at(0), at(30), at(31)),
            (1, None, 2, at(31), at(32), at(33)),
            (1, "a", 1, at(33), at(33), at(40)),
            (1, "b", 2, at(40), at(50), at(61)),
            (1, "b", 1, at(61), at(61), None),
            (2, "a", 1, at(5), at(5), None),
        ],
    )


@pytest.mark.parametrize("slice_minutes", [1, 50, 10_000])
def test_merge_spans_does_not_split_session_at_gaps_between_nested_spans(
    frame, slice_minutes
):
    spans = [
        (1, at(start), at(end), 1)
        for start, end in [(0, 100), (20, 20), (60, 61), (115, 115), (131, 140)]
    ]
    spans_df = frame(
        "key int, started_at timestamp_ntz, ended_at timestamp_ntz, n bigint", spans
    )
    merged_df = merge_spans(
        spans_df,
        "key",
        timedelta(minutes=15),
        {"n": F.sum},
        timedelta(minutes=slice_minutes),
    )
    assert_same_rows(merged_df, [(1, at(0), at(115), 4), (1, at(131), at(140), 1)])
