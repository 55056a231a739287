from datetime import date, datetime, timedelta

from pyspark.sql.functions import col

from stewardry.functions.times import (
    minutes_between,
    parse_strict_timestamp,
    time_bucket_index,
    slot_start,
    week_start,
)
from tests.comparing import assert_same_rows


def test_time_buckets_use_wall_clock_before_epoch_and_in_dst_gap(frame):
    cases = [
        (datetime(1969, 12, 31, 23, 59, 59, 999999), datetime(1969, 12, 31, 23, 50)),
        (datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 9, 2, 30)),
        (datetime(9999, 12, 31, 23, 59, 59, 999999), datetime(9999, 12, 31, 23, 50)),
    ]
    times = frame("time timestamp_ntz", [(time,) for time, _ in cases])
    width = timedelta(minutes=10)
    assert_same_rows(
        times.select("time", slot_start(time_bucket_index(col("time"), width), width)),
        cases,
    )


def test_minutes_between_ignores_dst(frame):
    trips = frame(
        "a timestamp_ntz, b timestamp_ntz",
        [(datetime(2025, 3, 9, 1), datetime(2025, 3, 9, 4, 0, 30))],
    )
    assert_same_rows(trips.select(minutes_between(col("a"), col("b"))), [(180.5,)])


def test_week_starts_on_monday(frame):
    times = frame(
        "time timestamp_ntz",
        [(datetime(2025, 6, 29, 23, 59),), (datetime(2025, 6, 30),)],
    )
    assert_same_rows(
        times.select(week_start(col("time"))),
        [(date(2025, 6, 23),), (date(2025, 6, 30),)],
    )


def test_strict_parsing_requires_valid_timestamp_in_exact_format(frame):
    invalid_values = [
        "2023-02-29 00:00:00",
        "2024-02-29 24:00:00",
        "2024-02-29",
        "2024-02-29 23:59:59Z",
        "now",
    ]
    texts = frame(
        "text string", [(text,) for text in ["2024-02-29 23:59:59", *invalid_values]]
    )
    parsed = texts.select(parse_strict_timestamp(col("text")).alias("time"))
    assert_same_rows(parsed.dropna(), [(datetime(2024, 2, 29, 23, 59, 59),)])
