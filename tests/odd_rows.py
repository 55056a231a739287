"""Small input tables covering edge cases. All data is synthetic, including the malformed strings.

Values are sampled from short lists so that nulls, ties, duplicates and boundary values occur in many combinations.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests.folders import ROW_TYPES

MAX_BIGINT = 2**63 - 1
TICK = timedelta(microseconds=1)

_random = Random(7)


def _choose(*values):
    return _random.choice(values)


def _choose_with_edge_cases(default, *edge_cases):
    return _choose(*edge_cases) if _random.random() < 0.12 else default


def _to_decimal(text: str | None) -> Decimal | None:
    return text and Decimal(text)


def trip(row_no: int, **changes):
    """Build a valid trip from zone 1 to zone 2, then apply the given column overrides."""
    start = datetime(2025, 7, 1, 8)
    times = (start, start + timedelta(minutes=10))
    amounts = map(Decimal, ("10.00", "1.00", "12.50"))
    default_row = ROW_TYPES["trips"](
        row_no, 1, *times, 1, 2.0, 1, "N", 1, 2, 1, *amounts, start + timedelta(hours=1)
    )
    return default_row._replace(**changes)


def update(
    update_id: int, locationid: int | None, op: str | None = "upsert", **changes
):
    """Build a zone update row with the given columns set and all others null."""
    return ROW_TYPES["zone_updates"](update_id, locationid, op, *[None] * 6)._replace(
        **changes
    )


CODE_LISTS = [
    ("vendor", 1, "First Meters"),
    ("vendor", 2, None),
    ("vendor", 8, "Never used"),
    ("Vendor", 9, "Not the vendor set"),
    ("rate_code", 1, "Metered"),
    ("rate_code", 2, "Flat"),
    ("payment_type", 1, "N/A"),
]

ZONES = [
    (-5, "Harbor", "Old Quay", None),
    (1, "Harbor", "Old Quay", "Port"),
    (2, "HARBOR ", "old quay!", "Ring"),
    (3, "Harbor", " Old Quay.", "Ring"),
    (4, "Harbor", "Old  Quay", "Port"),
    (5, "Harbor", "Old\tQuay", "port"),
    (6, None, "Old Quay", ""),
    (7, "N/A", "Old Quay", "Port"),
    (8, "Hills", "Old Quay", "n/a"),
    (9, "Hills", None, None),
    (10, "Hills", "N/A", "Ring"),
    (11, "hills", "?!", " "),
    (12, None, None, None),
    (13, "", "", "N/A"),
    (14, "Hills", 'The "Mill", East\\', "Ring"),
    (15, "Hills", "Two\nLines\r\nand\rmore", "#Ring"),
    (16, "Hills", "Café Élan North", "Ring"),
    (17, "Hills", "CAFÉ ÉLAN NORTH", "Port"),
    (18, "Hills", "Café Élan South", "Ring"),
    (19, "Холмы", "Старая Пристань", "Кольцо"),
    (20, "Холмы", "Старая Пристанъ", "Кольцо"),
    (21, "港", "𠮷野家の前の広場😀", None),
    (22, "港", "𠮷野家の前の広場..", "￮"),
    (23, "a", "b|c", "Ring"),
    (24, "c|a", "b", "Ring"),
    (25, "Harbor", "Lantern Market Square", "Ring"),
    (26, "Harbor", "Lanturn Markit Squard", "Ring"),
    (27, "Harbor", "Lonturn Morkit Sqoard", "Ring"),
    (MAX_BIGINT, "Harbor", "Lantern Market Square", "Port"),
]

_ZONE_IDS = [zone[0] for zone in ZONES[:12]] + [MAX_BIGINT]

# Includes times in New York's DST gap and overlap, and the cutoff timestamps used by the jobs.
_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 6, 29, 23, 59, 59, 999999),
    datetime(2025, 6, 30),
    datetime(2025, 7, 1),
    datetime(2025, 7, 8),
    datetime(2025, 7, 15) - TICK,
    datetime(2025, 7, 15),
    datetime(2025, 7, 31),
    datetime(2025, 8, 1),
    datetime(2025, 11, 2, 1, 30),
    datetime(2088, 2, 29, 12),
    datetime(1, 1, 2),
    datetime(9999, 11, 22),
]


def _generate_trips() -> list[tuple]:
    rows = []
    for row_no in [*range(-3, 500), 2**40, MAX_BIGINT]:
        pickup = _choose(*_TIMESTAMPS)
        row = trip(
            row_no,
            vendorid=_choose_with_edge_cases(_choose(1, 2), 9, None),
            tpep_pickup_datetime=_choose_with_edge_cases(pickup, None),
            tpep_dropoff_datetime=_choose_with_edge_cases(
                pickup + _choose(TICK, timedelta(hours=1)), pickup, pickup - TICK, None
            ),
            passenger_count=_choose_with_edge_cases(1, 0, None),
            trip_distance=_choose(
                1.5, 1.5, 7.0, 0.0, -0.0, float("nan"), float("inf"), 1.7e308, None
            ),
            ratecodeid=_choose(1, 1, 2, 99, None),
            store_and_fwd_flag=_choose_with_edge_cases("N", "", "N/A", None),
            pulocationid=_choose_with_edge_cases(
                _choose(1, 1, 1, *_ZONE_IDS), 404, None
            ),
            dolocationid=_choose_with_edge_cases(_choose(1, 7, 16), 404, 405, None),
            payment_type=_choose_with_edge_cases(1, 5, None),
            fare_amount=_to_decimal(
                _choose_with_edge_cases(
                    _choose("10.01", "7.50", "-7.50"), "0.00", "99999999.99", None
                )
            ),
            tip_amount=_to_decimal(_choose("1.00", None)),
        )
        if rows and _random.random() < 0.3:
            row = _choose(*rows)._replace(row_no=row_no)
        delay = _choose(
            timedelta(),
            timedelta(hours=24),
            timedelta(hours=24) + TICK,
            timedelta(days=30),
            -TICK,
        )
        rows.append(
            row._replace(loaded_at=(row.tpep_pickup_datetime or pickup) + delay)
        )
    return rows


def _generate_zone_updates() -> list[tuple]:
    rows = [
        update(
            update_id,
            _choose_with_edge_cases(_choose(*_ZONE_IDS, 404, 500), None),
            _choose_with_edge_cases(
                _choose("upsert", "upsert", "upsert", "delete", "merge"),
                "UPSERT",
                "rename",
                None,
            ),
            borough=_choose("Harbor", "Harbor", "Hills", "N/A", None),
            zone_name=_choose("Old Quay", "Old Quay", "New Quay", "￮", "😀", ""),
            service_zone=_choose("Port", "Port", "Ring", None),
            merged_into=_choose(1, 2, 25, 404, None),
            source_system=_choose("dispatch", "manual", None),
            updated_at=_choose_with_edge_cases(
                _choose(*_TIMESTAMPS)
                + _choose(timedelta(), TICK, timedelta(minutes=1)),
                None,
            ),
        )
        for update_id in range(-10, 200)
    ]
    chain = [(node, node + 1) for node in range(1000, 1070)]
    cycles = [(2000, 2000), (2001, 2002), (2002, 2003), (2003, 2001), (2004, 2001)]
    rows += [
        update(300 + i, node, "merge", merged_into=target)
        for i, (node, target) in enumerate(chain + cycles)
    ]
    return rows + _random.sample(rows, 30)


def _generate_corrections(trips: list[tuple]) -> list[tuple]:
    invalid_timestamps = [
        "2025-02-30 10:00:00",
        "2025-07-01 24:00:00",
        "2025-07-01 10:00:60",
        "2025-7-1 10:00:00",
        "2025-07-01T10:00:00",
        " 2025-07-01 10:00:00",
        "2025-07-01 10:00:00\n",
        "2025-07-01 10:00:00.5",
        "２０２５-07-01 10:00:00",
        "0000-01-01 00:00:00",
        "",
        None,
    ]
    rows = []
    for correction_id in [*range(250), MAX_BIGINT]:
        target = _choose(*trips[:80], trips[-1])
        week = timedelta(days=7)
        rows.append(
            (
                correction_id,
                _choose_with_edge_cases(target.row_no, 9001, 9002, 9003, None),
                _choose_with_edge_cases(
                    _choose("upsert", "upsert", "upsert", "delete"), "Delete", None
                ),
                _choose_with_edge_cases(
                    target.loaded_at + _choose(-TICK, timedelta(), week, week + TICK),
                    None,
                ),
                _choose(target.vendorid, None),
                _choose_with_edge_cases(
                    _choose(
                        "2025-03-09 02:30:00",
                        "2025-07-01 00:00:00",
                        "1500-02-28 00:00:00",
                    ),
                    *invalid_timestamps,
                ),
                _choose_with_edge_cases(
                    _choose("2025-07-01 00:00:00", "9999-12-31 23:59:59"),
                    *invalid_timestamps,
                ),
                _choose(target.pulocationid, 2, None),
                target.dolocationid,
                _choose_with_edge_cases(
                    _choose(target.fare_amount, Decimal("0.00")), Decimal("-0.01"), None
                ),
                _choose("line one\nline two", None),
            )
        )
    return rows + _random.sample(rows, 30)


def _generate_csv_lines() -> list[tuple]:
    lines = [
        "LocationID,Borough,Zone,service_zone",
        "1,Harbor,Old Quay,Port",
        '"1","HARBOR","Old Quay.","Port"',
        '007,"N/A","",N/A',
        '14, Hills ,"The ""Mill"", East",""""',
        "600,,,",
        "9223372036854775807,a,b,c",
        "9223372036854775808,a,b,c",
        "",
        ",a,b,c",
        "-1,a,b,c",
        " 1,a,b,c",
        "1.0,a,b,c",
        "٣,a,b,c",
        "1,a,b",
        "1,a,b,c,",
        "1;a;b;c",
        '1,"open,b,c',
        '1,a"b,c,d',
        '1,"a" ,c,d',
        '1,"' + '""x' * 4000,
        '2,"' + '""x' * 4000 + '",b,c',
    ]
    numbered_lines = [
        (file_name, line_no, text)
        for file_name in ("a.csv", "b.csv")
        for line_no, text in enumerate(lines, start=1)
    ]
    return [
        (line_id, *line)
        for line_id, line in enumerate(
            [*numbered_lines, ("header_only.csv", 1, "1,a,b,c")]
        )
    ]


def _generate_lake_objects() -> list[tuple]:
    owner = ("Owner", "desk")
    classification = ("Classification", "Internal")
    domain = ("Domain", "Transport")
    tags = [
        [owner, classification, domain],
        [domain, domain, None, owner, classification, ("Owner", "")],
        [("owner", "desk"), ("Classification", "  "), ("Domain", None), (None, "x")],
        [("Owner", "\t")],
        [],
        None,
    ]
    prefixes = [
        "day-2/",
        "Day-2/",
        "day-20/",
        "day-2\\",
        "x/day-2/",
        "",
        "/",
        "a\nb/",
        "gold/daily_metrics/part/",
    ]
    keys = [f"{prefix}{i}.csv" for prefix in prefixes for i in range(6)] + [
        "day-2/",
        "master/vendors/",
    ]
    cutoff = datetime(2025, 8, 2)
    return [
        (
            key,
            _choose(0, 5, 2**40),
            cutoff + _choose(-TICK, timedelta(), TICK),
            _choose(*tags),
        )
        for key in keys
    ]


_PATIENT_IDS = [1, 1, 2, 3, 5, -10, 77, MAX_BIGINT]


def _generate_study_time() -> datetime:
    start = _choose(
        datetime(2020, 2, 12, 22),
        datetime(2020, 2, 13, 22),
        datetime(2020, 3, 8),
        datetime(1969, 12, 31, 22),
    )
    return (
        start
        + timedelta(minutes=5 * _random.randrange(50))
        + _choose_with_edge_cases(timedelta(), TICK, -TICK)
    )


def _generate_readings() -> list[tuple]:
    rows = []
    for _ in range(1800):
        time = _generate_study_time()
        values = [(40, 69, 69, 69, 70), (70, 125, 180), (180, 181, 181, 181, 400)][
            time.hour % 3
        ]
        rows.append(
            (
                _choose_with_edge_cases(_choose(*_PATIENT_IDS), None),
                _choose_with_edge_cases(time, time, None),
                _choose_with_edge_cases(_choose(*values), None),
            )
        )
    return [*rows, *_random.sample(rows, 100), (4, datetime(2020, 2, 13), None)]


def _generate_foods() -> list[tuple]:
    rows = []
    for _ in range(90):
        meal = (
            _choose_with_edge_cases(_choose(*_PATIENT_IDS), 88, None),
            _choose_with_edge_cases(_generate_study_time(), None),
        )
        for _ in range(_choose(1, 1, 3)):
            amounts = (
                _to_decimal(_choose("0.0", "12.5", "999999.9", None)) for _ in range(2)
            )
            rows.append((*meal, _choose("toast", " Toast ", None), *amounts))
    return rows


def _generate_reviews() -> list[tuple]:
    ids = [zone[0] for zone in ZONES] + [404, None]
    match_labels = (True, False, False, False, None)
    times = (*_TIMESTAMPS[:2], None)
    return [
        (
            review_id,
            _choose(*ids),
            _choose(*ids),
            _choose(*match_labels),
            _choose(*times),
        )
        for review_id in range(-5, 80)
    ]


TRIPS = _generate_trips()

EDGE_CASE_TABLES = {
    "trips": TRIPS,
    "trip_corrections": _generate_corrections(TRIPS),
    "zone_lookup": ZONES,
    "zone_updates": _generate_zone_updates(),
    "zone_csv_lines": _generate_csv_lines(),
    "match_reviews": _generate_reviews(),
    "code_lists": CODE_LISTS,
    "data_dictionary": [
        (" VendorID ", None, "Fleet", " ", " LOW", "7 years"),
        ("vendorid", None, None, "\t", "low", None),
        ("row_no", None, "", "Desk", "High", "Permanent"),
        ("fare_amount", None, "Revenue", "Desk", "Low", "7 years"),
        ("Fare_Amount", None, "Revenue", "Desk", None, "7 years"),
        ("trip_distance", None, None, None, "Low", None),
        ("\ttip_amount", None, None, None, "Low", None),
        ("", None, None, None, "Low", None),
    ],
    "zone_splits": [
        (1 + i % 3, zone[0], None) for i, zone in enumerate(ZONES[::2] + ZONES[::5])
    ]
    + [(4, None, "no id"), (4, 404, "unknown id"), (4, 404, "unknown id")],
    "lake_objects": _generate_lake_objects(),
    "glucose_readings": _generate_readings(),
    "demography": [
        (1, "FEMALE"),
        (1, "FEMALE"),
        (2, "MALE"),
        (2, "FEMALE"),
        (3, None),
        (4, ""),
        (5, "male "),
        (5, "MALE"),
        (5, None),
        (6, "MALE"),
        (-10, "MALE"),
        (MAX_BIGINT, "FEMALE"),
        (None, "MALE"),
    ],
    "foodlog": _generate_foods(),
}
