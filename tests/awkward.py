"""A small synthetic test dataset with edge cases: ties, nulls, hot keys and malformed records."""

import random
from datetime import datetime, timedelta
from pathlib import Path

from kerbline.schema import (
    LINEAR_MODEL_SCHEMA,
    TABLE_SCHEMAS,
    TRIP_SCHEMA,
    UNLABELLED_SCHEMA,
)
from tests.support import make_message, make_trip, write_rows

# Daylight saving time starts on this date in many time zones, skipping the hour from 02:00.
DST_START_DATE = datetime(2016, 3, 13)
HOT_PICKUP_TIME = DST_START_DATE + timedelta(hours=2, minutes=30)

# (column, value) pairs whose value is deliberately invalid for the column's type.
INVALID_VALUES = [
    ("passenger_count", "two"),
    ("passenger_count", "1.0"),
    ("passenger_count", " 1"),
    ("passenger_count", "+1"),
    ("passenger_count", "2147483648"),
    ("trip_duration", "9223372036854775808"),
    ("pickup_latitude", "40.7.31"),
    ("pickup_latitude", "Infinity"),
    ("pickup_latitude", "40.7d"),
    ("pickup_latitude", "nan"),
    ("pickup_datetime", "2016-02-30 10:00:00"),
    ("pickup_datetime", "2016-02-03 24:00:00"),
    ("pickup_datetime", "2016-02-03T10:00:00"),
    ("pickup_datetime", "2016-02-03"),
    ("pickup_datetime", "17/03/2016 9:05"),
]


def write_edge_case_tables(output_dir: Path, n_trips: int = 700) -> str:
    rng = random.Random(7)
    trips = [*(random_trip(rng, i) for i in range(n_trips)), *_make_edge_case_trips()]
    # Some unlabelled trips reuse labelled ids, and one precedes every labelled trip.
    unlabelled = [random_trip(rng, i) for i in range(n_trips - 50, n_trips * 9 // 7)]
    unlabelled.append(
        make_trip(90_000, pickup_datetime=datetime(2015, 12, 31, 23, 59, 59))
    )
    # Requests are for the following week. Some are duplicates, and some are for existing trips.
    later_trips = (
        [_shift_one_week(row) for row in unlabelled] + trips[:9] * 2 + unlabelled[:9]
    )
    tables = {
        "trips": trips,
        "unlabelled_trips": unlabelled,
        "later_trips": [
            {"request_id": request_id, **row}
            for request_id, row in enumerate(later_trips)
        ],
        "trip_feed": _make_feed_messages(rng),
        "trip_lines": _lines(trips),
        "zone_centers": _make_zones(),
        "linear_models": _make_linear_models(),
    }
    for name, rows in tables.items():
        write_rows(output_dir / f"{name}.parquet", rows, TABLE_SCHEMAS[name])
    return str(output_dir)


def random_trip(rng: random.Random, trip_number: int) -> dict:
    """Generate a random trip. A third share a pickup timestamp, and a third a drop-off point."""
    pickup_time = (
        HOT_PICKUP_TIME
        if trip_number % 3 == 0
        else DST_START_DATE + timedelta(minutes=rng.randrange(-900, 1800, 5))
    )
    start = round(rng.gauss(40.75, 0.006), 4), round(rng.gauss(-73.98, 0.004), 4)
    end = round(rng.gauss(40.755, 0.01), 3), round(rng.gauss(-73.975, 0.01), 3)
    end = (40.7503, -73.9911) if rng.random() < 1 / 3 else end
    duration = int(
        30_000 * (abs(start[0] - end[0]) + abs(start[1] - end[1]))
    ) + rng.randrange(200)
    row = make_trip(
        trip_number,
        pickup_datetime=pickup_time,
        dropoff_datetime=pickup_time
        + timedelta(seconds=duration + rng.choice([0] * 9 + [-2, 1, 2])),
        passenger_count=rng.choice([1, 1, 1, 1, 2, 2, 0, 6]),
        pickup_latitude=start[0],
        pickup_longitude=start[1],
        dropoff_latitude=end[0],
        dropoff_longitude=end[1],
        store_and_fwd_flag=rng.choice(["N", "N", "N", "Y", "y", " Y", "", "YES"]),
        trip_duration=duration,
    )
    return {
        name: None if name != "id" and rng.random() < 0.02 else row[name]
        for name in row
    }


def _shift_one_week(row: dict) -> dict:
    pickup_time = row["pickup_datetime"]
    return {**row, "pickup_datetime": pickup_time and pickup_time + timedelta(days=7)}


def _make_edge_case_trips() -> list[dict]:
    return [
        {"id": "only an id"},
        make_trip(0, id="", trip_duration=0),
        make_trip(0, id="Zé'\\", trip_duration=-1),
        make_trip(0, id="\U0001f695", trip_duration=-90),
        make_trip(0, id="Ｙ", trip_duration=2_000_000, dropoff_longitude=-73.97),
        make_trip(0, id="x" * 300, dropoff_latitude=40.75, dropoff_longitude=-73.98),
        make_trip(91_000, pickup_latitude=0.0, pickup_longitude=0.0),
        make_trip(91_001, pickup_latitude=-0.004, dropoff_latitude=-0.001),
        make_trip(91_002, dropoff_latitude=40.70, dropoff_longitude=-73.98),
        make_trip(91_003, pickup_latitude=40.85, pickup_longitude=-74.03),
        make_trip(91_004, pickup_datetime=datetime(2016, 1, 1, 0, 30)),
        make_trip(
            91_005, pickup_datetime=datetime(2016, 1, 1, 1, 30), trip_duration=20_000
        ),
        make_trip(91_006, pickup_datetime=datetime(2016, 1, 2)),
    ]


def _make_feed_messages(rng: random.Random) -> list[dict]:
    """Generate messages with duplicates and tied receipt times. A third update the same trip."""
    trip_numbers = [
        5 if rng.random() < 1 / 3 else rng.randrange(600, 800) for _ in range(450)
    ]
    messages = [
        make_message(message_id, rng.randrange(20), random_trip(rng, trip_number))
        for message_id, trip_number in enumerate(trip_numbers)
    ]
    messages += rng.choices(messages, k=60)
    rng.shuffle(messages)
    return messages


def _lines(trips: list[dict]) -> list[dict]:
    def format_row(
        row: dict, columns: list[str], null_value: str = "", quote_all: bool = False
    ) -> str:
        fields = [
            null_value if row.get(name) is None else str(row[name]) for name in columns
        ]
        needs_quotes = [quote_all or "," in field or '"' in field for field in fields]
        return ",".join(
            '"' + f.replace('"', '""') + '"' if q else f
            for f, q in zip(fields, needs_quotes)
        )

    def to_csv_lines(rows: list[dict], columns: list[str], **options) -> list[str]:
        return [
            format_row(row, columns, **options)
            for row in (dict(zip(columns, columns)), *rows)
        ]

    plain = to_csv_lines(trips[:150], TRIP_SCHEMA.names)
    notes = ['said "stop", twice', ",", '"', "größer " * 3000, "NA", "1e3"]
    rows_with_notes = [
        {**row, "note": notes[i % 6]} for i, row in enumerate(trips[150:200])
    ]
    invalid_rows = [make_trip(2000, **{name: text}) for name, text in INVALID_VALUES]
    files = {
        "plain.csv": [
            *plain,
            plain[1],
            "",
            plain[0],
            plain[2][:30],
            plain[3] + ",",
            ",,,,,,,,,,",
        ],
        "noted.csv": to_csv_lines(
            rows_with_notes, ["note", *TRIP_SCHEMA.names], null_value="NaN"
        ),
        "quoted.csv": to_csv_lines(
            trips[200:260], TRIP_SCHEMA.names[::-1], null_value="NULL", quote_all=True
        ),
        "unlabelled.csv": to_csv_lines(
            trips[260:280], UNLABELLED_SCHEMA.names, null_value="NA"
        ),
        "unfit.csv": to_csv_lines(invalid_rows, TRIP_SCHEMA.names),
        "no ids.csv": to_csv_lines(trips[:3], ["vendor_id", "extra"]),
        "header only.csv": plain[:1],
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def _make_zones() -> list[dict]:
    """Return zone centres. Zones 4 and 9 share a centre, and zone -3 is far from every trip."""
    centres = {
        9: (40.75, -73.98),
        4: (40.75, -73.98),
        2**40: (40.75, -73.99),
        0: (40.77, -73.97),
        7: (40.73, -73.96),
        -3: (60.0, -120.0),
    }
    return [
        {"zone_id": zone_id, "latitude": lat, "longitude": lon}
        for zone_id, (lat, lon) in centres.items()
    ]


def _make_linear_models() -> list[dict]:
    zero_model = dict.fromkeys(LINEAR_MODEL_SCHEMA.names, 0.0)
    return [
        {**zero_model, "model_id": 8, "intercept": -400.0, "w_distance": 240.0},
        {
            **zero_model,
            "model_id": 2,
            "w_pickup_datetime": 1e-6,
            "w_dropoff_latitude": -30.5,
        },
        {**zero_model, "model_id": 5},
    ]
