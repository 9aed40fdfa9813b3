"""A small synthetic test dataset covering the edge cases that the jobs must handle.

It includes stations at the poles, across the date line and at identical coordinates; duplicate and conflicting
records; timestamps before 1970; empty strings; invalid months; and deliberately corrupted files.
"""

import math
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

from airledger.sources.csv_lines import HEADER
from tests.made_up import (
    UG,
    timestamp_at,
    body,
    make_csv_text,
    key,
    landing,
    line,
    pages,
    make_reading,
    station,
)

_COORDINATES = {
    1: (50.0, 10.0),
    2: (50.002, 10.0),
    3: (50.004, 10.0),
    4: (50.1, 10.1),
    5: (0.0, 0.0),
    6: (0.0, 0.0),
    7: (0.0, 0.0),
    8: (-16.5, 179.9995),
    9: (-16.5, -179.9995),
    10: (89.9, 0.0),
    11: (89.9, 180.0),
    12: (-0.3, -0.3),
}
_COUNTRY_CODES = ["ES", "ES", "CY", "US", None, "es", ""]
_COUNTRIES = [
    ("ES", "Spain"),
    ("CY", "Cyprus"),
    ("CY", None),
    ("US", "US"),
    ("FR", "France"),
    ("es", "x"),
    (None, "y"),
]
_BASELINE_VALUES = {
    "pm25": 28,
    "pm10": 70,
    "no2": 150,
    "o3": 115,
    "co": 900,
    "temperature": 0,
}
_EDGE_CASE_VALUES = [
    None,
    -999.0,
    0.0,
    -0.0,
    1000.0,
    1000.1,
    10000.0,
    900.0,
    math.nan,
    math.inf,
    -math.inf,
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "junk",
    "17/03/2023 14:00",
    "2023-02-30T00:00:00Z",
    "1970-01-01T00:00:00Z",
    "1969-12-31T22:30:00Z",
]
_EDGE_CASE_FIELDS = [
    {"location_id": None},
    {"location_id": 404},
    {"sensors_id": None},
    {"parameter": None},
    {"parameter": "PM25"},
    {"parameter": ""},
    {"units": None},
    {"units": "ppb"},
    {"units": "ppm"},
    {"units": "mg/m³"},
    {"units": "ug/m3"},
    {"lat": None},
    {"lat": 412.5},
    {"location": ' Plaça "Nord", \\ '},
    {"location": ""},
    {"src_month": 13},
]


def _make_stations() -> list[dict]:
    records = [
        station(
            location_id,
            lat,
            lon,
            [True, False, True, None][location_id % 4 - 1],
            country={
                "id": 1,
                "code": _COUNTRY_CODES[location_id % len(_COUNTRY_CODES)],
            },
            provider={
                "id": location_id % 3,
                "name": [None, "Agency A", "Agency B"][location_id % 3],
            },
            sensors=[
                {
                    "id": location_id * 10 + sensor_index,
                    "parameter": {"name": name, "units": UG},
                }
                for sensor_index, name in enumerate(_BASELINE_VALUES)
            ],
        )
        for location_id, (lat, lon) in _COORDINATES.items()
    ]
    return [
        *records,
        records[0],
        records[2]
        | {"is_monitor": False, "country": {"id": 3, "code": "FR"}, "name": None},
        station(
            2**32 + 1,
            412.5,
            22.75,
            datetime_first={"utc": "2023-07-31T23:59:59Z"},
            datetime_last=None,
        ),
        station(
            13,
            datetime_first={"utc": "junk"},
            datetime_last={"utc": "2023-03-01T00:00:00Z"},
            sensors=[],
        ),
        station(
            14,
            sensors=[
                None,
                {"id": None, "parameter": {"name": "o3", "units": None}},
                {"id": 5, "parameter": None},
            ],
        ),
        {"id": 15},
    ]


def _make_readings(rng: random.Random) -> list[dict]:
    rows = []
    start_times = [
        datetime(2022, 12, 30, tzinfo=UTC),
        datetime(2023, 10, 30, tzinfo=UTC),
    ]
    for location_id, (lat, lon) in _COORDINATES.items():
        tz = timezone(timedelta(minutes=[60, 0, -210, 345][location_id % 4]))
        for sensor_index, (parameter, baseline) in enumerate(_BASELINE_VALUES.items()):
            if location_id > 3 and sensor_index > 1 and rng.random() < 0.6:
                continue
            for start in start_times[: 2 if location_id < 4 else 1]:
                for hour in range(72):
                    if rng.random() < 0.08 or (location_id == 4 and 30 <= hour < 34):
                        continue
                    value = round(
                        (
                            baseline * rng.lognormvariate(0, 0.3)
                            if baseline
                            else rng.uniform(-8, 8)
                        ),
                        1,
                    )
                    row = make_reading(
                        timestamp_at(
                            hour + rng.choice([0, 0, 0, 0.5]) * (baseline == 0), start
                        ).astimezone(tz),
                        7.0 if location_id == 2 and 20 <= hour < 40 else value,
                        location_id,
                        sensors_id=location_id * 10 + sensor_index,
                        parameter=parameter,
                        units=UG if baseline else "c",
                        lat=lat,
                        lon=lon,
                    )
                    rows += _inject_anomalies(row, rng)
    rng.shuffle(rows)
    summer_ozone_rows = [
        make_reading(
            timestamp_at(hour, datetime(2023, 7, 31, tzinfo=UTC)),
            70.0 + hour,
            parameter="o3",
        )
        for hour in range(36)
    ]
    relocated_row = make_reading(" 2023-06-02T12:00:00Z ", src_month=6, lat=50.01)
    return [
        *rows,
        *summer_ozone_rows,
        relocated_row,
        make_reading("2023-05-02 12:00:00", -1.0, src_month=5),
    ]


def _inject_anomalies(row: dict, rng: random.Random) -> list[dict]:
    late_delivery = {
        "delivered_at": row["delivered_at"]
        + timedelta(days=rng.choice([2, 40]), microseconds=rng.choice([0, 1]))
    }
    return rng.choices(
        [
            [row],
            [row, row],
            [row, row | late_delivery | {"value": row["value"] + 1}],
            [row | late_delivery],
            [row | {"value": rng.choice(_EDGE_CASE_VALUES)}],
            [row | {"datetime": rng.choice(_EDGE_CASE_TIMESTAMPS)}],
            [row | rng.choice(_EDGE_CASE_FIELDS)],
            [
                row
                | {
                    "parameter": rng.choice([None, "no"]),
                    "value": rng.choice(_EDGE_CASE_VALUES),
                }
            ],
        ],
        [85, 3, 2, 2, 2, 2, 3, 1],
    )[0]


def _make_station_pages(stations: list[dict]) -> list[dict]:
    two_station_body = body(*stations[:2])
    renamed_station = stations[3] | {"name": "Renamed", "is_monitor": True}
    return [
        *pages(
            1,
            (1, 429, '{"detail": "Slow down"}'),
            (1, 200, two_station_body),
            (1, 200, body()),
            (2, 200, body(renamed_station)),
            (3, 200, two_station_body),
        ),
        *pages(
            2,
            (1, 200, body(stations[4], None)),
            (2, 200, two_station_body[:40]),
            (2, None, None),
            (3, 200, two_station_body),
            country=2,
        ),
        *pages(
            3,
            (1, 200, body(station(16), {"id": 17})),
            (3, 200, two_station_body),
            (0, 200, two_station_body),
        ),
        *pages(4, (2, 200, two_station_body), country=3),
        *pages(5, (1, 200, two_station_body), (2, 200, "{}"), country=4),
        *pages(
            6,
            (1, 200, "[]"),
            (1, 502, "<html></html>"),
            (1, 200, '{"results": null}'),
            country=5,
        ),
    ]


def _make_late_files() -> list[dict]:
    corrected_line = (
        f'1,10,"A \\"B\\", C",2022-12-30T01:00:00+01:00,50.0,10.0,"pm25","{UG}",77.7'
    )
    malformed_csv = make_csv_text(
        line(), "", HEADER, "1,10", line() + ",extra", line(time="junk")
    )
    contents_by_key = {
        key(1, 12, "fix.csv.gz", 2022): make_csv_text(
            corrected_line,
            corrected_line,
            line("x1"),
            line(1, "n/a"),
            line(1, '"12,5"'),
        ),
        key(1, 8): "\r\n" + malformed_csv.replace("\n", "\r\n"),
        key(1, 5): HEADER.upper() + "\n" + line(1, 5.5, "2023-05-02 13:00:00"),
        key(3, 9): "",
        key(3, 9, "header.csv.gz"): HEADER,
        key(3, 4): make_csv_text(line(3, -5), f'3,30,"",,,,pm25,{UG},2000'),
        key(1, 13): make_csv_text(line()),
    }
    return [
        {
            "object_key": object_key,
            "last_modified": timestamp_at(24 * 400),
            "content": content,
        }
        for object_key, content in contents_by_key.items()
    ]


def write(data_dir: Path) -> str:
    """Write the edge-case dataset to ``data_dir`` as landing tables."""
    stations = _make_stations()
    object_keys = [
        key(location_id, month)
        for location_id in (1, 2, 3, 404)
        for month in (1, 5, 10, 11)
    ] + [
        key(1, 1, "b.csv.gz"),
        key(1, 12, year=2022),
        key(2**32 + 1, 9),
        *[key(1, 2, name) for name in ("", "_SUCCESS", ".a.crc", "old/a.csv.gz")],
        *[key(1, month) for month in ("7", "13", "00")],
        *[key(location_id, 3) for location_id in ("tmp1", "01", "9" * 20)],
    ]
    log_entries = [
        (2023, 1, "committed"),
        (2023, 1, "started"),
        (2023, 5, "committed"),
        (2023, 10, "started"),
        (2023, 11, "COMMITTED"),
    ]
    return landing(
        data_dir,
        raw_readings=_make_readings(random.Random(7)),
        api_stations=stations,
        api_countries=[
            {"id": country_id, "code": code, "name": name}
            for country_id, (code, name) in enumerate(_COUNTRIES, 1)
        ],
        station_pages=_make_station_pages(stations),
        archive_objects=[
            {
                "object_key": object_key,
                "size_bytes": size,
                "last_modified": timestamp_at(size),
            }
            for size, object_key in enumerate(object_keys)
        ],
        late_files=_make_late_files(),
        load_log=[
            {
                "entry_id": entry_id,
                "src_year": year,
                "src_month": month,
                "state": state,
                "logged_at": timestamp_at(4),
            }
            for entry_id, (year, month, state) in enumerate(log_entries)
        ],
    )
