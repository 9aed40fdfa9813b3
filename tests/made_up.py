"""Test data builders. All stations, readings, API responses and malformed lines are synthetic."""

import gzip
import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from airledger.sources.csv_lines import HEADER
from airledger.sources.landing import TABLE_SCHEMAS

UG = "µg/m³"
START = datetime(2023, 3, 15, tzinfo=UTC)

_API_FIELD_NAMES = {
    "is_monitor": "isMonitor",
    "datetime_first": "datetimeFirst",
    "datetime_last": "datetimeLast",
}


def timestamp_at(hours: float = 0, start: datetime = START) -> datetime:
    return start + timedelta(hours=hours)


def make_reading(
    time: datetime | str | None = START,
    value: float | None = 10.0,
    station: int = 1,
    **overrides,
) -> dict:
    """Build a raw reading in its station's source partition, delivered one day after its event time."""
    event_time = time if isinstance(time, datetime) else START
    return {
        "location_id": station,
        "sensors_id": station * 10,
        "location": f"Station {station}",
        "datetime": time.isoformat() if isinstance(time, datetime) else time,
        "lat": 50.0,
        "lon": 10.0,
        "parameter": "pm25",
        "units": UG,
        "value": value,
        "src_location_id": station,
        "src_year": event_time.year,
        "src_month": event_time.month,
        "delivered_at": event_time + timedelta(days=1),
    } | overrides


def station(
    station_id: int,
    lat: float | None = 50.0,
    lon: float | None = 10.0,
    monitor: bool | None = True,
    **overrides,
) -> dict:
    """Build a parsed station record."""
    return {
        "id": station_id,
        "name": f"Station {station_id}",
        "country": {"id": 1, "code": "ES"},
        "provider": {"id": 7, "name": "Agency A"},
        "is_monitor": monitor,
        "coordinates": {"latitude": lat, "longitude": lon},
        "datetime_first": {"utc": "2016-01-01T00:00:00Z"},
        "datetime_last": {"utc": "2024-01-01T00:00:00Z"},
        "sensors": [
            {"id": station_id * 10, "parameter": {"name": "pm25", "units": UG}}
        ],
    } | overrides


def body(*records: dict | None) -> str:
    """Serialize records as a JSON response body, using the API's camelCase field names."""
    payload = json.dumps({"meta": {}, "results": records})
    for internal_name, api_name in _API_FIELD_NAMES.items():
        payload = payload.replace(internal_name, api_name)
    return payload


def pages(
    walk_id: int,
    *responses: tuple[int, int | None, str | None],
    country: int = 1,
    page_size: int = 2,
) -> list[dict]:
    """Build the response rows of one pagination run from (page, status, body) tuples."""
    common_fields = {
        "walk_id": walk_id,
        "country_id": country,
        "page_size": page_size,
        "fetched_at": START,
    }
    return [
        common_fields
        | {
            "reply_id": walk_id * 1000 + index,
            "page": page,
            "http_status": status,
            "body": payload,
        }
        for index, (page, status, payload) in enumerate(responses)
    ]


def key(
    station_id: int | str,
    month: int | str,
    filename: str = "a.csv.gz",
    year: int = 2023,
) -> str:
    month_partition = f"{month:02d}" if isinstance(month, int) else month
    return f"records/csv.gz/locationid={station_id}/year={year}/month={month_partition}/{filename}"


def line(
    station_id: int | str = 1,
    value: float | str = 10.0,
    time: str = "2023-01-15T12:00:00Z",
) -> str:
    return f"{station_id},10,Somewhere,{time},50.0,10.0,pm25,{UG},{value}"


def make_csv_text(*lines: str) -> str:
    return "\n".join([HEADER, *lines, ""])


def write_archive_file(root: Path, object_key: str, text: str) -> None:
    path = root / object_key
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress(text.encode()) if object_key.endswith(".gz") else text.encode()
    )


def truncate_file(path: Path) -> None:
    """Truncate a file to simulate an interrupted upload."""
    path.write_bytes(path.read_bytes()[:-20])


def table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_landing_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from the rows, using the landing table's schema."""
    return spark.createDataFrame(table(table_name, rows), TABLE_SCHEMAS[table_name])


def add_landing_file(data_dir: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append the rows to a landing table as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet",
    )


def landing(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Populate a landing directory with the given rows and return its path. Omitted tables are empty."""
    for table_name in TABLE_SCHEMAS:
        add_landing_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls last."""
    rows = [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
