"""Explicit schemas for all inputs and stored tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING, TIMESTAMP = StringType(), TimestampType()


def build_schema(*parents: StructType, **fields: DataType) -> StructType:
    """Build a schema from ``parents`` followed by ``fields``. A repeated name overrides the type in place."""
    field_types = {
        field.name: field.dataType for parent in parents for field in parent
    } | fields
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with the named fields of ``schema``, in the order given."""
    return StructType([schema[name] for name in names])


# Catalogue API records and responses.
COUNTRY_RECORD_SCHEMA = build_schema(id=LONG, code=STRING, name=STRING)
STATION_RECORD_SCHEMA = build_schema(
    id=LONG,
    name=STRING,
    country=build_schema(id=LONG, code=STRING),
    provider=build_schema(id=LONG, name=STRING),
    is_monitor=BOOLEAN,
    coordinates=build_schema(latitude=DOUBLE, longitude=DOUBLE),
    datetime_first=build_schema(utc=STRING),
    datetime_last=build_schema(utc=STRING),
    sensors=ArrayType(
        build_schema(id=LONG, parameter=build_schema(name=STRING, units=STRING))
    ),
)
RESPONSE_SCHEMA = build_schema(fetched_at=TIMESTAMP, http_status=INT, body=STRING)
STATION_PAGE_SCHEMA = build_schema(
    build_schema(reply_id=LONG, walk_id=LONG, country_id=LONG, page=INT, page_size=INT),
    RESPONSE_SCHEMA,
)

# Archive CSV rows, partition columns and object listing.
CSV_READING_SCHEMA = build_schema(
    location_id=LONG,
    sensors_id=LONG,
    location=STRING,
    datetime=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
    parameter=STRING,
    units=STRING,
    value=DOUBLE,
)
ARCHIVE_MONTH_SCHEMA = build_schema(src_year=INT, src_month=INT)
ARCHIVE_PARTITION_SCHEMA = build_schema(
    build_schema(src_location_id=LONG), ARCHIVE_MONTH_SCHEMA
)
ARCHIVE_OBJECT_SCHEMA = build_schema(
    object_key=STRING, size_bytes=LONG, last_modified=TIMESTAMP
)
RAW_READING_SCHEMA = build_schema(
    CSV_READING_SCHEMA, ARCHIVE_PARTITION_SCHEMA, delivered_at=TIMESTAMP
)
READ_FAILURE_SCHEMA = build_schema(object_key=STRING, error=STRING)

# Warehouse tables.
COUNTRY_SCHEMA = build_schema(country_id=LONG, country_code=STRING, country_name=STRING)
STATION_SCHEMA = build_schema(
    location_id=LONG,
    location_name=STRING,
    country_id=LONG,
    country_code=STRING,
    provider_id=LONG,
    provider_name=STRING,
    is_monitor=BOOLEAN,
    lat=DOUBLE,
    lon=DOUBLE,
    datetime_first=STRING,
    datetime_last=STRING,
)
SENSOR_SCHEMA = build_schema(
    sensor_id=LONG, location_id=LONG, param=STRING, units=STRING
)
FETCH_AUDIT_SCHEMA = build_schema(
    walk_id=LONG,
    ending=STRING,
    n_pages=LONG,
    n_records=LONG,
    n_replies=LONG,
    n_failed=LONG,
)
STATION_CHANGES_SCHEMA = build_schema(
    country_code=STRING,
    n_before=LONG,
    n_after=LONG,
    n_vanished=LONG,
    n_new=LONG,
    monitors_before=LONG,
    monitors_lost=LONG,
    suspect=BOOLEAN,
)
CLEAN_READING_SCHEMA = build_schema(
    CSV_READING_SCHEMA,
    datetime=TIMESTAMP,
    hour_of_day=INT,
    day_of_week=INT,
    month_of_year=INT,
    is_weekend=BOOLEAN,
)
MEASUREMENT_SCHEMA = build_schema(CLEAN_READING_SCHEMA, ARCHIVE_MONTH_SCHEMA)
PARTITIONED_MEASUREMENT_SCHEMA = build_schema(
    CLEAN_READING_SCHEMA, ARCHIVE_PARTITION_SCHEMA
)
FAILED_FILE_SCHEMA = build_schema(READ_FAILURE_SCHEMA, ARCHIVE_PARTITION_SCHEMA)
ENRICHED_READING_SCHEMA = build_schema(
    build_schema(country_code=STRING),
    CLEAN_READING_SCHEMA,
    provider_name=STRING,
    is_monitor=BOOLEAN,
    country_name=STRING,
)
STATION_ATTRIBUTES_SCHEMA = select_fields(
    ENRICHED_READING_SCHEMA,
    "location_id",
    "country_code",
    "provider_name",
    "is_monitor",
    "country_name",
)
LOAD_LOG_ENTRY_SCHEMA = build_schema(
    ARCHIVE_MONTH_SCHEMA,
    state=STRING,
    logged_at=TIMESTAMP,
    listed_at=TIMESTAMP,
    n_rows=LONG,
)

ARCHIVE_PARTITION_COLUMNS = ARCHIVE_PARTITION_SCHEMA.names
MONTH_COLUMNS = ARCHIVE_MONTH_SCHEMA.names
