"""Readers for the landing tables: raw inputs in one directory, each a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from airledger import schemas
from airledger.operators.dimensions import build_country_rows, flatten_stations
from airledger.schemas import LONG, STRING, TIMESTAMP, select_fields, build_schema
from airledger.sources.archive import create_file_stream_reader

TABLE_SCHEMAS = {
    "raw_readings": schemas.RAW_READING_SCHEMA,
    "api_countries": schemas.COUNTRY_RECORD_SCHEMA,
    "api_stations": schemas.STATION_RECORD_SCHEMA,
    "station_pages": schemas.STATION_PAGE_SCHEMA,
    "archive_objects": schemas.ARCHIVE_OBJECT_SCHEMA,
    "late_files": build_schema(
        object_key=STRING, last_modified=TIMESTAMP, content=STRING
    ),
    "load_log": build_schema(
        build_schema(entry_id=LONG),
        select_fields(
            schemas.LOAD_LOG_ENTRY_SCHEMA, "src_year", "src_month", "state", "logged_at"
        ),
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landing table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw readings: parsed CSV fields with their partition columns and delivery time."""
    return read_table(spark, data_dir, "raw_readings")


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and flatten the landed station records."""
    return flatten_stations(read_table(spark, data_dir, "api_stations"))


def read_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed country records, filtered to the allowed countries."""
    return build_country_rows(read_table(spark, data_dir, "api_countries"))


def read_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read late-arriving CSV files, one per row, repartitioned by object key.

    The files compress so well that a single input split can hold far more text than one task should parse.
    """
    return read_table(spark, data_dir, "late_files").repartition("object_key")


def stream_raw(
    spark: SparkSession, data_dir: str, batch_bytes: int = 512 << 30
) -> DataFrame:
    """Stream the raw readings table in micro-batches of about ``batch_bytes``."""
    reader = (
        create_file_stream_reader(spark)
        .schema(schemas.RAW_READING_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
    )
    # A file stream source requires a directory or a glob. The braces turn the name into a glob.
    return reader.parquet(f"{data_dir}/{{raw_readings.parquet}}")
