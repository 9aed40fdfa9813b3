"""Validation of delivered CSV files before they are loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from airledger.functions.archive_keys import extract_station_id
from airledger.functions.clock import parse_instant
from airledger.schemas import CSV_READING_SCHEMA, STRING, build_schema
from airledger.sources.csv_lines import (
    HEADER,
    PARSER_OPTIONS,
    strip_header,
    extract_first_line,
    split_lines,
)

ERROR_FLAGS = ("wrong_width", "bad_number", "bad_time")

_NUMERIC_COLUMNS = [
    field.name
    for field in CSV_READING_SCHEMA
    if not isinstance(field.dataType, StringType)
]

# String fields never fail to parse, so with this schema a line is only corrupt if its field count is wrong.
_STRING_SCHEMA = build_schema(
    **dict.fromkeys([*CSV_READING_SCHEMA.names, "corrupt"], STRING)
).simpleString()


def validate_lines(files: DataFrame) -> DataFrame:
    """Return each ``line`` after the header, with its ``object_key`` and one flag per error type."""
    parsed = F.struct(
        F.from_csv(
            "line",
            _STRING_SCHEMA,
            PARSER_OPTIONS | {"columnNameOfCorruptRecord": "corrupt"},
        ).alias("text"),
        F.from_csv("line", CSV_READING_SCHEMA.simpleString(), PARSER_OPTIONS).alias(
            "typed"
        ),
    )
    lines = split_lines(files, strip_header("content")).select(
        "object_key", "line", F.inline(F.array(parsed))
    )
    text, typed = F.col("text"), F.col("typed")
    has_valid_width = text["corrupt"].isNull()
    cast_failures = F.array(
        *[text[name].isNotNull() & typed[name].isNull() for name in _NUMERIC_COLUMNS]
    )
    return lines.select(
        "object_key",
        "line",
        (~has_valid_width).alias("wrong_width"),
        (has_valid_width & F.array_contains(cast_failures, True)).alias("bad_number"),
        (has_valid_width & parse_instant(text["datetime"]).isNull()).alias("bad_time"),
    )


def faulty_lines(files: DataFrame) -> DataFrame:
    """Return the rows of ``validate_lines`` with at least one error flag set."""
    return validate_lines(files).filter(F.greatest(*ERROR_FLAGS))


def build_file_report(files: DataFrame, invalid_lines: DataFrame) -> DataFrame:
    """Report each file's key and header validity, line count, and number of ``invalid_lines`` per error type."""
    file_checks = files.select(
        "object_key",
        extract_station_id("object_key").isNotNull().alias("key_ok"),
        (extract_first_line("content") == HEADER).alias("header_ok"),
        F.regexp_count(strip_header("content"), F.lit(r"\n[ \t\r]*+[^\n]"))
        .cast("long")
        .alias("n_lines"),
    )
    error_counts = invalid_lines.groupBy("object_key").agg(
        *[F.count_if(flag).alias(f"n_{flag}") for flag in ERROR_FLAGS]
    )
    return file_checks.join(error_counts, "object_key", "left").fillna(0)
