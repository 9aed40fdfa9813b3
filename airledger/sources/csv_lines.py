"""Parsing for the archive's CSV dialect.

Fields are matched by position and may be double-quoted, with ``\\"`` as an escaped quote. Empty, missing
or wrongly typed fields become null, extra fields are ignored, and malformed lines never fail a read.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.archive_keys import (
    extract_month,
    extract_station_id,
    extract_year,
)
from airledger.schemas import CSV_READING_SCHEMA, ARCHIVE_PARTITION_COLUMNS

HEADER = ",".join(CSV_READING_SCHEMA.names)

# By default, Spark's parser fails the job on a line with over 20,480 fields, which a corrupt file can contain.
PARSER_OPTIONS = {"maxColumns": "1000000"}

_LEADING_BLANK_LINES_PATTERN = r"\A(?:[ \t\r]*+\n)*+"


def filter_data_files(objects_df: DataFrame) -> DataFrame:
    """Filter objects to data files and add the partition columns parsed from ``object_key``."""
    key = F.col("object_key")
    partition_columns = dict(
        zip(
            ARCHIVE_PARTITION_COLUMNS,
            (extract_station_id(key), extract_year(key), extract_month(key)),
            strict=True,
        )
    )
    return objects_df.withColumns(partition_columns).filter(
        F.col("src_location_id").isNotNull()
    )


def extract_first_line(content: Column | str) -> Column:
    """Return a file's first non-blank line, or an empty string if there is none."""
    return F.regexp_extract(content, _LEADING_BLANK_LINES_PATTERN + r"([^\r\n]*+)", 1)


def strip_header(content: Column | str) -> Column:
    """Return a file's text after the first non-blank line, without checking that the line is a header."""
    return F.regexp_replace(content, _LEADING_BLANK_LINES_PATTERN + r"[^\n]*+", "")


def split_lines(df: DataFrame, text: Column) -> DataFrame:
    """Explode ``text`` into one row per ``line``, accepting LF or CRLF endings and skipping blank lines."""
    lines_df = df.withColumn("line", F.explode(F.split(text, "\n")))
    line = F.col("line")
    # With explicit trim characters, Spark's rtrim scans the whole line, whereas ltrim stops early.
    trimmed_line = F.when(line.endswith("\r"), F.rtrim(line, F.lit("\r"))).otherwise(
        line
    )
    return lines_df.filter(F.ltrim(line, F.lit(" \t\r")) != "").withColumn(
        "line", trimmed_line
    )


def parse_lines(
    lines_df: DataFrame,
    *passthrough_columns: str,
    options: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse each ``line`` into the nine CSV fields, followed by ``passthrough_columns``."""
    # Expand through a generator so downstream filters do not re-parse the line for each field they use.
    fields = F.inline(
        F.array(
            F.from_csv(
                "line",
                CSV_READING_SCHEMA.simpleString(),
                {**PARSER_OPTIONS, **(options or {})},
            )
        )
    )
    return lines_df.select(fields, *passthrough_columns)


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse raw readings from whole files given as ``object_key``, ``last_modified`` and ``content``."""
    data_files_df = filter_data_files(files_df).withColumnRenamed(
        "last_modified", "delivered_at"
    )
    return parse_lines(
        split_lines(data_files_df, strip_header("content")),
        *ARCHIVE_PARTITION_COLUMNS,
        "delivered_at"
    )
