"""The archive's layout: ``records/csv.gz/locationid=ID/year=YYYY/month=MM/NAME``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORDS_FOLDER = "records/csv.gz"

# Excludes directory markers, hidden files, subdirectories and malformed ids or months.
_DATA_FILE_PATTERN = r"\Arecords/csv\.gz/locationid=(0|-?[1-9][0-9]*)/year=([0-9]{4})/month=(0[1-9]|1[0-2])/[^/._][^/]*\z"


def extract_station_id(key: Column | str) -> Column:
    """Extract the station id from a data file's key. Returns null for any other key."""
    return F.regexp_extract(key, _DATA_FILE_PATTERN, 1).try_cast("long")


def extract_year(key: Column | str) -> Column:
    """Extract the year from a data file's key."""
    return F.regexp_extract(key, _DATA_FILE_PATTERN, 2).try_cast("int")


def extract_month(key: Column | str) -> Column:
    """Extract the month from a data file's key."""
    return F.regexp_extract(key, _DATA_FILE_PATTERN, 3).try_cast("int")


def station_prefix(station_id: Column | str) -> Column:
    """Return the key prefix for all of a station's files."""
    return F.format_string(f"{RECORDS_FOLDER}/locationid=%d/", station_id)


def year_prefix(station_id: Column | str, year: Column | str) -> Column:
    """Return the key prefix for a station's files in one year."""
    return F.concat(station_prefix(station_id), F.format_string("year=%04d/", year))


def month_prefix(
    station_id: Column | str, year: Column | str, month: Column | str
) -> Column:
    """Return the key prefix for a station's files in one month."""
    return F.concat(
        year_prefix(station_id, year), F.format_string("month=%02d/", month)
    )
