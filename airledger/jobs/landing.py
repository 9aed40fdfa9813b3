"""Ingest the live sources into a landing directory for the reports in ``airledger.plans``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.jobs.catalogue import Fetch
from airledger.jobs.measurements import collect_months
from airledger.operators.paging import extract_accepted_records, resolve_pagination
from airledger.runtime import materialize
from airledger.sources.archive import CsvArchive
from airledger.sources.csv_lines import filter_data_files
from airledger.sources.landing import TABLE_SCHEMAS
from airledger.sources.replies import decode_countries
from airledger.storage.parquet import overwrite_table


def land(
    fetch: Fetch, archive: CsvArchive, data_dir: str, year: int | None = None
) -> None:
    """Overwrite the landing tables with an API fetch and the archive files of all its stations.

    The data is not cleaned or filtered. ``year`` limits the archive to that year's folders.
    """

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return overwrite_table(
            df.select(*TABLE_SCHEMAS[name].names), f"{data_dir}/{name}.parquet"
        )

    write_table("api_countries", decode_countries(fetch.country_replies))
    pages = write_table("station_pages", fetch.station_pages)
    stations = write_table(
        "api_stations",
        extract_accepted_records(pages, resolve_pagination(pages)).dropna(subset="id"),
    )
    objects = write_table(
        "archive_objects",
        archive.list_objects(stations.select(F.col("id").alias("location_id")), year),
    )
    files = materialize(filter_data_files(objects))
    write_table("raw_readings", archive.read(files, collect_months(files)))
