"""Export tables for downstream analysis and data quality investigation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.clock import utc_month
from airledger.operators.cleaning import clean, rejected
from airledger.operators.validation import faulty_lines, build_file_report
from airledger.rules import DEFAULT_RULES, Rules
from airledger.storage.parquet import rebalance_by_partition, overwrite_table

_PARTITION_COLUMNS = ["country", "reading_month"]


def publish(enriched: DataFrame, path: str) -> DataFrame:
    """Overwrite an export of the enriched table, partitioned as ``country=XX/reading_month=YYYY-MM-01``.

    The month comes from the reading's UTC timestamp, not its archive path. ``country_code`` is also kept in
    the data files, because a partition value cannot distinguish an empty string from null.
    """
    export_df = enriched.withColumns(
        {"country": F.col("country_code"), "reading_month": utc_month("datetime")}
    )
    return overwrite_table(
        rebalance_by_partition(export_df, _PARTITION_COLUMNS), path, _PARTITION_COLUMNS
    )


def quarantine_readings(
    raw: DataFrame, output_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Split ``raw`` into ``accepted`` and ``quarantine`` tables under ``output_dir``. Returns the quarantine table."""
    overwrite_table(clean(raw, rules), f"{output_dir}/accepted")
    return overwrite_table(rejected(raw, rules), f"{output_dir}/quarantine")


def validate_files(files: DataFrame, quarantine_path: str) -> DataFrame:
    """Write invalid lines to a quarantine table and return a validation report per file."""
    return build_file_report(
        files, overwrite_table(faulty_lines(files), quarantine_path)
    )
