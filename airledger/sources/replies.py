"""Parsing for the catalogue API's JSON responses: ``{"meta": ..., "results": [record, ...]}``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from airledger.schemas import (
    COUNTRY_RECORD_SCHEMA,
    LONG,
    STATION_RECORD_SCHEMA,
    build_schema,
)

HTTP_OK = 200

# Maps internal field names to API field names where they differ.
_API_FIELD_NAMES = {
    "is_monitor": "isMonitor",
    "datetime_first": "datetimeFirst",
    "datetime_last": "datetimeLast",
}
_STATION_JSON_SCHEMA = StructType(
    [
        StructField(_API_FIELD_NAMES.get(field.name, field.name), field.dataType)
        for field in STATION_RECORD_SCHEMA
    ]
)


class ServiceError(RuntimeError):
    """Raised when the catalogue API does not return the data a job requires."""


def _build_envelope_schema(record_type: DataType) -> StructType:
    return build_schema(results=ArrayType(record_type))


def count_results(status: Column, body: Column) -> Column:
    """Return the number of records in a valid response, or null for an invalid one.

    A response is valid if its status is 200 and its body is exactly one complete JSON object.
    """
    # The parser stops after the first value. Wrap the body in an array so trailing text is also an error.
    wrapped_body = F.concat(F.lit("["), body, F.lit("]"))
    envelopes = F.from_json(
        wrapped_body,
        ArrayType(_build_envelope_schema(build_schema(id=LONG))),
        {"allowSingleQuotes": "false"},
    )
    envelope = F.get(envelopes, 0)
    is_valid = (
        (F.array_size(envelopes) == 1) & envelope.isNotNull() & (status == HTTP_OK)
    )
    return F.when(
        is_valid, F.coalesce(F.array_size(envelope["results"]), F.lit(0)).cast("long")
    )


def decode_stations(body: Column | str) -> Column:
    """Parse a page's station records into the ``STATION_RECORD_SCHEMA`` fields, under their API names."""
    return F.from_json(body, _build_envelope_schema(_STATION_JSON_SCHEMA))["results"]


def decode_countries(responses_df: DataFrame) -> DataFrame:
    """Return the records from the first valid response to the country request.

    Raises ``ServiceError`` if no valid response contains a results list, so that an error
    page is never mistaken for an empty country list.
    """
    results = F.from_json("body", _build_envelope_schema(COUNTRY_RECORD_SCHEMA))[
        "results"
    ]
    valid_df = responses_df.filter(
        count_results(F.col("http_status"), F.col("body")).isNotNull()
        & results.isNotNull()
    )
    if valid_df.isEmpty():
        raise ServiceError("the country request has no good reply")
    return valid_df.orderBy("fetched_at").limit(1).select(F.inline(results))
