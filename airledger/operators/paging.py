"""Determine which stored responses of a paginated fetch to accept.

A fetch, identified by ``walk_id``, requests one country's stations starting at page 1. Each page uses
its first successful response. Pages are accepted through the first partial page, or until a page has
no successful response. Aggregations keep a very long fetch from being processed by a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.joins import lookup
from airledger.runtime import materialize
from airledger.schemas import FETCH_AUDIT_SCHEMA, STATION_RECORD_SCHEMA
from airledger.sources.replies import count_results, decode_stations


def _get_page_responses(responses: DataFrame) -> DataFrame:
    """Return one row per requested page, with its first successful response in ``answer`` (null if all failed)."""
    n_records = F.col("n_records")
    is_full = (n_records > 0) & (n_records >= F.col("page_size"))
    valid_response = F.when(
        n_records.isNotNull(),
        F.struct("reply_id", "country_id", n_records, is_full.alias("full")),
    )
    with_counts = responses.withColumn(
        "n_records", count_results(F.col("http_status"), F.col("body"))
    )
    return with_counts.groupBy("walk_id", "page").agg(
        F.min(valid_response).alias("answer"),
        F.count("*").alias("n_replies"),
        F.count_if(n_records.isNull()).alias("n_failed"),
    )


def _find_last_pages(pages: DataFrame) -> DataFrame:
    """Return the first non-full page of each fetch, with the resulting status in ``ending``."""
    is_full = F.coalesce(F.col("answer.full"), F.lit(False))
    status = (
        F.when(is_full, "full")
        .when(F.col("answer").isNotNull(), "complete")
        .otherwise("failed")
    )
    null_status = F.lit(None).cast("string")
    page = F.col("page").cast("long")
    # Emit each page's status, plus placeholders for the next expected page and page 1 to detect missing pages.
    page_entries = F.array(
        F.struct(page.alias("page"), status.alias("outcome")),
        F.struct(
            F.when(is_full, page + 1).otherwise(1).alias("page"),
            null_status.alias("outcome"),
        ),
        F.struct(F.lit(1).cast("long").alias("page"), null_status.alias("outcome")),
    )
    return (
        pages.select("walk_id", F.inline(page_entries))
        .filter(F.col("page") >= 1)
        .groupBy("walk_id", "page")
        .agg(F.coalesce(F.max("outcome"), F.lit("missing")).alias("ending"))
        .filter(F.col("ending") != "full")
        .groupBy("walk_id")
        .agg(
            F.min("page").alias("end_page"), F.min_by("ending", "page").alias("ending")
        )
    )


def resolve_pagination(responses: DataFrame) -> DataFrame:
    """Return one row per fetch and requested page, with the fetch status (``ending``) and accepted flag (``taken``)."""
    pages = materialize(_get_page_responses(responses))
    is_accepted = F.col("answer").isNotNull() & F.col("page").between(
        1, F.col("end_page")
    )
    return lookup(pages, _find_last_pages(pages), ["walk_id"], "inner").select(
        "walk_id",
        "page",
        "answer.reply_id",
        "answer.country_id",
        "answer.n_records",
        "n_replies",
        "n_failed",
        "ending",
        is_accepted.alias("taken"),
    )


def audit_pagination(pages: DataFrame) -> DataFrame:
    """Summarize ``resolve_pagination`` output per fetch. ``ending`` is ``complete``, ``failed`` or ``missing``."""
    totals = pages.groupBy("walk_id", "ending").agg(
        F.count_if("taken").alias("n_pages"),
        F.sum(F.when(F.col("taken"), F.col("n_records")).otherwise(0)).alias(
            "n_records"
        ),
        F.sum("n_replies").alias("n_replies"),
        F.sum("n_failed").alias("n_failed"),
    )
    return totals.select(*FETCH_AUDIT_SCHEMA.names)


def extract_accepted_records(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the station records from pages accepted by ``resolve_pagination``, including duplicates."""
    join_keys = ["walk_id", "reply_id"]
    accepted_responses = lookup(
        responses, pages.filter("taken").select(*join_keys), join_keys, "left_semi"
    )
    records = accepted_responses.select(
        "walk_id", "page", F.explode(decode_stations("body")).alias("record")
    )
    return records.select("walk_id", "page", "record.*").toDF(
        "walk_id", "page", *STATION_RECORD_SCHEMA.names
    )


def filter_by_countries(responses: DataFrame, countries: DataFrame) -> DataFrame:
    """Keep the responses to requests for the given countries."""
    return lookup(
        responses, countries.select("country_id"), ["country_id"], "left_semi"
    )
