"""Client for the live catalogue API. Every response is saved raw, and tables are derived from the saved copy."""

import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from airledger.runtime import create_small_df
from airledger.schemas import RESPONSE_SCHEMA
from airledger.sources.saved_pages import (
    PAGINATION_STATE_SCHEMA,
    PageCheckpointStore,
    count_records,
)

# Sends one request and returns its status and body. Both are None if no response was received.
Transport = Callable[[str, Mapping[str, int]], tuple[int | None, str | None]]

# The API key header and the maximum page sizes the API supports.
KEY_HEADER = "X-API-Key"
COUNTRY_PAGE_SIZE = 500
STATION_PAGE_SIZE = 1000

# Client errors are not retryable, except for timeouts and rate limits.
REFUSALS = frozenset(range(400, 500)) - {408, 429}


@dataclass(frozen=True)
class HttpTransport:
    """Sends GET requests with an API key and a timeout."""

    base_url: str
    api_key: str = field(repr=False)
    timeout_seconds: float = 30.0

    def __call__(
        self, resource: str, query: Mapping[str, int]
    ) -> tuple[int | None, str | None]:
        request = urllib.request.Request(
            f"{self.base_url.rstrip('/')}/{resource}?{urllib.parse.urlencode(query)}"
        )
        # Use an unredirected header so a redirect cannot leak the API key to another host.
        request.add_unredirected_header(KEY_HEADER, self.api_key)
        try:
            try:
                response = urllib.request.urlopen(request, timeout=self.timeout_seconds)
            except urllib.error.HTTPError as http_error:
                response = http_error
            with response:
                return response.status, response.read().decode(
                    "utf-8", errors="replace"
                )
        except (OSError, http.client.HTTPException):
            return None, None


@dataclass(frozen=True)
class CatalogueClient:
    """A throttled API client with exponential backoff and at most ``connections`` concurrent paginated fetches."""

    transport: Transport
    page_size: int = STATION_PAGE_SIZE
    connections: int = 4
    attempts: int = 6
    pause_seconds: float = 0.3
    backoff_seconds: float = 2.0
    refusals: Collection[int] = REFUSALS

    def country_replies(self, spark: SparkSession) -> DataFrame:
        """Fetch all countries in a single request and return the response to each attempt."""
        return create_small_df(
            spark, self._ask("countries", {"limit": COUNTRY_PAGE_SIZE}), RESPONSE_SCHEMA
        )

    def walk(
        self, countries: DataFrame, checkpoint_store: PageCheckpointStore
    ) -> DataFrame:
        """Resume pagination per ``country_id`` and return its ``ending`` status. Each Spark action fetches unsaved pages."""

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for country in batch["country_id"].to_pylist():
                    yield checkpoint_store.resume(
                        country, partial(self.ask_page, country)
                    )

        country_ids_df = (
            countries.select("country_id")
            .dropna()
            .distinct()
            .repartition(self.connections, "country_id")
        )
        return country_ids_df.mapInArrow(fetch_partition, PAGINATION_STATE_SCHEMA)

    def ask_page(self, country: int, page: int) -> list[dict]:
        """Fetch one page with retries and return every response up to the first valid one."""
        request_metadata = {"country_id": country, "page_size": self.page_size}
        responses = self._ask(
            "locations",
            {"limit": self.page_size, "countries_id": country, "page": page},
        )
        rows = [
            request_metadata
            | dict(
                zip(RESPONSE_SCHEMA.names, response, strict=True),
                reply_id=time.time_ns(),
            )
            for response in responses
        ]
        time.sleep(self.pause_seconds)
        return rows

    def _ask(self, resource: str, query: Mapping[str, int]) -> Iterator[tuple]:
        """Yield each attempt's response until success, a non-retryable error or the attempt limit."""
        delay_seconds = 0.0
        for _ in range(self.attempts):
            time.sleep(delay_seconds)
            status, body = self.transport(resource, query)
            yield datetime.now(UTC), status, body
            if status in self.refusals or count_records(status, body) is not None:
                return
            delay_seconds = 2 * delay_seconds or self.backoff_seconds
