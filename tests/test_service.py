"""Test the catalogue API client. No test opens a network connection; API keys and URLs are fake."""

import io
import urllib.error
import urllib.request
import urllib.response
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException

from airledger.jobs.catalogue import (
    Fetch,
    PageLimitReached,
    fetch_catalogue,
    summarise_fetch,
    visit,
)
from airledger.operators.paging import audit_pagination, resolve_pagination
from airledger.sources import service as service_module
from airledger.sources.archive import CsvArchive
from airledger.sources.replies import ServiceError
from airledger.sources.service import CatalogueClient, HttpTransport
from tests.made_up import body, key, write_archive_file, station, collect_tuples


def make_scripted_transport(
    countries_response: tuple, responses_by_country: dict[int, list[tuple]]
):
    """Build a fake transport that returns each country's responses in order."""

    def transport(resource, query):
        return (
            countries_response
            if resource == "countries"
            else responses_by_country[query["countries_id"]].pop(0)
        )

    return transport


def make_no_delay_client(transport) -> CatalogueClient:
    return CatalogueClient(
        transport, page_size=2, attempts=3, pause_seconds=0, backoff_seconds=0
    )


def test_fetch_paginates_on_executors_with_retries_and_persists_responses(
    spark, tmp_path
):
    partial_page = (200, body(station(5)))
    full_page = (200, body(station(1), station(2, monitor=False)))
    responses_by_country = {
        1: [full_page, full_page, partial_page],
        2: [full_page, (200, body())],
        3: [(200, "{}")],
        4: [full_page, (429, "{}"), (None, None), partial_page],
        5: [(200, full_page[1][:20]), (503, "<html>"), (500, "{}")],
        6: [(401, "{}")],
    }
    country_codes = dict(enumerate(["AT", "BE", "CZ", "DE", "ES", "FR", "US"], 1))
    countries_response = (
        200,
        body(
            *[
                {"id": country_id, "code": code}
                for country_id, code in country_codes.items()
            ]
        ),
    )
    write_archive_file(tmp_path / "archive", key(5, 1, "a.csv"), "1234")

    fetch_catalogue(
        spark,
        make_no_delay_client(
            make_scripted_transport(countries_response, responses_by_country)
        ),
        str(tmp_path / "fetch"),
    )
    summary_df = summarise_fetch(
        Fetch.saved(spark, str(tmp_path / "fetch")),
        CsvArchive(str(tmp_path / "archive")),
    )
    assert collect_tuples(
        summary_df,
        "country_code",
        "ending",
        "n_replies",
        "n_records",
        "n_monitors",
        "total_bytes",
    ) == [
        ("AT", "complete", 3, 5, 2, 4),
        ("BE", "complete", 2, 2, 1, 0),
        ("CZ", "complete", 1, 0, 0, 0),
        ("DE", "complete", 4, 3, 2, 4),
        ("ES", "failed", 3, 0, 0, 0),
        ("FR", "failed", 1, 0, 0, 0),
    ]


class FivePageTransport:
    """Fake API serving five pages for one country. Requests are logged to a file because they run in Spark tasks."""

    def __init__(self, tmp_path):
        self.log = tmp_path / "requests"
        self.folder = str(tmp_path / "fetch")

    def service(self, dies_at=None, busy_at=None):
        log_path = self.log
        countries_body = body({"id": 1, "code": "ES"})
        full_body = body(station(1), station(2))
        partial_body = body(station(3))
        log_path.write_text("")

        def transport(resource, query):
            page = query.get("page", 0)
            with log_path.open("a") as log_file:
                print(page, file=log_file)
            if page == dies_at:
                raise MemoryError("the executor is gone")
            return 503 if page == busy_at else 200, {
                0: countries_body,
                5: partial_body,
            }.get(page, full_body)

        return make_no_delay_client(transport)

    def asked(self):
        """Return the page numbers requested by the most recent client, with 0 for the countries request."""
        return list(map(int, self.log.read_text().split()))


def outcome(fetch):
    return collect_tuples(
        audit_pagination(resolve_pagination(fetch.station_pages)),
        "ending",
        "n_records",
        "n_replies",
    )


def test_interrupted_fetch_resumes_from_checkpoint_until_responses_are_consumed(
    spark, tmp_path
):
    fake_api = FivePageTransport(tmp_path)
    with pytest.raises(PythonException, match="the executor is gone"):
        fetch_catalogue(spark, fake_api.service(dies_at=3), fake_api.folder)
    assert fake_api.asked() == [0, 1, 2, 3]
    with pytest.raises(ServiceError):
        Fetch.saved(spark, fake_api.folder)

    with pytest.raises(InterruptedError), visit(
        spark, fake_api.service(), fake_api.folder
    ):
        raise InterruptedError
    assert fake_api.asked() == [3, 4, 5]
    assert (
        outcome(fetch_catalogue(spark, fake_api.service(), fake_api.folder))
        == [("complete", 9, 5)]
        and fake_api.asked() == []
    )

    with pytest.raises(PageLimitReached), visit(
        spark, fake_api.service(), fake_api.folder, pages_per_walk=2
    ):
        pass
    assert fake_api.asked() == [0, 1, 2]
    assert [
        Fetch.saved(spark, fake_api.folder, unfinished).station_pages.count()
        for unfinished in (False, True)
    ] == [5, 2]


def test_failed_pagination_resumes_only_when_retry_failed_is_set(spark, tmp_path):
    fake_api = FivePageTransport(tmp_path)
    for expected_pages in ([0, 1, 2, 2, 2], []):
        with pytest.raises(InterruptedError), visit(
            spark, fake_api.service(busy_at=2), fake_api.folder
        ):
            raise InterruptedError
        assert fake_api.asked() == expected_pages
    with visit(spark, fake_api.service(), fake_api.folder, retry_failed=True) as fetch:
        assert fake_api.asked() == [2, 3, 4, 5] and outcome(fetch) == [
            ("complete", 9, 8)
        ]


def test_failing_countries_request_backs_off_exponentially_then_aborts_fetch(
    spark, tmp_path, monkeypatch
):
    delays = []
    monkeypatch.setattr(service_module, "time", SimpleNamespace(sleep=delays.append))
    client = CatalogueClient(
        make_scripted_transport((503, "busy"), {}), attempts=4, backoff_seconds=2.0
    )
    with pytest.raises(ServiceError):
        fetch_catalogue(spark, client, str(tmp_path / "fetch"))
    assert [delay for delay in delays if delay >= 1] == [2.0, 4.0, 8.0]
    assert not (tmp_path / "fetch").exists()


def test_http_transport_sends_api_key_and_converts_errors_to_responses(monkeypatch):
    sent_requests = []
    side_effects = [
        urllib.response.addinfourl(io.BytesIO("µ".encode()), {}, "", 200),
        urllib.error.HTTPError(
            "", 429, "Too Many Requests", {}, io.BytesIO(b"slow down")
        ),
        TimeoutError(),
    ]

    def fake_urlopen(request, timeout):
        sent_requests.append((request.full_url, request.unredirected_hdrs, timeout))
        if isinstance(side_effect := side_effects.pop(0), Exception):
            raise side_effect
        return side_effect

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    transport = HttpTransport(
        "https://catalogue.invalid/v3/", "made-up-key", timeout_seconds=5
    )
    assert [transport("locations", {"page": 2}) for _ in range(3)] == [
        (200, "µ"),
        (429, "slow down"),
        (None, None),
    ]
    assert sent_requests[0] == (
        "https://catalogue.invalid/v3/locations?page=2",
        {"X-api-key": "made-up-key"},
        5,
    )
    assert "made-up-key" not in repr(transport)
