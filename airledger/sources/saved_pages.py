"""Per-page checkpoints for paginated fetches, so reruns and task retries do not refetch saved pages.

Each page's responses are written atomically to one small Parquet file, ``walk-ID/PAGE-STATUS.parquet``.
The pagination state can be recovered from the file names alone.
"""

import json
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, islice

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql.pandas.types import to_arrow_schema

from airledger.schemas import LONG, STATION_PAGE_SCHEMA, STRING, build_schema
from airledger.sources.archive import open_folder
from airledger.sources.replies import HTTP_OK

# Pagination status after a full page, the last page, or a page with no valid response, respectively.
OPEN = "open"
COMPLETE = "complete"
FAILED = "failed"
PAGINATION_STATE_SCHEMA = build_schema(walk_id=LONG, ending=STRING)

_PAGE_FILE_PATTERN = re.compile(rf"(\d+)-({OPEN}|{COMPLETE}|{FAILED})\.parquet")


def count_records(status: int | None, body: str | None) -> int | None:
    """Return the number of records in a valid response, or None for an invalid one."""
    try:
        payload = json.loads(body or "") if status == HTTP_OK else None
    except (ValueError, RecursionError):
        return None
    if not isinstance(payload, dict):
        return None
    return len(payload["results"]) if isinstance(payload.get("results"), list) else 0


def _get_pagination_status(response: dict) -> str:
    if (
        record_count := count_records(response["http_status"], response["body"])
    ) is None:
        return FAILED
    return OPEN if record_count and record_count >= response["page_size"] else COMPLETE


@dataclass(frozen=True)
class PageCheckpointStore:
    """Page checkpoints in ``folder``. Fetches resume for up to ``pages_per_walk`` pages, failed ones only if ``retry_failed``."""

    folder: str
    retry_failed: bool = False
    pages_per_walk: int | None = None

    def resume(
        self, walk_id: int, fetch_page: Callable[[int], list[dict]]
    ) -> pa.RecordBatch:
        """Fetch and save the pages after the last checkpoint, returning the status as ``ending``. Runs on executors."""
        filesystem, checkpoint_dir = open_folder(f"{self.folder}/walk-{walk_id}")
        entries = filesystem.get_file_info(
            fs.FileSelector(checkpoint_dir, allow_not_found=True)
        )
        checkpoints = [
            match.groups()
            for info in entries
            if (match := _PAGE_FILE_PATTERN.fullmatch(info.base_name))
        ]
        # A page that failed and later succeeded has two files. The successful one takes precedence.
        last_page, _, status = max(
            (
                (int(page), page_status != FAILED, page_status)
                for page, page_status in checkpoints
            ),
            default=(0, True, OPEN),
        )
        if status == FAILED and self.retry_failed:
            last_page, status = last_page - 1, OPEN
        filesystem.create_dir(checkpoint_dir)
        for page in islice(count(last_page + 1), self.pages_per_walk):
            if status != OPEN:
                break
            responses = [
                response | {"walk_id": walk_id, "page": page}
                for response in fetch_page(page)
            ]
            status = _get_pagination_status(responses[-1])
            temp_path = f"{checkpoint_dir}/.draft-{uuid.uuid4().hex}"
            pq.write_table(
                pa.Table.from_pylist(responses, to_arrow_schema(STATION_PAGE_SCHEMA)),
                temp_path,
                filesystem=filesystem,
            )
            filesystem.move(temp_path, f"{checkpoint_dir}/{page:06d}-{status}.parquet")
        return pa.record_batch([[walk_id], [status]], PAGINATION_STATE_SCHEMA.names)
