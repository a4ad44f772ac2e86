"""Load a search service through its REST API with zero downtime.

Each load populates a new index. Once it holds every document, one atomic request points the read alias at it
and points ``<alias>_previous`` at the previously live index. The old index stays in place, so retaining it
requires no copy and rolling back requires no reload.
"""

import base64
import json
import re
import time
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from http.client import HTTPException
from typing import Any
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from pyspark.sql import DataFrame

from docforge.errors import PublishError
from docforge.shipping import ship_library
from docforge.sinks.bulk import ENTRY_PATTERN, summarize_requests
from docforge.storage import materialize

NOT_FOUND = 404
RETRYABLE_STATUSES = frozenset({429, 502, 503, 504})


@dataclass(frozen=True)
class SearchService:
    """A REST client that retries with exponential backoff when the service is overloaded or unreachable."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    timeout_seconds: float = 120
    attempts: int = 6
    first_pause_seconds: float = 1

    def exchange(self, method: str, path: str, body: str | None) -> tuple[int, str]:
        """Send a single HTTP request and return the status code and response body."""
        headers = {
            "Content-Type": (
                "application/x-ndjson"
                if path.endswith("/_bulk")
                else "application/json"
            )
        }
        request = Request(
            self.url.rstrip("/") + path,
            body and body.encode("utf-8"),
            headers,
            method=method,
        )
        if self.user:
            credentials = base64.b64encode(
                f"{self.user}:{self.password}".encode()
            ).decode()
            request.add_unredirected_header("Authorization", f"Basic {credentials}")
        try:
            with urlopen(request, timeout=self.timeout_seconds) as response:
                return response.status, response.read().decode("utf-8")
        except HTTPError as error:
            return error.code, error.read().decode("utf-8", "replace")

    def call(
        self,
        method: str,
        path: str,
        body: str | None = None,
        missing_ok: bool = False,
        is_done: Callable[[], bool] | None = None,
    ) -> dict:
        """Send a request with retries and return the parsed response. Every entry of a bulk request must succeed.

        Bulk requests retry only the failed entries. Other requests may take effect even if the response is lost,
        so for non-idempotent requests pass ``is_done`` to check for that before each retry.
        """
        last_error = None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
                if is_done and is_done():
                    return {}
            try:
                status, text = self.exchange(method, path, body)
            except (OSError, HTTPException) as error:
                last_error = error
                continue
            if status == NOT_FOUND and missing_ok:
                return {}
            response = json.loads(text) if status < 300 else {}
            failed_items = _get_failed_items(response)
            failures = (
                list(failed_items.values())
                if status < 300
                else [{"status": status, "error": text}]
            )
            if not failures:
                return response
            last_error = next(
                (
                    failure
                    for failure in failures
                    if failure["status"] not in RETRYABLE_STATUSES
                ),
                failures[0],
            )
            if last_error["status"] not in RETRYABLE_STATUSES:
                break
            if failed_items:
                body = "".join(
                    entry
                    for i, entry in enumerate(re.findall(ENTRY_PATTERN, body))
                    if i in failed_items
                )
        raise PublishError(f"{method} {path} failed: {last_error}")

    def indexes_of(self, alias: str) -> tuple[str, ...]:
        """Return the indexes that ``alias`` points to."""
        return tuple(self.call("GET", f"/_alias/{alias}", missing_ok=True))


def _get_failed_items(response: dict) -> dict[int, dict]:
    items = enumerate(response.get("items", ()))
    return {
        i: result for i, item in items for result in item.values() if "error" in result
    }


@dataclass(frozen=True)
class IndexSwitch:
    """The result of an alias swap. ``retired`` indexes have lost their alias and can be expired."""

    live: str
    previous: tuple[str, ...]
    retired: tuple[str, ...]


def send_requests(requests: DataFrame, service: SearchService, index: str) -> DataFrame:
    """Send packed requests from the executors, sequentially within each task, and return a summary row for each."""

    def send_partition(record_batches):
        for record_batch in record_batches:
            for body in record_batch["body"]:
                service.call("POST", f"/{index}/_bulk", body.as_py())
            yield record_batch.drop_columns(["body"])

    ship_library(requests.sparkSession)
    return materialize(
        summarize_requests(
            requests.mapInArrow(send_partition, requests.drop("body").schema)
        )
    )


def build_index(
    service: SearchService,
    definition: Mapping[str, Any],
    fill: Callable[[str], object],
    documents: int,
    index: str,
) -> None:
    """Create ``index`` if missing, populate it with ``fill``, and fail unless its count equals ``documents``."""

    def index_exists() -> bool:
        return bool(service.call("GET", f"/{index}", missing_ok=True))

    if not index_exists():
        service.call("PUT", f"/{index}", json.dumps(definition), is_done=index_exists)
    fill(index)
    service.call("POST", f"/{index}/_refresh")
    if (actual_count := service.call("GET", f"/{index}/_count")["count"]) != documents:
        raise PublishError(
            f"index {index} holds {actual_count} documents instead of {documents}"
        )


def new_index_name(alias: str, version: str) -> str:
    """Return an index name that is unique to this attempt to load ``version``."""
    return f"{alias}-{version}-{uuid.uuid4().hex[:8]}"


def serve_version(
    service: SearchService, alias: str, version: str, build: Callable[[str], None]
) -> IndexSwitch:
    """Point ``alias`` at an index for ``version``, calling ``build`` unless the live or previous index matches."""
    existing_indexes = service.indexes_of(alias) + service.indexes_of(
        f"{alias}_previous"
    )
    index = next(
        (name for name in existing_indexes if name.startswith(f"{alias}-{version}-")),
        None,
    )
    if index is None:
        build(index := new_index_name(alias, version))
    return serve_index(service, alias, index)


def serve_index(service: SearchService, alias: str, index: str) -> IndexSwitch:
    """Atomically point ``alias`` at ``index`` and ``<alias>_previous`` at the previously live index."""
    previous_alias = f"{alias}_previous"
    live_indexes = service.indexes_of(alias)
    previous_indexes = service.indexes_of(previous_alias)
    if index in live_indexes:
        return IndexSwitch(index, previous_indexes, ())
    actions = [
        *(
            {"remove": {"index": name, "alias": previous_alias}}
            for name in previous_indexes
        ),
        *({"remove": {"index": name, "alias": alias}} for name in live_indexes),
        *({"add": {"index": name, "alias": previous_alias}} for name in live_indexes),
        {"add": {"index": index, "alias": alias}},
    ]
    body = json.dumps({"actions": actions})
    service.call(
        "POST", "/_aliases", body, is_done=lambda: index in service.indexes_of(alias)
    )
    return IndexSwitch(
        index, live_indexes, tuple(name for name in previous_indexes if name != index)
    )
