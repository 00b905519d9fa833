"""Executor-side HTTP client for fetching a range of pages from a shop's API."""

import base64
import http.client
import json
import os
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Status and body of a response. Both are None if the connection failed.
ApiResponse = tuple[int | None, str | None]

# Retry on connection failures, rate limiting and server errors.
RETRYABLE_STATUSES = (None, 429, 500, 502, 503, 504)


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> ApiResponse:
    """Fetch a URL. Headers are not forwarded on redirects."""
    request = urllib.request.Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        try:
            response = urllib.request.urlopen(request, timeout=timeout)
        except urllib.error.HTTPError as error_response:
            response = error_response
        with response:
            # file:// URLs have no status code, so treat a successful read as 200.
            return response.status or 200, response.read().decode(errors="replace")
    except (OSError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class PagedApi:
    """Client for a paginated API at ``<address>/<endpoint>.json?page=N&limit=<page_size>``.

    ``address`` and the two environment variable names may contain placeholders for scan columns,
    such as ``{shop_id}``. The variables are read on the executors, so the basic auth credentials
    never appear in a query plan, row or log. Set ``login_variable`` to None to disable
    authentication.
    """

    address: str
    page_size: int = 50
    login_variable: str | None = "SHOP_API_LOGIN"
    token_variable: str = "SHOP_API_TOKEN"
    timeout_seconds: float = 30.0
    max_attempts: int = 4
    first_pause_seconds: float = 1.0
    transport: Callable[[str, Mapping[str, str], float], ApiResponse] = http_get

    def read_pages(
        self, scan: Mapping, first_page: int, last_page: int, step: int = 1
    ) -> Iterator[dict]:
        """Yield a row per request, up to ``last_page`` or the first page without records."""
        base_url = self.address.format_map(scan).rstrip("/")
        headers = self._headers(scan)
        for page in range(first_page, last_page + 1, step):
            path = f"{scan['endpoint']}.json?page={page}&limit={self.page_size}"
            for attempt in range(1, self.max_attempts + 1):
                status, body = self.transport(
                    f"{base_url}/{path}", headers, self.timeout_seconds
                )
                is_final_attempt = (
                    status not in RETRYABLE_STATUSES or attempt == self.max_attempts
                )
                ends_scan = is_final_attempt and not _has_records(status, body)
                yield {
                    **scan,
                    "page": page,
                    "attempt": attempt,
                    "status": status,
                    "body": body,
                    "fetched_at": datetime.now(UTC).replace(tzinfo=None),
                    "request": path,
                    "ends_scan": ends_scan,
                }
                if ends_scan:
                    return
                if is_final_attempt:
                    break
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))

    def _headers(self, scan: Mapping) -> dict[str, str]:
        headers = {"Accept": "application/json"}
        if self.login_variable is not None:
            names = [
                name.format_map(scan)
                for name in (self.login_variable, self.token_variable)
            ]
            if missing := [name for name in names if name not in os.environ]:
                raise RuntimeError(
                    f"not set in the executors' environment: {', '.join(missing)}"
                )
            credentials = ":".join(os.environ[name] for name in names)
            headers["Authorization"] = (
                "Basic " + base64.b64encode(credentials.encode()).decode()
            )
        return headers


def _has_records(status: int | None, body: str | None) -> bool:
    if status != 200 or body is None:
        return False
    try:
        # json.loads accepts NaN and Infinity, which are not valid JSON; int() rejects them.
        records = json.loads(body, parse_constant=int)
    except ValueError:
        return False
    return isinstance(records, list) and bool(records)
