"""Tests for the paginated API source, using files and stub transports instead of the network.

All URLs and credentials are fake.
"""

import io
import json
import urllib.error
import urllib.request
from urllib.parse import parse_qs, urlsplit

import pyarrow.parquet as pq
import pytest

from shopmill.plans.extraction.download import extract_from_api
from shopmill.plans.extraction.queries import snapshot_diff
from shopmill.sources.api_client import PagedApi, http_get
from shopmill.sources.rest import rest_page_scan
from shopmill.sources.tables import read_table
from tests.support import make_df, make_products_body, collect_sorted_rows

SCAN = {"shop_id": 7, "endpoint": "orders"}


def make_stub_api(*responses, **options) -> tuple[PagedApi, list]:
    """Return a stub API that serves the responses in order, and a list recording its requests."""
    requests, response_iter = [], iter(responses)

    def transport(url, headers, timeout):
        requests.append((url, headers))
        return next(response_iter)

    options = {"login_variable": None, "first_pause_seconds": 0, **options}
    return (
        PagedApi("https://shop{shop_id}.example/v1/", transport=transport, **options),
        requests,
    )


def test_requests_include_page_size_and_per_shop_credentials(monkeypatch):
    monkeypatch.setenv("LOGIN_7", "user")
    monkeypatch.setenv("TOKEN_7", "made-up")
    auth_options = {
        "login_variable": "LOGIN_{shop_id}",
        "token_variable": "TOKEN_{shop_id}",
    }
    api, requests = make_stub_api((200, "[]"), page_size=20, **auth_options)
    rows = list(api.read_pages(SCAN, 3, 9))

    [(url, headers)] = requests
    assert url == "https://shop7.example/v1/orders.json?page=3&limit=20"
    assert headers["Authorization"] == "Basic dXNlcjptYWRlLXVw"
    assert not any(
        secret in repr((rows, api)) for secret in ("made-up", "dXNlcjptYWRlLXVw")
    )


def test_missing_credentials_are_reported_before_any_request(monkeypatch):
    monkeypatch.setenv("SOME_LOGIN", "user")
    api, requests = make_stub_api(
        login_variable="SOME_LOGIN", token_variable="UNSET_TOKEN"
    )
    with pytest.raises(RuntimeError, match="UNSET_TOKEN"):
        list(api.read_pages(SCAN, 1, 1))
    assert requests == []


def test_retries_only_transient_failures_up_to_max_attempts():
    def get_attempts(*responses):
        rows = make_stub_api(*responses, max_attempts=3)[0].read_pages(SCAN, 1, 9)
        return [(row["page"], row["attempt"]) for row in rows]

    attempts = get_attempts((429, ""), (None, None), (200, "[1]"), (401, ""))
    assert attempts == [(1, 1), (1, 2), (1, 3), (2, 1)]
    assert get_attempts(*[(503, "")] * 5) == [(1, 1), (1, 2), (1, 3)]


@pytest.mark.parametrize("body", ["[]", "0", '{"a":1}', "[1", "[NaN]", "", None])
def test_body_without_records_ends_scan(body):
    rows = make_stub_api((200, "[1]"), (200, body))[0].read_pages(SCAN, 1, 9)
    assert [row["ends_scan"] for row in rows] == [False, True]


def test_http_get_returns_error_responses_and_omits_auth_on_redirect(monkeypatch):
    def raise_http_error(request, timeout):
        assert request.get_header("Authorization") == "made-up"
        assert "Authorization" not in request.headers
        raise urllib.error.HTTPError(
            request.full_url, 429, "", {}, io.BytesIO("más".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http_get("https://shop.example", {"Authorization": "made-up"}, 1) == (
        429,
        "más",
    )


def test_http_get_reads_file_urls_and_treats_missing_file_as_connection_failure(
    tmp_path,
):
    (tmp_path / "page").write_text("[]")
    assert http_get((tmp_path / "page").as_uri(), {}, 1) == (200, "[]")
    assert http_get((tmp_path / "absent").as_uri(), {}, 1) == (None, None)


def make_per_shop_api() -> PagedApi:
    """Return a stub API where shop n serves n pages, one 404, then more pages indefinitely."""

    def transport(url, headers, timeout):
        url_parts = urlsplit(url)
        page = int(parse_qs(url_parts.query)["page"][0])
        return (404, "") if page == int(url_parts.netloc) + 1 else (200, f"[{page}]")

    return PagedApi("fake://{shop_id}", login_variable=None, transport=transport)


@pytest.mark.parametrize(("first_wave", "readers"), [(16, 32), (1, 3)])
def test_parallel_scan_matches_sequential_scan(spark, first_wave, readers):
    page_counts = [0, 1, 15, 16, 17, 200, 200]
    scans_df = make_df(
        spark, "shop_id int, endpoint string", [(n, "products") for n in page_counts]
    )
    pages_df = rest_page_scan(scans_df, make_per_shop_api(), first_wave, readers)
    assert collect_sorted_rows(pages_df.select("shop_id", "page", "status")) == [
        (n, page, 200 if page <= n else 404)
        for n in page_counts[:-1]
        for page in range(1, n + 2)
    ]


def test_unbounded_scan_fails_without_affecting_other_scans(spark, tmp_path):
    runs_df = make_df(spark, "shop_id bigint, run_no int", [(-5, 1), (3, 1)])
    result = extract_from_api(
        runs_df, make_per_shop_api(), str(tmp_path), ["products"], True, 100
    )
    assert collect_sorted_rows(result.report().drop("endpoint", "last_run_no")) == [
        (-5, "no_response", None, 0, 100),
        (3, "http_error", 1, 3, 0),
    ]


def test_long_scan_is_split_into_bounded_tasks(spark):
    scans_df = make_df(spark, "shop_id int, endpoint string", [(12_000, "products")])
    pages_df = rest_page_scan(scans_df, make_per_shop_api(), max_readers_per_scan=4)
    assert pages_df.count() == 12_001
    rows_per_task = [
        pq.read_metadata(urlsplit(uri).path).num_rows for uri in pages_df.inputFiles()
    ]
    assert max(rows_per_task) <= 1024


def test_downloads_share_response_log_and_quarantine(spark, tmp_path):
    def download(run_no: int, second_response: tuple):
        first_response = 200, json.dumps(make_products_body(run_no))
        api = PagedApi(
            "https://shop.example",
            login_variable=None,
            transport=lambda url, *_: (
                first_response if "page=1&" in url else second_response
            ),
        )
        runs_df = make_df(spark, "shop_id bigint, run_no int", [(1, run_no)])
        return (
            extract_from_api(runs_df, api, str(tmp_path), ["products"]).report().first()
        )

    assert download(1, (401, "")).held_records == 1
    assert download(2, (200, "[]")).held_records == 1
    assert download(1, (200, "[]")).held_records == 0
    assert read_table(spark, str(tmp_path), "api_pages").count() == 4
    changes_df = snapshot_diff(spark, str(tmp_path)).select("id", "change")
    assert collect_sorted_rows(changes_df) == [(1, "removed"), (2, "added")]


def test_partial_download_is_published_but_connection_failure_preserves_snapshot(
    spark, tmp_path
):
    def download(run_no: int, second_response: tuple) -> list[tuple]:
        first_response = 200, json.dumps(make_products_body(run_no))
        api = PagedApi(
            "https://shop.example",
            login_variable=None,
            max_attempts=1,
            transport=lambda url, *_: (
                first_response if "page=1&" in url else second_response
            ),
        )
        runs_df = make_df(spark, "shop_id bigint, run_no int", [(1, run_no)])
        result = extract_from_api(
            runs_df, api, str(tmp_path), ["products"], accept_partial=True
        )
        return collect_sorted_rows(result.snapshots["products"].select("`product.id`"))

    assert download(1, (500, "")) == [(1,)]
    assert download(2, (None, None)) == [(1,)]
