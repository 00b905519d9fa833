"""End-to-end extraction from a live API: fetch pages, log the responses and write snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lit

from shopmill.plans.extraction.scans import SCAN_KEY
from shopmill.plans.extraction.snapshots import ENDPOINTS, PublishResult, publish_scans
from shopmill.sources.api_client import PagedApi
from shopmill.sources.rest import rest_page_scan
from shopmill.sources.snapshot import merge_snapshot
from shopmill.sources.workspace import materialize


def extract_from_api(
    runs: DataFrame,
    api: PagedApi,
    output_dir: str,
    endpoints: Sequence[str] = ENDPOINTS,
    accept_partial: bool = False,
    max_pages: int | None = None,
) -> PublishResult:
    """Download the endpoints for each ``shop_id`` and ``run_no``, and publish their snapshots.

    Responses are merged into the ``api_pages`` log, replacing any earlier responses for the same
    scans, so the audits can use ``output_dir`` as their data directory. See ``rest_page_scan`` and
    ``publish_scans`` for details.
    """
    endpoint = explode(array(*map(lit, endpoints))).alias("endpoint")
    scans = runs.select("shop_id", "run_no", endpoint)
    responses = materialize(rest_page_scan(scans, api, max_pages=max_pages))
    merge_snapshot(responses, output_dir, "api_pages", replaced=scans, keys=SCAN_KEY)
    return publish_scans(responses, output_dir, endpoints, accept_partial)
