"""Tests for building snapshots from the response log: writes, reloads, quarantine and resume."""

import json

import pandas as pd
import pytest
from pyspark.sql.functions import assert_true, col

from shopmill.plans.extraction import (
    audits,
    expected_sql,
    queries,
    resume,
    scans,
    snapshots,
)
from shopmill.plans.extraction.entities import snapshot_inventory
from shopmill.sources.stored import StoredTable, read_stored
from shopmill.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    physical_plan,
    make_products_body,
    make_response,
    collect_sorted_rows,
    run_sql,
    make_table,
    collect_stage_metrics,
    write_data_dir,
)


def make_response_log(spark, *responses):
    return make_table(spark, "api_pages", responses)


def read_stored_ids(spark, output_dir) -> list[tuple]:
    snapshot = read_stored(spark, str(output_dir), "products_raw")
    return collect_sorted_rows(snapshot.select("shop_id", "run_no", "`product.id`"))


def test_ingest_summary_reports_counts_and_stop_reason(spark):
    a = make_products_body(1)
    b = make_products_body(2, 2)
    # Each case pairs a list of (page, body, status, attempt) responses with the expected summary.
    cases = [
        ([(1, a, 200, 1), (2, b, 200, 1), (3, [], 200, 1)], (2, 3, "empty", None)),
        ([(1, a, 200, 1), (2, "null", 200, 1), (3, b, 200, 1)], (1, 1, "empty", None)),
        ([(1, a, 200, 1), (2, b, 206, 1), (3, b, 200, 1)], (1, 1, "http_error", 206)),
        (
            [(1, None, 429, 1), (1, a, 200, 2), (1, a, 200, 2)],
            (1, 1, "no_response", None),
        ),
        ([(1, a, 200, 1), (1, None, None, 2)], (0, 0, "no_response", None)),
        (
            [(0, a, 200, 1), (2, a, 200, 1), (3, [], 200, 1)],
            (0, 0, "no_response", None),
        ),
        ([(1, a, 200, 1), (2, '{"message":"x"}', 200, 1)], (1, 1, "bad_body", None)),
        ([(1, None, 200, 1)], (0, 0, "bad_body", None)),
    ]
    rows = [
        make_response(page, body, status, attempt=attempt, shop_id=shop_id)
        for shop_id, (responses, _) in enumerate(cases)
        for page, body, status, attempt in responses
    ]
    summary = collect_sorted_rows(scans.ingest_summary(make_response_log(spark, *rows)))
    assert [row[4:] for row in summary] == [expected for _, expected in cases]


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_concatenated_records_are_numbered_and_match_source(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    records = queries.concat_pages(spark, input_dir)
    assert_matches_sql(
        records.drop("record"), input_dir, expected_sql.NUMBERED_RECORD_IDS
    )

    columns = ", ".join([*scans.PAGE_KEY, "body"])
    pages = run_sql(input_dir, f"{expected_sql.SCANS} SELECT {columns} FROM accepted")
    elements = [
        element
        for *_, body in collect_sorted_rows(pages)
        for element in json.loads(body)
    ]
    assert [json.loads(row[-1]) for row in collect_sorted_rows(records)] == elements


@pytest.mark.parametrize(
    ("job", "records"),
    [(queries.parse_records, "elements"), (queries.ingest_endpoint, "stored")],
)
def test_flattened_customers_preserve_all_source_values(spark, data_dir, job, records):
    def flatten(value, path=""):
        if isinstance(value, dict):
            return {
                k: v
                for key in value
                for k, v in flatten(value[key], f"{path}_{key}").items()
            }
        return {} if value is None else {path[1:]: value}

    columns = ", ".join([*snapshots.ORIGIN, "record::VARCHAR"])
    sql = f"{expected_sql.SCANS} SELECT {columns} FROM {records} WHERE endpoint = 'customers'"
    raw_records = run_sql(data_dir, sql)
    parsed = job(spark, data_dir).sort(snapshots.ORIGIN).drop(*snapshots.ORIGIN)
    expected = [
        flatten(json.loads(row[-1])) for row in collect_sorted_rows(raw_records)
    ]
    assert [flatten(row) for row in parsed.toArrow().to_pylist()] == expected


def test_rerun_overwrites_snapshot_data_and_schema(spark, tmp_path):
    first_log = make_response_log(
        spark,
        make_response(1, make_products_body(1, 2, colour="red")),
        make_response(2, []),
    )
    second_log = make_response_log(
        spark,
        make_response(1, make_products_body(3), run_no=2),
        make_response(2, None, 500, run_no=2),
    )
    assert (
        "product.colour"
        in snapshots.ingest_endpoint(first_log, str(tmp_path), "products").columns
    )

    written = snapshots.ingest_all(second_log, str(tmp_path)).snapshots
    assert written["products"].columns == [*snapshots.ORIGIN, "product.id"]
    assert read_stored_ids(spark, tmp_path) == [(1, 2, 3)]
    assert read_stored(spark, str(tmp_path), "orders_raw").columns == snapshots.ORIGIN
    assert written["customers"].count() == 0


def test_failed_scan_preserves_previously_published_rows(spark, tmp_path):
    def publish(*responses):
        log = make_response_log(spark, *responses)
        return snapshots.publish_scans(log, str(tmp_path), ["products"])

    def make_complete_scan(shop_id, run_no, *ids):
        bodies = [make_products_body(*ids), []] if ids else [[]]
        return [
            make_response(n, b, shop_id=shop_id, run_no=run_no)
            for n, b in enumerate(bodies, 1)
        ]

    publish(
        *make_complete_scan(1, 1, 10),
        *make_complete_scan(2, 1, 20),
        *make_complete_scan(3, 1, 30),
    )
    failed_scan = [
        make_response(1, make_products_body(11, 12), run_no=2),
        make_response(2, None, 401, run_no=2),
    ]
    result = publish(
        *failed_scan, *make_complete_scan(2, 2, 21), *make_complete_scan(3, 2)
    )

    assert read_stored_ids(spark, tmp_path) == [(1, 1, 10), (2, 2, 21)]
    assert collect_sorted_rows(
        result.quarantine.select("shop_id", "page", "stop_reason")
    ) == [(1, 1, "http_error")]
    assert collect_sorted_rows(result.report().drop("endpoint")) == [
        (1, 2, "http_error", 1, 1, 2),
        (2, 2, "empty", 2, 1, 0),
        (3, 2, "empty", 2, 0, 0),
    ]
    publish(*make_complete_scan(3, 1, 30))
    assert read_stored_ids(spark, tmp_path) == [(1, 1, 10), (2, 2, 21)]


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
def test_restarted_extraction_matches_uninterrupted_run(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    report = queries.extract_restart(spark, input_dir)
    assert_matches_sql(report.drop("start_no"), input_dir, expected_sql.STORED_PAGES)
    start_numbers = collect_sorted_rows(report.select("start_no").distinct())
    assert start_numbers == ([] if tables == "empty_dir" else [(1,), (2,)])


def test_failed_write_commits_nothing_and_resume_recovers(
    spark, odd_dir, tmp_path, monkeypatch
):
    responses = read_table(spark, odd_dir, "api_pages")
    output_dir = str(tmp_path)
    first_batch = collect_sorted_rows(
        resume.store_records(responses, output_dir, instalments=3, stop_after=1)
    )

    def failing_record_texts(pages):
        return scans.record_texts(pages).where(assert_true(col("pos") < 2).isNull())

    with monkeypatch.context() as patch, pytest.raises(Exception, match="is not true"):
        patch.setattr(resume, "record_texts", failing_record_texts)
        resume.store_records(responses, output_dir, instalments=1)
    assert collect_sorted_rows(read_stored(spark, output_dir, "records")) == first_batch

    records = resume.store_records(responses, output_dir, instalments=2)
    report = resume.stored_page_report(records).drop("start_no")
    assert_matches_sql(report, odd_dir, expected_sql.STORED_PAGES)
    assert collect_sorted_rows(records.where("start_no = 1")) == first_batch

    committed_dirs = StoredTable(spark, f"{output_dir}/records").live_folders()
    resume.store_records(responses, output_dir)
    assert StoredTable(spark, f"{output_dir}/records").live_folders() == committed_dirs


def test_reload_preserves_other_shops_and_writes_plain_parquet_without_duplicates(
    spark, tmp_path
):
    def reload(shop_id: int, run_no: int, records: list) -> None:
        pages = [
            make_response(n, b, shop_id=shop_id, run_no=run_no)
            for n, b in ((1, records), (2, []))
        ]
        snapshots.apply_reload(
            make_response_log(spark, *pages), str(tmp_path), ["products", "orders"]
        )

    reload(1, 1, make_products_body(1, 2))
    reload(2, 1, make_products_body(3))
    reload(1, 2, make_products_body(4, colour="red"))
    reload(1, 2, make_products_body(4, colour="red"))
    stored = pd.read_parquet(tmp_path / "products_raw.parquet").sort_values("shop_id")
    assert stored[["product.id", "product.colour"]].values.tolist() == [
        [4, "red"],
        [3, None],
    ]
    assert pd.read_parquet(tmp_path / "orders_raw.parquet").empty
    tables = ["orders_raw.parquet", "products_raw.parquet", "published_pages.parquet"]
    assert sorted(path.name for path in tmp_path.iterdir()) == tables


def test_endpoint_filter_prunes_pages_and_inventory_reads_each_record_once(
    spark, tmp_path
):
    num_pages = 2000
    log = [
        make_response(
            page, [{key: {"id": page}}] if page <= num_pages else [], endpoint=endpoint
        )
        for endpoint, key in scans.ENVELOPES.items()
        for page in range(1, num_pages + 2)
    ]
    written = snapshots.apply_reload(make_response_log(spark, *log), str(tmp_path))
    orders = read_table(spark, str(tmp_path), "published_pages").where(
        "endpoint = 'orders'"
    )
    assert (
        collect_stage_metrics(spark, snapshot_inventory(written).collect)["read"]
        == 3 * num_pages
    )
    assert collect_stage_metrics(spark, orders.collect)["read"] < 1.5 * num_pages


def test_reload_report_handles_null_ids_duplicate_ids_and_empty_records(
    spark, tmp_path
):
    def make_scan(
        endpoint: str, shop_id: int, run_no: int, records: list
    ) -> list[dict]:
        scan_key = {"endpoint": endpoint, "shop_id": shop_id, "run_no": run_no}
        return [make_response(1, records, **scan_key), make_response(2, [], **scan_key)]

    duplicates = [
        *make_products_body(1, 1, name="a"),
        *make_products_body("1.0", brand="b"),
        *make_products_body(None, stock=0),
    ]
    unwrapped = [{"id": 1, "ids": 2, "filled": False, "records": 3, "column_0": None}]
    log = [
        *make_scan("products", 1, 1, [*duplicates, {}, None]),
        *make_scan("products", 2, 1, make_products_body(None, None)),
        *make_scan("customers", 1, 1, unwrapped),
        *make_scan("orders", 1, 1, [{}, {}]),
        *make_scan("products", 1, 2, []),
    ]
    report = queries.reload_raw_snapshots(
        spark, write_data_dir(tmp_path, api_pages=log * 2)
    )
    unchanged_rows = [
        ("customers", 1, 1, 1, 0, 4),
        ("orders", 1, 1, 2, 0, 0),
        ("products", 2, 1, 2, 0, 0),
    ]
    expected = [(run_no, *row) for run_no in (1, 2) for row in unchanged_rows]
    assert collect_sorted_rows(report) == sorted(
        [(1, "products", 1, 1, 6, 1, 4), *expected]
    )


def test_reload_selects_scans_with_one_materialization_and_no_join(
    spark, tmp_path, monkeypatch
):
    plans = []
    original_materialize = snapshots.materialize

    def materialize_spy(df):
        plans.append(physical_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(snapshots, "materialize", materialize_spy)
    for run_no in (1, 2):
        pages = [
            make_response(1, make_products_body(7), run_no=run_no),
            make_response(2, [], run_no=run_no),
        ]
        snapshots.apply_reload(
            make_response_log(spark, *pages), str(tmp_path), ["products"]
        )
        assert len(plans) == run_no and "Join" not in plans[-1]
    assert read_stored_ids(spark, tmp_path) == [(1, 2, 7)]


def test_reload_handles_null_keys_stale_runs_and_incomplete_scans(
    spark, tmp_path, as_if_large
):
    def make_scan(
        shop_id: int | None, run_no: int | None, *extra_responses: tuple
    ) -> list[dict]:
        pages = enumerate([(make_products_body(7), 200), *extra_responses], 1)
        return [
            make_response(n, *response, shop_id=shop_id, run_no=run_no)
            for n, response in pages
        ]

    def reload_and_collect(*logged_scans: list[dict]) -> list[tuple]:
        rows = [row for responses in logged_scans for row in responses * 2]
        written = snapshots.apply_reload(
            make_response_log(spark, *rows), str(tmp_path), ["products"]
        )
        return collect_sorted_rows(written["products"].select("shop_id", "run_no"))

    empty_page = ([], 200)
    http_error = (None, 500)
    no_body = (None, 200)
    assert reload_and_collect() == []
    initial_scans = [
        make_scan(shop_id, 2, empty_page) for shop_id in (None, 1, 2, 3, 4)
    ]
    assert reload_and_collect(*initial_scans) == [(1, 2), (2, 2), (3, 2), (4, 2)]
    ignored_scans = [
        make_scan(None, 3, empty_page),
        make_scan(1, 1, empty_page),
        make_scan(2, None, empty_page),
        make_scan(3, 3, no_body, empty_page),
    ]
    successive_scans = [
        make_scan(4, 3, empty_page),
        make_scan(4, 4, http_error),
        make_scan(4, 5),
    ]
    assert reload_and_collect(*ignored_scans, *successive_scans) == [
        (1, 2),
        (2, 2),
        (3, 2),
        (4, 4),
    ]


def test_reload_preserves_rows_from_full_extraction(spark, tmp_path):
    first_log = make_response_log(
        spark, make_response(1, make_products_body(10)), make_response(2, [])
    )
    second_log = make_response_log(
        spark,
        make_response(1, make_products_body(20), shop_id=2),
        make_response(2, [], shop_id=2),
    )
    snapshots.ingest_endpoint(first_log, str(tmp_path), "products")
    snapshots.ingest_endpoint(first_log, str(tmp_path), "orders")
    snapshots.apply_reload(second_log, str(tmp_path), ["products"])
    assert read_stored_ids(spark, tmp_path) == [(1, 1, 10), (2, 1, 20)]


def test_log_pruning_preserves_snapshots_and_is_idempotent(spark, odd_dir, tmp_path):
    queries.prune_response_log(spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        queries.extract_all(spark, str(tmp_path)), odd_dir, expected_sql.EXTRACT_ALL
    )
    rerun_report = queries.prune_response_log(spark, str(tmp_path))
    assert collect_sorted_rows(rerun_report.select("fate", "copies").distinct()) == [
        ("kept", 1)
    ]


def test_duplicate_comparison_ignores_json_formatting_with_default_config(
    spark, tmp_path
):
    body = '[{"product":{"id":1,"price":1e3}}, {"product":{"id":1,"price":5,"price":1000}}]'
    input_dir = write_data_dir(tmp_path, api_pages=[make_response(1, body)])
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    duplicates = queries.pagination_duplicates(spark, input_dir)
    assert collect_sorted_rows(duplicates.select("copies", "differs")) == [(2, False)]


@pytest.mark.parametrize(
    "job",
    [
        queries.snapshot_diff,
        queries.snapshot_overwrite_losses,
        queries.order_lines_from_pages,
    ],
)
def test_duplicate_json_key_uses_last_value_with_default_config(spark, tmp_path, job):
    def run_job(dir_name: str, price_json: str) -> list[tuple]:
        product = '[{"product":{"id":1,' + price_json + "}}]"
        order = '[{"order":{"id":7,"products":[{"id":1,"qty":2,' + price_json + "}]}}]"
        bodies = {
            ("products", 1): make_products_body(1, price=5),
            ("products", 2): product,
        }
        log = [
            make_response(page, body, endpoint=endpoint, run_no=run_no)
            for (endpoint, run_no), records in (bodies | {("orders", 1): order}).items()
            for page, body in enumerate([records, []], 1)
        ]
        spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
        return collect_sorted_rows(
            job(spark, write_data_dir(tmp_path / dir_name, api_pages=log))
        )

    expected = run_job("plain", '"price":9')
    assert expected and run_job("repeated", '"price":5,"price":9') == expected


def test_flattening_resolves_column_name_collisions(spark, tmp_path):
    record = {"customer": {"address_nation": "a", "address": {"nation": "b"}}}
    input_dir = write_data_dir(
        tmp_path, api_pages=[make_response(1, [record], endpoint="customers")]
    )
    flattened = (
        queries.parse_records(spark, input_dir).drop(*snapshots.ORIGIN).first().asDict()
    )
    assert flattened == {
        "customer_address_nation": "b",
        "customer_address_nation_": "a",
    }


def make_large_scan(run_no: int) -> list[dict]:
    """Build a complete scan of 160 products with 16 MB of synthetic descriptions in total."""
    bodies = [
        *(make_products_body(n, description="x" * 100_000) for n in range(160)),
        [],
    ]
    return [
        make_response(page, body, run_no=run_no)
        for page, body in enumerate(bodies, start=1)
    ]


def test_schema_drift_processes_large_scan_in_small_batches(
    spark, census_short_of_memory
):
    responses = make_response_log(
        spark,
        make_response(1, make_products_body(1)),
        make_response(2, []),
        *make_large_scan(run_no=2),
    )
    expected = [(1, "products", 2, "product.description", 1, "added", None, "string")]
    assert collect_sorted_rows(audits.schema_drift(responses)) == expected


def test_publish_processes_large_scan_in_small_batches(
    spark, tmp_path, census_short_of_memory
):
    failed_scan = [
        make_response(1, make_products_body(1), run_no=2),
        make_response(2, None, 500, run_no=2),
    ]
    responses = make_response_log(spark, *make_large_scan(run_no=1), *failed_scan)
    report = snapshots.publish_scans(responses, str(tmp_path)).report()
    assert collect_sorted_rows(report) == [(1, "products", 2, "http_error", 1, 160, 1)]
    assert read_stored_ids(spark, tmp_path) == [(1, 1, n) for n in range(160)]
