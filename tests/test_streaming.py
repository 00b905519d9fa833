"""Tests for streaming crash recovery and late data. Normal runs are compared with SQL elsewhere."""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from shopmill.session import local_shuffle_partitions
from shopmill.sources.stored import StoredTable, read_stored
from shopmill.streaming import expected_sql, orders, pages, products
from shopmill.streaming.runner import read_inbox
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    make_response,
    collect_sorted_rows,
    run_sql,
    settings,
    collect_stage_metrics,
    write_table,
)

NOON = datetime(2024, 5, 1, 12)

# Maps each result table to its job's start function and source tables.
JOBS = {
    "landed_records": (pages.start_page_landing, ["api_pages"]),
    "scan_progress": (pages.start_scan_progress, ["api_pages"]),
    "newest_products": (products.start_catalog_upsert, ["product_updates"]),
    "cleaning_counts": (products.start_cleaning_monitor, ["product_updates"]),
    "stockout_alerts": (products.start_stockout_alerts, ["product_updates"]),
    "hourly_sales": (orders.start_hourly_sales, ["order_records"]),
    "line_matches": (orders.start_order_line_match, ["order_lines", "order_records"]),
}


class StreamingJobHarness:
    """Writes rows to a streaming job's input directories and runs the job from its checkpoint."""

    def __init__(self, spark, base_dir, result_table: str):
        self.spark = spark
        self.folder = base_dir
        self.result = result_table
        self.start_job, self.tables = JOBS[result_table]
        self.sql = getattr(expected_sql, result_table.upper())
        self.deliveries = 0

    def deliver(self, **rows_by_table: list[dict]):
        self.deliveries += 1
        for name in self.tables:
            write_table(
                self.folder / name / f"{self.deliveries}.parquet",
                name,
                rows_by_table.get(name, []),
            )
        return self.run()

    def run(self):
        streams = [
            read_inbox(self.spark, str(self.folder / name), name)
            for name in self.tables
        ]
        self.start_job(*streams, str(self.folder / "out")).awaitTermination()
        return read_stored(self.spark, str(self.folder / "out"), self.result)


@pytest.mark.parametrize("result", JOBS)
def test_job_matches_sql_with_out_of_order_rows_and_crash_after_every_commit(
    spark, odd_tables, odd_dir, tmp_path, monkeypatch, result
):
    harness = StreamingJobHarness(spark, tmp_path, result)
    unordered_tables = {
        name: Random(0).sample(rows, len(rows)) for name, rows in odd_tables.items()
    }
    harness.deliver(**{name: rows[0::2] for name, rows in unordered_tables.items()})

    original_commit = StoredTable._commit
    crashed_paths = []

    def commit_and_crash(table, *args):
        original_commit(table, *args)
        crashed_paths.append(table.path)
        raise ConnectionError("made-up crash")

    monkeypatch.setattr(StoredTable, "_commit", commit_and_crash)
    remaining_rows = {name: rows[1::2] for name, rows in unordered_tables.items()}
    result_df = None
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        harness.deliver(**remaining_rows)
    while result_df is None:
        try:
            result_df = harness.run()
        except StreamingQueryException as error:
            assert "made-up crash" in str(error)
            assert len(crashed_paths) == len(set(crashed_paths))

    if "revenue" in result_df.columns:
        result_df = result_df.withColumn("revenue", result_df.revenue.cast("double"))
    assert_matches_sql(
        result_df.select(run_sql(odd_dir, harness.sql).column_names),
        odd_dir,
        harness.sql,
    )


def test_local_shuffle_partitions_temporarily_uses_core_count_when_unset(spark):
    config_key = "spark.sql.shuffle.partitions"
    with settings(spark, {config_key: "37"}):
        with local_shuffle_partitions(spark):
            assert spark.conf.get(config_key) == "37"
        spark.conf.unset(config_key)
        with local_shuffle_partitions(spark):
            assert (
                int(spark.conf.get(config_key)) == spark.sparkContext.defaultParallelism
            )
        assert spark.conf.get(config_key, None) is None


def test_failed_responses_are_quarantined_once(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "landed_records")
    response_args = [("[1]", 200), ("[]", 200), ("[1", 200), ("[1]", 500), (None, None)]
    rows = [make_response(page, *args) for page, args in enumerate(response_args)]
    harness.deliver(api_pages=rows)
    assert collect_sorted_rows(
        harness.deliver(api_pages=rows).select("page", "record")
    ) == [(0, "1")]
    rejected_df = read_stored(spark, str(tmp_path / "out"), "rejected_responses")
    expected = [(2, "bad_body"), (3, "http_error"), (4, "no_response")]
    assert collect_sorted_rows(rejected_df.select("page", "outcome")) == expected


def test_landing_and_quarantine_each_read_only_their_own_responses(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "landed_records")
    rows = [
        make_response(page, "[1]", 200 if page % 10 else 500) for page in range(1000)
    ]
    assert collect_stage_metrics(spark, lambda: harness.deliver(api_pages=rows))[
        "read"
    ] == 2 * len(rows)


def test_empty_pages_are_read_once_and_never_stored(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "landed_records")
    rows = [make_response(page, "[]" if page % 10 else "[1]") for page in range(1000)]
    metrics = collect_stage_metrics(spark, lambda: harness.deliver(api_pages=rows))
    assert (metrics["read"], metrics["written"]) == (1000 + 100, 2 * 100)


def test_empty_pages_are_tracked_for_deduplication_and_empty_failures_are_quarantined(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, "landed_records")
    response_args = [
        ("[]", 200),
        (" null ", 200),
        ("[]", 500),
        ("[]", None),
        (None, 200),
        ("", 200),
    ]
    harness.deliver(
        api_pages=[
            make_response(page, *args) for page, args in enumerate(response_args)
        ]
    )
    assert (
        collect_sorted_rows(harness.deliver(api_pages=[make_response(0, "[1]")])) == []
    )
    rejected_df = read_stored(spark, str(tmp_path / "out"), "rejected_responses")
    expected = [(2, "http_error"), (3, "no_response"), (4, "bad_body"), (5, "bad_body")]
    assert collect_sorted_rows(rejected_df.select("page", "outcome")) == expected


def test_landing_handles_empty_batches_null_keys_and_single_outcome_batches(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, "landed_records")
    assert collect_sorted_rows(harness.deliver()) == []
    assert (
        collect_sorted_rows(harness.deliver(api_pages=[make_response(None, None)] * 2))
        == []
    )
    records = [{"product": {"id": 7}}, {"product": {"id": 7}}, None]
    landed_df = harness.deliver(api_pages=[make_response(1, records, shop_id=None)] * 2)
    expected = [(None, 0, 7), (None, 1, 7), (None, 2, None)]
    assert (
        collect_sorted_rows(landed_df.select("shop_id", "pos", "record_id")) == expected
    )
    rejected_df = read_stored(spark, str(tmp_path / "out"), "rejected_responses")
    assert rejected_df.toArrow().to_pylist() == [
        make_response(None, None) | {"outcome": "bad_body"}
    ]


def test_scan_progress_reflects_latest_retry_and_adds_scan_for_out_of_range_page(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, "scan_progress")

    def deliver_and_collect_progress(*responses: dict) -> list[tuple]:
        progress_df = harness.deliver(api_pages=list(responses))
        return collect_sorted_rows(progress_df.drop("run_no", "endpoint", "shop_id"))

    initial_responses = (
        make_response(1, "[1, 2]"),
        make_response(2, None, 500),
        make_response(3, "[3]"),
        make_response(4, "[]"),
    )
    assert deliver_and_collect_progress(*initial_responses) == [(2, 2, 1, False)]
    assert deliver_and_collect_progress(
        make_response(2, "[4, 5, 6]") | {"attempt": 2}
    ) == [(4, 6, 0, True)]
    malformed_retry = make_response(2, "[4,") | {"attempt": 3}
    out_of_range_page = make_response(0, "[7]", shop_id=99)
    assert deliver_and_collect_progress(malformed_retry, out_of_range_page) == [
        (1, 0, 0, False),
        (2, 2, 1, False),
    ]


def test_late_stock_update_backdates_alert_and_restock_closes_it(spark, tmp_path):
    def make_stock_update(day: int, stock: int) -> dict:
        values = {
            "stock": stock,
            "stock_notification": True,
            "updated_at": f"2024-05-0{day}",
        }
        return {"update_no": day, "id": 1, **values}

    harness = StreamingJobHarness(spark, tmp_path, "stockout_alerts")
    alerts_df = harness.deliver(
        product_updates=[make_stock_update(1, 5), make_stock_update(3, 0)]
    )
    assert collect_sorted_rows(alerts_df) == [(1, datetime(2024, 5, 3), 3, 5, None)]
    alerts_df = harness.deliver(
        product_updates=[make_stock_update(2, -1), make_stock_update(4, 9)]
    )
    assert collect_sorted_rows(alerts_df) == [
        (1, datetime(2024, 5, 2), 2, 5, datetime(2024, 5, 4))
    ]


def test_hourly_sales_retracts_canceled_order_and_ignores_stale_record(spark, tmp_path):
    def make_order_batch(record_no: int, status: str) -> list[dict]:
        order = {"id": 1, "created_at": NOON, "total": Decimal("0.10")}
        return [{"record_no": record_no, "status": status, **order}]

    harness = StreamingJobHarness(spark, tmp_path, "hourly_sales")
    assert collect_sorted_rows(
        harness.deliver(order_records=make_order_batch(1, "Paid"))
    ) == [(NOON, 1, Decimal("0.10"))]
    assert (
        collect_sorted_rows(
            harness.deliver(order_records=make_order_batch(3, "Canceled"))
        )
        == []
    )
    assert (
        collect_sorted_rows(harness.deliver(order_records=make_order_batch(2, "Paid")))
        == []
    )


def test_job_with_trigger_interval_keeps_running(spark, tmp_path):
    def write_order(order_id: int) -> None:
        order = {
            "record_no": order_id,
            "id": order_id,
            "status": "Paid",
            "created_at": NOON,
        }
        write_table(tmp_path / "draft.parquet", "order_records", [order])
        (tmp_path / "draft.parquet").rename(tmp_path / "inbox" / f"{order_id}.parquet")

    (tmp_path / "inbox").mkdir()
    stream_df = read_inbox(spark, str(tmp_path / "inbox"), "order_records")
    query = orders.start_hourly_sales(
        stream_df, str(tmp_path), interval="100 milliseconds"
    )
    try:
        for order_id in (1, 2):
            write_order(order_id)
            # Wait twice: the first call may return after a file listing that began before the write.
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_sorted_rows(
                read_stored(spark, str(tmp_path), "hourly_sales")
            ) == [(NOON, order_id, 0)]
    finally:
        query.stop()


def test_line_is_reported_as_unmatched_until_its_order_arrives(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "line_matches")
    line = {"line_id": 1, "order_id": 5, "product_id": 9, "received_at": NOON}
    order = {
        "record_no": 2,
        "id": 5,
        "status": "Paid",
        "received_at": NOON + timedelta(hours=1),
    }
    assert collect_sorted_rows(harness.deliver(order_lines=[line])) == [
        (1, None, 5, 9, None, None)
    ]
    assert collect_sorted_rows(harness.deliver(order_records=[order])) == [
        (1, 2, 5, 9, "Paid", -3600)
    ]


def make_input_rows(row_ids) -> dict[str, list[dict]]:
    """Build rows ten minutes apart for each source table. Product 0 gets half of the updates."""
    timestamps = {n: NOON + timedelta(minutes=10 * n) for n in row_ids}
    return {
        "api_pages": [
            make_response(n % 50 + 1, "[1]", shop_id=n // 50) for n in row_ids
        ],
        "product_updates": [
            {"update_no": n, "id": n % 2 * n, "stock": 5, "updated_at": str(ts)}
            for n, ts in timestamps.items()
        ],
        "order_records": [
            {
                "record_no": n,
                "id": n,
                "status": "Paid",
                "created_at": NOON,
                "received_at": ts,
            }
            for n, ts in timestamps.items()
        ],
        "order_lines": [
            {"line_id": n, "order_id": n, "received_at": ts}
            for n, ts in timestamps.items()
        ],
    }


@pytest.mark.parametrize(
    ("result", "late"),
    [
        ("scan_progress", [7]),
        ("hourly_sales", [7]),
        ("line_matches", [7]),
        ("stockout_alerts", []),
    ],
)
def test_small_batch_reads_do_not_scale_with_history_size(
    spark, tmp_path, result, late
):
    def count_rows_read(history_size: int) -> int:
        harness = StreamingJobHarness(spark, tmp_path / str(history_size), result)
        harness.deliver(**make_input_rows(range(history_size)))
        return collect_stage_metrics(
            spark, lambda: harness.deliver(**make_input_rows([*late, history_size]))
        )["read"]

    assert count_rows_read(50_000) < 2 * count_rows_read(5000)


def test_line_matching_limits_read_and_write_amplification(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "line_matches")
    batch_size = 40_000
    harness.deliver(**make_input_rows(range(batch_size)))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "256k"}):
        metrics = collect_stage_metrics(
            spark,
            lambda: harness.deliver(
                **make_input_rows(range(batch_size, 2 * batch_size))
            ),
        )
    input_count = 2 * batch_size
    match_count = batch_size
    assert metrics["read"] < 5 * input_count
    assert metrics["written"] < 1.1 * (input_count + match_count)


@pytest.mark.parametrize("session", [{}, LARGE_DATA_SETTINGS], ids=["small", "large"])
def test_line_matching_handles_null_keys_duplicate_ids_and_empty_batch(
    spark, tmp_path, session
):
    def make_line(line_id, order_id, offset_seconds) -> dict:
        received_at = (
            None if offset_seconds is None else NOON + timedelta(seconds=offset_seconds)
        )
        return {"line_id": line_id, "order_id": order_id, "received_at": received_at}

    def make_order(record_no, order_id, offset_seconds) -> dict:
        received_at = NOON + timedelta(seconds=offset_seconds)
        return {"record_no": record_no, "id": order_id, "received_at": received_at}

    def deliver_and_collect_matches(
        lines: list[dict], records: list[dict]
    ) -> list[tuple]:
        with settings(spark, session):
            matches_df = harness.deliver(order_lines=lines, order_records=records)
            return collect_sorted_rows(
                matches_df.select("line_id", "record_no", "gap_seconds")
            )

    harness = StreamingJobHarness(spark, tmp_path, "line_matches")
    duplicate_id_lines = [
        make_line(1, 5, 0),
        make_line(1, 5, 0),
        make_line(1, 5, 0.5),
        make_line(1, 6, 0),
    ]
    lines_with_nulls = [
        make_line(None, 5, 0),
        make_line(2, None, 0),
        make_line(3, 5, None),
    ]
    records = [
        make_order(1, 5, 0),
        make_order(2, None, 0),
        make_order(None, 7, 0),
        make_order(3, 7, 3600.5),
    ]
    expected_initial = [(1, 1, 0), (2, None, None), (3, None, None), (4, None, None)]
    assert (
        deliver_and_collect_matches(
            [*duplicate_id_lines, *lines_with_nulls, make_line(4, 7, 0)], records
        )
        == expected_initial
    )
    assert deliver_and_collect_matches([], []) == expected_initial

    next_batch_lines = [
        make_line(1, 5, 0),
        make_line(2, None, 0),
        make_line(4, 7, 0),
        make_line(5, 7, 1),
    ]
    expected_final = [*expected_initial[:3], (4, 4, 3600), (5, 3, -3599)]
    assert (
        deliver_and_collect_matches(
            next_batch_lines, [make_order(1, 5, 0), make_order(4, 7, -3600)]
        )
        == expected_final
    )


def test_late_lines_do_not_shuffle_unrelated_orders_in_same_hour(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "line_matches")
    records = [{"record_no": n, "id": n, "received_at": NOON} for n in range(40_000)]
    late_lines = [{"line_id": 1, "order_id": 7, "received_at": NOON}]
    harness.deliver(order_records=records)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        assert (
            collect_stage_metrics(
                spark, lambda: harness.deliver(order_lines=late_lines)
            )["shuffled"]
            < 1000
        )
    assert collect_sorted_rows(harness.run().select("line_id", "record_no")) == [(1, 7)]
