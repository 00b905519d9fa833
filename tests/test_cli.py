"""Tests for the command-line interface."""

import json

import pytest

from shopmill.cli import JOBS, main
from shopmill.sources.stored import read_stored
from tests.support import make_products_body, collect_sorted_rows


def test_lists_all_jobs_with_one_line_descriptions(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    assert all(job.__doc__ for job in JOBS.values())


def test_rejects_unknown_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "--data", "anywhere"])
    assert "no job is called 'no_such_job'" in capsys.readouterr().err


def test_missing_table_exits_with_one_line_error(spark, tmp_path):
    with pytest.raises(SystemExit, match=r"^shopmill: .*order_records.parquet.*$"):
        main(["run", "daily_sales", "--data", str(tmp_path)])


def test_job_writes_output_tables_and_result(spark, odd_dir, tmp_path):
    main(["run", "spread_array", "--data", odd_dir, "--output", str(tmp_path)])
    assert read_stored(spark, str(tmp_path), "categories_wide").count() == 200
    assert read_stored(spark, str(tmp_path), "results/spread_array").count() == 200


def test_download_keeps_last_good_snapshot_and_reports_failed_scan(
    spark, tmp_path, monkeypatch
):
    # Set fake credentials in the environment that Spark passes to executors.
    for env_var in ("SHOP_API_LOGIN", "SHOP_API_TOKEN"):
        monkeypatch.setitem(spark.sparkContext.environment, env_var, "made-up")
    for page, records in enumerate([make_products_body(1, 2), []], start=1):
        (tmp_path / f"products.json?page={page}&limit=50").write_text(
            json.dumps(records)
        )
    base_url = tmp_path.as_uri()
    output_dir = str(tmp_path / "out")
    command = [
        "download",
        "--address",
        base_url,
        "--output",
        output_dir,
        "--endpoints",
        "products",
    ]
    main(command)

    (tmp_path / "products.json?page=1&limit=50").write_text("<html>sign in</html>")
    with pytest.raises(SystemExit, match="1 of the scans did not reach their end"):
        main([*command, "--run", "2"])
    snapshot_df = read_stored(spark, output_dir, "products_raw")
    assert collect_sorted_rows(snapshot_df.select("`product.id`")) == [(1,), (2,)]
