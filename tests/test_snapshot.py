"""Tests for plain Parquet snapshots that are overwritten on each run."""

import pandas as pd
import pytest
from pyspark.sql.functions import assert_true, col

from shopmill.sources import files
from shopmill.sources.snapshot import has_snapshot, parquet_snapshot


def read_stored_ids(output_dir) -> list[int]:
    return sorted(pd.read_parquet(output_dir / "numbers.parquet")["id"])


def test_snapshot_can_overwrite_its_source_and_cleans_up_temp_files(spark, tmp_path):
    initial_df = parquet_snapshot(spark.range(3), str(tmp_path), "numbers")
    parquet_snapshot(initial_df.where("id > 0"), str(tmp_path), "numbers")
    assert read_stored_ids(tmp_path) == [1, 2]
    assert spark.read.parquet(f"{tmp_path}/numbers.parquet").count() == 2
    assert [path.name for path in tmp_path.iterdir()] == ["numbers.parquet"]


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    parquet_snapshot(spark.range(1), str(tmp_path), "numbers")
    failing_df = spark.range(9).where(assert_true(col("id") < 8).isNull())
    with pytest.raises(Exception, match="is not true"):
        parquet_snapshot(failing_df, str(tmp_path), "numbers")
    assert read_stored_ids(tmp_path) == [0]


def test_crash_during_swap_is_rolled_back(spark, tmp_path, monkeypatch):
    parquet_snapshot(spark.range(1), str(tmp_path), "numbers")
    original_publish = files.publish

    def crash_before_final_rename(session, staging_path, target_path):
        if staging_path.endswith("/rows"):
            raise ConnectionError("made-up crash")
        original_publish(session, staging_path, target_path)

    monkeypatch.setattr(files, "publish", crash_before_final_rename)
    with pytest.raises(ConnectionError):
        parquet_snapshot(spark.range(5), str(tmp_path), "numbers")
    assert has_snapshot(spark, str(tmp_path), "numbers") and read_stored_ids(
        tmp_path
    ) == [0]


def test_table_not_written_by_current_run_is_backed_up_on_overwrite(spark, tmp_path):
    pd.DataFrame({"id": [7]}).to_parquet(tmp_path / "numbers.parquet")
    parquet_snapshot(spark.range(1), str(tmp_path), "numbers")
    [backup_path] = (tmp_path / "_replaced").iterdir()
    assert read_stored_ids(tmp_path) == [0] and list(
        pd.read_parquet(backup_path)["id"]
    ) == [7]
