"""Tests for stored tables and the shared workspace."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col, upper

from shopmill.concurrency import run_concurrently
from shopmill.sources import stored
from shopmill.sources.stored import StoredTable
from shopmill.sources.workspace import materialize, scratch_scope, shared_folder
from tests.support import make_df, collect_sorted_rows


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "not yet there" / "table"))


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, "id int, value string", rows)


def test_read_raises_for_missing_table(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_can_overwrite_its_source_with_new_schema(table, pairs):
    original_df = table.replace(pairs((1, "a")))
    table.replace(table.read().select(upper("value").alias("shout")))
    assert collect_sorted_rows(StoredTable(table.spark, table.path).read()) == [("A",)]
    assert collect_sorted_rows(original_df) == [(1, "a")]


def test_failed_write_preserves_existing_rows(table, pairs):
    table.replace(pairs((1, "a")))
    failing_df = pairs((1, "b"), (2, "c")).filter(assert_true(col("id") < 2).isNull())
    for write in (table.replace, table.append, lambda df: table.upsert(df, ["id"])):
        with pytest.raises(Exception, match="is not true"):
            write(failing_df)
        assert collect_sorted_rows(table.read()) == [(1, "a")]
    assert collect_sorted_rows(table.replace(pairs((3, "d")))) == [(3, "d")]


def test_upsert_updates_deletes_and_reinserts_keys(table, pairs):
    table.upsert(pairs((1, "a"), (2, "b"), (3, "c"), (None, "d")), ["id"])
    table.upsert(
        pairs((1, None), (None, "e")), ["id"], deleted=pairs((2, ""), (3, ""), (9, ""))
    )
    assert collect_sorted_rows(table.read()) == [(None, "e"), (1, None)]
    table.upsert(pairs((2, "back")), ["id"], deleted=pairs((None, "")))
    assert collect_sorted_rows(table.read()) == [(1, None), (2, "back")]
    lookup_keys_df = pairs((2, ""), (2, ""), (3, "")).select("id")
    assert collect_sorted_rows(table.read(matching=lookup_keys_df)) == [(2, "back")]


def test_append_is_idempotent_for_replayed_batch(table, pairs):
    table.append(pairs((1, "a")), batch_id=0)
    table.append(pairs((2, "b")), batch_id=1)
    replayed_df = StoredTable(table.spark, table.path).append(
        pairs((2, "b")), batch_id=1
    )
    assert collect_sorted_rows(replayed_df) == [(2, "b")]
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]


def test_append_rejects_batch_id_reset(table, pairs):
    table.append(pairs((1, "a")), batch_id=5)
    with pytest.raises(ValueError, match="lost its progress"):
        table.append(pairs((2, "b")), batch_id=0)


def test_pending_changes_are_compacted_into_plain_parquet(table, pairs, monkeypatch):
    monkeypatch.setattr(stored, "MAX_PENDING_CHANGES", 2)
    for batch_id, value in enumerate("abc"):
        table.upsert(pairs((1, value)), ["id"], batch_id=batch_id)
    table.upsert(pairs((1, "replayed")), ["id"], batch_id=2)
    [compacted_dir] = table.live_folders()
    assert pq.read_table(compacted_dir).to_pylist() == [{"id": 1, "value": "c"}]


def test_small_changes_are_compacted_without_rewriting_large_table(
    spark, table, pairs, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_PENDING_CHANGES", 3)
    table.upsert(
        spark.range(20_000).selectExpr("int(id) id", "string(id) value"), ["id"]
    )
    [base_dir] = table.live_folders()
    for deleted_id, value in enumerate("abcd", start=2):
        table.upsert(pairs((1, value)), ["id"], deleted=pairs((deleted_id, "")))
    assert table.live_folders()[0] == base_dir and len(table.live_folders()) == 3
    assert collect_sorted_rows(table.read().filter("id < 7")) == [
        (0, "0"),
        (1, "d"),
        (6, "6"),
    ]


def test_repeated_appends_trigger_compaction(table, pairs, monkeypatch):
    monkeypatch.setattr(stored, "MAX_PENDING_CHANGES", 3)
    for batch_id in [*range(6), 5]:
        appended_df = table.append(pairs((batch_id, "a")), batch_id)
    assert (
        collect_sorted_rows(appended_df) == [(5, "a")]
        and len(table.live_folders()) <= 3
    )
    assert collect_sorted_rows(table.read()) == [
        (batch_id, "a") for batch_id in range(6)
    ]


def test_rejects_writes_with_mismatched_schema_or_key(table, pairs):
    table.upsert(pairs((1, "a")), ["id"])
    with pytest.raises(ValueError, match="has columns"):
        table.upsert(pairs((1, "a")).drop("value"), ["id"])
    with pytest.raises(ValueError, match="has the key"):
        table.append(pairs((1, "a")))


def test_materialize_writes_to_shared_folder(spark, pairs):
    file_paths = materialize(pairs((1, "a"))).inputFiles()
    assert all(
        shared_folder(spark).removeprefix("file:") in path for path in file_paths
    )


def test_scratch_scope_deletes_only_its_own_files(spark, pairs):
    def materialize_and_get_path(df) -> Path:
        return Path(urlsplit(materialize(df).inputFiles()[0]).path)

    unscoped_path = materialize_and_get_path(pairs((1, "a")))
    with scratch_scope(spark):
        [scoped_path] = run_concurrently(
            spark, lambda: materialize_and_get_path(pairs((2, "b")))
        )
        assert scoped_path.exists()
    assert not scoped_path.exists()
    assert unscoped_path.exists()
    assert materialize_and_get_path(pairs((3, "c"))).exists()


def session_without_shared_folder(master: str) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session_without_shared_folder("yarn"))


def test_shared_folder_defaults_to_temp_dir_in_local_mode():
    session = session_without_shared_folder("local[2]")
    assert Path(shared_folder(session)).is_dir()
    assert shared_folder(session) == shared_folder(session)
