"""Plain Parquet snapshots at fixed paths, readable by any Parquet reader and replaced on rerun.

Overwriting a Parquet directory deletes the old files first, so a failed job loses the table and a
job cannot read the table it replaces. This module writes to a staging directory instead and renames
it to the table path once the write completes. Concurrent writes to a table are not supported.

A replaced table is deleted only if this application wrote it. A pre-existing table is archived
under ``_replaced/``, where its owner can restore or delete it.
"""

import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from shopmill.operators.skew import lookup_join
from shopmill.sources import files

log = logging.getLogger(__name__)

# Name of the empty marker file that identifies directories written by this process.
_OWNER_MARKER = f"_written_by_{uuid.uuid4().hex}"


def parquet_snapshot(
    rows: DataFrame,
    output_dir: str,
    name: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``rows`` to ``<output_dir>/<name>.parquet``, replacing any existing snapshot.

    Returns a DataFrame that reads the new snapshot. DataFrames that read the previous snapshot must
    not be used afterwards. ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    table_path, backup_path = _paths(output_dir, name)
    with files.temporary_folder(spark, output_dir, prefix="_draft-") as staging_dir:
        rows.write.options(**(options or {})).parquet(f"{staging_dir}/rows")
        files.create_text(spark, f"{staging_dir}/rows/{_OWNER_MARKER}", "")
        if has_snapshot(spark, output_dir, name):
            _remove_or_archive_replaced(spark, output_dir, name)
            files.publish(spark, table_path, backup_path)
        files.publish(spark, f"{staging_dir}/rows", table_path)
    _remove_or_archive_replaced(spark, output_dir, name)
    return spark.read.schema(rows.schema).parquet(table_path)


def merge_snapshot(
    rows: DataFrame,
    output_dir: str,
    name: str,
    replaced: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Delete the existing rows whose ``keys`` appear in ``replaced``, and insert ``rows``.

    The table is rewritten only if existing rows match; otherwise the new rows are appended.
    """
    spark = rows.sparkSession
    if not has_snapshot(spark, output_dir, name):
        return parquet_snapshot(rows, output_dir, name)
    table_path, _ = _paths(output_dir, name)
    existing = spark.read.parquet(table_path)
    replaced = replaced.select(*keys).distinct()
    if existing.select(*keys).distinct().join(replaced, list(keys)).isEmpty():
        rows.to(existing.schema).write.mode("append").parquet(table_path)
        return spark.read.schema(existing.schema).parquet(table_path)
    unchanged = lookup_join(existing, replaced, keys, "left_anti")
    return parquet_snapshot(rows.unionByName(unchanged), output_dir, name)


def has_snapshot(spark: SparkSession, output_dir: str, name: str) -> bool:
    """Return whether the table exists, first restoring its backup if a swap was interrupted."""
    table_path, backup_path = _paths(output_dir, name)
    if not files.exists(spark, table_path) and files.exists(spark, backup_path):
        files.publish(spark, backup_path, table_path)
    return files.exists(spark, table_path)


def _remove_or_archive_replaced(
    spark: SparkSession, output_dir: str, name: str
) -> None:
    _, backup = _paths(output_dir, name)
    if files.exists(spark, backup) and not files.remove_if_marked(
        spark, backup, _OWNER_MARKER
    ):
        archive_path = f"{output_dir}/_replaced/{name}-{uuid.uuid4().hex[:8]}.parquet"
        files.publish(spark, backup, archive_path)
        log.info("the %s of an earlier run is now at %s", name, archive_path)


def _paths(output_dir: str, name: str) -> tuple[str, str]:
    """Return the table path and the backup path that holds the old snapshot during a swap."""
    return f"{output_dir}/{name}.parquet", f"{output_dir}/_outgoing-{name}"
