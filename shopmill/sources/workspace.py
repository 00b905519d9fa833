"""Materialize intermediate results to shared storage so that they survive executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from shopmill.session import default_setting, is_local
from shopmill.sources import files

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the shared folder accessible from every node in the cluster.

    It must be configured except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopmill-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique output path under the shared folder."""
    folder = output_dir or f"{shared_folder(spark)}/shopmill/output/{uuid.uuid4().hex}"
    log.info("writing to %s", folder)
    return folder


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), spark: SparkSession | None = None
) -> DataFrame:
    """Compute ``rows`` once and return them as a scan of Parquet files in the shared folder.

    This truncates lineage like a checkpoint, but preserves column pruning and accurate size
    statistics downstream. The files last until the enclosing ``scratch_scope`` exits or, without
    one, the application ends. ``spark`` reads them back and defaults to the session of ``rows``.
    """
    spark = spark or rows.sparkSession
    folder = _scope_folder.get() or _scratch_folder(spark, shared_folder(spark))
    path = f"{folder}/{uuid.uuid4().hex}"
    # These shuffle files are never reused, so clean them up without waiting for garbage collection.
    with default_setting(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit, for long-running applications."""
    with files.temporary_folder(
        spark, _scratch_folder(spark, shared_folder(spark))
    ) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


@cache
def _scratch_folder(spark: SparkSession, shared: str) -> str:
    return files.new_temporary_folder(spark, f"{shared}/shopmill/scratch")
