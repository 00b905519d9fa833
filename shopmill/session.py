"""SparkSession builder and configuration helpers for the library's jobs."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Streams accept arbitrarily late data, so their state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Per-session class loaders force generated code to be recompiled on every streaming restart.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression multiplies the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("shopmill")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate JSON key, as most parsers do.

    By default, Spark rejects the whole document. It reads this setting at query execution time, so
    the setting stays enabled for the rest of the session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless a limit is already configured.

    Each task holds several off-heap copies of a batch. Spark reads this setting at query execution
    time, so it stays set for the rest of the session.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless it is already set on the session."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def local_shuffle_partitions(spark: SparkSession) -> AbstractContextManager:
    """Temporarily use one shuffle partition per core in local mode, unless already configured.

    Adaptive query execution coalesces small partitions in batch jobs, but a streaming query keeps a
    state store for each of Spark's default 200 partitions.
    """
    if not is_local(spark):
        return nullcontext()
    num_cores = str(spark.sparkContext.defaultParallelism)
    return default_setting(spark, "spark.sql.shuffle.partitions", num_cores)
