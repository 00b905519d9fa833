"""Helpers for reading an inbox folder as a stream and running checkpointed jobs on it.

No job sets a watermark, because rows can arrive days late and must not be dropped. Writes are
idempotent by batch id, so a restart at any point neither loses nor duplicates data.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf, struct
from pyspark.sql.streaming import StreamingQuery

from shopmill.concurrency import run_concurrently
from shopmill.session import local_shuffle_partitions
from shopmill.sources import files
from shopmill.sources.arrivals import split_by_arrival
from shopmill.sources.stored import StoredTable
from shopmill.sources.tables import SCHEMAS, read_tables
from shopmill.sources.workspace import scratch_scope


def read_inbox(
    spark: SparkSession, folder: str, table: str, max_batch_bytes: int = 64 * 2**30
) -> DataFrame:
    """Read the Parquet files under ``folder`` as a stream with the schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def without_copies(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate the stream by ``key``, however late duplicates arrive. State holds only the keys.

    Spark's streaming deduplication shuffles all rows of a key to one task, so duplicates within an
    Arrow batch are dropped before the shuffle. This limits skew from heavily duplicated rows. Only
    the key columns are sent to the Python UDF.
    """

    @pandas_udf("boolean")
    def is_first_in_batch(keys: pd.DataFrame) -> pd.Series:
        return ~keys.duplicated()

    prefiltered = stream.where(is_first_in_batch.asNondeterministic()(struct(*key)))
    return prefiltered.dropDuplicates(list(key))


def start_batches(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    table_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Pass each batch's new or updated rows to ``write_batch``, checkpointing under the table path.

    With an ``interval`` such as ``"1 minute"`` the query keeps running. Without one it processes
    all available data and stops, which suits scheduled runs.
    """
    spark = stream.sparkSession
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with local_shuffle_partitions(spark):
        return (
            stream.writeStream.outputMode("update")
            .foreachBatch(scratch_scope(spark)(write_batch))
            .option("checkpointLocation", f"{table_path}/_progress")
            .trigger(**trigger)
            .start()
        )


def start_upserts(
    aggregate: DataFrame, table: StoredTable, key: Sequence[str], interval: str | None
) -> StreamingQuery:
    """Write a streaming aggregation to ``table`` by upserting each batch's updated rows."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # Spark commits state only if the batch is evaluated, so run replays into a noop sink.
            batch.write.format("noop").mode("append").save()
        else:
            table.upsert(batch, key, batch_id=batch_id)

    return start_batches(aggregate, write_batch, table.path, interval)


def backfill(
    spark: SparkSession,
    start_job: Callable[..., StreamingQuery],
    data_dir: str,
    tables: Sequence[str],
    arrival_col: str,
    output_dir: str,
    num_batches: int = 3,
) -> None:
    """Replay input tables through a streaming job in arrival order.

    Rows are published to an inbox under ``output_dir`` in ``num_batches`` batches. After each one
    the job restarts from its checkpoint, as it would under a scheduler.
    """
    run_id = uuid.uuid4().hex[:8]
    batches = split_by_arrival(
        read_tables(spark, data_dir, *tables), arrival_col, num_batches
    )
    staging_writes = [
        partial(df.write.parquet, f"{output_dir}/outbox/{table}/{run_id}-{batch_index}")
        for batch_index, table_dfs in enumerate(batches)
        for table, df in zip(tables, table_dfs, strict=True)
    ]
    run_concurrently(spark, *staging_writes)
    for batch_index in range(num_batches):
        for table in tables:
            subdir = f"{table}/{run_id}-{batch_index}"
            files.publish(
                spark, f"{output_dir}/outbox/{subdir}", f"{output_dir}/inbox/{subdir}"
            )
        streams = [
            read_inbox(spark, f"{output_dir}/inbox/{table}", table) for table in tables
        ]
        start_job(*streams, output_dir).awaitTermination()
