"""Parquet tables with atomic, incremental writes for merge and streaming jobs.

Each write creates a new data folder, then commits a versioned JSON manifest listing the folders
that make up the table::

    orders/_manifests/1.json
    orders/v1-3fa85f64/part-*.parquet

Files are never deleted: a retention job may remove the data folders that ``live_folders`` does not
list. A table supports a single writer and any number of concurrent readers.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from shopmill.functions.columns import named
from shopmill.operators.latest import latest_per_key
from shopmill.operators.ranges import covering_ranges
from shopmill.operators.skew import lookup_join, coalesce_if_small
from shopmill.sources import files
from shopmill.sources.tables import read_table

# Small folders are compacted once a table has this many append or change folders.
MAX_PENDING_CHANGES = 32

# Parquet skips pages using min/max statistics, so sorted tables use small pages.
_SORTED_PAGES = {"parquet.page.row.count.limit": "1024"}

_VERSION = "_version"
_DELETED = "_deleted"


@dataclass
class _Manifest:
    schema: dict | None = None
    key: list[str] = field(default_factory=list)
    row_folders: list[str] = field(default_factory=list)
    change_folders: list[str] = field(default_factory=list)
    last_batch: int = -1

    def has_batch(self, batch_id: int | None) -> bool:
        # Spark only replays its last batch. Skipping an older id would silently discard new data.
        if batch_id is not None and batch_id < self.last_batch:
            raise ValueError(
                f"batch {batch_id} follows batch {self.last_batch}: the stream lost its progress"
            )
        return batch_id == self.last_batch


class StoredTable:
    """A table at ``path`` that supports overwrites, appends and upserts.

    Streaming jobs pass their ``batch_id`` with each write. The table records it and skips a batch
    that Spark replays after a restart, giving exactly-once semantics.

    ``sorted_by`` names an integer column to sort files by, which enables data skipping on that
    column. ``grouped_by`` adds leading sort expressions to cluster the rows of a table that holds
    several record types and is read one type at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sorted_by: str | None = None,
        grouped_by: Sequence[Column] = (),
    ):
        self.spark = spark
        self.path = path
        self.sorted_by = sorted_by
        self.grouped_by = grouped_by
        self._version = 0

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._load().schema is not None

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        If ``matching`` is given, the table is semi-joined to it on its columns, a subset of the key
        columns. A small ``matching`` avoids shuffling the table.
        """
        manifest = self._load()
        if manifest.schema is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        schema = StructType.fromJson(manifest.schema)
        key_filter = self._narrowing(matching)
        base = key_filter(self._scan(manifest.row_folders, schema))
        if not manifest.change_folders:
            return base
        changes = key_filter(
            self._scan(manifest.change_folders, _build_change_schema(schema))
        )
        join_condition = struct(*(base[name] for name in manifest.key)) == struct(
            *(changes[name] for name in manifest.key)
        )
        unchanged = base.join(changes, join_condition, "left_anti")
        if len(manifest.change_folders) > 1:
            changes = latest_per_key(changes, manifest.key, [_VERSION])
        return unchanged.unionByName(
            changes.filter(~col(_DELETED)).drop(_DELETED, _VERSION)
        )

    def read_or_empty(
        self, template: DataFrame, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table if it exists, else return an empty DataFrame with the template schema."""
        return self.read(matching) if self.exists() else template.limit(0)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Overwrite the table's data and schema with ``df`` and return the stored rows."""
        manifest = self._load()
        if not manifest.has_batch(batch_id):
            manifest.schema = df.schema.jsonValue()
            manifest.row_folders, manifest.change_folders = [self._write(df)], []
            self._commit(manifest, batch_id)
        return self.read()

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append ``df`` to an unkeyed table and return the appended rows as stored."""
        manifest = self._load()
        if not manifest.has_batch(batch_id):
            self._adopt_layout(manifest, df, key=[])
            if len(manifest.row_folders) >= MAX_PENDING_CHANGES:
                to_compact = self._small_tail(manifest.row_folders)
                compacted = self._write(
                    self._scan(manifest.row_folders[to_compact], df.schema)
                )
                manifest.row_folders[to_compact] = [compacted]
            manifest.row_folders.append(self._write(df))
            self._commit(manifest, batch_id)
        return self._scan(manifest.row_folders[-1:], df.schema)

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        deleted: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Upsert ``df`` by ``key`` and delete the keys in ``deleted``.

        Keys must be unique across both inputs and are compared null-safely. Only the changes are
        written; a full rewrite is deferred until they are at least as large as the base data.
        """
        manifest = self._load()
        if manifest.has_batch(batch_id):
            return
        self._adopt_layout(manifest, df, list(key))
        if manifest.row_folders:
            changes = df.withColumn(_DELETED, lit(False))
            if deleted is not None:
                tombstones = deleted.select(*key, lit(True).alias(_DELETED))
                changes = changes.unionByName(tombstones, allowMissingColumns=True)
            versioned = changes.withColumn(_VERSION, lit(self._version + 1))
            manifest.change_folders.append(self._write(versioned))
        else:
            manifest.row_folders.append(self._write(df))
        self._commit(manifest, batch_id)
        if len(manifest.change_folders) >= MAX_PENDING_CHANGES:
            self._merge_changes(manifest)

    def compact(self) -> None:
        """Rewrite the table as one plain Parquet folder, which any tool can read."""
        self.replace(self.read())

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the micro-batch has already been committed."""
        return self._load().has_batch(batch_id)

    def live_folders(self) -> list[str]:
        """Return the Parquet folders referenced by the current manifest."""
        manifest = self._load()
        return [
            f"{self.path}/{name}"
            for name in manifest.row_folders + manifest.change_folders
        ]

    def _adopt_layout(self, manifest: _Manifest, df: DataFrame, key: list[str]) -> None:
        """Set the schema and key on the first write and validate later writes against them."""
        if manifest.schema is None:
            manifest.schema = df.schema.jsonValue()
        expected = {
            f.name: f.dataType.simpleString()
            for f in StructType.fromJson(manifest.schema)
        }
        if expected != dict(df.dtypes):
            raise ValueError(
                f"{self.path} has columns {expected}, not {dict(df.dtypes)}"
            )
        if manifest.key and manifest.key != key:
            raise ValueError(f"{self.path} has the key {manifest.key}, not {key}")
        manifest.key = key

    def _merge_changes(self, manifest: _Manifest) -> None:
        if self._bytes(manifest.change_folders) >= self._bytes(manifest.row_folders):
            self.compact()
            return
        to_compact = self._small_tail(manifest.change_folders)
        schema = _build_change_schema(StructType.fromJson(manifest.schema))
        changes = self._scan(manifest.change_folders[to_compact], schema)
        compacted = self._write(latest_per_key(changes, manifest.key, [_VERSION]))
        manifest.change_folders[to_compact] = [compacted]
        self._commit(manifest)

    def _small_tail(self, folders: Sequence[str]) -> slice:
        """Return the slice of trailing folders to compact.

        It starts at the first folder that is no larger than all later ones combined. A row's folder
        therefore doubles in size on compaction, which bounds write amplification.
        """
        sizes = [self._bytes([name]) for name in folders]
        candidate_starts = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return slice(next(candidate_starts, -2), None)

    def _bytes(self, folders: Sequence[str]) -> int:
        return sum(files.size(self.spark, f"{self.path}/{name}") for name in folders)

    def _narrowing(
        self, matching: DataFrame | None
    ) -> Callable[[DataFrame], DataFrame]:
        if matching is None:
            return lambda df: df
        has_sort_key = self.sorted_by in matching.columns
        range_filter = (
            covering_ranges(matching, self.sorted_by) if has_sort_key else lit(True)
        )

        def filter_by_keys(df: DataFrame) -> DataFrame:
            keys = matching.distinct()
            matched = lookup_join(
                df.filter(range_filter), keys, keys.columns, "left_semi"
            )
            return matched.select(*map(named, df.columns))

        return filter_by_keys

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        paths = (f"{self.path}/{name}" for name in folders)
        return coalesce_if_small(self.spark.read.schema(schema).parquet(*paths))

    def _write(self, df: DataFrame) -> str:
        name = f"v{self._version + 1}-{uuid.uuid4().hex[:8]}"
        if self.sorted_by:
            sorted_df = df.sortWithinPartitions(*self.grouped_by, self.sorted_by)
            writer = sorted_df.write.options(**_SORTED_PAGES)
        else:
            writer = df.write
        writer.parquet(f"{self.path}/{name}")
        return name

    def _load(self) -> _Manifest:
        """Load the latest manifest, using exponential search from the last known version."""
        step = 1
        while step:
            if files.exists(self.spark, self._manifest_path(self._version + step)):
                self._version, step = self._version + step, step * 2
            else:
                step //= 2
        if self._version == 0:
            return _Manifest()
        text = files.read_text(self.spark, self._manifest_path(self._version))
        return _Manifest(**json.loads(text))

    def _commit(self, manifest: _Manifest, batch_id: int | None = None) -> None:
        if batch_id is not None:
            manifest.last_batch = batch_id
        text = json.dumps(asdict(manifest))
        files.create_text(self.spark, self._manifest_path(self._version + 1), text)
        self._version += 1

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_manifests/{version}.json"


def read_stored(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a job's output table from ``output_dir``, either a ``StoredTable`` or plain Parquet."""
    table = StoredTable(spark, f"{output_dir}/{name}")
    return table.read() if table.exists() else read_table(spark, output_dir, name)


def _build_change_schema(schema: StructType) -> StructType:
    return StructType(list(schema)).add(_DELETED, "boolean").add(_VERSION, "integer")
