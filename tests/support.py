"""Shared test helpers for building small tables and comparing results."""

import json
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopmill.operators.skew import MIN_HOT_ROWS_SETTING
from shopmill.sources.tables import SCHEMAS

# These settings force small tables through the large-data code paths: automatic broadcast joins
# are disabled, hot keys are salted, and ordered groups span multiple range partitions.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    MIN_HOT_ROWS_SETTING: "2",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple | dict]) -> DataFrame:
    """Create a DataFrame from tuples, or from dicts that may omit columns."""
    return spark.createDataFrame(_arrow_table(ddl, rows), StructType.fromDDL(ddl))


def make_table(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return make_df(spark, SCHEMAS[table_name], rows)


def write_table(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(SCHEMAS[table_name], rows), path)


def write_data_dir(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are empty."""
    for table_name in SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def make_response(
    page: int, body: str | list | None, status: int | None = 200, **overrides
) -> dict:
    """Build an ``api_pages`` row, defaulting to the first products scan of shop 1."""
    return {
        "shop_id": 1,
        "run_no": 1,
        "endpoint": "products",
        "page": page,
        "attempt": 1,
        "status": status,
        "body": json.dumps(body) if isinstance(body, list) else body,
        "fetched_at": datetime(2024, 12, 1),
        **overrides,
    }


def make_products_body(*product_ids: int | None, **fields) -> list[dict]:
    """Build the response body for a products page."""
    return [{"product": {"id": product_id, **fields}} for product_id in product_ids]


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, sorted into a deterministic order."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match DuckDB's, with a float tolerance of 1e-9."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        if not all(map(_values_match, actual_row, expected_row)):
            assert actual_row == expected_row


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> Counter:
    """Run an action and sum its stages' input, shuffle and output rows and shuffle bytes."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    totals = Counter()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        if not spark.sparkContext.statusTracker().getStageInfo(stage_id):
            continue
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        totals.update(
            read=stage.inputRecords(),
            shuffled=stage.shuffleWriteRecords(),
            shuffled_bytes=stage.shuffleWriteBytes(),
            written=stage.outputRecords(),
        )
    return totals


def _arrow_table(ddl: str, rows: Iterable[tuple | dict]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, schema)


def _sort_key(value) -> tuple:
    if isinstance(value, float):
        return True, float(f"{value:.9g}")
    return value is not None, repr(value) if isinstance(value, list | dict) else value


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
