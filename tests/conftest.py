import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shopmill.operators import json_census
from shopmill.session import build_session
from tests.odd_data import EdgeCaseTableGenerator
from tests.support import LARGE_DATA_SETTINGS, settings, write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list[dict]]:
    return EdgeCaseTableGenerator(seed=1).build()


@pytest.fixture(scope="session")
def odd_dir(spark, odd_tables, tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("odd"), **odd_tables)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def census_short_of_memory(spark, monkeypatch) -> Iterator[None]:
    """Simulate OOM on batches over 10 MiB, with one partition and the Arrow byte limit unset."""
    original_tally_batch = json_census._tally_batch
    max_batch_bytes_key = "spark.sql.execution.arrow.maxBytesPerBatch"

    def tally_with_memory_limit(batch, *args):
        if batch.nbytes > 10 * 2**20:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return original_tally_batch(batch, *args)

    monkeypatch.setattr(json_census, "_tally_batch", tally_with_memory_limit)
    with settings(
        spark, {"spark.sql.shuffle.partitions": "1", max_batch_bytes_key: "64m"}
    ):
        spark.conf.unset(max_batch_bytes_key)
        yield
