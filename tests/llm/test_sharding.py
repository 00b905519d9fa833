import random
import re
import zlib

import pandas as pd
import pytest

from shopmill.llm.queries import document_shards
from shopmill.llm.sharding import assign_shards, write_shards
from shopmill.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_from_rows,
    make_documents,
)
from tests.support import physical_plan, settings


def assert_balanced(pdf: pd.DataFrame, num_shards: int, tolerance: float = 0.001):
    total = pdf["size"].sum()
    for boundary in range(1, num_shards):
        deviation = abs(
            pdf["size"][pdf.shard < boundary].sum() - total * boundary / num_shards
        )
        assert deviation <= max(tolerance * total / num_shards, pdf["size"].max() / 2)
    for shard, slots in pdf.groupby("shard").slot:
        assert 0 <= shard < num_shards and sorted(slots) == list(range(len(slots)))


@pytest.fixture
def hot_texts():
    rng = random.Random(0)
    return [
        "copy " * 9 if i % 3 == 0 else f"{i // 2} " * rng.randrange(9)
        for i in range(6000)
    ]


@pytest.mark.parametrize("shards", [1, 8, 50])
def test_shard_bytes_are_balanced_on_skewed_input(spark, hot_texts, shards):
    pdf = assign_shards(make_documents(spark, hot_texts), shards).toPandas()
    assert sorted(pdf.doc_id) == list(range(len(hot_texts)))
    assert_balanced(pdf, shards)


def test_order_depends_on_seed_but_not_partitioning(spark, hot_texts):
    def get_ordered_ids(df, **kwargs):
        return list(
            assign_shards(df, **kwargs).toPandas().sort_values(["shard", "slot"]).doc_id
        )

    docs_df = make_documents(spark, hot_texts)
    with settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        repartitioned_ids = get_ordered_ids(docs_df.repartition(5))
    assert (
        repartitioned_ids
        == get_ordered_ids(docs_df)
        != get_ordered_ids(docs_df, seed=1)
    )


def test_small_duplicate_groups_are_assigned_to_same_shard(spark):
    texts = [f"text {i // 3}" for i in range(900)] + ["x" * 100]
    pdf = assign_shards(make_documents(spark, texts)).toPandas()
    assert pdf.groupby("text").shard.nunique().max() == 1


def test_writes_edge_case_rows_and_preserves_extra_columns(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (None, "a"), (0, None)]
    write_shards(
        assign_shards(make_documents_from_rows(spark, rows)), f"{tmp_path}/shards"
    )
    pdf = spark.read.parquet(f"{tmp_path}/shards").toPandas()
    assert sorted(pdf["size"]) == sorted(
        len((text or "").encode()) + 1 for _, text in rows
    )
    assert set(pdf.key) == set(pdf.cell) == {"extra"}
    assert_balanced(pdf, 8)
    assert assign_shards(make_documents_from_rows(spark, [])).isEmpty()


def test_query_uses_single_shuffle_and_no_python_udfs(spark, data_dir):
    result = document_shards(spark, data_dir)
    plan = physical_plan(result)
    assert len(re.findall(r"\bExchange", plan)) == 1 and not re.search(
        "Python|Arrow|RDD", plan
    )
    assert_balanced(result.toPandas(), 8)
    actual = collect_by_id(result)
    for row in read_table(spark, data_dir, "documents").collect():
        assert actual[row.doc_id]["text_crc32"] == zlib.crc32(row.text.encode())
